"""K-mer counts as text folders that programs outside Spark can rely on.

Each batch with a k-mer has the folder ``batch_start=YYYYMMDDTHHMMSSZ``, named after its start in
UTC.  Files in it whose names begin with ``_`` or ``.`` hold no data; the others are UTF-8 text
without a byte-order mark.  A record is the k-mer as it is, ``: ``, its count and a line feed.
As a k-mer's length is fixed, records can be told apart even if k-mers hold line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.session import path_exists
from strandline.sources.text import kmer_line

FOLDER = "batch_start"


def folder_time(start: Column) -> Column:
    """A time as ``YYYYMMDDTHHMMSSZ`` in UTC, whatever the session's time zone."""
    clock = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(start))
    return F.concat(F.translate(clock.cast("string"), " -:", "T"), F.lit("Z"))


def write_batch_folders(counts: DataFrame, path: str) -> None:
    """Write the batches of ``(batch_start, kmer, count)`` that have no folder below ``path`` yet.

    Give only batches that get no more lines.  A batch is one file, which appears as a whole, so
    a folder that is there is complete and a job that stopped can simply be run again.
    """
    spark = counts.sparkSession
    named = counts.select(folder_time(F.col("batch_start")).alias(FOLDER), kmer_line().alias("value"))
    if path_exists(spark, path):
        there = spark.read.schema(f"value string, {FOLDER} string").text(path).inputFiles()
        names = [(file.rsplit("/", 2)[1].partition("=")[2],) for file in there]
        named = named.join(spark.createDataFrame(names, f"{FOLDER} string"), FOLDER, "left_anti")
    named.repartition(FOLDER).write.mode("append").partitionBy(FOLDER).text(path)


def read_batch_folders(spark: SparkSession, path: str, k: int = 3) -> DataFrame:
    """``(folder, record)`` of all folders below ``path``, records without their line feed."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], "folder string, record string")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    records = F.regexp_extract_all(F.col("content").cast("string"), F.lit("(?s)(.{%d}: [0-9]+)\n" % k), F.lit(1))
    return files.select(F.regexp_extract("path", f"({FOLDER}=[^/]+)/[^/]+$", 1).alias("folder"), F.explode(records).alias("record"))
