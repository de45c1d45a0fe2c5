"""A search index over text files: each word with the files that hold it, and its weight there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.operators.words import explode_words
from strandline.session import scratch_path

#: Folders of a stored index; a lookup reads one of them.
BUCKETS = 64


def word_weights(lines: DataFrame) -> DataFrame:
    """``(word, file_path, count, first_line, weight)`` of ``(file_path, line_no, value)``.

    ``weight`` is the word's share of the file's kept words times the logarithm of all files
    over the files that hold it, so a word of every file weighs nothing.
    """
    spark = lines.sparkSession
    path = scratch_path(spark, "words-of-files")
    (
        explode_words(lines, keep=("file_path", "line_no"))
        .groupBy("word", "file_path").agg(F.count("*").alias("count"), F.min("line_no").alias("first_line"))
        .write.parquet(path)
    )
    held = spark.read.parquet(path)
    files = lines.select("file_path").distinct().count()
    words = held.groupBy("word").agg(F.count("*").alias("holders"))
    sizes = held.groupBy("file_path").agg(F.sum("count").alias("words"))
    return held.join(words, "word").join(sizes, "file_path").select(
        "word", "file_path", "count", "first_line", (F.col("count") / F.col("words") * F.log(files / F.col("holders"))).alias("weight")
    )


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def write_index(weights: DataFrame, path: str) -> None:
    """Store word weights so that one word's files can be read without the rest.

    Words are dealt into folders by hash and sorted there, so files and row groups hold narrow
    ranges of words.  A folder with very common words gets several files.
    """
    (
        weights.withColumn("bucket", _bucket(F.col("word")))
        .hint("rebalance", F.col("bucket"))
        .sortWithinPartitions("bucket", "word", F.desc("weight"))
        .write.partitionBy("bucket").parquet(path)
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All words of a stored index."""
    schema = "word string, file_path string, count bigint, first_line bigint, weight double, bucket int"
    return spark.read.schema(schema).parquet(path).drop("bucket")


def files_with(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The files that hold ``word``, most telling first, from one folder of a stored index."""
    wanted = F.lower(F.lit(word))
    bucket = spark.range(1).select(_bucket(wanted).alias("b"), wanted.alias("w")).first()
    schema = "word string, file_path string, count bigint, first_line bigint, weight double, bucket int"
    found = spark.read.schema(schema).parquet(path).where((F.col("bucket") == bucket.b) & (F.col("word") == bucket.w))
    return found.drop("bucket").orderBy(F.desc("weight"), "file_path")
