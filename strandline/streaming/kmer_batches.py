"""K-mer counts per arrival batch, restarting at zero every batch.

A batch is a fixed interval of arrival time (10 s by default) aligned to the epoch.
With a live socket and a processing-time trigger of the same interval each micro-batch
is one such interval; with replayed files a micro-batch may hold several intervals or a
part of one, so every micro-batch writes its counts partitioned by interval start and
readers add up the parts of an interval.

Layout under the output folder (``n`` is the micro-batch id, ``a`` one attempt at it,
``s`` the interval start in epoch seconds): ``lines/batch=n/attempt=a/batch_start=s/``
holds ``kmer: count`` text lines for other programs, ``counts/batch=n/attempt=a/`` the same
counts as Parquet, which keeps k-mers with line breaks or a byte-order mark intact, and
``stats/batch=n/attempt=a/`` the lines, characters and k-mers per interval.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strandline.functions.text import code_points, kmer_total
from strandline.operators.kmers import count_kmers
from strandline.session import path_exists
from strandline.sources.text import kmer_line
from strandline.streaming.sinks import last_attempts, new_attempt, start_batches

#: K-mers, or counts of k-mers, that one task holds, about.
PART_KMERS = 1_000_000


def interval_start(ts: str | F.Column, interval: str = "10 seconds") -> F.Column:
    """Start of the epoch-aligned interval holding ``ts``."""
    return F.window(ts, interval).getField("start")


def _parts(spark: SparkSession, kmers: int) -> int:
    return max(spark.sparkContext.defaultParallelism, -(-kmers // PART_KMERS))


def batch_counts(lines: DataFrame, k: int = 3, interval: str = "10 seconds") -> DataFrame:
    """``(batch_start, kmer, count)`` of lines stamped with ``received_at``.

    An interval is counted by one task, or in shares if it is large: first of its lines, then of
    its k-mers.  So a task holds no more when there are more lines, and an interval's counts are
    in as few partitions as it has shares.
    """
    kmers, most = batch_stats(lines, k, interval).agg(F.sum("kmers"), F.max("kmers")).first()
    parts, shares = _parts(lines.sparkSession, kmers or 0), F.lit(max(1, -(-(most or 0) // PART_KMERS)))
    share = F.pmod(F.xxhash64("received_at", "value"), shares).alias("share")
    stamped = lines.select(interval_start("received_at", interval).alias("batch_start"), share, "value")
    counts = count_kmers(stamped.repartition(parts, "batch_start", "share"), k, keys=["batch_start", "share"])
    return (
        counts.withColumn("share", F.pmod(F.xxhash64("kmer"), shares))
        .repartition(parts, "batch_start", "share")
        .groupBy("batch_start", "share", "kmer").agg(F.sum("count").alias("count")).drop("share")
    )


def batch_stats(lines: DataFrame, k: int = 3, interval: str = "10 seconds") -> DataFrame:
    """``(batch_start, lines, chars, kmers)`` per arrival interval."""
    return lines.groupBy(interval_start("received_at", interval).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(code_points("value")).cast("bigint").alias("chars"),
        F.sum(kmer_total("value", k)).cast("bigint").alias("kmers"),
    )


def preview(counts: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` pairs of every batch (the first ``n`` k-mers in code point order)."""
    w = Window.partitionBy("batch_start").orderBy("kmer")
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def run_kmer_stream(
    lines: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    k: int = 3,
    interval: str = "10 seconds",
    preview_rows: int = 10,
    show: Callable[[DataFrame], None] | None = None,
    trigger: dict | None = None,
    text_lines: bool = True,
) -> StreamingQuery:
    """Count k-mers of a line stream per arrival interval and write them per batch.

    ``show`` receives the preview of each micro-batch (default: print it).  Nothing is
    written for a micro-batch without k-mers; statistics are written for every
    micro-batch that holds lines.  ``text_lines=False`` leaves out the text copy.
    """
    show = show or (lambda df: df.show(preview_rows, truncate=False))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select("received_at", "value").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stats = batch_stats(batch, k, interval)
            stats.write.mode("errorifexists").parquet(new_attempt(spark, f"{output_dir}/stats", batch_id))
            counts = batch_counts(batch, k, interval).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                if counts.isEmpty():
                    return
                counts.write.mode("errorifexists").parquet(new_attempt(spark, f"{output_dir}/counts", batch_id))
                if text_lines:
                    # one file per interval, or per share of a large one
                    (
                        counts.select(F.unix_seconds("batch_start").alias("batch_start"), kmer_line().alias("value"))
                        .write.mode("errorifexists")
                        .partitionBy("batch_start")
                        .text(new_attempt(spark, f"{output_dir}/lines", batch_id))
                    )
                show(preview(counts, preview_rows).orderBy("batch_start", "kmer"))
            finally:
                counts.unpersist()
        finally:
            batch.unpersist()

    return start_batches(lines, handle, checkpoint_dir, "append", trigger)


def read_batch_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """``(batch_start, kmer, count)`` of all batches, the parts of an interval added.

    Empty if no line was long enough for a k-mer, so that no counts were written.
    """
    if not path_exists(spark, f"{output_dir}/counts"):
        return spark.createDataFrame([], "batch_start timestamp, kmer string, count bigint")
    stored = spark.read.parquet(f"{output_dir}/counts")
    return (
        last_attempts(stored)
        .repartition(_parts(spark, stored.count()), "batch_start", "kmer")
        .groupBy("batch_start", "kmer").agg(F.sum("count").cast("bigint").alias("count"))
    )


def read_batch_stats(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per arrival interval: lines, characters, k-mers and distinct k-mers."""
    stats = (
        last_attempts(spark.read.parquet(f"{output_dir}/stats"))
        .groupBy("batch_start")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("chars").cast("bigint").alias("chars"),
            F.sum("kmers").cast("bigint").alias("kmers"),
        )
    )
    distinct = read_batch_counts(spark, output_dir).groupBy("batch_start").agg(F.count(F.lit(1)).alias("distinct_kmers"))
    return stats.join(distinct, "batch_start", "left").select(
        "batch_start", "lines", "chars", "kmers",
        F.coalesce("distinct_kmers", F.lit(0)).cast("bigint").alias("distinct_kmers"),
    )
