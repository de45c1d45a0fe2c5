"""Stream transforms: running totals, arrival-time windows, send-time windows, sessions
and replay removal.

Each transform works on a batch DataFrame as well as on a streaming one, so a stored
table and a live stream give the same answer; the ``run_*`` functions add the
watermark, output mode and sink that the streaming form needs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strandline.functions.text import code_points, kmers
from strandline.operators.words import explode_words
from strandline.streaming.sinks import start_append_table, start_update_table


# ---- running totals ----------------------------------------------------------------

def running_kmer_counts(lines: DataFrame, k: int = 3) -> DataFrame:
    """``(kmer, count)`` over every line seen so far."""
    return lines.select(F.explode(kmers("value", k)).alias("kmer")).groupBy("kmer").agg(
        F.count(F.lit(1)).alias("count")
    )


def running_word_counts(lines: DataFrame) -> DataFrame:
    """``(word, count)`` of kept words over every line seen so far."""
    return explode_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def without_replays(lines: DataFrame, horizon: str | None = None) -> DataFrame:
    """Drop rows whose (sender, msg_no) arrived before, however long ago.

    A live job that can't keep all message numbers in its state may give a ``horizon``
    (such as ``"10 minutes"``) after which they are forgotten.  Replays repeat the original's
    value, so which copy survives does not change any count derived from values; use
    :func:`run_first_arrivals` when the exact first row (smallest ``seq``) is needed.
    """
    keys = ["sender", "msg_no"]
    if horizon is None:
        return lines.dropDuplicates(keys)
    return lines.withWatermark("received_at", horizon).dropDuplicatesWithinWatermark(keys)


# ---- arrival-time windows ----------------------------------------------------------

def sliding_kmer_counts(counts: DataFrame, length: str = "30 seconds", slide: str = "10 seconds") -> DataFrame:
    """K-mer counts per sliding window, added up from :func:`window_kmer_counts` of length ``slide``.

    ``length`` is a multiple of ``slide``.  Only counted rows are repeated per window, not
    every k-mer received.
    """
    return (
        counts.groupBy(F.window("window_start", length, slide).alias("w"), "kmer")
        .agg(F.sum("count").cast("bigint").alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "kmer", "count")
    )


def window_kmer_counts(lines: DataFrame, k: int = 3, length: str = "1 minute") -> DataFrame:
    """K-mer counts per tumbling window of arrival time."""
    return (
        lines.select(F.window("received_at", length).alias("w"), F.explode(kmers("value", k)).alias("kmer"))
        .groupBy(F.col("w.start").alias("window_start"), "kmer")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_kmers_per_window(counts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent k-mers of each window (ties by k-mer)."""
    w = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("kmer").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("window_start", F.col("rank").cast("int").alias("rank"), "kmer", "count")
    )


def approx_distinct_kmers(
    lines: DataFrame, k: int = 3, length: str = "1 minute", relative_sd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct k-mers per window holding at least one line."""
    return (
        lines.select(F.window("received_at", length).alias("w"), F.explode_outer(kmers("value", k)).alias("kmer"))
        .groupBy(F.col("w.start").alias("window_start"))
        .agg(F.approx_count_distinct("kmer", relative_sd).alias("distinct_kmers"))
    )


# ---- send-time windows with a lateness rule ---------------------------------------

def counted_by_send_time(
    lines: DataFrame, length: str = "1 minute", lateness: str = "10 minutes"
) -> DataFrame:
    """Stamped rows with their send-time window, kept only if they arrived in time.

    A row counts for its window if ``received_at < window_end + lateness``; a clock
    running ahead of the receiver is taken as is.
    """
    w = F.window("sent_at", length)
    stamped = lines.where(F.col("sent_at").isNotNull()).withColumn("w", w)
    return stamped.where(
        F.col("received_at") < F.col("w.end") + F.expr(f"INTERVAL {lateness}")
    )


def sender_window_counts(lines: DataFrame, length: str = "1 minute", lateness: str = "10 minutes") -> DataFrame:
    """Lines and characters per sender and send-time window."""
    return (
        counted_by_send_time(lines, length, lateness)
        .groupBy("sender", "w")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(code_points("value")).cast("bigint").alias("chars"))
        .select(
            "sender",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "lines",
            "chars",
        )
    )


def send_time_kmer_counts(
    lines: DataFrame, k: int = 3, length: str = "1 minute", lateness: str = "10 minutes"
) -> DataFrame:
    """K-mer counts per send-time window."""
    return (
        counted_by_send_time(lines, length, lateness)
        .select("w", F.explode(kmers("value", k)).alias("kmer"))
        .groupBy("w", "kmer")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), "kmer", "count")
    )


def _session_gap(gap_seconds: int) -> str:
    # Spark joins events exactly one gap apart into one session; with microsecond
    # timestamps a gap one microsecond shorter makes a silence of the full gap split
    return f"{gap_seconds * 1_000_000 - 1} microseconds"


def sender_sessions(lines: DataFrame, gap_seconds: int = 30) -> DataFrame:
    """Activity sessions per sender: a silence of ``gap_seconds`` or more starts a new one.

    ``session_end`` is the last arrival plus the gap.  This is the streaming form; a
    stored table is better served by :func:`sender_sessions_sliced`.
    """
    return (
        lines.groupBy("sender", F.session_window("received_at", _session_gap(gap_seconds)).alias("s"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(code_points("value")).cast("bigint").alias("chars"))
        .select(
            "sender",
            F.col("s.start").alias("session_start"),
            (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
            "lines",
            "chars",
        )
    )


def sender_sessions_sliced(lines: DataFrame, gap_seconds: int = 30, slice_seconds: int = 300) -> DataFrame:
    """:func:`sender_sessions` for stored tables, without one task per sender.

    Sessions are first found within (sender, time slice) groups, which spreads a sender
    holding a large share of the rows over many tasks.  A partial session that is neither
    the first nor the last of its slice is already complete; only the (at most two per
    slice) edge partials are chained across slice boundaries per sender.
    """
    slice_us = slice_seconds * 1_000_000
    gap_us = gap_seconds * 1_000_000
    partial = (
        lines.withColumn("slice", F.floor(F.unix_micros("received_at") / F.lit(slice_us)))
        .groupBy("sender", "slice", F.session_window("received_at", _session_gap(gap_seconds)).alias("s"))
        .agg(
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(code_points("value")).cast("bigint").alias("chars"),
        )
        .drop("s")
    )
    edges_of_slice = partial.groupBy("sender", "slice").agg(
        F.min("first").alias("slice_first"), F.max("first").alias("slice_last")
    )
    marked = partial.join(edges_of_slice, ["sender", "slice"]).withColumn(
        "edge", (F.col("first") == F.col("slice_first")) | (F.col("first") == F.col("slice_last"))
    )
    inner = marked.where(~F.col("edge")).select("sender", "first", "last", "lines", "chars")
    w = Window.partitionBy("sender").orderBy("first")
    edges = marked.where(F.col("edge")).withColumn("prev_last", F.lag("last").over(w))
    starts = F.when(
        F.col("prev_last").isNull()
        | (F.unix_micros("first") - F.unix_micros("prev_last") >= F.lit(gap_us)),
        1,
    ).otherwise(0)
    chained = (
        edges.withColumn("sid", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("sender", "sid")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("lines").alias("lines"),
            F.sum("chars").cast("bigint").alias("chars"),
        )
        .drop("sid")
    )
    return inner.unionByName(chained).select(
        "sender",
        F.col("first").alias("session_start"),
        (F.col("last") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
        F.col("lines").cast("bigint").alias("lines"),
        "chars",
    )


def run_final_windows(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    event_time: str,
    delay: str,
    output_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Emit each window of ``transform`` once, after the watermark on ``event_time`` passes it.

    ``delay`` must cover the lateness rule plus how far any clock runs ahead, so that
    the watermark never closes a window that could still receive a counted row.
    """
    return start_append_table(
        transform(stream.withWatermark(event_time, delay)), output_dir, checkpoint_dir, trigger
    )


def run_running_totals(
    aggregated: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep an aggregate's totals in checkpointed state and write the changed rows."""
    return start_update_table(aggregated, output_dir, checkpoint_dir, trigger)


# ---- first arrivals ----------------------------------------------------------------

def first_arrivals_of(lines: DataFrame) -> DataFrame:
    """The row with the smallest ``seq`` of every (sender, msg_no).

    On a stream in update mode this gives a message in the micro-batch that brings its first row:
    the state also holds the time of the micro-batch of the kept row, which differs from the
    current one if a replay came in, and then nothing is given.  Only if a smaller ``seq``
    comes in later than a larger one is the message given again, as its new first row.  Times are
    only compared for equality, so a clock that is set back loses nothing.
    """
    others = [c for c in lines.columns if c not in ("sender", "msg_no")]
    batch = F.current_timestamp()  # the same for all rows of a micro-batch, also if it is repeated
    return (
        lines.withColumn("_batch", batch)
        .groupBy("sender", "msg_no")
        .agg(F.min_by(F.struct(*others, "_batch"), F.col("seq")).alias("r"))
        .where(F.col("r._batch") == batch)
        .select("sender", "msg_no", *[F.col("r")[c].alias(c) for c in others])
    )


def run_first_arrivals(
    stream: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the first arrival of every sender message, however late its replays come.

    A replay writes nothing.  Read the output with :func:`~strandline.streaming.sinks.read_appended`,
    and apply :func:`first_arrivals_of` to it unless the stream is in the order of ``seq``.
    """
    return start_update_table(first_arrivals_of(stream), output_dir, checkpoint_dir, trigger)
