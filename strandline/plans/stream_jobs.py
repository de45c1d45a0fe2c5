"""Named queries of the streaming jobs.

The stream-based queries replay a stored table as a file stream (the table's Parquet
file in ``base_dir``), run the Structured Streaming job to completion with an
``availableNow`` trigger into a fresh folder below the checkpoint folder, and return
what the job wrote.  Queries whose streaming form emits a window only once it is final
compute the same transform over the stored table, which is what the stream has emitted
once every window has closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strandline.plans.specs import TRACK_EXPORT_COLUMNS, TRACKS
from strandline.session import read_table, scratch_path, spread
from strandline.sources.streams import SOCKET_LINES_SCHEMA, stored_table_stream
from strandline.streaming import aggregates as agg
from strandline.streaming import batch_folders, kmer_batches
from strandline.streaming.sinks import read_appended, read_latest
from strandline.streaming.track_listings import LISTING, newest_listings

TRACK_CATALOG_SCHEMA = ", ".join(f"{name} {TRACKS.csv_types.get(name, 'string')}" for name in TRACK_EXPORT_COLUMNS)
CORPUS_LINES_SCHEMA = "file_path string, line_no bigint, value string"


def socket_lines_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_table_stream(spark, base_dir, "socket_lines", SOCKET_LINES_SCHEMA)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _kmer_batches(spark: SparkSession, base_dir: str, text_lines: bool = False) -> str:
    root = scratch_path(spark, "kmer-stream")
    _run(
        kmer_batches.run_kmer_stream(
            socket_lines_stream(spark, base_dir),
            f"{root}/out",
            f"{root}/checkpoint",
            show=lambda df: None,
            text_lines=text_lines,
        )
    )
    return f"{root}/out"


def kmer_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """3-mer counts per 10-second arrival batch, written per batch (also as text) and read back."""
    return kmer_batches.read_batch_counts(spark, _kmer_batches(spark, base_dir, text_lines=True))


def kmer_batch_sink_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """3-mer counts per 10-second arrival batch as text folders, read back record by record."""
    path = scratch_path(spark, "kmer-folders")
    batch_folders.write_batch_folders(kmer_batches.read_batch_counts(spark, _kmer_batches(spark, base_dir)), path)
    return batch_folders.read_batch_folders(spark, path)


def live_track_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest valid row of every track listing, kept current while export rows arrive."""
    exports = stored_table_stream(spark, base_dir, "track_catalog", TRACK_CATALOG_SCHEMA)
    return _totals(spark, newest_listings(exports), LISTING).select(*TRACK_EXPORT_COLUMNS)


def stream_batch_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, characters, 3-mers and distinct 3-mers per 10-second arrival batch."""
    return kmer_batches.read_batch_stats(spark, _kmer_batches(spark, base_dir))


def stream_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten k-mer counts of every 10-second batch."""
    return kmer_batches.preview(kmer_batches.read_batch_counts(spark, _kmer_batches(spark, base_dir)), 10)


def _totals(spark: SparkSession, aggregated: DataFrame, keys: list[str]) -> DataFrame:
    root = scratch_path(spark, "running-totals")
    _run(agg.run_running_totals(aggregated, f"{root}/out", f"{root}/checkpoint"))
    return read_latest(spark, f"{root}/out", keys)


def kmer_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative 3-mer counts over the whole line stream."""
    return _totals(spark, agg.running_kmer_counts(socket_lines_stream(spark, base_dir)), ["kmer"])


def kmer_counts_without_replays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative 3-mer counts with each replayed message counted once."""
    lines = agg.without_replays(socket_lines_stream(spark, base_dir))
    return _totals(spark, agg.running_kmer_counts(lines), ["kmer"])


def streaming_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running word counts over corpus lines arriving as files."""
    lines = stored_table_stream(spark, base_dir, "corpus_lines", CORPUS_LINES_SCHEMA)
    return _totals(spark, agg.running_word_counts(lines), ["word"])


def sliding_kmer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """3-mer counts over 30-second arrival windows advancing every 10 seconds."""
    stream = socket_lines_stream(spark, base_dir)
    counts = _totals(spark, agg.window_kmer_counts(stream, length="10 seconds"), ["window_start", "kmer"])
    return agg.sliding_kmer_counts(counts, "30 seconds", "10 seconds")


def kmer_window_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most frequent 3-mers of each one-minute arrival window."""
    stream = socket_lines_stream(spark, base_dir)
    counts = _totals(spark, agg.window_kmer_counts(stream), ["window_start", "kmer"])
    return agg.top_kmers_per_window(counts, 5)


def approx_distinct_kmers_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct 3-mers per one-minute arrival window."""
    stream = socket_lines_stream(spark, base_dir)
    return _totals(spark, agg.approx_distinct_kmers(stream), ["window_start"])


def stream_replay_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sender message once, as its first arrival."""
    root = scratch_path(spark, "first-arrivals")
    _run(agg.run_first_arrivals(socket_lines_stream(spark, base_dir), f"{root}/out", f"{root}/checkpoint"))
    # a table's files may be read in any order
    return agg.first_arrivals_of(read_appended(spark, f"{root}/out")).select("seq", "received_at", "sender", "msg_no", "sent_at", "value")


def _stored_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "socket_lines"))


def sender_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per sender per minute of send time, rows over ten minutes late dropped."""
    return agg.sender_window_counts(_stored_lines(spark, base_dir))


def kmer_event_time_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """3-mer counts per minute of send time, rows over ten minutes late dropped."""
    return agg.send_time_kmer_counts(_stored_lines(spark, base_dir))


def sender_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of each sender separated by 30 seconds of silence."""
    return agg.sender_sessions_sliced(_stored_lines(spark, base_dir))
