"""Line streams: a TCP line feeder, arriving files, or a stored table replayed as files.

Every stream comes out with a ``value`` column and an arrival time ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOCKET_LINES_SCHEMA = (
    "seq bigint, received_at timestamp, sender string, msg_no bigint, "
    "sent_at timestamp, value string"
)

# Bytes of stored files that one micro-batch of a replayed table takes.
MICRO_BATCH = 64 << 30


def socket_line_stream(spark: SparkSession, host: str = "localhost", port: int = 9999) -> DataFrame:
    """Lines read from a TCP endpoint as its client, stamped with their arrival time.

    A socket cannot replay data after a failure, so use it for live monitoring; use a
    file or table stream where results must survive a restart.
    """
    raw = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
    )
    return raw.select(F.col("timestamp").alias("received_at"), "value")


def text_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they appear in ``folder``, stamped with the batch time."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(
        F.current_timestamp().alias("received_at"),
        F.input_file_name().alias("file_path"),
        "value",
    )


def table_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files of ``folder`` as a stream (optionally only names matching a glob)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(folder)


def stored_table_stream(
    spark: SparkSession, base_dir: str, name: str, schema: str, max_bytes_per_trigger: int = MICRO_BATCH
) -> DataFrame:
    """The table ``<base_dir>/<name>.parquet`` as a stream, be it one file or a folder of parts.

    A micro-batch takes files up to ``max_bytes_per_trigger``, and one at least.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if files and all(file.endswith(f"/{name}.parquet") for file in files):
        return table_stream(spark, base_dir, schema, f"{name}.parquet")
    return table_stream(spark, path, schema, max_bytes_per_trigger=max_bytes_per_trigger)
