"""Exactly-once sinks and readers for streaming results.

Handlers never overwrite: each attempt at micro-batch ``n`` adds its own folder
``batch=n/attempt=m``.  A micro-batch is only tried again if its last attempt did
not finish, so readers take the last attempt of each.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strandline.session import path_exists


def new_attempt(spark: SparkSession, path: str, batch_id: int) -> str:
    """A fresh folder for one attempt at micro-batch ``batch_id`` below ``path``."""
    attempts = (f"{path.rstrip('/')}/batch={batch_id}/attempt={nth}" for nth in itertools.count())
    return next(attempt for attempt in attempts if not path_exists(spark, attempt))


def last_attempts(df: DataFrame) -> DataFrame:
    """The rows of the last attempt at every micro-batch.

    The attempts, one row for each micro-batch, go to the data: dealt by micro-batch, all rows of
    a large one would meet in one task.
    """
    last = df.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return df.join(F.broadcast(last), ["batch", "attempt"], "left_semi").drop("attempt")


def _apply_trigger(writer, trigger: dict | None):
    trigger = trigger or {"availableNow": True}
    return writer.trigger(**trigger)


def start_batches(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch."""
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
    )
    if name:
        writer = writer.queryName(name)
    return _apply_trigger(writer, trigger).start()


def start_update_table(
    aggregated: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep a streaming aggregate in state and write every batch's changed rows.

    Every attempt at micro-batch ``n`` adds ``<output_dir>/batch=n/attempt=m``;
    :func:`read_latest` combines the batches into the current table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(new_attempt(batch.sparkSession, output_dir, batch_id))

    return start_batches(aggregated, write, checkpoint_dir, "update", trigger)


def read_latest(spark: SparkSession, output_dir: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key over the batches written by :func:`start_update_table`."""
    rows = last_attempts(spark.read.parquet(output_dir))
    values = [c for c in rows.columns if c not in set(keys) | {"batch"}]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch")).alias("v")
    )
    return latest.select(*keys, "v.*")


def read_appended(spark: SparkSession, output_dir: str) -> DataFrame:
    """All rows written by :func:`start_update_table`, where each is written once."""
    return last_attempts(spark.read.parquet(output_dir)).drop("batch")


def start_append_table(
    df: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append final rows to a Parquet table (the file sink commits each batch once)."""
    writer = (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _apply_trigger(writer, trigger).start()
