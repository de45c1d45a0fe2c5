"""Components of small graphs in memory, and splitting of large groups for pair searches."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each of ``size`` indices over the given links."""
    root = np.arange(size)
    while len(left):
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while (shorter := root[root]).tobytes() != root.tobytes():
            root = shorter
        if (root == before).all():
            open_ = root[left] != root[right]
            left, right = left[open_], right[open_]
    return root


def split_groups(rows: DataFrame, keys: list[str], row_key: str, limit: int) -> DataFrame:
    """Deal large groups out so that every pair of their rows still meets somewhere.

    Adds ``first`` and ``second``, a pair of chunks, and ``chunk``, the row's own.  A group
    of at most ``limit`` rows is one chunk.  A larger one is cut into chunks, and each row
    goes to every pair of chunks that holds its own: rows of different chunks meet once,
    rows of one chunk meet where ``first = second``.
    """
    large = rows.groupBy(*keys).count().where(F.col("count") > limit).select(
        *keys, F.ceil(F.col("count") / limit).cast("int").alias("chunks")
    )
    return (
        rows.join(large, keys, "left")
        .withColumn("chunks", F.coalesce("chunks", F.lit(1)))
        .withColumn("chunk", F.pmod(F.xxhash64(row_key), F.col("chunks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn("first", F.least("chunk", "other"))
        .withColumn("second", F.greatest("chunk", "other"))
        .drop("other", "chunks")
    )
