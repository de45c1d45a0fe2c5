"""Heavy hitters from one pass over the items, without counting every distinct item.

Each task keeps a frequent-items sketch of bounded size and only the sketches are merged,
so items that occur once or twice are never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(items: DataFrame, item_col: str, support: float) -> DataFrame:
    """``(item_col, count)`` of the items that make up at least ``support`` of all items.

    Counts may be too high by up to a fifth of ``support`` times the number of items, so
    every item with the support is reported, and none with less than four fifths of it.
    Counts are exact while there are fewer than ``17.5 / support`` distinct items.  Nulls
    are not counted.
    """
    if not 0 < support <= 1:
        raise ValueError("support must be in (0, 1]")
    # the sketch errs by at most 3.5 / size of all items
    size = math.ceil(3.5 * 5 / support)
    reported = math.ceil(1 / (0.8 * support))
    sketch = items.agg(
        F.call_function("approx_top_k", F.col(item_col).cast("string"), F.lit(reported), F.lit(size)).alias("top"),
        F.count(item_col).alias("total"),
    )
    return (
        sketch.select("total", F.inline("top"))
        .where(F.col("count") >= F.col("total") * support)
        .select(F.col("item").alias(item_col), "count")
    )
