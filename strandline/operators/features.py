"""Standardized audio-feature vectors of tracks and artists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.operators.cleaning import q


def complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows whose features are all present."""
    cond = F.lit(True)
    for f in features:
        cond = cond & q(f).isNotNull()
    return df.where(cond)


def standardize(df: DataFrame, features: Sequence[str], prefix: str = "z_") -> tuple[DataFrame, list[str]]:
    """Add ``(x - mean) / population stddev`` columns (0 where the stddev is 0).

    Means and deviations come from one aggregate over ``df``.
    """
    stats = df.agg(
        *[F.avg(q(f)).alias(f"m{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(q(f)).alias(f"s{i}") for i, f in enumerate(features)],
    ).first()
    cols = {}
    names = []
    for i, f in enumerate(features):
        mean, sd = stats[f"m{i}"], stats[f"s{i}"]
        name = prefix + f
        names.append(name)
        if sd is None or sd == 0:
            cols[name] = F.lit(0.0)
        else:
            cols[name] = (q(f).cast("double") - F.lit(mean)) / F.lit(sd)
    return df.withColumns(cols), names


def artist_profiles(tracks: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(artist, v0..vn)``: mean standardized feature vector per artist string.

    Features are standardized over every row that has all of them, including rows
    without an artist; those rows are left out only when grouping by artist.
    """
    rows = complete_rows(tracks, features)
    rows, names = standardize(rows, features)
    return rows.where(F.col("artists").isNotNull()).groupBy(F.col("artists").alias("artist")).agg(
        *[F.avg(n).alias(f"v{i}") for i, n in enumerate(names)]
    )
