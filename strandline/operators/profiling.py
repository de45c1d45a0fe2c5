"""Completeness profiles of raw tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.operators.cleaning import column_profile, present_cells, q, row_threshold


def column_completeness(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, non-NULL cells and their share, from one aggregate pass."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count(q(c)).alias(f"c{i}") for i, c in enumerate(cols)
    ]
    wide = df.agg(*aggs)
    stacked = wide.select(
        "rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("non_null")) for i, c in enumerate(cols)])
        ).alias("s"),
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        F.col("s.column_name").alias("column_name"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("s.non_null").cast("bigint").alias("non_null"),
        F.try_divide(F.col("s.non_null").cast("double"), F.col("rows").cast("double")).alias("share"),
    )


def row_completeness(df: DataFrame, table_name: str, fraction: float = 0.7) -> DataFrame:
    """Distinct rows by number of present cells, with the sparse-row verdict."""
    cols = df.columns
    threshold = row_threshold(len(cols), fraction)
    counts = (
        df.dropDuplicates()
        .select(present_cells(cols).alias("present"))
        .groupBy("present")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.col("present").cast("int").alias("present"),
        "rows",
        (F.col("present") >= threshold).alias("kept"),
    )


def data_quality(raw: DataFrame, parse: Callable[[str], Callable[[Column], Column]], cleaned: DataFrame, table_name: str) -> DataFrame:
    """Per column: how much is filled, what can't be read, and how much is filled after cleaning.

    ``parse`` gives a column's rule, such as ``CleaningSpec.parser``.  One pass counts all cells
    by column and, where the rule turns them into null, by their text.
    """
    rows, filled = column_profile(cleaned)
    known = {name: filled[name] / rows if rows else None for name in cleaned.columns}
    cells = []
    for name in raw.columns:
        lost = q(name).isNotNull() & parse(name)(q(name)).isNull()
        cells.append(F.struct(
            F.lit(name).alias("column_name"), q(name).isNotNull().cast("int").alias("present"), F.when(lost, q(name).cast("string")).alias("text")
        ))
    counted = raw.select(F.inline(F.array(*cells))).groupBy("column_name", "present", "text").agg(F.count(F.lit(1)).alias("count"))
    found = counted.groupBy("column_name").agg(
        (F.sum(F.col("count") * F.col("present")) / F.sum("count")).alias("raw_share"),
        F.coalesce(F.sum(F.when(F.col("text").isNotNull(), F.col("count"))), F.lit(0)).alias("unreadable"),
        F.min(F.when(F.col("text").isNotNull(), F.struct(-F.col("count"), "text")))["text"].alias("commonest_unreadable"),
    )
    columns = raw.sparkSession.createDataFrame([(name, known.get(name)) for name in raw.columns], "column_name string, cleaned_share double")
    return columns.join(found, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", "raw_share",
        F.coalesce("unreadable", F.lit(0)).alias("unreadable"), "commonest_unreadable", "cleaned_share",
    )
