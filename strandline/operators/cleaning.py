"""Table cleaning operators driven by a :class:`~strandline.plans.specs.CleaningSpec`.

Each operator rewrites only the columns it is given that exist in the table, keeping
other columns and the column order, and does it in one ``withColumns`` projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.functions.parsing import (
    normalize_text,
    parse_bigint,
    parse_double,
    parse_flag,
    parse_int,
)


def q(name: str) -> Column:
    """A column by exact name; dots and spaces in names are safe."""
    return F.col("`" + name.replace("`", "``") + "`")


def apply_if_present(
    df: DataFrame, columns: Iterable[str], rule: Callable[[Column], Column]
) -> DataFrame:
    """Rewrite each listed column that exists with ``rule``; the others pass through."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    return df.withColumns({c: rule(q(c)) for c in present})


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns (NULLs compare equal); partial aggregation first."""
    return df.dropDuplicates()


def row_threshold(n_columns: int, fraction: float) -> int:
    """Minimum number of present cells a row needs: ``int(n_columns * fraction)``."""
    return int(n_columns * fraction)


def present_cells(columns: Iterable[str], float_columns: Iterable[str] = ()) -> Column:
    """Number of present cells of a row: not NULL, and not NaN in float columns."""
    floats = set(float_columns)
    terms = []
    for c in columns:
        present = q(c).isNotNull()
        if c in floats:
            present = present & ~F.isnan(q(c))
        terms.append(F.when(present, 1).otherwise(0))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]


def distinct_with_copies(df: DataFrame) -> DataFrame:
    """Distinct rows (NULLs equal) with ``__copies``, the number of identical rows.

    The grouping is aggregated map-side first, so a group of copies holding a large
    share of the table is collapsed before the shuffle.
    """
    return df.groupBy(*[q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__copies"))


def drop_sparse_rows(df: DataFrame, fraction: float = 0.7) -> DataFrame:
    """Keep rows with at least ``int(columns * fraction)`` present values."""
    return df.dropna(thresh=row_threshold(len(df.columns), fraction))


def parse_columns(
    df: DataFrame,
    double_columns: Iterable[str] = (),
    int_columns: Iterable[str] = (),
    bigint_columns: Iterable[str] = (),
    flag_columns: Iterable[str] = (),
    text_columns: Iterable[str] = (),
) -> DataFrame:
    """Parse numbers and flags and normalize names in a single projection."""
    rules: dict[str, Column] = {}
    for cols, rule in (
        (double_columns, parse_double),
        (int_columns, parse_int),
        (bigint_columns, parse_bigint),
        (flag_columns, parse_flag),
        (text_columns, normalize_text),
    ):
        for c in cols:
            if c in df.columns:
                rules[c] = rule(q(c))
    return df.withColumns(rules) if rules else df


def widen_to_double(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return apply_if_present(df, columns, lambda c: c.cast("double"))


def fill_with_values(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Replace NULLs of each column by its value; a ``None`` value leaves it alone."""
    rules = {
        c: F.coalesce(q(c), F.lit(v).cast("double"))
        for c, v in values.items()
        if v is not None and c in df.columns
    }
    return df.withColumns(rules) if rules else df


def column_profile(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and non-NULL count of every column, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count(q(c)).alias(f"__c{i}") for i, c in enumerate(df.columns)
    ]
    row = df.agg(*aggs).first()
    return int(row["__rows"]), {c: int(row[f"__c{i}"]) for i, c in enumerate(df.columns)}


def sparse_columns(rows: int, non_null: Mapping[str, int], fraction: float = 0.7) -> list[str]:
    """Columns with ``non_null < rows * fraction``; none for an empty table."""
    if rows <= 0:
        return []
    return [c for c, n in non_null.items() if n < rows * fraction]


def drop_sparse_columns(df: DataFrame, fraction: float = 0.7) -> DataFrame:
    """Drop columns under ``fraction`` non-NULL (one aggregate job decides which)."""
    rows, non_null = column_profile(df)
    drop = sparse_columns(rows, non_null, fraction)
    return df.drop(*drop) if drop else df
