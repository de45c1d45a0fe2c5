"""The cleaning pipeline: dedupe, sparse rows, parse, fill, normalize, validate, prune.

Step order matters and is fixed: duplicates are removed before text is normalized (so
rows made equal by normalization stay), sparse rows are judged on the raw cells (junk
counts as present), medians include out-of-range values, and filling happens before
sparse columns are judged.

Spark work per table: one checkpoint of the typed rows (which also records the load,
dedup and sparse-row counters through ``observe``), the median passes (one for the
approximate median, two or three for the exact one), one column profile and the write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.operators.cleaning import (
    column_profile,
    distinct_with_copies,
    float_columns,
    fill_with_values,
    parse_columns,
    present_cells,
    q,
    row_threshold,
    sparse_columns,
    widen_to_double,
)
from strandline.operators.quantiles import ColumnMedian, approx_medians, lower_medians
from strandline.plans.specs import CleaningSpec
from strandline.session import reliable_checkpoint


@dataclass
class CleaningReport:
    """Counters of one cleaning run, as a run log would report them."""

    table_name: str
    loaded: int
    after_dedup: int
    after_sparse_rows: int
    rejected: int
    final_rows: int
    final_columns: int
    dropped_columns: list[str] = field(default_factory=list)
    medians: dict[str, ColumnMedian] = field(default_factory=dict)
    final_schema: str = ""


@dataclass
class CleanResult:
    frame: DataFrame
    report: CleaningReport


def parse_table(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Numbers, flags and names parsed, nothing removed or filled (all columns kept)."""
    return parse_columns(
        df,
        double_columns=spec.double_columns,
        int_columns=spec.int_columns,
        bigint_columns=spec.bigint_columns,
        flag_columns=spec.flag_columns,
        text_columns=spec.text_columns,
    )


def _parse_numbers(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    return parse_columns(
        df,
        double_columns=spec.double_columns,
        int_columns=spec.int_columns,
        bigint_columns=spec.bigint_columns,
        flag_columns=spec.flag_columns,
    )


def fill_medians(
    typed: DataFrame, spec: CleaningSpec, median: str = "approx", relative_error: float = 0.01
) -> tuple[DataFrame, dict[str, ColumnMedian]]:
    """Widen the impute columns to double and fill their NULLs with their medians."""
    cols = [c for c in spec.impute_columns if c in typed.columns]
    widened = widen_to_double(typed, cols)
    if not cols:
        return widened, {}
    if median == "exact":
        medians = lower_medians(widened, cols)
    elif median == "approx":
        medians = approx_medians(widened, cols, relative_error)
    else:
        raise ValueError("median must be 'approx' or 'exact'")
    filled = fill_with_values(widened, {c: m.median for c, m in medians.items()})
    return filled, medians


def typed_rows(df: DataFrame, spec: CleaningSpec) -> tuple[DataFrame, dict[str, int]]:
    """Steps 1-3: deduplicated, dense, parsed rows, and the row counts of each step.

    The distinct rows (with their number of copies and present cells) are checkpointed
    once; the counts then come from one small aggregate over that checkpoint.
    """
    cols = df.columns
    threshold = row_threshold(len(cols), spec.row_fraction)
    distinct = distinct_with_copies(df).withColumn(
        "__present", present_cells(cols, float_columns(df))
    )
    distinct = reliable_checkpoint(distinct)
    row = distinct.agg(
        F.sum("__copies").alias("loaded"),
        F.count(F.lit(1)).alias("after_dedup"),
        F.count_if(F.col("__present") >= threshold).alias("after_sparse_rows"),
    ).first()
    counts = {k: int(row[k] or 0) for k in ("loaded", "after_dedup", "after_sparse_rows")}
    dense = distinct.where(F.col("__present") >= threshold).drop("__copies", "__present")
    return _parse_numbers(dense, spec), counts


def clean_table(
    df: DataFrame,
    spec: CleaningSpec,
    median: str = "approx",
    relative_error: float = 0.01,
) -> CleanResult:
    """Run the whole cleaning on ``df`` and return the cleaned rows and the report."""
    typed, counts = typed_rows(df, spec)
    filled, medians = fill_medians(typed, spec, median, relative_error)
    normalized = parse_columns(filled, text_columns=spec.text_columns)
    rule = spec.validity(normalized.columns)
    valid = normalized.where(rule) if rule is not None else normalized
    rows, non_null = column_profile(valid)
    drop = sparse_columns(rows, non_null, spec.column_fraction)
    final = valid.drop(*drop) if drop else valid
    report = CleaningReport(
        table_name=spec.name,
        loaded=counts["loaded"],
        after_dedup=counts["after_dedup"],
        after_sparse_rows=counts["after_sparse_rows"],
        rejected=counts["after_sparse_rows"] - rows,
        final_rows=rows,
        final_columns=len(final.columns),
        dropped_columns=drop,
        medians=medians,
        final_schema=final.schema.simpleString(),
    )
    return CleanResult(final, report)


def rejected_rows(
    df: DataFrame,
    spec: CleaningSpec,
    medians: dict[str, ColumnMedian] | None = None,
) -> DataFrame:
    """Every raw row occurrence that the cleaning removes, unchanged, with a reason.

    Each raw row gets an id; the smallest id of each group of identical rows is the
    kept copy and the others are 'duplicate' (an anti-join on the id, so a hot group
    of copies is not funnelled into one task).  Kept copies are then 'sparse' or,
    after parsing and filling as in the cleaning, 'invalid'.
    """
    cols = df.columns
    tagged = df.withColumn("__rid", F.monotonically_increasing_id())
    firsts = tagged.groupBy(*[q(c) for c in cols]).agg(F.min("__rid").alias("__rid"))
    duplicates = tagged.join(firsts.select("__rid"), "__rid", "left_anti").withColumn(
        "reason", F.lit("duplicate")
    )
    threshold = row_threshold(len(cols), spec.row_fraction)
    present = present_cells(cols, float_columns(df))
    sparse = firsts.where(present < threshold).withColumn("reason", F.lit("sparse"))
    dense = firsts.where(present >= threshold)
    rule = spec.validity(cols)
    if rule is None:
        invalid = dense.limit(0)
    else:
        fills = {c: m.median for c, m in (medians or {}).items()}
        cond = None
        for r in spec.ranges:
            value = spec.parser(r.column)(q(r.column))
            if r.column in spec.impute_columns:
                value = value.cast("double")
                if fills.get(r.column) is not None:
                    value = F.coalesce(value, F.lit(fills[r.column]).cast("double"))
            p = r.predicate(value)
            cond = p if cond is None else cond & p
        invalid = dense.where(~cond)
    invalid = invalid.withColumn("reason", F.lit("invalid"))
    out = duplicates.unionByName(sparse).unionByName(invalid)
    return out.select(*[q(c) for c in cols], "reason")
