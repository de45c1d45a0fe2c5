"""Medians of many numeric columns in a fixed number of passes.

``approx_medians`` is one aggregate with a quantile sketch per column.
``lower_medians`` is exact (the ceil(n/2)-th smallest value) without funnelling a column
through one task: quantile sketches bracket the target rank, exact counts verify the
bracket, and the bracket is narrowed until the values inside it are few enough to be
counted by value and read back.  A value repeated in a third of all rows is handled by
the counts, not by listing rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnMedian:
    column: str
    non_null: int
    median: float | None


def _numeric(c: str):
    return F.col(f"`{c}`").cast("double")


def approx_medians(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.01
) -> dict[str, ColumnMedian]:
    """An observed value near the middle of each column, in one pass.

    The sketch is built ten times finer than ``relative_error`` so that the returned
    value's rank is safely within ``relative_error * n`` of the middle.
    """
    accuracy = max(100, int(round(10 / relative_error)))
    aggs = []
    for i, c in enumerate(columns):
        v = F.nanvl(_numeric(c), F.lit(None).cast("double"))
        aggs.append(F.count(v).alias(f"n{i}"))
        aggs.append(F.percentile_approx(v, 0.5, accuracy).alias(f"m{i}"))
    row = df.agg(*aggs).first() if aggs else None
    out = {}
    for i, c in enumerate(columns):
        n = row[f"n{i}"]
        out[c] = ColumnMedian(c, n, None if n == 0 else float(row[f"m{i}"]))
    return out


def lower_medians(
    df: DataFrame,
    columns: Sequence[str],
    max_candidates: int = 200_000,
    accuracy: int = 10_000,
) -> dict[str, ColumnMedian]:
    """The exact lower median (ceil(n/2)-th smallest non-null value) of each column."""
    cols = list(columns)
    if not cols:
        return {}
    vals = {c: F.nanvl(_numeric(c), F.lit(None).cast("double")) for c in cols}
    half_width = 3.0 / accuracy
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count(vals[c]).alias(f"n{i}"))
        aggs.append(
            F.percentile_approx(
                vals[c], [max(0.0, 0.5 - half_width), min(1.0, 0.5 + half_width)], accuracy
            ).alias(f"q{i}")
        )
    first = df.agg(*aggs).first()
    n = {c: int(first[f"n{i}"]) for i, c in enumerate(cols)}
    target = {c: (n[c] + 1) // 2 for c in cols}
    # bracket per column: (lo, hi, below = count(< lo), inside = count in [lo, hi])
    bracket: dict[str, tuple[float | None, float | None]] = {}
    for i, c in enumerate(cols):
        if n[c] == 0:
            continue
        if n[c] <= max_candidates:
            bracket[c] = (None, None)
        else:
            q = first[f"q{i}"]
            bracket[c] = (float(q[0]), float(q[1]))
    result = {c: ColumnMedian(c, n[c], None) for c in cols}
    open_cols = [c for c in cols if n[c] > 0]
    for _ in range(64):
        if not open_cols:
            break
        # an open bracket needs no counting: nothing lies below it, everything inside
        counted = [c for c in open_cols if bracket[c] != (None, None)]
        counts = _bracket_counts(df, vals, counted, bracket) if counted else {}
        for c in open_cols:
            if bracket[c] == (None, None):
                counts[c] = (0, n[c])
        ready, narrowing, retry = [], [], []
        for c in open_cols:
            lo, hi = bracket[c]
            below, upto = counts[c]
            if not (below < target[c] <= upto):
                # the sketch missed the target rank: widen the failing side
                bracket[c] = (None if below >= target[c] else lo, None if upto < target[c] else hi)
                retry.append(c)
            elif upto - below <= max_candidates or lo == hi:
                ready.append((c, below))
            else:
                narrowing.append((c, below, upto - below))
        if ready:
            result.update(_select_in_brackets(df, vals, ready, bracket, target, n))
        if narrowing:
            bracket.update(_narrow(df, vals, narrowing, bracket, target, accuracy, half_width))
        open_cols = retry + [c for c, _, _ in narrowing]
    if open_cols:
        raise RuntimeError(f"median selection did not converge for {open_cols}")
    return result


def _inside(v, lo, hi):
    cond = v.isNotNull()
    if lo is not None:
        cond = cond & (v >= F.lit(lo))
    if hi is not None:
        cond = cond & (v <= F.lit(hi))
    return cond


def _bracket_counts(df, vals, cols, bracket):
    aggs = []
    for i, c in enumerate(cols):
        lo, hi = bracket[c]
        v = vals[c]
        below = F.lit(0) if lo is None else F.count_if(v < F.lit(lo))
        upto = F.count(v) if hi is None else F.count_if(v <= F.lit(hi))
        aggs += [below.alias(f"b{i}"), upto.alias(f"u{i}")]
    row = df.agg(*aggs).first()
    return {c: (int(row[f"b{i}"]), int(row[f"u{i}"])) for i, c in enumerate(cols)}


def _narrow(df, vals, narrowing, bracket, target, accuracy, half_width):
    aggs = []
    for i, (c, below, inside) in enumerate(narrowing):
        lo, hi = bracket[c]
        p = (target[c] - below) / inside
        v = F.when(_inside(vals[c], lo, hi), vals[c])
        aggs.append(
            F.percentile_approx(
                v, [max(0.0, p - half_width), min(1.0, p + half_width)], accuracy
            ).alias(f"q{i}")
        )
    row = df.agg(*aggs).first()
    out = {}
    for i, (c, _, _) in enumerate(narrowing):
        q = row[f"q{i}"]
        out[c] = (float(q[0]), float(q[1]))
    return out


def _select_in_brackets(df, vals, ready, bracket, target, n):
    """Count the values inside each bracket by value and walk to the target rank."""
    parts = []
    for c, _ in ready:
        lo, hi = bracket[c]
        parts.append(
            F.when(_inside(vals[c], lo, hi), F.struct(F.lit(c).alias("metric"), vals[c].alias("v")))
        )
    exploded = df.select(F.explode(F.array(*parts)).alias("s")).where(F.col("s").isNotNull())
    grouped = (
        exploded.select("s.metric", "s.v")
        .groupBy("metric", "v")
        .agg(F.count(F.lit(1)).alias("k"))
        .collect()
    )
    by_metric: dict[str, list[tuple[float, int]]] = {}
    for r in grouped:
        by_metric.setdefault(r["metric"], []).append((r["v"], r["k"]))
    out = {}
    for c, below in ready:
        seen = below
        median = None
        for value, k in sorted(by_metric.get(c, [])):
            seen += k
            if seen >= target[c]:
                median = float(value)
                break
        out[c] = ColumnMedian(c, n[c], median)
    return out
