"""K-means clustering that ends at an exact fixed point of Lloyd's iteration.

Spark ML's k-means|| gives the starting centroids; Lloyd steps then run as DataFrame
aggregates (the k x d centroid table is the only thing that reaches the driver) until
the centroids stop moving, so every row's own centroid is the mean of its cluster and
the nearest centroid to the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.session import reliable_checkpoint


def _distance(cols: Sequence[str], centre: Sequence[float]) -> F.Column:
    total = None
    for c, v in zip(cols, centre):
        term = (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
        total = term if total is None else total + term
    return total


def assign(df: DataFrame, cols: Sequence[str], centres: Sequence[Sequence[float]]) -> DataFrame:
    """Add ``cluster``: index of the nearest centre (lowest index on ties)."""
    dists = F.array(*[_distance(cols, c) for c in centres])
    return df.withColumn("cluster", (F.array_position(dists, F.array_min(dists)) - 1).cast("int"))


def lloyd_fixed_point(
    df: DataFrame,
    cols: Sequence[str],
    k: int,
    seed: int = 7,
    max_steps: int = 500,
    tolerance: float = 1e-9,
) -> tuple[DataFrame, list[list[float]]]:
    """Cluster rows of ``df`` on ``cols`` into ``k`` non-empty clusters at a fixed point.

    Iteration stops once no centre moves by more than ``tolerance``; the centres then
    equal their clusters' means to that precision, far inside the 1e-6 that separates a
    nearest centre from a tie.  Raises an error if ``max_steps`` don't get there.
    """
    data = reliable_checkpoint(df)
    vectors = VectorAssembler(inputCols=list(cols), outputCol="__features").transform(data)
    # let Spark's k-means run to convergence; the loop below only has to finish it
    model = KMeans(k=k, seed=seed, featuresCol="__features", maxIter=300, tol=tolerance).fit(vectors)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    for _ in range(max_steps):
        assigned = assign(data, cols, centres)
        rows = (
            assigned.groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols])
            .collect()
        )
        means = {r["cluster"]: [float(r[c]) for c in cols] for r in rows}
        new = []
        empty = [j for j in range(len(centres)) if j not in means]
        for j in range(len(centres)):
            new.append(means.get(j, centres[j]))
        if empty:
            # re-seed each empty cluster with the row farthest from its own centre
            far = _farthest_rows(assigned, cols, centres, len(empty))
            for j, point in zip(empty, far):
                new[j] = point
        shift = max(abs(a - b) for c0, c1 in zip(centres, new) for a, b in zip(c0, c1))
        centres = new
        if not empty and shift <= tolerance:
            break
    else:
        raise RuntimeError(f"the clusters still change after {max_steps} steps")
    return assign(data, cols, centres), centres


def _farthest_rows(assigned: DataFrame, cols, centres, n: int) -> list[list[float]]:
    own = F.element_at(
        F.array(*[_distance(cols, c) for c in centres]), F.col("cluster") + 1
    )
    top = assigned.withColumn("__d", own).orderBy(F.col("__d").desc()).limit(n).collect()
    return [[float(r[c]) for c in cols] for r in top]
