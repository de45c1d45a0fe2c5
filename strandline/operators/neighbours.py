"""Top-k cosine neighbours of vectors, compared in bounded blocks on the executors.

Candidates lie in cells, and a query is compared with the candidates of some cells: with
all of them in the exact search (one cell), with the nearest ones in the approximate search.
The queries of a cell are cut into blocks of at most about ``block_rows``, and its candidates
into blocks of ``CANDIDATES`` times as many.  One task compares one block of queries with one
block of candidates and keeps the best ``k`` per query; a ranking over these few rows merges the
blocks.  Every row is sent once for each block of the other side, so large blocks send less; a
task compares them piece by piece, so that its memory doesn't grow with their product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandline.session import reliable_checkpoint

BLOCK_ROWS = 10_000

#: Candidates for each query in a block.  A query comes back with ``k`` rows from every block of
#: candidates, so these blocks are the larger ones.
CANDIDATES = 5

#: Similarities that a task holds at once, about.
PIECE = 5_000_000


def _unit_vectors(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    norm = F.sqrt(sum((F.col(c) * F.col(c) for c in cols), F.lit(0.0)))
    return df.where(norm > 0).select(F.col(key).alias("name"), F.array(*[F.col(c) / norm for c in cols]).alias("unit"))


def _best_of_block(k: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        queries, candidates = rows[rows["asks"]], rows[~rows["asks"]]
        if queries.empty or candidates.empty:
            return pd.DataFrame({"name": [], "neighbour": [], "similarity": []})
        candidates = candidates.sort_values("name")
        names, others = queries["name"].to_numpy(), candidates["name"].to_numpy()
        numbers, _ = pd.factorize(np.concatenate([names, others]), use_na_sentinel=False)
        own, other = numbers[: len(names), None], numbers[len(names) :]
        asked, known = np.stack(queries["unit"]), np.stack(candidates["unit"]).T
        found, step = [], max(1, PIECE // len(others))
        for at in range(0, len(names), step):
            near = asked[at : at + step] @ known
            near[own[at : at + step] == other] = -np.inf
            for row in near:
                # all that are as near as the k-th, so that names decide between equals
                least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                best = np.flatnonzero((row >= least) & np.isfinite(row))
                best = best[np.argsort(-row[best], kind="stable")][:k]
                found.append((best, row[best]))
        best, similarity = map(np.concatenate, zip(*found))
        return pd.DataFrame({
            "name": np.repeat(names, [len(best) for best, _ in found]), "neighbour": others[best], "similarity": similarity,
        })

    return run


def _nearest_cells(units: DataFrame, cells: int, probes: int, seed: int) -> DataFrame:
    """``units`` with ``cells``, the ``probes`` nearest k-means cells, nearest first."""
    model = KMeans(k=cells, seed=seed, featuresCol="features").fit(units.select(array_to_vector("unit").alias("features")))
    centres = np.array(model.clusterCenters())

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                distance = (centres**2).sum(axis=1) - 2 * np.stack(batch["unit"]) @ centres.T
                yield batch.assign(cells=list(np.argsort(distance, axis=1, kind="stable")[:, :probes]))

    return units.mapInPandas(assign, "name string, unit array<double>, cells array<bigint>")


def _in_blocks(rows: DataFrame, asks: bool, own: str, own_blocks: Column, other: str, other_blocks: Column) -> DataFrame:
    """Each row in one block of its own side, once for every block of the other side."""
    return rows.select(
        "name", "unit", "cell", F.lit(asks).alias("asks"),
        F.pmod(F.xxhash64("name"), own_blocks).alias(own),
        F.explode(F.sequence(F.lit(0).cast("bigint"), other_blocks - 1)).alias(other),
    )


def top_k_neighbours(
    vectors: DataFrame,
    key: str,
    cols: Sequence[str],
    k: int = 5,
    approximate: bool = False,
    seed: int = 11,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``(key, rank, neighbour, similarity)``: the ``k`` most cosine-similar other keys.

    Ranked by similarity descending, then neighbour ascending; fewer than ``k`` rows if
    there are fewer other keys.  Zero vectors have no neighbours and are no one's
    neighbour.  The approximate search looks only into the nearest of about ``sqrt(n) / 2``
    cells; their number grows with the square root of the number of cells, so that the
    share of neighbours found holds as ``n`` grows.  Reported similarities are always exact.
    """
    units = reliable_checkpoint(_unit_vectors(vectors, key, cols))
    cells = max(1, round(math.sqrt(units.count()) / 2)) if approximate else 1
    if cells > 1:
        probes = min(cells, max(4, math.ceil(math.sqrt(cells))))
        placed = reliable_checkpoint(_nearest_cells(units, cells, probes, seed))
    else:
        placed = units.withColumn("cells", F.array(F.lit(0).cast("bigint")))
    candidates = placed.select("name", "unit", F.col("cells")[0].alias("cell"))
    queries = placed.select("name", "unit", F.explode("cells").alias("cell"))

    def blocks(rows: DataFrame, name: str, most: int) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / F.lit(most)).alias(name))

    sizes = blocks(candidates, "candidate_blocks", CANDIDATES * block_rows).join(blocks(queries, "query_blocks", block_rows), "cell")
    q, c = F.col("query_blocks"), F.col("candidate_blocks")
    best = (
        _in_blocks(queries.join(sizes, "cell"), True, "query_block", q, "candidate_block", c)
        .unionByName(_in_blocks(candidates.join(sizes, "cell"), False, "candidate_block", c, "query_block", q))
        .groupBy("cell", "query_block", "candidate_block")
        .applyInPandas(_best_of_block(k), "name string, neighbour string, similarity double")
    )
    w = Window.partitionBy("name").orderBy(F.col("similarity").desc(), F.col("neighbour").asc())
    return (
        best.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(F.col("name").alias(key), F.col("rank").cast("int").alias("rank"), "neighbour", "similarity")
    )
