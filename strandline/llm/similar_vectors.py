"""Near-duplicate vectors by cross-polytope hashing with verified pairs.

Equal vectors are one class with a count, so copies are never paired with each other.
Classes go to the buckets that their hashes name; within a bucket the cosine of every
pair is computed.  A pair that shares several buckets counts only in the smallest, which
both vectors' bucket lists tell, so no table of pairs is needed: a bucket returns, for
each vector, how many others it is linked to there and the smallest one it connects to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.llm.components import local_roots, split_groups
from strandline.llm.polytope import buckets, tables_needed
from strandline.operators.components import connected_components
from strandline.session import read_table, scratch_path

PROBES = 2
BUCKET_VECTORS = 4000
TILE = 1024

tables_for = lru_cache(maxsize=None)(tables_needed)


def _hashed(batches: Iterator[pa.RecordBatch], cosine: float, rotations: int, recall: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [np.array(v, np.float64) for v in batch.column(3).to_pylist()]
        dims = np.array([len(v) for v in vectors])
        found: list = [None] * len(vectors)
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            unit = np.stack([vectors[r] for r in rows])
            unit /= np.abs(unit).max(axis=1, keepdims=True)
            tables = tables_for(int(dim), cosine, rotations, PROBES, recall)
            codes = [buckets(unit, t, rotations, PROBES) * tables + t for t in range(tables)]
            for row, code in zip(rows, np.concatenate(codes, axis=1)):
                found[row] = np.unique(code)
        packed = pa.array([v.tobytes() for v in vectors], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), batch.column(2), packed, pa.array(found, pa.list_(pa.int64()))],
            ["node", "copies", "label", "vector", "buckets"],
        )


def _tile_links(near: np.ndarray, left: list, right: list, bucket: int) -> tuple[np.ndarray, np.ndarray]:
    """The linked pairs of a tile whose smallest common bucket is this one."""
    a, b = np.nonzero(near)
    x, y = left[0][a], right[0][b]
    common = np.full(len(a), np.iinfo(np.int64).max)
    for column in range(x.shape[1]):
        shared = (x[:, column, None] == y).any(axis=1)
        common = np.where(shared, np.minimum(common, x[:, column]), common)
    return a[common == bucket], b[common == bucket]


def _group_links(rows: list[dict], cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per vector of one bucket: its node, how many vectors it links to, the node it connects to."""
    rows.sort(key=lambda r: r["node"])
    node = np.array([r["node"] for r in rows])
    copies = np.array([r["copies"] for r in rows])
    own = np.array([r["chunk"] for r in rows])
    width = max(len(r["buckets"]) for r in rows)
    codes = np.array([r["buckets"] + r["buckets"][:1] * (width - len(r["buckets"])) for r in rows])
    vectors = np.stack([np.frombuffer(r["vector"]) for r in rows])
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.linalg.norm(vectors, axis=1)
    links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
    across = rows[0]["first"] != rows[0]["second"]
    for i in range(0, len(rows), TILE):
        for j in range(i, len(rows), TILE):
            s, t = slice(i, i + TILE), slice(j, j + TILE)
            near = vectors[s] @ vectors[t].T / (norms[s, None] * norms[None, t]) >= cosine
            if across:
                near &= own[s, None] != own[None, t]
            if i == j:
                near = np.triu(near, 1)
            a, b = _tile_links(near, [codes[s]], [codes[t]], rows[0]["bucket"])
            np.add.at(links, a + i, copies[b + j])
            np.add.at(links, b + j, copies[a + i])
            root = local_roots(len(rows), np.concatenate([np.arange(len(rows)), a + i]), np.concatenate([root, b + j]))
    linked = links > 0
    return node[linked], links[linked], node[root[linked]]


def _links(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    def settled(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v) for v in _group_links(rows, cosine)], ["node", "links", "root"])

    held, last = [], None
    for batch in batches:
        for row in batch.to_pylist():
            group = tuple(row[k] for k in ("label", "dim", "bucket", "first", "second"))
            if group != last and held:
                if len(held) > 1:
                    yield settled(held)
                held = []
            last = group
            held.append(row)
    if len(held) > 1:
        yield settled(held)


def _usable(vector: Column, label: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(label.isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_links(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    cosine: float = 0.93, recall: float = 0.999,
) -> DataFrame:
    """``(id, links, component)``: how many other vectors each row links to, and the smallest id in reach.

    Rows link when their labels are equal and their cosine is at least ``cosine``.
    ``recall`` is the chance to find a pair just at the limit; closer pairs are found more
    surely.  Rows may share an id or have none: vectors are told apart by their content, and a
    group without any id has a null component.  Null labels and vectors that are null, empty, all zero or hold a null or
    non-finite component link with nothing; nor do vectors of different length.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"),
        F.when(_usable(F.col(vector_col), F.col(label_col)), F.col(vector_col)).alias("vector"),
    ).withColumns({"one": F.xxhash64("label", "vector"), "two": F.xxhash64(F.lit(1), "vector", "label")})
    path = scratch_path(spark, "vector-classes")  # a class keeps its number once written
    (
        rows.where("vector is not null")
        .groupBy("one", "two")
        .agg(F.min("id").alias("least"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id())
        .write.parquet(path)
    )
    classes = spark.read.parquet(path)
    largest = rows.where("vector is not null").groupBy("label").count().agg(F.max("count")).first()[0] or 1
    dim = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    per_rotation = 2 << max(0, dim - 1).bit_length()
    rotations = max(1, math.ceil(math.log(max(1, PROBES * largest / BUCKET_VECTORS), per_rotation)))
    label_type = rows.schema["label"].dataType.simpleString()

    path = scratch_path(spark, "hashed-vectors")
    (
        classes.select("node", "copies", "label", "vector")
        .mapInArrow(
            partial(_hashed, cosine=cosine, rotations=rotations, recall=recall),
            f"node long, copies long, label {label_type}, vector binary, buckets array<long>",
        )
        .write.parquet(path)
    )
    hashed = spark.read.parquet(path).withColumn("dim", F.length("vector")).withColumn("bucket", F.explode("buckets"))
    keys = ["label", "dim", "bucket"]
    found = (
        split_groups(hashed, keys, "node", BUCKET_VECTORS)
        .repartition(*keys, "first", "second")
        .sortWithinPartitions(*keys, "first", "second")
        .mapInArrow(partial(_links, cosine=cosine), "node long, links long, root long")
    )
    path = scratch_path(spark, "vector-links")
    found.write.parquet(path)
    found = spark.read.parquet(path)

    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    totals = found.groupBy("node").agg(F.sum("links").alias("others"))
    nodes = classes.select("one", "two", "node", "least", "copies").join(components, "node", "left").withColumn("group", F.coalesce("component", "node"))
    names = nodes.groupBy("group").agg(F.min("least").alias("component"))
    named = (
        nodes.drop("component").join(totals, "node", "left").join(names, "group")
        .select("one", "two", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"), "component")
    )
    alone = F.col("vector").isNull()
    return (
        rows.withColumns({"one": F.when(~alone, F.col("one")), "two": F.when(~alone, F.col("two"))})
        .select("id", "one", "two")
        .join(named, ["one", "two"], "left")
        .select("id", F.coalesce("links", F.lit(0)).cast("long").alias("links"), F.when(F.col("links").isNull(), F.col("id")).otherwise(F.col("component")).alias("component"))
    )


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored embeddings; one vector of each group is kept."""
    found = vector_links(read_table(spark, base_dir, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"),
        F.col("links").alias("n_links"),
        F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept"),
    )
