"""A manifest that proves which rows a dataset holds: a Merkle tree over row digests.

Rows are the leaves.  Each group of rows (such as the documents of a source) has a tree of
its own; the roots of the groups are the leaves of one more tree, whose root stands for the
dataset.  Up to ``FAN_OUT`` consecutive nodes have a parent, the digest of their digests.

Every node is labelled with the interval of leaf ranks that it covers, so relations between
nodes are comparisons of intervals.  A node's parent is the node of the next level whose
interval contains its own; both lie in the same bucket of ranks, which makes this an equi-join.
A node's siblings cover what is left of the parent's interval: the ranks before its own and
those after.  Joining level by level from the roots down gives each leaf its proof, the
digests beside its way to the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strandline.session import read_table, scratch_path

FAN_OUT = 16
DIGEST_BYTES = 32
PATH = "array<struct<left: binary, right: binary>>"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _hexed(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _hashed(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values; a null differs from every text, and values can't run together."""
    texts = [value.cast("string") for value in values]
    return _hashed(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to over its path of sibling digests."""
    return F.aggregate(path, digest, lambda own, step: _hashed(_hexed(F.concat(step["left"], own, step["right"]))))


def proof_digest(path: Column) -> Column:
    """SHA-256, in hex, of all sibling digests of a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: _hexed(F.concat(step["left"], step["right"]))), ""), 256)


def _leaves(rows: DataFrame, order: list[str]) -> DataFrame:
    """Label each row of a ``tree`` with its rank there, as the interval ``[low, high)``.

    Rows are sorted over the whole cluster; only the row counts per sorted part are added up.
    """
    path = scratch_path(rows.sparkSession, "sorted-leaves")
    (
        rows.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()})
        .write.parquet(path)
    )
    placed = rows.sparkSession.read.parquet(path)
    whole = Window.partitionBy("tree")
    parts = placed.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("at").alias("first")).select(
        "tree", "part", F.sum("rows").over(whole).alias("size"),
        (F.sum("rows").over(whole.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
    )
    return (
        placed.join(parts, ["tree", "part"])
        .withColumn("low", F.col("at") + F.col("shift"))
        .withColumn("high", F.col("low") + 1)
        .drop("part", "at", "shift")
    )


def _bucket(width: int) -> Column:
    return F.col("low") - F.col("low") % width


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees by level, leaves first; a tree ends at the level with a single node."""
    spark = leaves.sparkSession
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, width = [leaves], 1
    while width < largest:
        path = scratch_path(spark, "tree-level")
        digests = F.array_join(F.transform(F.array_sort("nodes"), lambda n: _hexed(n["digest"])), "")
        (
            levels[-1].where(F.col("size") > width)
            .groupBy("tree", "size", _bucket(width * FAN_OUT).alias("low"))
            .agg(F.max("high").alias("high"), F.collect_list(F.struct("low", "digest")).alias("nodes"))
            .select("tree", "size", "low", "high", _hashed(digests).alias("digest"), F.unhex(digests).alias("children"))
            .write.parquet(path)
        )
        levels.append(spark.read.parquet(path))
        width *= FAN_OUT
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """``(tree, digest)`` of the root of each tree."""
    tops = [level.where("high - low = size").select("tree", "digest") for level in levels]
    return reduce(DataFrame.unionByName, tops)


def _with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their ``path`` and the other columns of ``above``, which holds one row per tree."""
    carried = [name for name in above.columns if name not in ("tree", "path")]
    placed = None
    for depth in range(len(levels) - 1, -1, -1):
        nodes, width = levels[depth], FAN_OUT**depth
        found = nodes.where("high - low = size").join(above, "tree")
        if placed is not None:
            parents = placed.select(
                "tree", F.col("low").alias("bucket"), F.col("high").alias("end"), F.col("children").alias("family"), F.col("path").alias("rest"), *carried
            )
            before = F.ceil((F.col("low") - F.col("bucket")) / width) * DIGEST_BYTES
            to_end = F.ceil((F.col("high") - F.col("bucket")) / width) * DIGEST_BYTES
            step = F.struct(
                F.substring("family", F.lit(1), before.cast("int")).alias("left"),
                F.substring("family", to_end.cast("int") + 1, F.octet_length("family")).alias("right"),
            )
            inner = (
                nodes.where("high - low < size")
                .withColumn("bucket", _bucket(width * FAN_OUT))
                .join(parents, ["tree", "bucket"])
                .where("low >= bucket and high <= end")
                .withColumn("path", F.concat(F.array(step), "rest"))
            )
            found = found.unionByName(inner.select(*found.columns))
        placed = found
        if depth:
            path = scratch_path(nodes.sparkSession, "tree-paths")
            placed.write.parquet(path)
            placed = nodes.sparkSession.read.parquet(path)
    return placed


def with_proofs(rows: DataFrame, digest_col: str, group_col: str, order: list[str]) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows that have a digest (as bytes) and a text column of groups.

    The leaves of a group follow the columns ``order``, nulls first, then their digests, so the
    tree depends on the rows alone; equal rows are leaves of their own.  Groups follow their
    names by bytes, the null group first.  A group with a single row has that row's digest as
    its root, and its path has no step there.  An empty table gives no rows.
    """
    kept = [name for name in rows.columns if name != digest_col]
    named = rows.select(
        F.coalesce(F.concat(F.lit("+"), group_col), F.lit("")).alias("tree"),
        F.col(digest_col).alias("digest"), F.struct(*order).alias("order"), F.struct(*kept).alias("row"),
    )
    lower = _levels(_leaves(named, ["order", "digest"]))
    groups = _tops(lower).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = _levels(_leaves(groups, ["name"]))
    dataset = _tops(upper).select("tree", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    above = _with_paths(upper, dataset).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return _with_paths(lower, above).select("row.*", F.col("digest").alias(digest_col), "subroot", "root", "path")


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaf, roots and proof of every document, and whether tampering with some of them shows.

    In every fifth document, chosen by a checksum of its id, capital letters become small.  The
    proof must fail exactly where that changed a text.  Documents without id stay as they are.
    """
    docs = read_table(spark, base_dir, "documents")
    chosen = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    small = F.translate("text", UPPER, LOWER)

    def leaf(text: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    path = scratch_path(spark, "leaves")
    docs.select(
        "doc_id", "source", leaf(F.col("text")).alias("leaf"), F.when(chosen & (small != F.col("text")), leaf(small)).alias("changed")
    ).write.parquet(path)
    proven = with_proofs(spark.read.parquet(path), "leaf", "source", ["doc_id"])
    found = proven.withColumn("folded", folded(F.coalesce("changed", "leaf"), F.col("path")))
    return found.select(
        "doc_id", *(_hexed(F.col(name)).alias(name) for name in ("leaf", "subroot", "root")),
        proof_digest(F.col("path")).alias("proof_sha256"), _hexed(F.col("folded")).alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )
