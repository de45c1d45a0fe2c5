"""Mix document sources to target weights by pivotal dependent rounding.

A source whose target is 1.4 times its size takes every document once and four tenths of
its words a second time.  Which documents are taken once more is drawn pair by pair: two
documents with fractional shares exchange words until one share is 0 or 1, with chances
that keep each document's expected share.  The words taken never change in an exchange,
so the source's total stays at its target but for the last document.  Long documents are
decided first, which leaves a short one for the end.

Documents are paired within leaves of bounded size first; what remains undecided, at most
one document of a source and leaf, is paired in the next level of a reduction tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strandline.session import read_table, scratch_path

LEAF_ROWS = 4_000
COPIES = 100_000
FAN_IN = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row per source.

    Sources in code point order, null last, take the weights in turn and share
    ``total_share`` times the whole size.  A target stops at ``most`` times its source's
    size; the excess goes to the others by weight until no target is above.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights)))
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    # filling up all sources at the rate of their weights, those with the least room per weight fill first
    room = most * F.col("source_size")
    full = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (
        rows.withColumn("left", total_share * F.sum("source_size").over(everything)
                        - F.coalesce(F.sum(room).over(before), F.lit(0.0)))
        .withColumn("rest", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("fits", F.col("left") / F.col("rest") * F.col("weight") <= room)
        .withColumn("rate", F.min(F.when(F.col("fits"), F.struct(F.col("source_size") / F.col("weight"), F.col("left") / F.col("rest")))).over(everything)["col2"])
        .select("source", "source_size", F.when(F.col("rate").isNull(), room).otherwise(F.least(room, F.col("rate") * F.col("weight"))).alias("target"))
    )


def pivotal(shares: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Exchange words between shares in [0, 1] until at most one of them is fractional."""
    shares = shares.copy()
    open_ = -1
    for i in range(len(shares)):
        if not 0 < shares[i] < 1:
            continue
        if open_ < 0:
            open_ = i
            continue
        a, b = (open_, i) if sizes[open_] >= sizes[i] else (i, open_)
        ratio = sizes[b] / sizes[a]
        # words that can move from b to a, and from a to b, counted as shares of b
        up, down = min(shares[b], (1 - shares[a]) / ratio), min(1 - shares[b], shares[a] / ratio)
        move = -up if draws[i] * (up + down) < down else down
        shares[a] -= move * ratio
        shares[b] += move
        for k in (a, b):
            if abs(shares[k] - round(shares[k])) < 1e-9:
                shares[k] = round(shares[k])
        undecided = [k for k in (a, b) if 0 < shares[k] < 1]
        open_ = undecided[0] if undecided else -1
    return shares


def _round_nodes(batches: Iterator[pa.RecordBatch], last: bool) -> Iterator[pa.RecordBatch]:
    """Round the documents of whole tree nodes; rows arrive sorted by source and node."""
    carried: dict[str, np.ndarray] | None = None

    def settled(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
        share = pivotal(rows["share"], rows["size"], rows["draw"])
        if last:
            share = np.where((share > 0) & (share < 1), (rows["draw"] < share).astype(float), share)
        return pa.RecordBatch.from_pydict(rows | {"share": share})

    for batch in batches:
        rows = {name: batch.column(i).to_numpy(zero_copy_only=False) for i, name in enumerate(batch.schema.names)}
        if carried:
            rows = {k: np.concatenate([carried[k], v]) for k, v in rows.items()}
        edges = np.flatnonzero((np.diff(rows["node"]) != 0) | (np.diff(rows["place"]) != 0)) + 1
        bounds = [0, *edges.tolist()]
        for begin, end in zip(bounds, bounds[1:]):
            yield settled({k: v[begin:end] for k, v in rows.items()})
        carried = {k: v[bounds[-1] :] for k, v in rows.items()}
    if carried and len(carried["node"]):
        yield settled(carried)


def rounded_copies(shares: DataFrame, seed: int = 17) -> DataFrame:
    """``(row, extra)``: which rows of ``(place, row, size, share)`` are taken once more.

    ``place`` numbers the sources.  The result depends on the rows alone, not on how they
    are partitioned.
    """
    spark = shares.sparkSession
    leaves = shares.groupBy("place").agg(F.ceil(F.count("*") / LEAF_ROWS).alias("leaves"))
    draw = F.shiftrightunsigned(F.xxhash64("row", F.lit(seed)), 11) / F.lit(float(1 << 53))
    rows = (
        shares.join(leaves, "place")
        .withColumn("node", F.pmod(F.xxhash64("row"), F.col("leaves")))
        .select("place", "node", "row", F.col("size").cast("double").alias("size"), "share", draw.alias("draw"))
    )
    width = leaves.agg(F.max("leaves")).first()[0] or 1
    schema = "place long, node long, row long, size double, share double, draw double"
    decided = []
    while True:
        path = scratch_path(spark, "rounded-copies")
        (
            rows.repartition("place", "node")
            .sortWithinPartitions("place", "node", F.desc("size"), "row")
            .mapInArrow(partial(_round_nodes, last=width == 1), schema)
            .write.parquet(path)
        )
        level = spark.read.parquet(path)
        decided.append(level.where("share in (0, 1)").select("row", F.col("share").cast("int").alias("extra")))
        if width == 1:
            break
        rows = level.where("share not in (0, 1)").withColumn("node", F.floor(F.col("node") / FAN_IN))
        width = -(-width // FAN_IN)
    union = decided[0]
    for part in decided[1:]:
        union = union.unionByName(part)
    return union


def mixed_documents(
    docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), total_share: float = 1.5, most: int = 2,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """``(id, size, source, source_size, target, copies)``: how often the mix takes each document.

    The size of a document is its number of words, 0 for null and empty texts, which are
    never taken.  Rows with the same id, source and size are alike, but each has its own draw.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "document-sizes")
    alike = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    ).groupBy("id", "source", "size").agg(F.count("*").alias("rows"))
    # number the copies of a row, in many tasks if it has very many
    (
        alike.withColumn("block", F.explode(F.sequence(F.lit(0), F.floor((F.col("rows") - 1) / COPIES))))
        .repartition("id", "block")
        .withColumn("nth", F.explode(F.sequence(F.lit(1), F.least(F.lit(COPIES), F.col("rows") - F.col("block") * COPIES))))
        .select("id", "source", "size", F.xxhash64("id", "source", "size", "block", "nth").alias("row"))
        .write.parquet(path)
    )
    sized = spark.read.parquet(path)
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, most)
    targets = targets.withColumns({
        "place": F.xxhash64("source", F.col("source").isNull()),
        "rate": F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)),
    }).withColumn("whole", F.floor("rate").cast("int"))
    path = scratch_path(spark, "source-targets")
    targets.write.parquet(path)
    targets = spark.read.parquet(path)

    rated = sized.withColumn("place", F.xxhash64("source", F.col("source").isNull())).join(targets.drop("source"), "place")
    partly = rated.where("size > 0 and rate > whole").select("place", "row", "size", (F.col("rate") - F.col("whole")).alias("share"))
    extra = rounded_copies(partly).dropDuplicates(["row"])
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce("extra", F.lit(0))).otherwise(F.lit(0))
    return rated.join(extra, "row", "left").select("id", "size", "source", "source_size", "target", copies.cast("long").alias("copies"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target."""
    return mixed_documents(read_table(spark, base_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
