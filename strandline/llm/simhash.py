"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint has a bit set where more than half of the hashes of the document's word
shingles have it.  Fingerprints are linked when few bits differ.  To find the links, the
fingerprints form a binary trie; pairs of its nodes are descended together, adding up
the differing bits, and dropped as soon as these exceed the allowed distance.

The trie is dealt out over the cluster by one of its blocks of bits: with ``distance``
errors and ``distance + 1`` blocks, at least one block of a linked pair is equal.  Each
block in turn becomes the top of the trie, so both fingerprints lie below one node there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.llm.components import local_roots, split_groups
from strandline.operators.components import connected_components
from strandline.session import bound_text_batches, read_table, scratch_path

BITS = 64
HASH_BLOCK = 1 << 15
PAIR_BLOCK = 1 << 20


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A to Z are lower-cased; words are separated by spaces, tabs and line breaks.  A text
    with fewer words than ``shingle`` is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), HASH_BLOCK):
        block = hashes[at : at + HASH_BLOCK].byteswap().view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.array([fingerprint(text.as_py(), shingle) for text in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fingerprint"])


def trie_links(keys: np.ndarray, shared: int, distance: int) -> np.ndarray:
    """For sorted distinct ``keys``, the smallest index each is connected to.

    Connected are keys that agree in their first ``shared`` bits and reach each other over
    steps of at most ``distance`` differing bits.  Close pairs are joined first; pairs of
    nodes whose leaves are all connected already are not descended again.
    """
    size = len(keys)
    root = np.arange(size)
    levels = []
    for depth in range(shared, BITS + 1):
        prefix = keys >> np.uint64(BITS - depth) if depth else np.zeros(size, np.uint64)
        levels.append(np.append(np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1])), size))
    for budget in range(1, distance + 1):
        # a stack of node pairs: first and last leaf of either node, differing bits, depth
        starts, stops = levels[0][:-1], levels[0][1:]
        several = stops - starts > 1
        starts, stops = starts[several], stops[several]
        stack = [(starts, stops, starts, stops, np.zeros(len(starts), np.int8), shared)]
        left, right = [], []
        while stack:
            a, a_end, b, b_end, errors, depth = stack.pop()
            single = (a_end - a == 1) & (b_end - b == 1)
            x, y = a[single], b[single]
            near = np.bitwise_count(keys[x] ^ keys[y]) <= budget
            left.append(x[near & (x != y)])
            right.append(y[near & (x != y)])
            a, a_end, b, b_end, errors = (v[~single] for v in (a, a_end, b, b_end, errors))
            if budget > 1 and len(a):
                joined = (high[depth - shared][a] == low[depth - shared][a]) \
                    & (high[depth - shared][b] == low[depth - shared][b]) & (root[a] == root[b])
                a, a_end, b, b_end, errors = (v[~joined] for v in (a, a_end, b, b_end, errors))
            if not len(a) or depth == BITS:
                continue
            if len(a) > PAIR_BLOCK:
                half = len(a) // 2
                stack += [tuple(v[:half] for v in (a, a_end, b, b_end, errors)) + (depth,),
                          tuple(v[half:] for v in (a, a_end, b, b_end, errors)) + (depth,)]
                continue
            below = levels[depth + 1 - shared]
            bit = np.uint64(1) << np.uint64(BITS - 1 - depth)

            def middle(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
                split = below[np.searchsorted(below, start, side="right")]
                return np.where(split < stop, split, np.where(keys[start] & bit, start, stop))

            a_mid, b_mid = middle(a, a_end), middle(b, b_end)
            same = a == b
            pairs = [(a, a_mid, b, b_mid, errors, None), (a_mid, a_end, b_mid, b_end, errors, None),
                     (a, a_mid, b_mid, b_end, errors + 1, None), (a_mid, a_end, b, b_mid, errors + 1, ~same)]
            parts = []
            for p, p_end, q, q_end, cost, also in pairs:
                keep = (p < p_end) & (q < q_end) & (cost <= budget)
                keep &= ~((p == q) & (p_end - p == 1))
                if also is not None:
                    keep &= also
                parts.append([v[keep] for v in (p, p_end, q, q_end, cost)])
            stack.append(tuple(np.concatenate(v) for v in zip(*parts)) + (depth + 1,))
        root = local_roots(size, np.concatenate([np.arange(size), *left]), np.concatenate([root, *right]))
        if budget < distance:
            low, high = [], []
            for level in levels:
                begins = level[:-1]
                spread = np.diff(level)
                low.append(np.repeat(np.minimum.reduceat(root, begins), spread))
                high.append(np.repeat(np.maximum.reduceat(root, begins), spread))
    return root


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Connect the fingerprints of whole groups; rows arrive sorted by block and its value."""
    def connected(rows: list[np.ndarray]) -> pa.RecordBatch:
        block, first, second, value = (np.concatenate(c) for c in zip(*rows))
        width = BITS // (distance + 1)
        nodes, roots = [], []
        order = np.lexsort((second, first, block))
        edges = np.flatnonzero(np.diff(np.stack([block, first, second])[:, order], axis=1).any(axis=0)) + 1
        for part in np.split(order, edges):
            turn = np.uint64(width * block[part[0]])
            keys = value[part].view(np.uint64)
            if turn:
                keys = (keys << turn) | (keys >> (np.uint64(BITS) - turn))
            keys = np.unique(keys)
            root = trie_links(keys, width, distance)
            linked = root != np.arange(len(keys))
            if turn:
                keys = (keys >> turn) | (keys << (np.uint64(BITS) - turn))
            nodes.append(keys[linked])
            roots.append(keys[root[linked]])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(c).view(np.int64)) for c in (nodes, roots)], ["a", "b"]
        )

    held: list[tuple] = []
    size, last = 0, None
    for batch in batches:
        columns = [batch.column(batch.schema.get_field_index(n)).to_numpy() for n in ("block", "first", "second", "fingerprint", "top")]
        *values, top = columns
        edges = np.append(np.flatnonzero((np.diff(top) != 0) | (np.diff(columns[0]) != 0)) + 1, len(top))
        begin = 0
        if size >= PAIR_BLOCK and last is not None:
            if last != (columns[0][0], top[0]):
                yield connected(held)
                held, size = [], 0
            elif len(edges) > 1:
                held.append(tuple(v[: edges[0]] for v in values))
                yield connected(held)
                held, size, begin = [], 0, edges[0]
        held.append(tuple(v[begin:] for v in values))
        size += len(top) - begin
        last = (columns[0][-1], top[-1])
    if held:
        yield connected(held)


def fingerprint_components(fingerprints: DataFrame, distance: int, group_rows: int = 2_000_000) -> DataFrame:
    """``(node, component)`` for the fingerprints with a link to another one."""
    width = BITS // (distance + 1)
    mask = (1 << width) - 1
    blocks = [
        F.struct(
            F.lit(i).alias("block"),
            F.shiftrightunsigned("fingerprint", BITS - width * (i + 1)).bitwiseAND(F.lit(mask)).alias("top"),
        )
        for i in range(distance + 1)
    ]
    rows = fingerprints.select("fingerprint", F.explode(F.array(*blocks)).alias("b")).select("fingerprint", "b.*")
    split = split_groups(rows, ["block", "top"], "fingerprint", group_rows)
    links = (
        split.repartition("block", "top", "first", "second")
        .sortWithinPartitions("block", "top")
        .mapInArrow(partial(_links, distance=distance), "a long, b long")
    )
    return connected_components(links)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """``(id, fingerprint, component)`` for each row; ``component`` is the smallest id in reach.

    Texts are linked when their fingerprints differ in at most ``distance`` bits.  Null
    and empty texts have fingerprint 0 and are linked like any other.  A row whose id is
    null gets the component of its fingerprint, which is null if no row there has an id.
    """
    spark = docs.sparkSession
    bound_text_batches(spark)
    path = scratch_path(spark, "fingerprints")
    id_type = docs.schema[id_col].dataType.simpleString()
    docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_fingerprints, shingle=shingle), f"id {id_type}, fingerprint long"
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    smallest = rows.groupBy("fingerprint").agg(F.min("id").alias("least"))
    joined = fingerprint_components(smallest.select("fingerprint"), distance)
    group = F.coalesce("component", "fingerprint")
    nodes = smallest.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("group", group)
    names = nodes.groupBy("group").agg(F.min("least").alias("component"))
    named = nodes.select("fingerprint", "group").join(names, "group").select("fingerprint", "component")
    return rows.join(named, "fingerprint").select("id", "fingerprint", "component")


def simhash_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
