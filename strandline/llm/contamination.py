"""Find documents that contain benchmark texts, also with their passages in another order.

Documents that share a run of words with a test text are compared with it by greedy
string tiling; the share of the test text under tiles decides.  Nothing is shuffled: an
index of the test texts goes to every task, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.llm.bytetext import utf8_column
from strandline.llm.tiling import gram_hashes, greedy_tiles, word_hashes
from strandline.session import bound_text_batches, read_table

BLOCK_BYTES = 32 << 20
PART_ROWS = 500
FILTER_BITS = np.uint64(44)
OVERLAP = "array<struct<item: long, coverage: double, tiles: int>>"


class ItemIndex:
    """The runs of ``least`` words of some test texts, given by their words, ready to be looked up."""

    def __init__(self, items: list[tuple[int, np.ndarray]], least: int):
        self.least = least
        self.ids = [item for item, _ in items]
        self.words = [words for _, words in items]
        grams = [gram_hashes(words, least) for words in self.words]
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        grams = np.concatenate(grams or [np.zeros(0, np.uint64)])
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner = grams[order], owner[order]
        self.possible = np.zeros(1 << 20, bool)
        self.possible[self.grams >> FILTER_BITS] = True

    def overlaps(self, words: np.ndarray, offsets: np.ndarray, coverage: float) -> list[list[dict]]:
        """For each text, the test texts it covers to at least ``coverage``; ``offsets`` part the texts' words."""
        grams = gram_hashes(words, self.least)
        hits = np.flatnonzero(self.possible[grams >> FILTER_BITS])
        low = np.searchsorted(self.grams, grams[hits])
        high = np.searchsorted(self.grams, grams[hits], side="right")
        row = np.searchsorted(offsets, hits, side="right") - 1
        real = (high > low) & (hits + self.least <= offsets[np.minimum(row + 1, len(offsets) - 1)])
        pairs = {(r, int(i)) for r, a, b in zip(row[real].tolist(), low[real].tolist(), high[real].tolist()) for i in self.owner[a:b]}
        found: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
        for r, i in sorted(pairs):
            tiles = greedy_tiles(words[offsets[r] : offsets[r + 1]], self.words[i], self.least)
            share = sum(size for *_, size in tiles) / len(self.words[i])
            if share >= coverage:
                found[r].append({"item": self.ids[i], "coverage": share, "tiles": len(tiles)})
        return found


def item_indexes(items: list[tuple[int, str]], least: int, shortest: int) -> list[ItemIndex]:
    """Indexes of test texts by the length of their runs: shorter texts are one run."""
    by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
    for item, text in items:
        words = word_hashes(*utf8_column(pa.array([text])))[0]
        if len(words) >= shortest:
            by_length.setdefault(min(least, len(words)), []).append((item, words))
    return [ItemIndex(rows, length) for length, rows in sorted(by_length.items())]


def _lookup(indexes: Broadcast, coverage: float) -> Callable[[Column], Column]:
    kind = pa.list_(pa.struct([("item", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32())]))

    @F.arrow_udf(OVERLAP)
    def overlaps(texts: pa.Array) -> pa.Array:
        rows = []
        for at in range(0, len(texts), PART_ROWS):
            words, offsets = word_hashes(*utf8_column(texts.slice(at, PART_ROWS)))
            found = [index.overlaps(words, offsets, coverage) for index in indexes.value]
            rows += [sum(row, []) for row in zip(*found)] if found else [[]] * (len(offsets) - 1)
        return pa.array(rows, kind)

    return overlaps


def benchmark_overlaps(
    tests: DataFrame, text: Column, id_col: str = "item_id", text_col: str = "text", least: int = 5, coverage: float = 0.8,
    shortest: int = 3,
) -> Column:
    """A column listing the test texts that ``text`` contains: item, share covered, number of tiles.

    Tiles have at least ``least`` words; a shorter test text is found as a whole.  Null texts
    are empty; test texts that are null or have fewer than ``shortest`` words are never found, as
    such words occur anywhere.  Case and punctuation don't matter.
    """
    spark = tests.sparkSession
    bound_text_batches(spark)
    items = tests.select(F.col(id_col).cast("long").alias("id"), F.lower(text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(item_indexes([(r.id, r.text) for r in rows], least, shortest))
        found.append(_lookup(index, coverage)(F.lower(text)))
    return F.concat(*found)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items and how much of each is covered."""
    tests = read_table(spark, base_dir, "benchmark")
    docs = read_table(spark, base_dir, "documents")
    return (
        docs.select("doc_id", benchmark_overlaps(tests, F.col("text")).alias("found"))
        .select("doc_id", F.inline("found"))
        .withColumnRenamed("item", "item_id")
    )
