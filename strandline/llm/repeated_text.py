"""Remove passages that occur more than once in a corpus, by suffix sorting.

All stretches of ``length`` bytes that occur twice anywhere are found, without sorting the
whole corpus in one place:

1. Every window of ``length`` bytes picks an anchor, the 40 bytes in it with the smallest
   hash.  Equal windows pick equal anchors, so they meet in the bundle of that anchor.
   Neighbouring windows with one anchor form a segment.
2. A segment whose anchor occurs once is unique.  Segments that occur several times as a
   whole are repeated.  Where an anchor has different segments, one text of each goes to
   the anchor's bundle.
3. Bundles are suffix-sorted; windows whose common prefix with a neighbour reaches
   ``length`` are repeated.

A passage that stands in very many documents with different surroundings gives one anchor as
many different segments.  Such a bundle is halved by the distance of a window from its anchor,
which is the same for equal windows, and dealt out by the bytes that all windows of a half
share.  Equal pieces are counted and go on as one.  Halving ends at single windows, so no
bundle stays large.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strandline.llm.bytetext import prefix_sums, range_hash, slices, utf8_column
from strandline.llm.suffix_sort import END, repeated_starts
from strandline.session import read_table, scratch_path

ANCHOR = 40
SLICE = 1 << 20
INDEX_BITS = np.uint64(21)
BUNDLE_BYTES = 1 << 17
BUNDLE_SEGMENTS = 2000


def anchored_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts with one anchor: first start, number of starts, anchor, hash.

    ``ends`` holds for each byte the end of its text; windows stay within their text.
    """
    starts = len(data) - length + 1
    if starts < 1:
        return (np.zeros(0, np.int64),) * 4
    grams = range_hash(prefix_sums(data), slice(0, len(data) - ANCHOR + 1), slice(ANCHOR, None))
    index = np.arange(len(grams), dtype=np.uint64)
    keys = (grams >> INDEX_BITS << INDEX_BITS) | index  # ties go to the leftmost
    span = length - ANCHOR + 1
    blocks = np.append(keys, np.full(-len(keys) % span, ~np.uint64(0))).reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:starts], ahead[span - 1 : span - 1 + starts])
    anchor = (least & ((np.uint64(1) << INDEX_BITS) - np.uint64(1))).astype(np.int64)

    inside = ends[:starts] - np.arange(starts) >= length
    begins = np.ones(starts, bool)
    begins[1:] = (anchor[1:] != anchor[:-1]) | (ends[1:starts] != ends[: starts - 1])
    first = np.flatnonzero(begins & inside)
    stops = np.flatnonzero(np.append(begins | ~inside, True))
    count = stops[np.searchsorted(stops, first, side="right")] - first
    return first, count, anchor[first], grams[anchor[first]]


def _segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8_column(batch.column(1))
        rows = batch.column(0).to_numpy()
        for row, last, begin, end in slices(offsets, SLICE, length - 1):
            bounds = np.clip(offsets[row : last + 1], begin, end) - begin
            part = data[begin:end]
            first, count, anchor, hashes = anchored_runs(part, np.repeat(bounds[1:], np.diff(bounds)), length)
            if not len(first):
                continue
            raw = part.tobytes()
            stops = first + count + length - 1
            content = np.fromiter(
                (xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(first.tolist(), stops.tolist())),
                np.uint64, len(first),
            )
            text = np.searchsorted(bounds, first, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(rows[row + text]),
                    pa.array(hashes.view(np.int64)),
                    pa.array(content.view(np.int64)),
                    pa.array(first + begin - offsets[row + text]),
                    pa.array(count.astype(np.int32)),
                    pa.array((anchor - first).astype(np.int32)),
                ],
                ["row", "anchor", "content", "start", "windows", "ahead"],
            )


def _sort_bundles(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of the segments that occur once; rows arrive sorted by bundle."""
    held: list[tuple] = []
    size, bundle = 0, None

    def settled() -> pa.RecordBatch:
        text = np.frombuffer(b"".join(piece + b"\xff" for *_, piece in held), np.uint8)
        lengths = np.array([len(piece) for *_, piece in held])
        begins = np.cumsum(lengths + 1) - lengths - 1
        edges = np.zeros(len(text) + 1, np.int64)
        np.add.at(edges, begins, 1)
        np.add.at(edges, begins + lengths - length + 1, -1)
        repeated = repeated_starts(text, np.cumsum(edges[:-1]) > 0, length)
        steps = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
        from_, to = steps[::2], steps[1::2]
        owner = np.searchsorted(begins, from_, side="right") - 1
        once = np.array([copies == 1 for _, _, copies, _ in held])[owner]
        row = np.array([r for r, *_ in held], np.int64)[owner]
        start = np.array([s for _, s, *_ in held], np.int64)[owner] - begins[owner]
        return pa.RecordBatch.from_arrays(
            [pa.array(row[once]), pa.array((start + from_)[once]), pa.array((start + to)[once])],
            ["row", "start", "stop"],
        )

    for batch in batches:
        columns = [batch.column(batch.schema.get_field_index(name)).to_pylist()
                   for name in ("bundle", "row", "start", "copies", "piece")]
        for key, row, start, copies, piece in zip(*columns):
            if size >= BUNDLE_BYTES and bundle != key:
                yield settled()
                held, size = [], 0
            bundle = key
            held.append((row, start, copies, piece))
            size += len(piece)
    if held:
        yield settled()


def _halved(pieces: DataFrame, length: int) -> DataFrame:
    """The windows of each piece in the nearer and the farther half of its bundle's distances.

    All windows of a half share the bytes from the nearest window's start to the farthest
    one's end; they decide on the new bundle.
    """
    middle = F.expr("(low + high) div 2")
    halves = F.array(
        F.struct(F.col("low").alias("low"), middle.alias("high")),
        F.struct((middle + 1).alias("low"), F.col("high").alias("high")),
    )
    return (
        pieces.where("low < high")
        .withColumn("half", F.explode(halves))
        .withColumns({"closest": F.greatest("near", "half.low"), "farthest": F.least("far", "half.high")})
        .where("closest <= farthest")
        .withColumns({
            "start": F.expr("start + far - farthest"),
            "piece": F.expr(f"substring(piece, int(far - farthest + 1), int(farthest - closest + {length}))"),
        })
        .withColumn("common", F.expr(f"substring(piece, int(farthest - half.low + 1), int({length} - half.high + half.low))"))
        .select(
            F.xxhash64("bundle", "half.low", "common").alias("bundle"), "half.low", "half.high",
            F.col("closest").alias("near"), F.col("farthest").alias("far"), "row", "start", "copies", "piece",
        )
    )


def _thinned(pieces: DataFrame, length: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Halve crowded bundles until none is left.

    Returns the windows ``(row, start, stop)`` of pieces that occur several times as a whole,
    and the pieces of bundles that are small enough to be sorted.
    """
    spark = pieces.sparkSession
    whole, sortable = [], []
    while not pieces.isEmpty():
        halves = _halved(pieces, length).withColumn("content", F.xxhash64("piece"))
        kinds = halves.groupBy("bundle", "content").agg(
            F.sum("copies").alias("copies"), F.min(F.struct("row", "start", "low", "high", "near", "far", "piece")).alias("one")
        )
        path = scratch_path(spark, "piece-kinds")
        kinds.select("bundle", "content", "copies", "one.*").write.parquet(path)
        kinds = spark.read.parquet(path)
        whole.append(
            halves.where("copies = 1")
            .join(kinds.where("copies > 1").select("bundle", "content"), ["bundle", "content"], "left_semi")
            .select("row", "start", F.expr("start + far - near + 1").alias("stop"))
        )
        mixed = (
            kinds.groupBy("bundle").agg(F.count("*").alias("kinds"), F.min("copies").alias("rarest"))
            .where("kinds > 1 and rarest = 1")
        )
        undecided = kinds.drop("content").join(mixed.drop("rarest"), "bundle")
        sortable.append(undecided.where(F.col("kinds") <= BUNDLE_SEGMENTS).select("bundle", "row", "start", "copies", "piece"))
        pieces = undecided.where(F.col("kinds") > BUNDLE_SEGMENTS).drop("kinds")
    return whole, sortable


def repeated_windows(texts: DataFrame, length: int = 200) -> DataFrame:
    """``(row, start, stop)``: window starts whose ``length`` bytes occur elsewhere too.

    ``texts`` has the columns ``row`` (a key), ``id`` and ``text``.  Only starts are
    listed; the last window covers ``length - 1`` further bytes.
    """
    spark = texts.sparkSession
    schema = "row long, anchor long, content long, start long, windows int, ahead int"
    segments = texts.select("row", "text").mapInArrow(partial(_segments, length=length), schema)
    by_anchor = Window.partitionBy("anchor")
    by_content = Window.partitionBy("anchor", "content")
    shared = (
        segments
        .withColumn("copies", F.count("*").over(by_content))
        .withColumn("nth", F.row_number().over(by_content.orderBy("row", "start")))
        .withColumn("kinds", F.sum(F.when(F.col("nth") == 1, 1)).over(by_anchor))
        .withColumn("rarest", F.min("copies").over(by_anchor))
        .where((F.col("kinds") > 1) | (F.col("copies") > 1))
    )
    path = scratch_path(spark, "shared-segments")
    shared.write.parquet(path)
    shared = spark.read.parquet(path)

    whole = shared.where("copies > 1").select("row", "start", (F.col("start") + F.col("windows")).alias("stop"))

    asked = (
        shared.where("nth = 1 and kinds > 1 and rarest = 1")
        .groupBy("row")
        .agg(F.collect_list(F.struct("anchor", "start", "windows", "ahead", "copies", "kinds")).alias("asked"))
    )
    path = scratch_path(spark, "segment-texts")
    (
        texts.join(asked, "row")
        .select("row", "text", F.explode("asked").alias("a"))
        .select(
            F.col("a.anchor").alias("bundle"), "a.kinds", "row", "a.start", "a.copies",
            F.expr("a.ahead - a.windows + 1").alias("near"), F.col("a.ahead").alias("far"),
            F.expr(f"substring(cast(text as binary), int(a.start + 1), a.windows + {length - 1})").alias("piece"),
        )
        .write.parquet(path)
    )
    pieces = spark.read.parquet(path)
    crowded = F.col("kinds") > BUNDLE_SEGMENTS
    distances = {"low": F.lit(0), "high": F.lit(length - ANCHOR)}
    repeated, sortable = _thinned(pieces.where(crowded).drop("kinds").withColumns(distances), length)
    small = pieces.where(~crowded).select("bundle", "row", "start", "copies", "piece")
    compared = (
        reduce(DataFrame.unionByName, sortable, small)
        .repartition("bundle")
        .sortWithinPartitions("bundle")
        .mapInArrow(partial(_sort_bundles, length=length), "row long, start long, stop long")
    )
    return reduce(DataFrame.unionByName, repeated, whole.unionByName(compared))


def _strip(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, windows = (batch.column(batch.schema.get_field_index(n)) for n in ("id", "text", "windows"))
        kept, spans = [], []
        for text, found in zip(texts, windows):
            raw = (text.as_py() or "").encode()
            merged: list[list[int]] = []
            for start, stop in sorted((w["start"], w["stop"] + length - 1) for w in found.as_py() or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], stop)
                else:
                    merged.append([start, stop])
            edges = [0, *(x for span in merged for x in span), len(raw)]
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"start": a, "stop": b} for a, b in merged])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        yield pa.RecordBatch.from_arrays([ids, pa.array(kept, pa.binary()), pa.array(spans, kind)], ["id", "kept", "removed"])


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """``(id, kept, removed)`` of each row: the bytes left and the byte spans taken out.

    A byte goes if some string of ``length`` bytes that covers it also starts anywhere
    else, in the same text or another.  Null texts are empty.  Rows may repeat: a text
    that occurs twice is removed from both rows, also when their ids are equal or null.
    """
    texts = docs.select(
        F.xxhash64(id_col, text_col).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text")
    )
    windows = (
        repeated_windows(texts, length)
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", "stop")).alias("windows"))
    )
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.join(windows, "row", "left").mapInArrow(
        partial(_strip, length=length), f"id {id_type}, kept binary, removed array<struct<start: long, stop: long>>"
    )


def repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many bytes repeated passages of 200 bytes take and a digest of the rest."""
    stripped = remove_repeated(read_table(spark, base_dir, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return stripped.select(
        F.col("id").alias("doc_id"),
        (F.length("kept") + size).cast("long").alias("n_bytes"),
        size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
