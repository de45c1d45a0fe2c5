"""Remove lines that many documents share, by probing a sharded minimal perfect hash.

1. Each document gives the 128-bit hashes of its distinct lines.  Counting them tells in how
   many documents a line occurs, and which of these has the largest id and keeps it.
2. The hashes of repeated lines are dealt into shards.  A shard is a minimal perfect hash that
   leads a line to its place in three arrays: fingerprints, counts of documents, and keepers.
3. The hashes of all documents are sent to the shards and looked up there.  No text takes part,
   and a shard that very many documents ask is copied, so no task gets too many questions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.llm.perfect_hash import PerfectHash, numbers, perfect_hash
from strandline.session import bound_text_batches, read_table, scratch_path

BLANKS = b" \t\n\v\f\r"
SHARD_LINES = 500_000
SHARD_PROBES = 2_000_000
ARRAYS = ("starts", "words", "fingerprints", "counts", "keepers")


def line_hashes(lines: list[bytes], length: int) -> list[bytes | None]:
    """The hash of each line's key, None for keys under ``length`` code points.

    A key is the line without spaces at its ends and with A to Z lower-cased.
    """
    keys = [line.strip(BLANKS).lower() for line in lines]
    return [
        xxhash.xxh3_128_digest(key) if len(key) >= length and (key.isascii() or len(key.decode()) >= length) else None
        for key in keys
    ]


def _distinct_hashes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [set(line_hashes((text.as_py() or b"").split(b"\n"), length)) - {None} for text in batch.column(2)]
        rows = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
        halves = np.frombuffer(b"".join(b"".join(f) for f in found), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())],
            ["id", "content", "high", "low"],
        )


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the rows of each shard into its arrays; rows arrive sorted by shard."""
    def indexed(rows: pa.Table) -> pa.RecordBatch:
        shard, high, low, count, keeper = (rows.column(i).to_numpy() for i in range(5))
        high, low = high.view(np.uint64), low.view(np.uint64)
        table = perfect_hash(high, low)
        place = np.argsort(numbers(table, high, low))
        arrays = (*table, low[place], count[place], keeper[place])
        return pa.RecordBatch.from_arrays(
            [pa.array(shard[:1]), *(pa.array([a.tobytes()], pa.binary()) for a in arrays)], ["shard", *ARRAYS]
        )

    held: list[pa.RecordBatch] = []
    for batch in batches:
        shards = batch.column(0).to_numpy()
        begin = 0
        for end in [*(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]:
            if held and held[-1].column(0)[0] != batch.column(0)[begin]:
                yield indexed(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(begin, end - begin))
            begin = end
    if held:
        yield indexed(pa.Table.from_batches(held))


def _probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look hashes up in the arrays of their shard, which come before them, and return the lines to drop."""
    table = arrays = None
    for batch in batches:
        loads = np.flatnonzero(batch.column("words").is_valid().to_numpy(zero_copy_only=False))
        rows = {name: batch.column(name).fill_null(0).to_numpy() for name in ("who", "content", "high", "low")}
        for begin, end in zip([-1, *loads], [*loads, batch.num_rows]):
            if begin >= 0:
                starts, words, *arrays = (
                    np.frombuffer(batch.column(name)[int(begin)].as_py(), kind) for name, kind in zip(ARRAYS, ("i8", "u8", "i8", "i8", "i8"))
                )
                table = PerfectHash(starts, words)
            part = {name: values[begin + 1 : end] for name, values in rows.items()}
            if table is None or not len(part["who"]):
                continue
            fingerprints, counts, keepers = arrays
            place = numbers(table, part["high"].view(np.uint64), part["low"].view(np.uint64))
            drop = (place >= 0) & (fingerprints[place] == part["low"]) & (keepers[place] != part["who"])
            yield pa.RecordBatch.from_pydict({name: v[drop] for name, v in part.items()} | {"count": counts[place[drop]]})


def _without_lines(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, total, gone = [], [], []
        for text, halves in zip(batch.column(1), batch.column(2)):
            lines = (text.as_py() or b"").split(b"\n")
            total.append(len(lines))
            if halves.is_valid:
                drop = {(h["high"].to_bytes(8, "little", signed=True) + h["low"].to_bytes(8, "little", signed=True)) for h in halves.as_py()}
                lines = [line for line, found in zip(lines, line_hashes(lines, length)) if found not in drop]
            texts.append(b"\n".join(lines))
            gone.append(total[-1] - len(lines))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.binary()), pa.array(total), pa.array(gone), batch.column(3)],
            ["id", "text", "lines", "dropped", "widest"],
        )


def without_repeated_lines(
    docs: DataFrame, documents: int = 3, length: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, text, lines, dropped, widest)``: each text without the lines that others keep.

    A line of at least ``length`` code points, found in at least ``documents`` rows, stays only
    in those with the largest id that holds it.  Case of A to Z and space at a line's ends don't
    matter.  ``widest`` is in how many rows the commonest dropped line occurs, null if none was
    dropped.  Null texts are one empty line.  Repeated rows count one by one; those with the
    largest id all keep their lines.  A null id is smaller than any other.
    """
    spark = docs.sparkSession
    bound_text_batches(spark)
    ids = F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content")
    id_type = docs.schema[id_col].dataType.simpleString()
    path = scratch_path(spark, "line-hashes")
    docs.select(*ids, F.col(text_col).cast("binary").alias("text")).mapInArrow(
        partial(_distinct_hashes, length=length), f"id {id_type}, content long, high long, low long"
    ).write.parquet(path)
    hashes = spark.read.parquet(path)

    path = scratch_path(spark, "repeated-lines")
    hashes.groupBy("high", "low").agg(F.count("*").alias("count"), F.xxhash64(F.max("id")).alias("keeper")).where(
        F.col("count") >= documents
    ).write.parquet(path)
    repeated = spark.read.parquet(path)
    shard = F.pmod("high", F.lit(-(-repeated.count() // SHARD_LINES) or 1)).alias("shard")
    path = scratch_path(spark, "line-shards")
    (
        repeated.select(shard, "high", "low", "count", "keeper")
        .repartition("shard").sortWithinPartitions("shard")
        .mapInArrow(_shards, "shard long, " + ", ".join(f"{name} binary" for name in ARRAYS))
        .write.parquet(path)
    )
    shards = spark.read.parquet(path)

    probes = hashes.select(shard, F.xxhash64("id").alias("who"), "content", "high", "low")
    copies = probes.groupBy("shard").agg(F.ceil(F.count("*") / SHARD_PROBES).alias("copies"))
    asked = probes.join(F.broadcast(copies), "shard").withColumn("copy", F.pmod(F.xxhash64("who", "content"), "copies")).drop("copies")
    loaded = shards.join(copies, "shard").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))).drop("copies")
    drops = (
        asked.unionByName(loaded, allowMissingColumns=True)
        .repartition("shard", "copy")
        .sortWithinPartitions("shard", "copy", F.col("words").isNull())
        .mapInArrow(_probed, "who long, content long, high long, low long, count long")
        .groupBy("who", "content")
        .agg(F.collect_list(F.struct("high", "low")).alias("drop"), F.max("count").alias("widest"))
    )
    return (
        docs.select(*ids, F.col(text_col).cast("binary").alias("text"))
        .withColumn("who", F.xxhash64("id"))
        .join(drops, ["who", "content"], "left")
        .select("id", "text", "drop", "widest")
        .mapInArrow(partial(_without_lines, length=length), f"id {id_type}, text binary, lines long, dropped long, widest long")
        .withColumn("text", F.col("text").cast("string"))
    )


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document loses because another one keeps them, and a digest of the rest."""
    found = without_repeated_lines(read_table(spark, base_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.col("lines").alias("n_lines"), F.col("dropped").alias("n_dropped"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"), F.col("widest").alias("n_documents"),
    )
