"""Token totals by source, language and tokenizer version, kept current by signed changes.

A batch of changes inserts counts (+), deletes them (-), or revises them (- old, + new).
Only the batch's sums by group are stored.  A batch counts once its commit is recorded;
if it is sent again, the totals go by its first commit, so retries change nothing.
"""

from __future__ import annotations

import base64
import os
import time
import uuid
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ["source", "lang", "tokenizer"]
DELTAS = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"
COMMITS = "batch string, attempt string, committed long"
#: How the byte-level tokenizers split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens of a text under the byte-level vocabulary in a rank file.

    Each executor reads the file at ``vocabulary``.  Null texts have 0 tokens.
    """
    def counts(texts: pa.Array) -> pa.Array:
        encode = _encoding(vocabulary).encode_ordinary
        return pa.array([len(encode(text.as_py() or "")) for text in texts], pa.int64())

    return F.arrow_udf(counts, "long")(text)


def commit_changes(changes: DataFrame, root: str, batch: str) -> None:
    """Add a batch of ``(source, lang, tokenizer, sign, tokens)`` to the totals below ``root``.

    ``sign`` is 1 for a count that comes in and -1 for one that goes, or the like for several
    equal ones at once; null counts are 0.
    Nothing below ``root`` is ever replaced.
    """
    spark = changes.sparkSession
    attempt = uuid.uuid4().hex
    (
        changes.groupBy(*GROUP)
        .agg(F.coalesce(F.sum("sign"), F.lit(0)).alias("documents"), F.coalesce(F.sum(F.col("sign") * F.col("tokens")), F.lit(0)).alias("tokens"))
        .withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)})
        .write.mode("append").parquet(f"{root}/deltas")
    )
    spark.createDataFrame([(batch, attempt, time.time_ns())], COMMITS).coalesce(1).write.mode("append").parquet(f"{root}/commits")


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """``(source, lang, tokenizer, documents, tokens)`` over all committed batches."""
    first = (
        spark.read.schema(COMMITS).parquet(f"{root}/commits")
        .groupBy("batch").agg(F.min(F.struct("committed", "attempt"))["attempt"].alias("attempt"))
    )
    return (
        spark.read.schema(DELTAS).parquet(f"{root}/deltas")
        .join(first, ["batch", "attempt"], "left_semi")
        .groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents != 0 or tokens != 0")
    )
