"""Word statistics over a bag of text lines.

All operators take a DataFrame with a line column (``value`` by default) and return
DataFrames; tokenizing is ``regexp_extract_all`` + ``explode`` on the JVM, counting is a
hash aggregate with a map-side partial step, and top-k per group uses a window limit
that Spark applies before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.functions.text import STOP_WORDS, kept_tokens, tokens
from strandline.operators.frequent import frequent_items


def explode_words(
    lines: DataFrame,
    value_col: str = "value",
    keep: Sequence[str] = (),
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """One row per kept token occurrence: the ``keep`` columns plus ``word``."""
    words = lines.select(*keep, F.explode(kept_tokens(tokens(value_col), stop_words)).alias("word"))
    return words


def word_occurrences(
    lines: DataFrame,
    value_col: str = "value",
    keep: Sequence[str] = ("file_path", "line_no"),
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Every kept token with its 1-based position among all tokens of its line."""
    stops = list(stop_words)
    exploded = lines.select(*keep, F.posexplode(tokens(value_col)).alias("pos", "word"))
    if stops:
        exploded = exploded.where(~F.col("word").isin(stops))
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("position"), "word")


def count_words(words: DataFrame, key: str = "word") -> DataFrame:
    """``(key, count)`` for every distinct key (partial + final aggregation)."""
    return words.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def sort_by_frequency(counts: DataFrame, key: str = "word") -> DataFrame:
    """Largest count first, ties by key in code point order (a range-partitioned sort)."""
    return counts.orderBy(F.col("count").desc(), F.col(key).asc())


def word_counts(
    lines: DataFrame, value_col: str = "value", stop_words: Iterable[str] = STOP_WORDS
) -> DataFrame:
    """Sorted ``(word, count)`` over all lines, stop words removed."""
    return sort_by_frequency(count_words(explode_words(lines, value_col, stop_words=stop_words)))


def word_bigrams(
    lines: DataFrame, value_col: str = "value", stop_words: Iterable[str] = STOP_WORDS
) -> DataFrame:
    """``(first, second, count)`` of adjacent kept words within a line."""
    kept = kept_tokens(tokens(value_col), stop_words)
    pairs = lines.select(kept.alias("w")).select(
        F.explode(F.arrays_zip(F.col("w"), F.slice("w", 2, F.size("w"))).alias("p")).alias("p")
    )
    pairs = pairs.select(
        F.col("p").getField("w").alias("first"), F.col("p").getField("1").alias("second")
    )
    return (
        pairs.where(F.col("second").isNotNull())
        .groupBy("first", "second")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_words_per_group(
    lines: DataFrame,
    group_col: str = "file_path",
    n: int = 10,
    value_col: str = "value",
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """The ``n`` most frequent kept words of each group, ranked 1..n."""
    counts = explode_words(lines, value_col, keep=[group_col], stop_words=stop_words).groupBy(
        group_col, "word"
    ).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(group_col).orderBy(F.col("count").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(group_col, F.col("rank").cast("int").alias("rank"), "word", "count")


def word_file_frequency(
    lines: DataFrame,
    group_col: str = "file_path",
    value_col: str = "value",
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Per kept word: how many groups (files) contain it and its total count."""
    per_file = (
        explode_words(lines, value_col, keep=[group_col], stop_words=stop_words)
        .groupBy("word", group_col)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").cast("bigint").alias("count")
    )


def approx_distinct_words(
    lines: DataFrame,
    group_col: str = "file_path",
    value_col: str = "value",
    relative_sd: float = 0.01,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """HyperLogLog++ estimate of distinct kept words per group plus an overall row.

    The overall row has a NULL group.  Groups without kept words get an exact 0.  With
    ``relative_sd=0.01`` a 5% error is more than four standard errors away.
    """
    words = explode_words(lines, value_col, keep=[group_col], stop_words=stop_words)
    estimates = words.rollup(group_col).agg(
        F.approx_count_distinct("word", relative_sd).alias("distinct_words")
    )
    groups = lines.select(group_col).distinct().unionByName(
        lines.sparkSession.range(1).select(F.lit(None).cast("string").alias(group_col))
    )
    joined = groups.join(
        estimates.withColumnRenamed(group_col, "_g"),
        groups[group_col].eqNullSafe(F.col("_g")),
        "left",
    )
    return joined.select(
        group_col, F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words")
    )


def frequent_words(
    lines: DataFrame,
    support: float = 0.001,
    value_col: str = "value",
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Words holding at least ``support`` of all kept tokens, with their counts."""
    words = explode_words(lines, value_col, stop_words=stop_words)
    return frequent_items(words, "word", support)
