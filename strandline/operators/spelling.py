"""Corrections of misspelt words: more frequent words that are one letter away."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def suggestions(counts: DataFrame) -> DataFrame:
    """``(word, count, suggestion, suggestion_count)`` of the distinct words in ``(word, count)``.

    A suggestion comes from the word by inserting, removing or replacing one code point.  It is the
    most frequent of these words, ties going to the smallest, and more frequent than the word.

    Each word is listed by every place in it, as it is and without the letter at that place.  Two
    words are one letter apart if they have the same rest at the same place.  Such a group has at
    most one word for each letter of the alphabet, so no group grows with the corpus.
    """
    length = F.length("word")
    shorter = F.concat(F.expr("substring(word, 1, place)"), F.expr("substring(word, place + 2)"))
    forms = (
        counts.select("word", "count", F.explode(F.sequence(F.lit(0), length)).alias("place"))
        .select("word", "count", "place", F.explode(F.array("word", F.when(F.col("place") < length, shorter))).alias("rest"))
        .where("rest is not null")
    )
    alike = Window.partitionBy("place", "rest").orderBy(F.desc("count"), "word")
    best = F.struct((-F.col("first.count")).alias("order"), F.col("first.word").alias("word"))
    return (
        forms.withColumn("first", F.first(F.struct("word", "count")).over(alike))
        .where("first.count > count")
        .groupBy("word", "count").agg(F.min(best).alias("best"))
        .select("word", "count", F.col("best.word").alias("suggestion"), (-F.col("best.order")).alias("suggestion_count"))
    )
