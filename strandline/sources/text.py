"""Text files in and formatted text lines out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """All lines of the given text files (or folders) as one bag of ``value`` rows."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths)


def write_lines(df: DataFrame, line: F.Column, path: str, mode: str = "errorifexists") -> None:
    """Write one formatted text line per row, keeping the row order of ``df``.

    The default mode fails if ``path`` exists, so a finished result is never overwritten.
    """
    df.select(line.alias("value")).write.mode(mode).text(path)


def pair_line(key: str, count: str = "count") -> F.Column:
    """``('word', 3)``: a key and its count as a Python tuple literal."""
    return F.format_string("('%s', %d)", F.col(key), F.col(count))


def read_pair_lines(spark: SparkSession, path: str, key: str = "word") -> DataFrame:
    """Parse ``('word', 3)`` lines back into ``(key, count)``."""
    lines = spark.read.text(path)
    m = r"^\('(.*)', (-?[0-9]+)\)$"
    return lines.select(
        F.regexp_extract("value", m, 1).alias(key),
        F.regexp_extract("value", m, 2).cast("bigint").alias("count"),
    )


def kmer_line(key: str = "kmer", count: str = "count") -> F.Column:
    """``kmer: count``; a k-mer may itself contain ': ', so readers split from the right."""
    return F.format_string("%s: %d", F.col(key), F.col(count))
