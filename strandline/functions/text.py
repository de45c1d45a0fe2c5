"""Tokens and k-mers as JVM-side column expressions (no Python UDF).

Tokens follow Python's ``\\b\\w+\\b`` on a lower-cased line: maximal runs of Unicode
letters, Unicode number characters and ``_``.  Everything else separates, including
apostrophes, hyphens, combining marks and emoji.  K-mers are raw substrings of ``k``
code points at every start position of one line.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 127 English stop words removed by the word counters, in their customary order.
STOP_WORDS: tuple[str, ...] = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its", "itself",
    "they", "them", "their", "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as",
    "until", "while", "of", "at", "by", "for", "with", "about", "against", "between", "into", "through",
    "during", "before", "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off",
    "over", "under", "again", "further", "then", "once", "here", "there", "when", "where", "why", "how",
    "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don", "should",
    "now",
)

# A word: a maximal run of Unicode letters, Unicode numbers and the underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """All tokens of a line, lower-cased with full Unicode rules, in order (array<string>)."""
    return F.regexp_extract_all(F.lower(_col(line)), F.lit(WORD_PATTERN), 0)


def kept_tokens(token_array: Column, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """The tokens of an array that are not stop words; repeats and order are kept."""
    words = list(stop_words)
    if not words:
        return token_array
    return F.filter(token_array, lambda t: ~t.isin(words))


def _kmer_pattern(k: int) -> str:
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
    # A lookahead captures k code points at each position; the trailing '.' advances the
    # match by one whole code point, so surrogate pairs are never split.
    return "(?s)(?=(.{%d}))." % k


def kmers(line: Column | str, k: int = 3) -> Column:
    """All ``len - k + 1`` overlapping k-mers of a line (none if shorter than k)."""
    return F.regexp_extract_all(_col(line), F.lit(_kmer_pattern(k)), 1)


def code_points(line: Column | str) -> Column:
    """Number of Unicode code points of a string."""
    return F.length(_col(line))


def kmer_total(line: Column | str, k: int = 3) -> Column:
    """How many k-mers a line yields: ``max(0, n - k + 1)`` for n code points."""
    _kmer_pattern(k)
    return F.greatest(F.length(_col(line)) - F.lit(k - 1), F.lit(0)).cast("bigint")
