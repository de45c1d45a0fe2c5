"""Column expressions: tokenizing, k-mers, number parsing and text normalization."""

from strandline.functions.text import (
    STOP_WORDS,
    WORD_PATTERN,
    code_points,
    kept_tokens,
    kmer_total,
    kmers,
    tokens,
)
from strandline.functions.parsing import (
    normalize_text,
    parse_bigint,
    parse_double,
    parse_flag,
    parse_int,
    strip_thousands,
)

__all__ = [
    "STOP_WORDS",
    "WORD_PATTERN",
    "code_points",
    "kept_tokens",
    "kmer_total",
    "kmers",
    "tokens",
    "normalize_text",
    "parse_bigint",
    "parse_double",
    "parse_flag",
    "parse_int",
    "strip_thousands",
]
