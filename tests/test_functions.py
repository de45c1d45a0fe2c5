import random
import re

import pytest
from pyspark.sql import functions as F

from strandline.functions import (
    STOP_WORDS,
    kept_tokens,
    kmer_total,
    kmers,
    normalize_text,
    parse_bigint,
    parse_double,
    parse_flag,
    parse_int,
    tokens,
)


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_stop_words_are_the_127_english_words():
    assert len(STOP_WORDS) == 127 == len(set(STOP_WORDS))
    assert {"don", "s", "t", "the", "now"} <= set(STOP_WORDS)


def test_tokens_follow_python_word_runs(spark):
    lines = [
        "The cat, the CAT!",
        "Don't go; it isn't far",
        "snake_case well-known 3.14",
        "Café Straße cat",
        "to be or not to be",
        "İstanbul ΣΟΦΟΣ naïve café ﬁne 😀x ٣٤ 𝟙",
        "",
        "﻿Heading\twith spaces",
    ]
    rows = one_col(spark, lines).select(tokens("v").alias("t"), kept_tokens(tokens("v")).alias("k")).collect()
    for line, row in zip(lines, rows):
        expected = re.findall(r"\b\w+\b", line.lower())
        assert row["t"] == expected, line
        assert row["k"] == [w for w in expected if w not in set(STOP_WORDS)]
    assert rows[0]["k"] == ["cat", "cat"]
    assert rows[1]["k"] == ["go", "isn", "far"]
    assert rows[2]["k"] == ["snake_case", "well", "known", "3", "14"]
    assert rows[4]["k"] == []


def test_null_line_gives_no_tokens(spark):
    df = one_col(spark, [None]).select(F.explode(tokens("v")))
    assert df.count() == 0


@pytest.mark.parametrize(
    "line,expected",
    [
        ("abcabc", ["abc", "bca", "cab", "abc"]),
        ("aaaa", ["aaa", "aaa"]),
        ("ab", []),
        ("", []),
        ("A bc", ["A b", " bc"]),
        ("a😀bc", ["a😀b", "😀bc"]),
        ("a: b", ["a: ", ": b"]),
        ("x\ny\tz", ["x\ny", "\ny\t", "y\tz"]),
    ],
)
def test_kmers_are_raw_code_point_windows(spark, line, expected):
    row = one_col(spark, [line]).select(kmers("v", 3).alias("k"), kmer_total("v", 3).alias("n")).first()
    assert row["k"] == expected
    assert row["n"] == len(expected)


def test_kmer_count_matches_length_rule(spark):
    lines = ["", "a", "ab", "abc", "x" * 50, "é😀ü" * 7]
    for k in (1, 3, 21):
        rows = one_col(spark, lines).select(F.size(kmers("v", k)).alias("s"), kmer_total("v", k).alias("n")).collect()
        for line, row in zip(lines, rows):
            assert row["s"] == row["n"] == max(0, len(line) - k + 1)


def test_k_must_be_positive():
    with pytest.raises(ValueError):
        kmers("v", 0)


def test_number_parsing(spark):
    raw = ["1,234", "4,200,000,000", "1,5", " 12 ", "73.0", "1e3", "n/a", "", None, "-7", "+8", "1.", ".5", "abc", "0"]
    got = one_col(spark, raw).select(
        parse_int("v").alias("i"), parse_bigint("v").alias("b"), parse_double("v").alias("d")
    ).collect()
    expect = {
        "1,234": (1234, 1234, 1234.0),
        "4,200,000,000": (None, 4200000000, 4200000000.0),
        "1,5": (15, 15, 15.0),
        " 12 ": (12, 12, 12.0),
        "73.0": (None, None, 73.0),
        "1e3": (None, None, 1000.0),
        "n/a": (None, None, None),
        "": (None, None, None),
        None: (None, None, None),
        "-7": (-7, -7, -7.0),
        "+8": (8, 8, 8.0),
        "1.": (None, None, 1.0),
        ".5": (None, None, 0.5),
        "abc": (None, None, None),
        "0": (0, 0, 0.0),
    }
    for v, row in zip(raw, got):
        assert tuple(row) == expect[v], v


def test_flags_and_text(spark):
    flags = one_col(spark, [" TRUE ", "False", "1", "yes", None, "\ttrue"]).select(parse_flag("v")).collect()
    assert [r[0] for r in flags] == [1, 0, None, None, None, None]
    text = one_col(spark, ["  Hip-Hop ", "Pop\t", "\u00a0Jazz", None]).select(normalize_text("v")).collect()
    assert [r[0] for r in text] == ["hip-hop", "pop\t", "\u00a0jazz", None]
