import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strandline.functions.text import STOP_WORDS
from strandline.operators import words as word_ops
from strandline.operators.frequent import frequent_items
from strandline.plans.text_jobs import run_word_count_job
from strandline.sources.text import read_pair_lines

FIXTURE_LINES = [
    "The cat, the CAT!",
    "Don't go; it isn't far",
    "snake_case well-known 3.14",
    "Café Straße cat",
    "to be or not to be",
    "",
]


def _lines(spark, values, path="f.txt"):
    return spark.createDataFrame([(path, i + 1, v) for i, v in enumerate(values)], "file_path string, line_no bigint, value string")


def _python_tokens(line):
    return [w for w in re.findall(r"\b\w+\b", line.lower()) if w not in set(STOP_WORDS)]


def test_word_counts_fixture(spark):
    counts = word_ops.word_counts(_lines(spark, FIXTURE_LINES + [None])).collect()
    assert counts[0]["word"] == "cat" and counts[0]["count"] == 3
    assert len(counts) == 11 and all(r["count"] == 1 for r in counts[1:])
    assert [r["word"] for r in counts[1:]] == sorted(r["word"] for r in counts[1:])


def test_word_count_job_writes_lines_and_refuses_to_overwrite(spark, workdir):
    src = os.path.join(workdir, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("\n".join(FIXTURE_LINES[:3]) + "\n")
    with open(os.path.join(src, "b.txt"), "w") as f:
        f.write("\n".join(FIXTURE_LINES[3:]) + "\n")
    open(os.path.join(src, "empty.txt"), "w").close()
    out = os.path.join(workdir, "out")
    run_word_count_job(spark, [src], out)
    first = sorted(p for p in os.listdir(out) if p.startswith("part-"))[0]
    assert open(os.path.join(out, first)).readline().rstrip("\n") == "('cat', 3)"
    back = {r["word"]: r["count"] for r in read_pair_lines(spark, out).collect()}
    assert back["cat"] == 3 and sum(back.values()) == 13
    with pytest.raises(Exception):
        run_word_count_job(spark, [src], out)


def test_occurrence_positions_count_stop_words(spark):
    rows = word_ops.word_occurrences(_lines(spark, ["The cat and the dog", "a"])).collect()
    assert [(r["line_no"], r["position"], r["word"]) for r in rows] == [(1, 2, "cat"), (1, 5, "dog")]


def test_bigrams_skip_stop_words_and_stay_in_line(spark):
    rows = word_ops.word_bigrams(_lines(spark, ["red and blue red and blue", "blue", "green"])).collect()
    got = {(r["first"], r["second"]): r["count"] for r in rows}
    assert got == {("red", "blue"): 2, ("blue", "red"): 1}


def test_top_words_per_file_exact_ranks(spark):
    df = _lines(spark, ["b a c b d", "c"], "x")
    rows = word_ops.top_words_per_group(df, "file_path", 3).orderBy("rank").collect()
    # 'a' is a stop word; c and b tie at 2 and are ordered by word
    assert [(r["rank"], r["word"], r["count"]) for r in rows] == [(1, "b", 2), (2, "c", 2), (3, "d", 1)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_distinct_words_within_five_percent(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    lines = spark.read.parquet(f"{base}/corpus_lines.parquet")
    est = {r["file_path"]: r["distinct_words"] for r in word_ops.approx_distinct_words(lines).collect()}
    table = pq.read_table(f"{base}/corpus_lines.parquet").to_pandas()
    exact, overall = {}, set()
    for path, value in zip(table["file_path"], table["value"]):
        words = set(_python_tokens(value))
        exact.setdefault(path, set()).update(words)
        overall |= words
    exact[None] = overall
    assert set(est) == set(exact)
    for k, words in exact.items():
        if not words:
            assert est[k] == 0
        else:
            assert abs(est[k] - len(words)) <= 0.05 * len(words), k


@pytest.mark.parametrize("support", [0.001, 0.01])
def test_frequent_items_match_brute_force(spark, data_root, support):
    base = f"{data_root}/odd"
    lines = spark.read.parquet(f"{base}/corpus_lines.parquet").repartition(6)
    got = {r["word"]: r["count"] for r in word_ops.frequent_words(lines, support).collect()}
    table = pq.read_table(f"{base}/corpus_lines.parquet").column("value").to_pylist()
    counts = Counter(w for v in table for w in _python_tokens(v))
    n = sum(counts.values())
    assert got == {w: c for w, c in counts.items() if c >= support * n}


def test_frequent_items_with_one_hot_value(spark):
    rows = [("hot",)] * 3000 + [(f"w{i}",) for i in range(6000)] + [("warm",)] * 12
    df = spark.createDataFrame(rows, "item string").repartition(5)
    got = {r["item"]: r["count"] for r in frequent_items(df, "item", 0.001).collect()}
    assert got == {"hot": 3000, "warm": 12}
