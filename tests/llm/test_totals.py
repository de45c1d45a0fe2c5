"""Source mixing, token totals and the whole pipeline."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from strandline.llm import mixing
from strandline.llm.mixing import mixed_documents, pivotal
from strandline.llm.token_totals import commit_changes, token_count, token_totals


def test_pivotal_rounding_keeps_words_and_shares():
    rng = np.random.default_rng(1)
    sizes, shares, taken = rng.integers(1, 900, 100).astype(float), np.full(100, 0.37), np.zeros(100)
    for _ in range(3000):
        rounded = pivotal(shares, sizes, rng.random(100))
        assert abs(rounded @ sizes - shares @ sizes) < 1e-6
        assert ((rounded > 0) & (rounded < 1)).sum() <= 1
        taken += rounded
    assert np.abs(taken / 3000 - 0.37).max() < 0.06


@pytest.mark.parametrize("leaf", [4000, 7])
def test_mixture_meets_targets(spark, monkeypatch, leaf):
    monkeypatch.setattr(mixing, "LEAF_ROWS", leaf)
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    rows = [(i, "w " * (1 + i % 9), ["a", "b", "c", None][i % 4 if i % 3 else 0]) for i in range(900)]
    rows += [(1000, None, "a"), (1001, "", "empty"), (None, "w w", "b"), (None, "w w", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixed_documents(docs).collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 2 for r in found)
    sizes = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in ("a", "b", "c", "empty", None)}
    weight = dict(zip(("a", "b", "c", "empty", None), (5, 2, 1, 5, 2)))
    left, open_ = 1.5 * sum(sizes.values()), dict(weight)
    targets = {}
    while over := [s for s in open_ if left * open_[s] / sum(open_.values()) > 2 * sizes[s]]:
        targets |= {s: 2.0 * sizes[s] for s in over}
        left = 1.5 * sum(sizes.values()) - sum(targets.values())
        open_ = {s: w for s, w in open_.items() if s not in over}
    targets |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    for source, target in targets.items():
        own = [r for r in found if r.source == source]
        assert abs(own[0].target - target) < 1e-6
        assert abs(sum(r.copies * r.size for r in own) - target) <= 9
    again = mixed_documents(docs.repartition(3)).collect()
    assert sorted(found, key=str) == sorted(again, key=str)
    assert mixed_documents(docs.limit(0)).count() == 0


def test_repeated_rows_are_drawn_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(mixing, "COPIES", 6)
    rows = [(i, "w " * (1 + i % 5), "ab"[i % 2]) for i in range(40)] * 20
    found = mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == len(rows)
    for source in "ab":
        own = [r for r in found if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 5


def test_totals_follow_signed_changes_and_ignore_retries(spark, workdir):
    def batch(*rows):
        return spark.createDataFrame(rows, "source string, lang string, tokenizer string, sign int, tokens long")

    insert = batch(("a", "en", "v1", 1, 10), ("a", "en", "v1", 1, 5), (None, None, "v1", 1, None), ("b", "en", "v1", 1, 7))
    commit_changes(insert, workdir, "1")
    commit_changes(insert, workdir, "1")
    commit_changes(batch(("a", "en", "v1", -1, 5), ("a", "en", "v1", 1, 6), ("b", "en", "v1", -1, 7)), workdir, "2")
    commit_changes(insert.limit(0), workdir, "3")
    insert.selectExpr("source", "lang", "tokenizer", "1L documents", "99L tokens", "'4' batch", "'x' attempt").write.mode("append").parquet(f"{workdir}/deltas")
    totals = {tuple(r) for r in token_totals(spark, workdir).collect()}
    assert totals == {("a", "en", "v1", 2, 16), (None, None, "v1", 1, 0)}


def test_token_count(texts):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no vocabulary files")
    rows = texts([(1, "the the the"), (2, None), (3, "")])
    assert dict(rows.select("doc_id", token_count(F.col("text"), f"{folder}/byte_bpe_50k.tiktoken")).collect()) == {1: 3, 2: 0, 3: 0}


def test_pipeline_on_odd_rows(spark, texts, workdir):
    import corpus_pipeline

    item = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    rows = [(i, f"{i} alpha{i} beta{i} gamma{i} delta{i} mail{i}@example.org") for i in range(20)]
    rows += [(50, rows[3][1]), (51, f"so {item} it goes"), (None, "no id here at all"), (None, None), (52, ""), (3, rows[3][1])]
    docs = texts(rows)
    docs.write.parquet(f"{workdir}/documents.parquet")
    kept = corpus_pipeline.run(spark, workdir).collect()
    ids = [r.doc_id for r in kept]
    assert len(ids) == len(set(ids)) and not {50, 51, 52} & set(ids)
    assert all("@" not in r.text and r.n_chars == len(r.text) and r.copies in (1, 2) and r.key == "x" for r in kept)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), workdir).count() == 0, name
        if name != "source mix":
            assert stage(spark, docs, workdir).columns == docs.columns
