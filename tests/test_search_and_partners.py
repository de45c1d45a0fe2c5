"""The search index, the network of artists and the data quality report."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strandline.operators import partners
from strandline.operators.partners import influence, partner_links
from strandline.operators.profiling import data_quality
from strandline.operators.search import files_with, word_weights, write_index
from strandline.plans import music
from strandline.plans.specs import TRACK_EXPORT_COLUMNS, TRACKS


def test_lookup_reads_one_folder(spark, workdir):
    lines = [("a", 1, "Red fish, blue fish"), ("a", 5, "blue"), ("b", 1, "red"), ("c", 1, ""), ("b", 2, "the RED")]
    write_index(word_weights(spark.createDataFrame(lines, "file_path string, line_no long, value string")), f"{workdir}/index")
    found = files_with(spark, f"{workdir}/index", "Red")
    rows = [(r.file_path, r["count"], r.first_line, round(r.weight, 9)) for r in found.collect()]
    assert rows == [("b", 2, 1, round(math.log(1.5), 9)), ("a", 1, 1, round(math.log(1.5) / 5, 9))]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(word,red)" in plan
    assert files_with(spark, f"{workdir}/index", "green").count() == 0


@pytest.mark.parametrize("limit", [100_000, 7])
def test_influence_equals_a_direct_solution(spark, monkeypatch, limit):
    monkeypatch.setattr(partners, "SLICE", limit)
    teams = [f"star; fan {i}" for i in range(120)] + ["a;b;c", " c ;d;;", "d;a", "x;y", "alone", "alone;alone", "x;y", None, ""]
    links = partner_links(spark.createDataFrame([(t,) for t in teams], "artists string"))
    pairs = links.collect()
    names = sorted({r.artist for r in pairs})
    assert "alone" not in names and len(pairs) == len(set(pairs))
    step = np.zeros((len(names),) * 2)
    for r in pairs:
        step[names.index(r.partner), names.index(r.artist)] = 1
    degrees = step.sum(axis=0)
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * step / degrees, np.full(len(names), 0.15 / len(names)))
    found = {r.artist: r for r in influence(links).collect()}
    assert sorted(found) == names
    for name, degree, value in zip(names, degrees, want):
        assert found[name].partners == degree and abs(found[name].influence / value - 1) < 1e-3
    assert influence(links.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_data_quality_report(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    report = {(r.table_name, r.column_name): r for r in music.data_quality_report(spark, base).collect()}
    assert len(report) == 50
    for table, typed, cleaned in (
        ("track_catalog", music.typed_tracks(spark, base), music.cleaned_tracks(spark, base)),
        ("top_streamed", music.typed_streams(spark, base), music.cleaned_streams(spark, base)),
    ):
        raw = spark.read.parquet(f"{base}/{table}.parquet").toPandas()
        typed, cleaned = typed.toPandas(), cleaned.toPandas()
        for name in raw.columns:
            row = report[table, name]
            assert math.isclose(row.raw_share, raw[name].notna().mean())
            assert row.cleaned_share == (pytest.approx(cleaned[name].notna().mean()) if name in cleaned else None)
            # rows of both tables come in the same order from one small file
            lost = raw[name][raw[name].notna() & typed[name].isna()].value_counts()
            assert row.unreadable == lost.sum(), name
            best = min(lost.items(), key=lambda item: (-item[1], item[0]))[0] if len(lost) else None
            assert row.commonest_unreadable == best


def test_data_quality_without_rows(spark):
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in TRACK_EXPORT_COLUMNS))
    rows = data_quality(empty, TRACKS.parser, empty.drop("key"), "t").collect()
    assert len(rows) == 21 and all(r.raw_share is None and r.cleaned_share is None and r.unreadable == 0 for r in rows)
    assert data_quality(empty.withColumn("key", F.lit(1)), TRACKS.parser, empty, "t").count() == 21
