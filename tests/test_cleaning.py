import random

import pytest
from pyspark.sql import functions as F

from strandline.operators.cleaning import drop_sparse_columns, drop_sparse_rows
from strandline.operators.quantiles import approx_medians, lower_medians
from strandline.plans.cleaning import clean_table, rejected_rows
from strandline.plans.music import chart_csv_roundtrip, raw_streams, raw_tracks, tracks_csv_roundtrip
from strandline.plans.specs import STREAM_EXPORT_COLUMNS, STREAMS, TRACK_EXPORT_COLUMNS, TRACKS


def _wide(spark, n_columns, present_counts):
    cols = [f"c{i}" for i in range(n_columns)]
    rows = [tuple("x" if j < p else None for j in range(n_columns)) for p in present_counts]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def test_sparse_rows_threshold_is_truncated(spark):
    assert drop_sparse_rows(_wide(spark, 21, [14, 13])).count() == 1
    assert drop_sparse_rows(_wide(spark, 29, [20, 19])).count() == 1
    # int(90 * 0.7) is 62, not 63
    assert drop_sparse_rows(_wide(spark, 90, [62, 61])).count() == 1


def test_sparse_columns_are_strict_and_skip_empty_tables(spark):
    df = spark.createDataFrame([("x" if i < 7 else None, "y" if i < 6 else None) for i in range(10)], "a string, b string")
    assert drop_sparse_columns(df).columns == ["a"]
    empty = spark.createDataFrame([], "a string, b string")
    assert drop_sparse_columns(empty).columns == ["a", "b"]


def _tracks(spark, rows):
    cols = list(TRACK_EXPORT_COLUMNS)
    full = []
    for i, over in enumerate(rows):
        base = {c: "1" for c in cols}
        base.update(row_index=i, track_id=f"t{i}", artists="A", album_name="B", track_name="C",
                    explicit="False", track_genre="pop", time_signature="4")
        base.update(over)
        full.append(tuple(base[c] for c in cols))
    schema = ", ".join(f"{c} {'bigint' if c == 'row_index' else 'string'}" for c in cols)
    return spark.createDataFrame(full, schema)


def test_track_ranges(spark):
    df = _tracks(spark, [
        {"duration_ms": "1", "popularity": "0"},
        {"duration_ms": "1", "popularity": "100"},
        {"duration_ms": "0", "popularity": "50"},
        {"duration_ms": "1", "popularity": "101"},
        {"duration_ms": "1", "popularity": None},
    ])
    out = clean_table(df, TRACKS).frame.orderBy("row_index").select("row_index").collect()
    assert [r[0] for r in out] == [0, 1]


def test_track_ranges_need_both_columns(spark):
    df = _tracks(spark, [{"popularity": "101"}]).drop("duration_ms")
    assert clean_table(df, TRACKS).frame.count() == 1


def test_dedup_before_normalizing_keeps_rows_made_equal(spark):
    df = _tracks(spark, [{"artists": "Abc"}, {"artists": "Abc"}, {"artists": "abc "}])
    df = df.withColumn("row_index", F.lit(1).cast("bigint")).withColumn("track_id", F.lit("t"))
    out = clean_table(df, TRACKS).frame.select("artists").collect()
    assert sorted(r[0] for r in out) == ["abc", "abc"]


def _streams(spark, popularity, extra=None):
    cols = list(STREAM_EXPORT_COLUMNS)
    rows = []
    for i, p in enumerate(popularity):
        base = {c: "5" for c in cols}
        base.update(track=f"T{i}", isrc=f"I{i}", spotify_popularity=p)
        if extra:
            base.update(extra(i))
        rows.append(tuple(base[c] for c in cols))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def test_lower_median_fill(spark):
    streams = ["1", "2", "3", "4", None]
    df = _streams(spark, ["10", "20", "30", "40", None], lambda i: {"spotify_streams": streams[i]})
    res = clean_table(df, STREAMS, median="exact")
    filled = res.frame.where(F.col("track") == "t4").first()
    # the lower median of 1, 2, 3, 4 is 2, not 2.5
    assert filled["spotify_streams"] == 2.0
    assert filled["spotify_popularity"] == 20.0
    assert res.report.medians["spotify_streams"].median == 2.0


def test_median_includes_invalid_values_and_filling_precedes_validation(spark):
    df = _streams(spark, ["10", "200", "300", None])
    res = clean_table(df, STREAMS, median="exact")
    assert res.report.medians["spotify_popularity"].median == 200.0
    assert [r[0] for r in res.frame.select("spotify_popularity").collect()] == [10.0]


def test_all_null_popularity_removes_every_row_and_keeps_columns(spark):
    df = _streams(spark, [None, None, None])
    res = clean_table(df, STREAMS, median="exact")
    assert res.frame.count() == 0
    assert len(res.frame.columns) == len(STREAM_EXPORT_COLUMNS)


def test_filled_sparse_metric_is_kept_but_empty_metric_dropped(spark):
    df = _streams(spark, [str(i) for i in range(10)], lambda i: {"tiktok_posts": "7" if i == 0 else None, "tiktok_likes": None})
    res = clean_table(df, STREAMS, median="exact")
    assert "tiktok_posts" in res.frame.columns
    assert "tiktok_likes" not in res.frame.columns


@pytest.mark.parametrize("max_candidates", [200_000, 50])
def test_lower_medians_match_sorting(spark, max_candidates):
    rng = random.Random(1)
    n = 4001
    hot = [7.0] * 1400
    values = {
        "a": [rng.gauss(0, 1) for _ in range(n)],
        "b": hot + [rng.uniform(0, 100) for _ in range(n - len(hot))],
        "c": [float(rng.randint(0, 5)) for _ in range(n)],
        "d": [None] * n,
        "e": [rng.choice([None, 1.0, 2.0, 3.0, 4.0]) for _ in range(n)],
    }
    rows = list(zip(*values.values()))
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in values)).repartition(7)
    got = lower_medians(df, list(values), max_candidates=max_candidates)
    for c, vals in values.items():
        present = sorted(v for v in vals if v is not None)
        if not present:
            assert got[c].median is None and got[c].non_null == 0
            continue
        assert got[c].non_null == len(present)
        assert got[c].median == present[(len(present) + 1) // 2 - 1], c


def test_approx_median_is_an_observed_value_near_the_middle(spark):
    rng = random.Random(2)
    vals = [rng.expovariate(1.0) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(5)
    m = approx_medians(df, ["x"], 0.01)["x"]
    ordered = sorted(vals)
    assert m.median in set(vals)
    rank = ordered.index(m.median) + 1
    assert abs(rank - len(vals) / 2) <= 0.01 * len(vals)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_every_raw_row_is_cleaned_or_rejected(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    for raw, spec, median in ((raw_tracks(spark, base), TRACKS, "approx"), (raw_streams(spark, base), STREAMS, "exact")):
        res = clean_table(raw, spec, median=median)
        rejected = rejected_rows(raw, spec, res.report.medians)
        reasons = {r["reason"]: r["count"] for r in rejected.groupBy("reason").count().collect()}
        assert res.report.final_rows + sum(reasons.values()) == raw.count()
        assert reasons.get("duplicate", 0) == res.report.loaded - res.report.after_dedup
        assert reasons.get("sparse", 0) == res.report.after_dedup - res.report.after_sparse_rows
        assert reasons.get("invalid", 0) == res.report.rejected
        # rejected rows are raw rows, unchanged
        assert rejected.drop("reason").exceptAll(raw).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_csv_roundtrip_is_lossless(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    for raw, back in ((raw_tracks(spark, base), tracks_csv_roundtrip(spark, base)), (raw_streams(spark, base), chart_csv_roundtrip(spark, base))):
        assert back.columns == raw.columns
        assert back.dtypes == raw.dtypes
        assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_titled_headers_are_cleaned_like_plain_ones(spark, data_root, workdir):
    from strandline.plans.music import run_clean_job
    from strandline.sources.csv import write_csv

    raw = raw_streams(spark, f"{data_root}/odd")
    write_csv(raw, f"{workdir}/plain")
    write_csv(raw.toDF(*[c.replace("_", " ").title() for c in raw.columns]), f"{workdir}/titled")
    for kind in ("plain", "titled"):
        run_clean_job(spark, f"{workdir}/{kind}", f"{workdir}/{kind}-out", STREAMS, median="exact")
    plain, titled = (spark.read.parquet(f"{workdir}/{kind}-out/cleaned_streams") for kind in ("plain", "titled"))
    assert plain.schema == titled.schema and plain.count() == titled.count() > 0
    assert plain.exceptAll(titled).count() == 0


def test_music_etl_writes_both_tables_and_reports(spark, data_root, workdir):
    from strandline.plans.music import run_music_etl, run_rejects_job
    from strandline.sources.csv import write_csv

    base = f"{data_root}/odd"
    write_csv(raw_tracks(spark, base), f"{workdir}/tracks")
    write_csv(raw_streams(spark, base), f"{workdir}/streams")
    tracks, streams = run_music_etl(spark, f"{workdir}/tracks", f"{workdir}/streams", f"{workdir}/out", median="exact")
    written = spark.read.parquet(f"{workdir}/out/cleaned_tracks")
    assert written.count() == tracks.final_rows and len(written.columns) == tracks.final_columns
    assert tracks.final_schema == written.schema.simpleString()
    assert spark.read.parquet(f"{workdir}/out/cleaned_streams").count() == streams.final_rows
    # a second run into the same folder leaves the finished tables as they are
    with pytest.raises(FileExistsError):
        run_music_etl(spark, f"{workdir}/tracks", f"{workdir}/streams", f"{workdir}/out")
    assert spark.read.parquet(f"{workdir}/out/cleaned_tracks").count() == tracks.final_rows
    rejected = spark.read.parquet(run_rejects_job(spark, f"{workdir}/tracks", f"{workdir}/out", TRACKS))
    assert rejected.count() + tracks.final_rows == tracks.loaded
