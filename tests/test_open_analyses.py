import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from strandline.operators.analysis import log_scaled_metrics, release_year, upsert_by_key, with_rank
from strandline.plans import music
from strandline.plans.cleaning import clean_table, parse_table
from strandline.plans.specs import STREAMS
from strandline.plans.specs import LARGE_METRICS
from strandline.sources.streams import socket_line_stream


def test_log_scaling_matches_pandas(spark):
    rows = [("a", 10.0, 1.0), ("b", 1000.0, None), ("c", 0.0, 5.0), ("d", 99999.0, 5.0)]
    df = spark.createDataFrame(rows, "isrc string, m1 double, m2 double")
    got = log_scaled_metrics(df, ["m1", "m2"], keys=("isrc",)).toPandas()
    for metric in ("m1", "m2"):
        raw = pd.Series({r[0]: r[1 if metric == "m1" else 2] for r in rows}, dtype="float64")
        logs = (1 + raw.clip(lower=0)).apply(math.log10)
        z = (logs - logs.mean()) / logs.std(ddof=0)
        scaled = (logs - logs.min()) / (logs.max() - logs.min())
        part = got[got.metric == metric].set_index("isrc")
        for key in raw.index:
            if pd.isna(raw[key]):
                assert pd.isna(part.loc[key, "z_score"])
                continue
            assert math.isclose(part.loc[key, "z_score"], z[key], rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(part.loc[key, "scaled"], scaled[key], rel_tol=1e-9, abs_tol=1e-12)


def test_recency_adjustment_centres_each_year(spark, data_root):
    out = music.recency_adjusted_popularity(spark, f"{data_root}/sf0.01").toPandas()
    overall = out["spotify_popularity"].mean()
    dated = out[out.release_year.notna()]
    for _, grp in dated.groupby("release_year"):
        assert math.isclose(grp["adjusted_popularity"].mean(), overall, rel_tol=1e-9)
    undated = out[out.release_year.isna()]
    assert (undated["adjusted_popularity"] == undated["spotify_popularity"]).all()


def test_artist_selection_ranks_by_score(spark, data_root):
    out = music.artist_selection_score(spark, f"{data_root}/sf0.01").toPandas()
    assert list(out["rank"]) == list(range(1, len(out) + 1))
    expected = out.sort_values(["score", "artist"], ascending=[False, True])["artist"].tolist()
    assert out.sort_values("rank")["artist"].tolist() == expected
    assert out["artist"].is_unique


def test_global_rank_spans_partitions(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(9)
    ranked = with_rank(df, [F.col("v").desc()]).collect()
    assert [r["rank"] for r in ranked] == list(range(1, 1001))
    assert [r["v"] for r in ranked] == list(range(999, -1, -1))


def test_upsert_replaces_rows_of_incoming_keys(spark):
    current = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3), (None, 4)], "isrc string, v int")
    incoming = spark.createDataFrame([("A", 9), ("C", 5)], "isrc string, v int")
    merged = sorted(((r["isrc"], r["v"]) for r in upsert_by_key(current, incoming, "isrc").collect()), key=repr)
    assert merged == sorted([("A", 9), ("B", 3), ("C", 5), (None, 4)], key=repr)
    # the merge of the same export twice is the export itself
    again = upsert_by_key(incoming, incoming, "isrc")
    assert sorted(tuple(r) for r in again.collect()) == [("A", 9), ("C", 5)]


def test_chart_exports_merge_in_order(spark, data_root, workdir):
    raw = music.raw_streams(spark, f"{data_root}/odd")
    first, second = raw.where(F.col("isrc") < "M"), raw.where(F.col("isrc") >= "H")
    table = music.merge_chart_exports(spark, [first, second], f"{workdir}/chart")
    older = clean_table(first, STREAMS, median="exact").frame
    newer = clean_table(second, STREAMS, median="exact").frame
    shared = [c for c in table.columns if c in older.columns and c in newer.columns]
    rows = lambda df: sorted(map(tuple, df.select(*shared).collect()), key=repr)
    new_codes = newer.select("isrc").distinct()
    assert rows(table.join(new_codes, "isrc", "left_semi")) == rows(newer)
    assert rows(table.join(new_codes, "isrc", "left_anti")) == rows(older.join(new_codes, "isrc", "left_anti"))


def test_socket_reader_declares_a_line_stream(spark):
    lines = socket_line_stream(spark, "localhost", 9999)
    assert lines.isStreaming
    assert lines.columns == ["received_at", "value"]


def test_large_metrics_are_eleven():
    assert len(LARGE_METRICS) == 11 == len(set(LARGE_METRICS))


def test_release_year_needs_the_whole_text(spark):
    dates = spark.createDataFrame([("1/2/2020",), ("1/2/2020\n",), ("01/02/202",), (None,)], "d string")
    assert [r[0] for r in dates.select(release_year(F.col("d"))).collect()] == [2020, None, None, None]


def test_tiktok_excess_equals_numpy(spark, data_root):
    base = f"{data_root}/odd"
    names = ["tiktok_views", "spotify_streams", "youtube_views"]
    raw = spark.read.parquet(f"{base}/top_streamed.parquet").dropDuplicates().dropna(thresh=20)
    rows = parse_table(raw, STREAMS).toPandas().dropna(subset=names)
    rows = rows[(rows[names] >= 0).all(axis=1)]
    logs = np.log10(1 + rows[names].astype(float).to_numpy())
    others = np.column_stack([np.ones(len(logs)), logs[:, 1:]])
    excess = logs[:, 0] - others @ np.linalg.lstsq(others, logs[:, 0])[0]
    found = sorted((r.isrc, r.tiktok_views, r.excess) for r in music.tiktok_excess(spark, base).collect())
    want = sorted(zip(rows.isrc, rows.tiktok_views.astype(int), excess))
    assert len(found) == len(want) > 50 and all(a[:2] == b[:2] and abs(a[2] - b[2]) < 2e-6 for a, b in zip(found, want))
