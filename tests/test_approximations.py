import math

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows
from strandline.plans import music, stream_jobs
from strandline.plans.cleaning import typed_rows
from strandline.plans.specs import FILLED_METRICS, STREAMS


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_kmers_per_window_within_five_percent(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    got = {r["window_start"].replace(tzinfo=None): r["distinct_kmers"] for r in stream_jobs.approx_distinct_kmers_stream(spark, base).collect()}
    _, exact = duckdb_rows(
        base,
        """
        SELECT to_timestamp(floor(epoch_us(received_at) / 60000000) * 60) AS w,
               count(DISTINCT k) FILTER (WHERE k IS NOT NULL)
        FROM (SELECT received_at, unnest(CASE WHEN length(value) >= 3
                     THEN list_transform(range(1, length(value) - 1), lambda i: substring(value, i, 3))
                     ELSE [NULL] END) AS k FROM socket_lines)
        GROUP BY w
        """,
    )
    exact = {w.replace(tzinfo=None): n for w, n in exact}
    assert set(got) == set(exact)
    for w, n in exact.items():
        if n == 0:
            assert got[w] == 0
        else:
            assert abs(got[w] - n) <= 0.05 * n


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_genre_quartiles_are_observed_values_at_the_right_rank(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    quartiles = music.popularity_quantiles_by_genre(spark, base).collect()
    tracks = music.cleaned_tracks(spark, base).where(F.col("track_genre").isNotNull()).select("track_genre", "popularity").toPandas()
    for r in quartiles:
        values = sorted(tracks[tracks.track_genre == r["genre"]]["popularity"])
        n = len(values)
        assert r["tracks"] == n
        assert r["p25"] <= r["p50"] <= r["p75"]
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approximate_cleaning_only_fills_missing_cells(spark, data_root):
    base = f"{data_root}/sf0.01"
    approx = music.clean_streams_approx(spark, base).toPandas()
    # medians are taken over the deduplicated, dense, parsed rows
    typed, _ = typed_rows(music.raw_streams(spark, base), STREAMS)
    typed = typed.toPandas()
    report = {r["metric"]: r for r in music.median_fill_report(spark, base).collect()}
    for metric in FILLED_METRICS:
        m = report[metric]["median"]
        present = set(typed[metric].dropna().astype(float))
        for v in approx[metric]:
            assert v in present or v == m
        # the fill value is an observed value near the middle of the present values
        ordered = sorted(typed[metric].dropna().astype(float))
        if ordered:
            ranks = [i + 1 for i, x in enumerate(ordered) if x == m]
            assert ranks and min(abs(k - len(ordered) / 2) for k in ranks) <= 0.01 * len(ordered)
