"""Summaries of cleaned music tables: artists, genres, platforms and charts.

Each analysis is one aggregate plan (with map-side partial aggregation) or an
aggregate followed by a join of two already-aggregated sides, so hot artists or
genres are collapsed before any shuffle.  Top-k per group uses ``row_number() <= k``,
which Spark plans with a partial group limit before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.session import reliable_checkpoint

from strandline.operators.cleaning import q


def _stack(wide: DataFrame, entries: Sequence[tuple[str, dict[str, str]]], name: str = "metric") -> DataFrame:
    """Turn one wide row into one row per entry: ``(name, fields...)``."""
    structs = [
        F.struct(F.lit(label).alias(name), *[F.col(src).alias(dst) for dst, src in fields.items()])
        for label, fields in entries
    ]
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def artist_means(tracks: DataFrame, artist_col: str = "artists", value_col: str = "popularity") -> DataFrame:
    """Per artist string (NULL left out): number of rows and mean of ``value_col``."""
    return (
        tracks.where(q(artist_col).isNotNull())
        .groupBy(q(artist_col).alias("artist"))
        .agg(F.count(F.lit(1)).alias("tracks"), F.avg(value_col).alias("mean_popularity"))
    )


def popularity_histogram(tracks: DataFrame, bins: int = 10, top: float = 100.0) -> DataFrame:
    """Artists by mean popularity in equal bins over [0, top]; ``top`` goes in the last bin."""
    width = top / bins
    means = artist_means(tracks)
    binned = means.select(
        F.least(F.floor(F.col("mean_popularity") / F.lit(width)), F.lit(bins - 1)).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("artists"))
    spark = tracks.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("bin") * F.lit(width)).cast("int").alias("lower"),
            ((F.col("bin") + 1) * F.lit(width)).cast("int").alias("upper"),
            F.coalesce("artists", F.lit(0)).cast("bigint").alias("artists"),
        )
    )


def popular_artists(tracks: DataFrame, threshold: float = 70.0) -> DataFrame:
    """Artists whose mean popularity is strictly above ``threshold``."""
    return artist_means(tracks).where(F.col("mean_popularity") > threshold).select(
        "artist", "mean_popularity", "tracks"
    )


def _by_genre(tracks: DataFrame, genre_col: str = "track_genre"):
    return tracks.where(q(genre_col).isNotNull()).groupBy(q(genre_col).alias("genre"))


def genre_popularity(tracks: DataFrame) -> DataFrame:
    """Genres by mean popularity, highest first (ties by genre)."""
    return (
        _by_genre(tracks)
        .agg(F.count(F.lit(1)).alias("tracks"), F.avg("popularity").alias("mean_popularity"))
        .orderBy(F.col("mean_popularity").desc(), F.col("genre").asc())
    )


def audio_profile_by_genre(tracks: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per genre: rows and the mean of each feature over its non-NULL values."""
    return _by_genre(tracks).agg(
        F.count(F.lit(1)).alias("tracks"), *[F.avg(q(f)).alias(f) for f in features]
    )


def explicit_share_by_genre(tracks: DataFrame) -> DataFrame:
    """Per genre: rows, rows with a known flag, explicit rows and their share."""
    agg = _by_genre(tracks).agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count("explicit").alias("known"),
        F.count_if(F.col("explicit") == 1).alias("explicit_tracks"),
    )
    return agg.withColumn(
        "share", F.try_divide(F.col("explicit_tracks").cast("double"), F.col("known").cast("double"))
    )


def popularity_quantiles_by_genre(tracks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of popularity per genre (observed values)."""
    agg = _by_genre(tracks).agg(
        F.count(F.lit(1)).alias("tracks"),
        F.percentile_approx("popularity", [0.25, 0.5, 0.75], accuracy).alias("p"),
    )
    return agg.select(
        "genre",
        "tracks",
        F.col("p")[0].cast("int").alias("p25"),
        F.col("p")[1].cast("int").alias("p50"),
        F.col("p")[2].cast("int").alias("p75"),
    )


def top_tracks_per_genre(tracks: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most popular distinct tracks of each genre.

    A track listed several times in a genre is represented by its smallest row_index.
    """
    reps = (
        tracks.where(F.col("track_genre").isNotNull())
        .groupBy(F.col("track_genre").alias("genre"), "track_id")
        .agg(
            F.min_by(
                F.struct("track_name", "artists", "popularity"), F.col("row_index")
            ).alias("r")
        )
        .select("genre", "track_id", "r.*")
    )
    w = Window.partitionBy("genre").orderBy(F.col("popularity").desc(), F.col("track_id").asc_nulls_last())
    return (
        reps.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("genre", F.col("rank").cast("int").alias("rank"), "track_id", "track_name", "artists", "popularity")
    )


def top_rows_by_metric(streams: DataFrame, metrics: Sequence[str], n: int = 10) -> DataFrame:
    """For each metric, the ``n`` rows with the largest value.

    Ties go by isrc, then chart rank (missing last), then track and artist.
    """
    long = streams.select(
        "isrc",
        "track",
        "artist",
        "all_time_rank",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), q(m).cast("double").alias("value")) for m in metrics])
        ).alias("s"),
    ).select("s.metric", "isrc", "track", "artist", "all_time_rank", "s.value")
    w = Window.partitionBy("metric").orderBy(
        F.col("value").desc_nulls_last(),
        F.col("isrc").asc(),
        F.col("all_time_rank").asc_nulls_last(),
        F.col("track").asc_nulls_last(),
        F.col("artist").asc_nulls_last(),
    )
    return (
        long.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("metric", F.col("rank").cast("int").alias("rank"), "isrc", "track", "artist", "value")
    )


def metric_totals(streams: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Sum of each metric over all rows."""
    wide = streams.agg(*[F.sum(q(m).cast("double")).alias(f"t{i}") for i, m in enumerate(metrics)])
    return _stack(wide, [(m, {"total": f"t{i}"}) for i, m in enumerate(metrics)])


def metric_summary(streams: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Rows, mean, population standard deviation, min and max of each metric."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, m in enumerate(metrics):
        v = q(m).cast("double")
        aggs += [
            F.avg(v).alias(f"a{i}"),
            F.stddev_pop(v).alias(f"s{i}"),
            F.min(v).alias(f"l{i}"),
            F.max(v).alias(f"h{i}"),
        ]
    wide = streams.agg(*aggs)
    return _stack(
        wide,
        [
            (m, {"rows": "rows", "mean": f"a{i}", "stddev": f"s{i}", "min": f"l{i}", "max": f"h{i}"})
            for i, m in enumerate(metrics)
        ],
    )


def correlations(streams: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson coefficient of each column pair over rows where both are present.

    NULL when fewer than two pairs or a standard deviation is 0; clamped to [-1, 1].
    """
    aggs = []
    for i, (x, y) in enumerate(pairs):
        both = q(x).isNotNull() & q(y).isNotNull()
        xv = F.when(both, q(x).cast("double"))
        yv = F.when(both, q(y).cast("double"))
        aggs += [
            F.count_if(both).alias(f"n{i}"),
            F.covar_pop(xv, yv).alias(f"c{i}"),
            F.stddev_pop(xv).alias(f"sx{i}"),
            F.stddev_pop(yv).alias(f"sy{i}"),
        ]
    wide = streams.agg(*aggs)
    structs = []
    for i, (x, y) in enumerate(pairs):
        structs.append(
            F.struct(
                F.lit(x).alias("x"),
                F.lit(y).alias("y"),
                F.col(f"n{i}").alias("pairs"),
                F.col(f"c{i}").alias("c"),
                F.col(f"sx{i}").alias("sx"),
                F.col(f"sy{i}").alias("sy"),
            )
        )
    rows = wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    ok = (F.col("pairs") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    r = F.col("c") / (F.col("sx") * F.col("sy"))
    return rows.select(
        "x", "y", "pairs", F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation")
    )


def log_excess(rows: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Add ``excess``: how far ``log10(1 + value)`` is above what the logs of other columns suggest.

    The expected value is a least-squares fit by a constant and the logs of ``by`` over all rows
    that have all these columns filled and not negative; other rows are left out.
    """
    names = [value, *by]
    known = rows.where(" and ".join(f"`{name}` >= 0" for name in names))
    logs = [F.log10(1 + F.col(name).cast("double")) for name in names]
    means = [mean or 0.0 for mean in known.agg(*map(F.avg, logs)).first()]
    apart = [log - mean for log, mean in zip(logs, means)]
    products = known.agg(*(F.sum(a * b) for a in apart for b in apart)).first()
    square = np.array([product or 0.0 for product in products]).reshape(len(names), -1)
    slopes = np.linalg.lstsq(square[1:, 1:], square[1:, 0])[0]
    expected = sum((float(slope) * log for slope, log in zip(slopes, apart[1:])), F.lit(0.0))
    return known.withColumn("excess", F.round(apart[0] - expected, 6))


def release_year(date_text) -> F.Column:
    """Year of an ``M/D/YYYY`` date (one- or two-digit month and day), else NULL."""
    m = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
    return F.when(date_text.rlike(m), F.regexp_extract(date_text, m, 3).cast("int"))


def streams_by_release_year(streams: DataFrame) -> DataFrame:
    """Per release year (NULL year included): songs, Spotify streams, mean popularity."""
    return streams.groupBy(release_year(F.col("release_date")).alias("release_year")).agg(
        F.count(F.lit(1)).alias("songs"),
        F.sum(F.col("spotify_streams").cast("double")).alias("spotify_streams"),
        F.avg(F.col("spotify_popularity").cast("double")).alias("mean_popularity"),
    )


def code_conflicts(streams: DataFrame) -> DataFrame:
    """Recording codes held by two or more distinct rows, with their stream range."""
    return (
        streams.dropDuplicates()
        .groupBy("isrc")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("spotify_streams").cast("double").alias("min_streams"),
            F.max("spotify_streams").cast("double").alias("max_streams"),
        )
        .where(F.col("versions") >= 2)
    )


def multi_genre_tracks(tracks: DataFrame) -> DataFrame:
    """Tracks listed under two or more distinct genres, with the sorted genre list."""
    genres = (
        tracks.where(F.col("track_genre").isNotNull())
        .select("track_id", "track_genre")
        .distinct()
        .groupBy("track_id")
        .agg(F.array_sort(F.collect_list("track_genre")).alias("genres"))
        .where(F.size("genres") >= 2)
    )
    listings = tracks.groupBy("track_id").agg(F.count(F.lit(1)).alias("listings"))
    return genres.join(listings, "track_id").select("track_id", "genres", "listings")


def chart_catalog_match(streams: DataFrame, tracks: DataFrame) -> DataFrame:
    """Chart songs linked to catalog tracks by equal normalized title and artist string."""
    chart = streams.select("isrc", "track", "artist").where(
        F.col("track").isNotNull() & F.col("artist").isNotNull()
    ).distinct()
    catalog = tracks.select(
        "track_id", F.col("track_name").alias("track"), F.col("artists").alias("artist")
    ).where(F.col("track").isNotNull() & F.col("artist").isNotNull()).distinct()
    return (
        chart.join(catalog, ["track", "artist"])
        .select("isrc", "track_id", "track", "artist")
        .dropDuplicates(["isrc", "track_id"])
    )


def artist_platform_profile(tracks: DataFrame, streams: DataFrame) -> DataFrame:
    """Per artist in either table: catalog rows and mean popularity, chart rows and streams."""
    catalog = artist_means(tracks).select(
        "artist", F.col("tracks").alias("catalog_tracks"), "mean_popularity"
    )
    chart = (
        streams.where(F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(
            F.count(F.lit(1)).alias("chart_songs"),
            F.sum(F.col("spotify_streams").cast("double")).alias("spotify_streams"),
        )
    )
    return catalog.join(chart, "artist", "full").select(
        "artist",
        F.coalesce("catalog_tracks", F.lit(0)).cast("bigint").alias("catalog_tracks"),
        "mean_popularity",
        F.coalesce("chart_songs", F.lit(0)).cast("bigint").alias("chart_songs"),
        "spotify_streams",
    )


def log_scaled_metrics(streams: DataFrame, metrics: Sequence[str], keys: Sequence[str] = ("isrc", "track", "artist")) -> DataFrame:
    """Every (row, metric) on comparable scales: z-score and 0-1 range of log10(1 + value).

    Play counts differ by orders of magnitude between platforms, so they are compared
    on a log scale; the per-metric mean, deviation and range come from one aggregate.
    """
    # greatest() skips NULL, so a missing count is guarded to stay missing
    logs = {
        m: F.when(q(m).isNotNull(), F.log10(F.lit(1.0) + F.greatest(q(m).cast("double"), F.lit(0.0))))
        for m in metrics
    }
    stats = streams.agg(
        *[F.avg(v).alias(f"a{i}") for i, v in enumerate(logs.values())],
        *[F.stddev_pop(v).alias(f"s{i}") for i, v in enumerate(logs.values())],
        *[F.min(v).alias(f"l{i}") for i, v in enumerate(logs.values())],
        *[F.max(v).alias(f"h{i}") for i, v in enumerate(logs.values())],
    ).first()
    parts = []
    for i, (m, v) in enumerate(logs.items()):
        mean, sd, lo, hi = stats[f"a{i}"], stats[f"s{i}"], stats[f"l{i}"], stats[f"h{i}"]
        z = F.lit(None).cast("double") if not sd else (v - F.lit(mean)) / F.lit(sd)
        scaled = F.lit(None).cast("double") if hi is None or hi == lo else (v - F.lit(lo)) / F.lit(hi - lo)
        parts.append(
            F.struct(
                F.lit(m).alias("metric"),
                q(m).cast("double").alias("value"),
                v.alias("log_value"),
                z.alias("z_score"),
                scaled.alias("scaled"),
            )
        )
    return streams.select(*keys, F.explode(F.array(*parts)).alias("s")).select(*keys, "s.*")


def recency_adjusted_popularity(streams: DataFrame) -> DataFrame:
    """Spotify popularity corrected for release age.

    Each song's popularity is compared with the mean popularity of songs released in the
    same year (recent releases are systematically more popular): adjusted = popularity -
    mean of its year + mean of all songs.  Songs without a readable year keep their
    popularity.  Age counts years before the newest release year in the table.
    """
    dated = streams.withColumn("release_year", release_year(F.col("release_date")))
    by_year = dated.where(F.col("release_year").isNotNull()).groupBy("release_year").agg(
        F.avg("spotify_popularity").alias("year_mean_popularity")
    )
    overall = streams.agg(F.avg("spotify_popularity").alias("m"), F.max(release_year(F.col("release_date"))).alias("newest")).first()
    joined = dated.join(by_year, "release_year", "left")
    adjusted = F.when(
        F.col("year_mean_popularity").isNotNull(),
        F.col("spotify_popularity") - F.col("year_mean_popularity") + F.lit(overall["m"]),
    ).otherwise(F.col("spotify_popularity"))
    return joined.select(
        "isrc",
        "track",
        "artist",
        "release_year",
        (F.lit(overall["newest"]) - F.col("release_year")).cast("int").alias("age_years"),
        F.col("spotify_popularity").cast("double").alias("spotify_popularity"),
        "year_mean_popularity",
        adjusted.cast("double").alias("adjusted_popularity"),
    )


def artist_selection(tracks: DataFrame, streams: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Artists scored for booking from catalog popularity, genre strength and engagement.

    * popularity: the artist's mean catalog popularity;
    * genre strength: mean, over the artist's catalog rows, of their genre's mean popularity;
    * engagement: mean z-score of log play counts over the artist's chart songs and metrics.
    Each component is turned into a z-score across artists; a missing component counts as
    average (0).  score = 0.4 popularity + 0.2 genre + 0.4 engagement.  Rows come sorted
    by score (highest first, ties by artist) with a 1-based rank.
    """
    genre_means = tracks.where(F.col("track_genre").isNotNull()).groupBy("track_genre").agg(
        F.avg("popularity").alias("genre_mean")
    )
    catalog = (
        tracks.where(F.col("artists").isNotNull())
        .join(genre_means, "track_genre", "left")
        .groupBy(F.col("artists").alias("artist"))
        .agg(
            F.count(F.lit(1)).alias("catalog_tracks"),
            F.avg("popularity").alias("mean_popularity"),
            F.avg("genre_mean").alias("genre_strength"),
        )
    )
    scaled = log_scaled_metrics(streams.where(F.col("artist").isNotNull()), metrics, keys=("isrc", "artist"))
    chart = scaled.groupBy("artist").agg(
        F.countDistinct("isrc").alias("chart_songs"), F.avg("z_score").alias("engagement")
    )
    both = catalog.join(chart, "artist", "full")
    comps = ["mean_popularity", "genre_strength", "engagement"]
    stats = both.agg(*[F.avg(c).alias(f"m_{c}") for c in comps], *[F.stddev_pop(c).alias(f"s_{c}") for c in comps]).first()

    def z(c: str) -> F.Column:
        sd = stats[f"s_{c}"]
        if not sd:
            return F.lit(0.0)
        return F.coalesce((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(sd), F.lit(0.0))

    score = F.lit(0.4) * z("mean_popularity") + F.lit(0.2) * z("genre_strength") + F.lit(0.4) * z("engagement")
    scored = both.select(
        "artist",
        F.coalesce("catalog_tracks", F.lit(0)).cast("bigint").alias("catalog_tracks"),
        "mean_popularity",
        "genre_strength",
        F.coalesce("chart_songs", F.lit(0)).cast("bigint").alias("chart_songs"),
        "engagement",
        score.alias("score"),
    )
    return with_rank(scored, [F.col("score").desc(), F.col("artist").asc()])


def with_rank(df: DataFrame, order: Sequence[F.Column]) -> DataFrame:
    """Sort globally (range-partitioned) and add a 1-based ``rank``, on the JVM.

    The sorted rows are checkpointed with their partition and row ids, one small job
    counts the rows of each partition (one row per partition reaches the driver), and
    every row adds its partition's offset, so no single task sees all rows.
    """
    sorted_rows = reliable_checkpoint(
        df.orderBy(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__rid", F.monotonically_increasing_id())
    )
    sizes = sorted(
        (r["__pid"], r["n"]) for r in sorted_rows.groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, total = {}, 0
    for pid, n in sizes:
        offsets[pid] = total
        total += n
    if not offsets:
        return sorted_rows.drop("__pid", "__rid").withColumn("rank", F.lit(None).cast("int"))
    offset = F.element_at(
        F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]), F.col("__pid")
    )
    position = F.col("__rid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    return sorted_rows.withColumn("rank", (offset + position + 1).cast("int")).drop("__pid", "__rid").orderBy("rank")


def upsert_by_key(current: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Replace every row of ``current`` whose key appears in ``incoming`` by the incoming rows.

    Keys absent from ``incoming`` keep their rows; new keys are added.  Only the distinct
    incoming keys are joined against the current table (an anti-join), so the current
    table is never collected.
    """
    keys = incoming.select(key).where(F.col(key).isNotNull()).distinct()
    kept = current.join(keys, key, "left_anti")
    return kept.unionByName(incoming, allowMissingColumns=True)
