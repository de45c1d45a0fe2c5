"""Cleaning jobs and reports for the two music exports.

``track_catalog`` is a track metadata export (one row per track and genre listing) and
``top_streamed`` a most-streamed songs export with per-platform counts; both arrive with
every cell as text.  The named queries take ``(spark, base_dir)`` where ``base_dir``
holds ``<table>.parquet``.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from strandline.operators import analysis, partners, profiling, songs
from strandline.operators.cleaning import column_profile, sparse_columns
from strandline.plans.cleaning import (
    CleaningReport,
    clean_table,
    fill_medians,
    parse_table,
    rejected_rows,
    typed_rows,
)
from strandline.plans.specs import (
    FILLED_METRICS,
    LARGE_METRICS,
    PROFILE_FEATURES,
    STREAMS,
    TRACKS,
    CleaningSpec,
)
from strandline.session import path_exists, read_table, scratch_path
from strandline.sources.csv import read_csv, write_csv

log = logging.getLogger(__name__)


def _unused_folder(spark: SparkSession, output_path: str, name: str) -> str:
    """``<output_path>/<name>``, or an error if a table is there already."""
    target = f"{output_path.rstrip('/')}/{name}"
    if path_exists(spark, target):
        raise FileExistsError(f"{target} exists; give each run an output folder of its own")
    return target


def read_export(spark: SparkSession, input_path: str, spec: CleaningSpec) -> DataFrame:
    """A CSV export with its columns named as in ``spec``: ``Spotify Streams`` is ``spotify_streams``."""
    raw = read_csv(spark, input_path, spec.csv_types)
    return raw.toDF(*["_".join(name.lower().split()) for name in raw.columns])


def run_clean_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    spec: CleaningSpec,
    median: str = "approx",
    output_name: str | None = None,
) -> CleaningReport:
    """Read a CSV export with its header, clean it and write Parquet.

    The cleaned rows are plain Parquet in ``<output_path>/<output_name>`` (default: the
    spec's output name, e.g. ``cleaned_tracks``).  The job fails before it reads anything
    if that folder holds a table; nothing existing is removed.  The report's counters are
    logged and returned.
    """
    target = _unused_folder(spark, output_path, output_name or spec.output_name)
    result = clean_table(read_export(spark, input_path, spec), spec, median=median)
    result.frame.write.mode("errorifexists").parquet(target)
    r = result.report
    log.info(
        "%s: loaded %d rows, removed %d invalid, wrote %d rows x %d columns (dropped %s)",
        spec.name, r.loaded, r.rejected, r.final_rows, r.final_columns, r.dropped_columns,
    )
    return r


def run_music_etl(
    spark: SparkSession,
    track_path: str,
    stream_path: str,
    output_path: str,
    median: str = "approx",
) -> list[CleaningReport]:
    """Clean both exports: tracks to ``cleaned_tracks``, most-streamed to ``cleaned_streams``.

    The two tables are cleaned independently.
    """
    return [
        run_clean_job(spark, track_path, output_path, TRACKS),
        run_clean_job(spark, stream_path, output_path, STREAMS, median=median),
    ]


def run_rejects_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    spec: CleaningSpec,
    median: str = "exact",
) -> str:
    """Write the rows the cleaning removes, with reasons, beside the cleaned table."""
    target = _unused_folder(spark, output_path, f"rejected_{spec.output_name.removeprefix('cleaned_')}")
    raw = read_export(spark, input_path, spec)
    medians = {}
    if spec.impute_columns:
        typed, _ = typed_rows(raw, spec)
        _, medians = fill_medians(typed, spec, median)
    rejected_rows(raw, spec, medians).write.mode("errorifexists").parquet(target)
    return target


def raw_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "track_catalog")


def raw_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "top_streamed")


def cleaned_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned track rows (as written by the track cleaning job)."""
    return clean_table(raw_tracks(spark, base_dir), TRACKS).frame


def cleaned_streams(spark: SparkSession, base_dir: str, median: str = "exact") -> DataFrame:
    """The cleaned most-streamed rows; exact lower medians make them reproducible."""
    return clean_table(raw_streams(spark, base_dir), STREAMS, median=median).frame


def typed_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw track row with numbers, flags and names parsed; nothing removed."""
    return parse_table(raw_tracks(spark, base_dir), TRACKS)


def typed_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw most-streamed row with counts parsed and names normalized."""
    return parse_table(raw_streams(spark, base_dir), STREAMS)


def clean_streams_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned most-streamed rows with approximate (1% rank error) fill medians."""
    return cleaned_streams(spark, base_dir, median="approx")


def etl_run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts of each cleaning stage for both exports."""
    reports = [
        clean_table(raw_tracks(spark, base_dir), TRACKS).report,
        clean_table(raw_streams(spark, base_dir), STREAMS, median="exact").report,
    ]
    rows = [
        (r.table_name, r.loaded, r.after_dedup, r.after_sparse_rows, r.rejected, r.final_rows, r.final_columns)
        for r in reports
    ]
    return spark.createDataFrame(
        rows,
        "table_name string, loaded bigint, after_dedup bigint, after_sparse_rows bigint, "
        "rejected bigint, final_rows bigint, final_columns int",
    )


def _csv_roundtrip(spark: SparkSession, df: DataFrame, types: dict[str, str]) -> DataFrame:
    path = scratch_path(spark, "csv-roundtrip")
    write_csv(df, path)
    return read_csv(spark, path, types)


def tracks_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The track export written as CSV with a header and read back unchanged."""
    return _csv_roundtrip(spark, raw_tracks(spark, base_dir), TRACKS.csv_types)


def chart_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most-streamed export written as CSV with a header and read back unchanged."""
    return _csv_roundtrip(spark, raw_streams(spark, base_dir), STREAMS.csv_types)


def column_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-NULL count and share of every column of both raw exports."""
    return profiling.column_completeness(raw_tracks(spark, base_dir), "track_catalog").unionByName(
        profiling.column_completeness(raw_streams(spark, base_dir), "top_streamed")
    )


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of both raw exports: filled share, unreadable cells, and filled share after cleaning."""
    tracks = profiling.data_quality(raw_tracks(spark, base_dir), TRACKS.parser, cleaned_tracks(spark, base_dir), "track_catalog")
    streams = profiling.data_quality(raw_streams(spark, base_dir), STREAMS.parser, cleaned_streams(spark, base_dir), "top_streamed")
    return tracks.unionByName(streams)


def tiktok_excess(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart songs by how far their TikTok views exceed what Spotify and YouTube suggest."""
    parsed, _ = typed_rows(raw_streams(spark, base_dir), STREAMS)
    found = analysis.log_excess(parsed, "tiktok_views", ["spotify_streams", "youtube_views"])
    return found.select("isrc", "all_time_rank", "tiktok_views", "excess")


def artist_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How central each artist is to the network of joint tracks."""
    return partners.influence(partners.partner_links(cleaned_tracks(spark, base_dir)))


def row_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of present cells per distinct row, with the sparse-row verdict."""
    return profiling.row_completeness(raw_tracks(spark, base_dir), "track_catalog").unionByName(
        profiling.row_completeness(raw_streams(spark, base_dir), "top_streamed")
    )


def track_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw track rows removed by the cleaning, with the reason."""
    return rejected_rows(raw_tracks(spark, base_dir), TRACKS)


def stream_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw most-streamed rows removed by the cleaning (exact medians), with the reason."""
    raw = raw_streams(spark, base_dir)
    typed, _ = typed_rows(raw, STREAMS)
    _, medians = fill_medians(typed, STREAMS, "exact")
    return rejected_rows(raw, STREAMS, medians)


def _median_table(spark: SparkSession, base_dir: str, median: str, with_filled: bool) -> DataFrame:
    typed, counts = typed_rows(raw_streams(spark, base_dir), STREAMS)
    rows = counts["after_sparse_rows"]
    _, medians = fill_medians(typed, STREAMS, median)
    out = []
    for c in FILLED_METRICS:
        m = medians.get(c)
        if m is None:
            continue
        filled = (rows - m.non_null) if m.median is not None else 0
        out.append((c, m.non_null, filled, m.median) if with_filled else (c, m.non_null, m.median))
    schema = (
        "metric string, non_null bigint, filled bigint, median double"
        if with_filled
        else "metric string, non_null bigint, median double"
    )
    return spark.createDataFrame(out, schema)


def median_fill_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per filled metric: present values, cells filled and the approximate median used."""
    return _median_table(spark, base_dir, "approx", True)


def metric_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact lower median and present count of each metric before filling."""
    return _median_table(spark, base_dir, "exact", False)


# ---- analyses over the cleaned tables ---------------------------------------------


def popularity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artists by mean track popularity in ten bins of width 10 (100 in the last)."""
    return analysis.popularity_histogram(cleaned_tracks(spark, base_dir), 10)


def popular_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artists whose mean track popularity exceeds 70."""
    return analysis.popular_artists(cleaned_tracks(spark, base_dir), 70.0)


def genre_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genres ranked by mean track popularity."""
    return analysis.genre_popularity(cleaned_tracks(spark, base_dir))


def audio_profile_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean audio features of each genre."""
    return analysis.audio_profile_by_genre(cleaned_tracks(spark, base_dir), PROFILE_FEATURES)


def explicit_share_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of explicit tracks among tracks with a known flag, per genre."""
    return analysis.explicit_share_by_genre(cleaned_tracks(spark, base_dir))


def popularity_quantiles_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate popularity quartiles per genre."""
    return analysis.popularity_quantiles_by_genre(cleaned_tracks(spark, base_dir))


def top_tracks_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most popular tracks of each genre."""
    return analysis.top_tracks_per_genre(cleaned_tracks(spark, base_dir), 10)


def multi_genre_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks listed under more than one genre."""
    return analysis.multi_genre_tracks(cleaned_tracks(spark, base_dir))


def platform_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of Spotify streams and YouTube views over chart songs."""
    return analysis.correlations(cleaned_streams(spark, base_dir), [("spotify_streams", "youtube_views")])


def metric_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations of every pair of large platform metrics (55 pairs)."""
    return analysis.correlations(cleaned_streams(spark, base_dir), list(combinations(LARGE_METRICS, 2)))


def platform_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total of each large platform metric over the chart songs."""
    return analysis.metric_totals(cleaned_streams(spark, base_dir), LARGE_METRICS)


def metric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, spread and range of every filled metric."""
    return analysis.metric_summary(cleaned_streams(spark, base_dir), FILLED_METRICS)


def top_tracks_by_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten chart songs with the largest value of each large platform metric."""
    return analysis.top_rows_by_metric(cleaned_streams(spark, base_dir), LARGE_METRICS, 10)


def streams_by_release_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Songs, Spotify streams and mean Spotify popularity per release year."""
    return analysis.streams_by_release_year(cleaned_streams(spark, base_dir))


def chart_code_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recording codes carrying conflicting rows in the cleaned chart."""
    return analysis.code_conflicts(cleaned_streams(spark, base_dir))


def chart_catalog_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart songs linked to catalog tracks by normalized title and artist."""
    return analysis.chart_catalog_match(cleaned_streams(spark, base_dir), cleaned_tracks(spark, base_dir))


def song_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """One list of the songs of catalog and chart, each with all codes under which it appears."""
    return songs.merged_songs(cleaned_tracks(spark, base_dir), cleaned_streams(spark, base_dir))


def artist_platform_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog popularity beside chart streaming totals, per artist."""
    return analysis.artist_platform_profile(cleaned_tracks(spark, base_dir), cleaned_streams(spark, base_dir))


def cross_platform_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream counts of every platform on one log scale: z-score and 0-1 range per metric."""
    return analysis.log_scaled_metrics(cleaned_streams(spark, base_dir), LARGE_METRICS)


def recency_adjusted_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spotify popularity corrected for the release year of each chart song."""
    return analysis.recency_adjusted_popularity(cleaned_streams(spark, base_dir))


def artist_selection_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artists ranked for booking by popularity, genre strength and platform engagement."""
    return analysis.artist_selection(cleaned_tracks(spark, base_dir), cleaned_streams(spark, base_dir), LARGE_METRICS)


def merge_chart_exports(spark: SparkSession, exports: list[DataFrame], table_path: str) -> DataFrame:
    """Clean each raw most-streamed export in turn and merge it into the chart table.

    Songs are matched by recording code (isrc): the rows of a code in a newer export
    replace all of its earlier rows.  Each merge is a table of its own in
    ``<table_path>/merged-<n>``.  Columns are judged as sparse over the merged rows only, so
    a column that is nearly empty in one export keeps its values from the others.
    """
    table = None
    every_column = replace(STREAMS, column_fraction=0.0)
    for n, raw in enumerate(exports):
        cleaned = clean_table(raw, every_column, median="exact").frame
        merged = cleaned if table is None else analysis.upsert_by_key(table, cleaned, "isrc")
        path = f"{table_path.rstrip('/')}/merged-{n}"
        merged.write.mode("errorifexists").parquet(path)
        table = spark.read.parquet(path)
    return table.drop(*sparse_columns(*column_profile(table), STREAMS.column_fraction))
