"""Each named query against SQL that states its result, on two table sets."""

import pytest

from strandline.plans import music, reference_sql as R, stream_jobs, text_jobs

from compare import assert_same

CASES = [
    (text_jobs.corpus_word_counts, R.WORD_COUNTS_SQL),
    (text_jobs.token_occurrences, R.TOKEN_OCCURRENCES_SQL),
    (text_jobs.corpus_kmer_counts, R.CORPUS_KMER_COUNTS_SQL),
    (text_jobs.word_bigram_counts, R.WORD_BIGRAM_COUNTS_SQL),
    (text_jobs.top_words_per_file, R.TOP_WORDS_PER_FILE_SQL),
    (text_jobs.word_file_frequency, R.WORD_FILE_FREQUENCY_SQL),
    (text_jobs.long_kmer_counts, R.LONG_KMER_COUNTS_SQL),
    (text_jobs.sender_kmer_overlap, R.SENDER_KMER_OVERLAP_SQL),
    (text_jobs.search_index, R.SEARCH_INDEX_SQL),
    (text_jobs.spelling_suggestions, R.SPELLING_SUGGESTIONS_SQL),
    (text_jobs.kmer_count_spectrum, R.KMER_COUNT_SPECTRUM_SQL),
    (text_jobs.sender_lateness, R.SENDER_LATENESS_SQL),
    (music.typed_tracks, R.TYPED_TRACKS_SQL),
    (music.typed_streams, R.TYPED_STREAMS_SQL),
    (music.cleaned_tracks, R.CLEANED_TRACKS_SQL),
    (music.cleaned_streams, R.CLEANED_STREAMS_SQL),
    (music.metric_medians, R.METRIC_MEDIANS_SQL),
    (music.column_completeness, R.COLUMN_COMPLETENESS_SQL),
    (music.row_completeness, R.ROW_COMPLETENESS_SQL),
    (music.popularity_histogram, R.POPULARITY_HISTOGRAM_SQL),
    (music.popular_artists, R.POPULAR_ARTISTS_SQL),
    (music.genre_popularity, R.GENRE_POPULARITY_SQL),
    (music.audio_profile_by_genre, R.AUDIO_PROFILE_BY_GENRE_SQL),
    (music.explicit_share_by_genre, R.EXPLICIT_SHARE_BY_GENRE_SQL),
    (music.multi_genre_tracks, R.MULTI_GENRE_TRACKS_SQL),
    (music.top_tracks_per_genre, R.TOP_TRACKS_PER_GENRE_SQL),
    (music.platform_totals, R.PLATFORM_TOTALS_SQL),
    (music.metric_summary, R.METRIC_SUMMARY_SQL),
    (music.platform_correlation, R.PLATFORM_CORRELATION_SQL),
    (music.metric_correlation_matrix, R.METRIC_CORRELATION_MATRIX_SQL),
    (music.top_tracks_by_platform, R.TOP_TRACKS_BY_PLATFORM_SQL),
    (music.streams_by_release_year, R.STREAMS_BY_RELEASE_YEAR_SQL),
    (music.chart_code_conflicts, R.CHART_CODE_CONFLICTS_SQL),
    (music.chart_catalog_match, R.CHART_CATALOG_MATCH_SQL),
    (music.artist_platform_profile, R.ARTIST_PLATFORM_PROFILE_SQL),
    (stream_jobs.live_track_catalog, R.LIVE_TRACK_CATALOG_SQL),
    (stream_jobs.kmer_batch_sink_layout, R.KMER_BATCH_FOLDERS_SQL),
    (stream_jobs.kmer_running_totals, R.RUNNING_KMER_TOTALS_SQL),
    (stream_jobs.kmer_counts_without_replays, R.KMER_COUNTS_WITHOUT_REPLAYS_SQL),
    (stream_jobs.stream_replay_dedup, R.FIRST_ARRIVALS_SQL),
    (stream_jobs.sliding_kmer_counts, R.SLIDING_KMER_COUNTS_SQL),
    (stream_jobs.kmer_window_top, R.KMER_WINDOW_TOP_SQL),
    (stream_jobs.sender_window_counts, R.SENDER_WINDOW_COUNTS_SQL),
    (stream_jobs.kmer_event_time_windows, R.KMER_EVENT_TIME_WINDOWS_SQL),
    (stream_jobs.sender_sessions, R.SENDER_SESSIONS_SQL),
    (stream_jobs.streaming_word_counts, R.WORD_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, tables, query, sql):
    base = f"{data_root}/{tables}"
    assert_same(query(spark, base), base, sql)
