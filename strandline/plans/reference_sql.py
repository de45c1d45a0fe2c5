"""DuckDB SQL that states what the named queries return, for checking them.

Each constant is a complete query over the stored tables registered as views under
their names.  The cleaning SQL is generated from the same :class:`CleaningSpec` the
Spark jobs use, with the sparse-column decision written out as the surviving columns.
DuckDB's ``lower`` differs from Unicode full case mapping for 'İ' and word-final 'Σ',
so the SQL maps those two first.
"""

from __future__ import annotations

from itertools import combinations

from strandline.functions.text import STOP_WORDS
from strandline.plans.specs import (
    FILLED_METRICS,
    LARGE_METRICS,
    PROFILE_FEATURES,
    STREAM_EXPORT_COLUMNS,
    STREAMS,
    TRACK_EXPORT_COLUMNS,
    TRACKS,
    CleaningSpec,
)


def _ident(c: str) -> str:
    return '"' + c.replace('"', '""') + '"'


def _lower(x: str) -> str:
    return f"lower(regexp_replace(replace({x}, 'İ', 'i̇'), '(\\p{{L}})Σ(\\P{{L}}|$)', '\\1ς\\2', 'g'))"


_STOPS = ", ".join(f"'{w}'" for w in STOP_WORDS)
_TOKENS = f"regexp_extract_all({_lower('value')}, '[\\p{{L}}\\p{{N}}_]+')"
_KEPT = f"list_filter({_TOKENS}, lambda t: t NOT IN ({_STOPS}))"


def _kmers(k: int) -> str:
    return f"CASE WHEN length(value) >= {k} THEN list_transform(range(1, length(value) - {k - 2}), lambda i: substring(value, i, {k})) ELSE [] END"


WORD_COUNTS_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({_KEPT}) AS word FROM corpus_lines)
GROUP BY word
ORDER BY count DESC, word
"""

TOKEN_OCCURRENCES_SQL = f"""
SELECT file_path, line_no, position::INTEGER AS position, word
FROM (
  SELECT file_path, line_no, unnest(generate_series(1, len(toks))) AS position, unnest(toks) AS word
  FROM (SELECT file_path, line_no, {_TOKENS} AS toks FROM corpus_lines)
)
WHERE word NOT IN ({_STOPS})
"""

CORPUS_KMER_COUNTS_SQL = f"""
SELECT kmer, count(*)::BIGINT AS count
FROM (SELECT unnest({_kmers(3)}) AS kmer FROM corpus_lines)
GROUP BY kmer
"""

WORD_BIGRAM_COUNTS_SQL = f"""
SELECT first, second, count(*)::BIGINT AS count
FROM (
  SELECT unnest(list_transform(range(1, len(w)), lambda i: w[i])) AS first,
         unnest(list_transform(range(1, len(w)), lambda i: w[i + 1])) AS second
  FROM (SELECT {_KEPT} AS w FROM corpus_lines)
)
GROUP BY first, second
"""

_FILE_WORDS = f"SELECT file_path, unnest({_KEPT}) AS word FROM corpus_lines"

TOP_WORDS_PER_FILE_SQL = f"""
SELECT file_path, rank::INTEGER AS rank, word, count
FROM (
  SELECT file_path, word, count,
         row_number() OVER (PARTITION BY file_path ORDER BY count DESC, word) AS rank
  FROM (SELECT file_path, word, count(*)::BIGINT AS count FROM ({_FILE_WORDS}) GROUP BY file_path, word)
)
WHERE rank <= 10
"""

WORD_FILE_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT file_path)::BIGINT AS files, count(*)::BIGINT AS count
FROM ({_FILE_WORDS})
GROUP BY word
"""

LONG_KMER_COUNTS_SQL = f"""
SELECT kmer, count(*)::BIGINT AS count
FROM (SELECT unnest({_kmers(21)}) AS kmer FROM socket_lines)
GROUP BY kmer
"""

SENDER_KMER_OVERLAP_SQL = f"""
WITH held AS (SELECT DISTINCT sender, unnest({_kmers(21)}) AS kmer FROM socket_lines WHERE sender IS NOT NULL),
sizes AS (SELECT sender, count(*) AS size FROM held GROUP BY sender)
SELECT sender_a, sender_b, shared, shared / (a.size + b.size - shared) AS similarity
FROM (
  SELECT x.sender AS sender_a, y.sender AS sender_b, count(*)::BIGINT AS shared
  FROM held x JOIN held y USING (kmer) WHERE x.sender < y.sender GROUP BY ALL
) JOIN sizes a ON a.sender = sender_a JOIN sizes b ON b.sender = sender_b
"""

SEARCH_INDEX_SQL = f"""
WITH held AS (
  SELECT word, file_path, count(*)::BIGINT AS count, min(line_no) AS first_line
  FROM (SELECT file_path, line_no, unnest({_KEPT}) AS word FROM corpus_lines) GROUP BY word, file_path
)
SELECT word, file_path, count, first_line,
       count / sum(count) OVER (PARTITION BY file_path)
         * ln((SELECT count(DISTINCT file_path) FROM corpus_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM held
"""

SPELLING_SUGGESTIONS_SQL = f"""
WITH counts AS (
  SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest({_KEPT}) AS word FROM corpus_lines) GROUP BY word
), forms AS (
  SELECT word, count, place, word AS rest
  FROM (SELECT *, unnest(range(length(word) + 1)) AS place FROM counts)
  UNION ALL
  SELECT word, count, place, substring(word, 1, place) || substring(word, place + 2) AS rest
  FROM (SELECT *, unnest(range(length(word))) AS place FROM counts)
)
SELECT a.word, a.count, b.word AS suggestion, b.count AS suggestion_count
FROM forms a JOIN forms b ON a.place = b.place AND a.rest = b.rest AND b.count > a.count
QUALIFY row_number() OVER (PARTITION BY a.word ORDER BY b.count DESC, b.word) = 1
"""

KMER_COUNT_SPECTRUM_SQL = f"""
SELECT count AS multiplicity, count(*)::BIGINT AS kmers
FROM (SELECT kmer, count(*)::BIGINT AS count FROM (SELECT unnest({_kmers(3)}) AS kmer FROM socket_lines) GROUP BY kmer)
GROUP BY count
"""

SENDER_LATENESS_SQL = """
SELECT sender,
       count(*)::BIGINT AS lines,
       count(sent_at)::BIGINT AS stamped,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sent_at) > 60000000)::BIGINT AS late_lines,
       count(*) FILTER (WHERE sent_at > received_at)::BIGINT AS ahead_lines,
       max((epoch_us(received_at) - epoch_us(sent_at)) / 1e6)::DOUBLE AS max_delay_seconds
FROM socket_lines
GROUP BY sender
"""

# ---- cleaning --------------------------------------------------------------------

_INT = "[+-]?[0-9]+"
_DEC = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _strip(c: str) -> str:
    return f"trim(replace(CAST({_ident(c)} AS VARCHAR), ',', ''), ' ')"


def _parsed(spec: CleaningSpec, c: str) -> str:
    s = _strip(c)
    if c in spec.double_columns:
        return f"CASE WHEN regexp_full_match({s}, '{_DEC}') THEN TRY_CAST({s} AS DOUBLE) END"
    if c in spec.int_columns:
        return f"CASE WHEN regexp_full_match({s}, '{_INT}') THEN TRY_CAST({s} AS INTEGER) END"
    if c in spec.bigint_columns:
        return f"CASE WHEN regexp_full_match({s}, '{_INT}') THEN TRY_CAST({s} AS BIGINT) END"
    if c in spec.flag_columns:
        t = f"lower(trim(CAST({_ident(c)} AS VARCHAR), ' '))"
        return f"CASE WHEN {t} = 'true' THEN 1 WHEN {t} = 'false' THEN 0 END"
    if c in spec.text_columns:
        return f"trim({_lower(_ident(c))}, ' ')"
    return _ident(c)


def typed_sql(spec: CleaningSpec, columns, table: str) -> str:
    """Every raw row with numbers, flags and names parsed."""
    return "SELECT " + ", ".join(f"{_parsed(spec, c)} AS {_ident(c)}" for c in columns) + f" FROM {table}"


def _dense_sql(spec: CleaningSpec, columns, table: str) -> str:
    present = " + ".join(f"CASE WHEN {_ident(c)} IS NOT NULL THEN 1 ELSE 0 END" for c in columns)
    threshold = int(len(columns) * spec.row_fraction)
    return f"SELECT * FROM (SELECT DISTINCT * FROM {table}) WHERE ({present}) >= {threshold}"


def cleaned_sql(spec: CleaningSpec, columns, table: str, keep) -> str:
    """The cleaned rows with exact lower medians, projected to the surviving columns."""
    dense = _dense_sql(spec, columns, table)
    parsed = "SELECT " + ", ".join(
        f"{_parsed(spec, c) if c not in spec.text_columns else _ident(c)} AS {_ident(c)}" for c in columns
    ) + f" FROM ({dense})"
    impute = [c for c in spec.impute_columns if c in columns]
    medians = ", ".join(
        f"quantile_disc(CAST({_ident(c)} AS DOUBLE), 0.5) AS {_ident('m_' + c)}" for c in impute
    )
    filled = []
    for c in columns:
        if c in impute:
            filled.append(f"coalesce(CAST(p.{_ident(c)} AS DOUBLE), m.{_ident('m_' + c)}) AS {_ident(c)}")
        elif c in spec.text_columns:
            filled.append(f"trim({_lower('p.' + _ident(c))}, ' ') AS {_ident(c)}")
        else:
            filled.append(f"p.{_ident(c)} AS {_ident(c)}")
    conds = []
    for r in spec.ranges:
        col = _ident(r.column)
        conds.append(f"{col} IS NOT NULL")
        if r.low is not None:
            conds.append(f"{col} {'>=' if r.low_inclusive else '>'} {r.low}")
        if r.high is not None:
            conds.append(f"{col} {'<=' if r.high_inclusive else '<'} {r.high}")
    where = " AND ".join(conds) or "TRUE"
    joined = f"({parsed}) p"
    if medians:
        joined += f" CROSS JOIN (SELECT {medians} FROM ({parsed})) m"
    return (
        f"SELECT {', '.join(_ident(c) for c in keep)} FROM ("
        f"SELECT {', '.join(filled)} FROM {joined}"
        f") WHERE {where}"
    )


CLEANED_TRACK_COLUMNS = tuple(c for c in TRACK_EXPORT_COLUMNS if c != "time_signature")
CLEANED_STREAM_COLUMNS = tuple(
    c for c in STREAM_EXPORT_COLUMNS if c not in ("siriusxm_spins", "soundcloud_streams", "tidal_popularity")
)

TYPED_TRACKS_SQL = typed_sql(TRACKS, TRACK_EXPORT_COLUMNS, "track_catalog")
TYPED_STREAMS_SQL = typed_sql(STREAMS, STREAM_EXPORT_COLUMNS, "top_streamed")
CLEANED_TRACKS_SQL = cleaned_sql(TRACKS, TRACK_EXPORT_COLUMNS, "track_catalog", CLEANED_TRACK_COLUMNS)
CLEANED_STREAMS_SQL = cleaned_sql(STREAMS, STREAM_EXPORT_COLUMNS, "top_streamed", CLEANED_STREAM_COLUMNS)

_metric_rows = " UNION ALL ".join(
    f"SELECT '{m}' AS metric, count({_ident(m)})::BIGINT AS non_null, quantile_disc(CAST({_ident(m)} AS DOUBLE), 0.5)::DOUBLE AS median FROM typed"
    for m in FILLED_METRICS
)
METRIC_MEDIANS_SQL = f"""
WITH typed AS ({typed_sql(STREAMS, STREAM_EXPORT_COLUMNS, "(" + _dense_sql(STREAMS, STREAM_EXPORT_COLUMNS, "top_streamed") + ")")})
{_metric_rows}
"""


def _completeness(table: str, columns) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS rows, "
        f"count({_ident(c)})::BIGINT AS non_null, count({_ident(c)}) / count(*)::DOUBLE AS share FROM {table}"
        for c in columns
    )
    return parts


COLUMN_COMPLETENESS_SQL = (
    _completeness("track_catalog", TRACK_EXPORT_COLUMNS) + " UNION ALL " + _completeness("top_streamed", STREAM_EXPORT_COLUMNS)
)


def _row_completeness(table: str, columns) -> str:
    present = " + ".join(f"CASE WHEN {_ident(c)} IS NOT NULL THEN 1 ELSE 0 END" for c in columns)
    threshold = int(len(columns) * 0.7)
    return (
        f"SELECT '{table}' AS table_name, present::INTEGER AS present, count(*)::BIGINT AS rows, present >= {threshold} AS kept "
        f"FROM (SELECT ({present}) AS present FROM (SELECT DISTINCT * FROM {table})) GROUP BY present"
    )


ROW_COMPLETENESS_SQL = (
    _row_completeness("track_catalog", TRACK_EXPORT_COLUMNS) + " UNION ALL " + _row_completeness("top_streamed", STREAM_EXPORT_COLUMNS)
)

# ---- analyses over cleaned tables ------------------------------------------------

_WITH_TRACKS = f"WITH ct AS ({CLEANED_TRACKS_SQL}) "
_WITH_STREAMS = f"WITH cs AS ({CLEANED_STREAMS_SQL}) "

POPULARITY_HISTOGRAM_SQL = _WITH_TRACKS + """
, means AS (SELECT artists, avg(popularity) AS m FROM ct WHERE artists IS NOT NULL GROUP BY artists)
SELECT b.bin::INTEGER AS bin, (b.bin * 10)::INTEGER AS lower, (b.bin * 10 + 10)::INTEGER AS upper,
       count(means.m)::BIGINT AS artists
FROM range(10) b(bin) LEFT JOIN means ON least(floor(means.m / 10), 9) = b.bin
GROUP BY b.bin
"""

POPULAR_ARTISTS_SQL = _WITH_TRACKS + """
SELECT artists AS artist, avg(popularity) AS mean_popularity, count(*)::BIGINT AS tracks
FROM ct WHERE artists IS NOT NULL GROUP BY artists HAVING avg(popularity) > 70
"""

GENRE_POPULARITY_SQL = _WITH_TRACKS + """
SELECT track_genre AS genre, count(*)::BIGINT AS tracks, avg(popularity) AS mean_popularity
FROM ct WHERE track_genre IS NOT NULL GROUP BY track_genre ORDER BY mean_popularity DESC, genre
"""

AUDIO_PROFILE_BY_GENRE_SQL = _WITH_TRACKS + f"""
SELECT track_genre AS genre, count(*)::BIGINT AS tracks, {', '.join(f'avg({f}) AS {f}' for f in PROFILE_FEATURES)}
FROM ct WHERE track_genre IS NOT NULL GROUP BY track_genre
"""

EXPLICIT_SHARE_BY_GENRE_SQL = _WITH_TRACKS + """
SELECT track_genre AS genre, count(*)::BIGINT AS tracks, count(explicit)::BIGINT AS known,
       count(*) FILTER (WHERE explicit = 1)::BIGINT AS explicit_tracks,
       CASE WHEN count(explicit) > 0 THEN (count(*) FILTER (WHERE explicit = 1)) / count(explicit)::DOUBLE END AS share
FROM ct WHERE track_genre IS NOT NULL GROUP BY track_genre
"""

MULTI_GENRE_TRACKS_SQL = _WITH_TRACKS + """
SELECT g.track_id, g.genres, l.listings
FROM (SELECT track_id, list_sort(list(DISTINCT track_genre)) AS genres FROM ct WHERE track_genre IS NOT NULL
      GROUP BY track_id HAVING count(DISTINCT track_genre) >= 2) g
JOIN (SELECT track_id, count(*)::BIGINT AS listings FROM ct GROUP BY track_id) l USING (track_id)
"""

TOP_TRACKS_PER_GENRE_SQL = _WITH_TRACKS + """
, reps AS (
  SELECT track_genre AS genre, track_id, arg_min(track_name, row_index) AS track_name,
         arg_min(artists, row_index) AS artists, arg_min(popularity, row_index) AS popularity
  FROM ct WHERE track_genre IS NOT NULL GROUP BY track_genre, track_id)
SELECT genre, rank::INTEGER AS rank, track_id, track_name, artists, popularity
FROM (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY popularity DESC, track_id NULLS LAST) AS rank FROM reps)
WHERE rank <= 10
"""

PLATFORM_TOTALS_SQL = _WITH_STREAMS + " UNION ALL ".join(
    f"SELECT '{m}' AS metric, sum({m})::DOUBLE AS total FROM cs" for m in LARGE_METRICS
)

METRIC_SUMMARY_SQL = _WITH_STREAMS + " UNION ALL ".join(
    f"SELECT '{m}' AS metric, count(*)::BIGINT AS rows, avg({m}) AS mean, stddev_pop({m}) AS stddev, "
    f"min({m})::DOUBLE AS min, max({m})::DOUBLE AS max FROM cs"
    for m in FILLED_METRICS
)


def _correlation(x: str, y: str) -> str:
    return (
        f"SELECT '{x}' AS x, '{y}' AS y, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)::BIGINT AS pairs, "
        f"CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2 AND stddev_pop({x}) > 0 AND stddev_pop({y}) > 0 "
        f"THEN greatest(-1.0, least(1.0, covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})))) END AS correlation FROM cs"
    )


PLATFORM_CORRELATION_SQL = _WITH_STREAMS + _correlation("spotify_streams", "youtube_views")
METRIC_CORRELATION_MATRIX_SQL = _WITH_STREAMS + " UNION ALL ".join(
    _correlation(x, y) for x, y in combinations(LARGE_METRICS, 2)
)

TOP_TRACKS_BY_PLATFORM_SQL = _WITH_STREAMS + ", long AS (" + " UNION ALL ".join(
    f"SELECT '{m}' AS metric, isrc, track, artist, all_time_rank, {m}::DOUBLE AS value FROM cs" for m in LARGE_METRICS
) + """)
SELECT metric, rank::INTEGER AS rank, isrc, track, artist, value
FROM (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST, isrc, all_time_rank NULLS LAST, track NULLS LAST, artist NULLS LAST) AS rank FROM long)
WHERE rank <= 10
"""

STREAMS_BY_RELEASE_YEAR_SQL = _WITH_STREAMS + """
SELECT CASE WHEN regexp_full_match(release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(regexp_extract(release_date, '([0-9]{4})$', 1) AS INTEGER) END AS release_year,
       count(*)::BIGINT AS songs, sum(spotify_streams)::DOUBLE AS spotify_streams, avg(spotify_popularity) AS mean_popularity
FROM cs GROUP BY 1
"""

CHART_CODE_CONFLICTS_SQL = _WITH_STREAMS + """
SELECT isrc, count(*)::BIGINT AS versions, min(spotify_streams)::DOUBLE AS min_streams, max(spotify_streams)::DOUBLE AS max_streams
FROM (SELECT DISTINCT * FROM cs) GROUP BY isrc HAVING count(*) >= 2
"""

CHART_CATALOG_MATCH_SQL = f"WITH ct AS ({CLEANED_TRACKS_SQL}), cs AS ({CLEANED_STREAMS_SQL}) " + """
SELECT DISTINCT cs.isrc, ct.track_id, cs.track, cs.artist
FROM cs JOIN ct ON cs.track = ct.track_name AND cs.artist = ct.artists
"""

ARTIST_PLATFORM_PROFILE_SQL = f"WITH ct AS ({CLEANED_TRACKS_SQL}), cs AS ({CLEANED_STREAMS_SQL}) " + """
, a AS (SELECT artists AS artist, count(*)::BIGINT AS n, avg(popularity) AS m FROM ct WHERE artists IS NOT NULL GROUP BY artists)
, b AS (SELECT artist, count(*)::BIGINT AS n, sum(spotify_streams)::DOUBLE AS s FROM cs WHERE artist IS NOT NULL GROUP BY artist)
SELECT coalesce(a.artist, b.artist) AS artist, coalesce(a.n, 0)::BIGINT AS catalog_tracks, a.m AS mean_popularity,
       coalesce(b.n, 0)::BIGINT AS chart_songs, b.s AS spotify_streams
FROM a FULL OUTER JOIN b ON a.artist = b.artist
"""

# ---- streams -----------------------------------------------------------------------

def _bucket(ts: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch_us({ts}) / {seconds * 1_000_000}) * {seconds})"


KMER_BATCH_COUNTS_SQL = f"""
SELECT batch_start, kmer, count(*)::BIGINT AS count
FROM (SELECT {_bucket('received_at', 10)} AS batch_start, unnest({_kmers(3)}) AS kmer FROM socket_lines)
GROUP BY batch_start, kmer
"""

STREAM_BATCH_STATS_SQL = f"""
WITH l AS (SELECT {_bucket('received_at', 10)} AS batch_start, value FROM socket_lines),
s AS (SELECT batch_start, count(*)::BIGINT AS lines, sum(length(value))::BIGINT AS chars,
             sum(greatest(length(value) - 2, 0))::BIGINT AS kmers FROM l GROUP BY batch_start),
d AS (SELECT batch_start, count(DISTINCT kmer)::BIGINT AS distinct_kmers
      FROM (SELECT batch_start, unnest({_kmers(3)}) AS kmer FROM l) GROUP BY batch_start)
SELECT s.batch_start, lines, chars, kmers, coalesce(distinct_kmers, 0)::BIGINT AS distinct_kmers
FROM s LEFT JOIN d USING (batch_start)
"""

RUNNING_KMER_TOTALS_SQL = f"""
SELECT kmer, count(*)::BIGINT AS count FROM (SELECT unnest({_kmers(3)}) AS kmer FROM socket_lines) GROUP BY kmer
"""

KMER_COUNTS_WITHOUT_REPLAYS_SQL = f"""
SELECT kmer, count(*)::BIGINT AS count
FROM (SELECT unnest({_kmers(3)}) AS kmer
      FROM (SELECT * FROM socket_lines QUALIFY row_number() OVER (PARTITION BY sender, msg_no ORDER BY seq) = 1))
GROUP BY kmer
"""

FIRST_ARRIVALS_SQL = """
SELECT seq, received_at, sender, msg_no, sent_at, value
FROM socket_lines QUALIFY row_number() OVER (PARTITION BY sender, msg_no ORDER BY seq) = 1
"""

SLIDING_KMER_COUNTS_SQL = f"""
SELECT to_timestamp(w) AS window_start, to_timestamp(w + 30) AS window_end, kmer, count(*)::BIGINT AS count
FROM (
  SELECT unnest([b - 20, b - 10, b]) AS w, kmer
  FROM (SELECT floor(epoch_us(received_at) / 10000000) * 10 AS b, unnest({_kmers(3)}) AS kmer FROM socket_lines)
)
GROUP BY w, kmer
"""

KMER_WINDOW_TOP_SQL = f"""
SELECT window_start, rank::INTEGER AS rank, kmer, count
FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, kmer) AS rank
  FROM (SELECT window_start, kmer, count(*)::BIGINT AS count
        FROM (SELECT {_bucket('received_at', 60)} AS window_start, unnest({_kmers(3)}) AS kmer FROM socket_lines)
        GROUP BY window_start, kmer)
)
WHERE rank <= 5
"""

_COUNTED = f"""
SELECT *, {_bucket('sent_at', 60)} AS window_start, {_bucket('sent_at', 60)} + INTERVAL 1 MINUTE AS window_end
FROM socket_lines WHERE sent_at IS NOT NULL
"""

SENDER_WINDOW_COUNTS_SQL = f"""
SELECT sender, window_start, window_end, count(*)::BIGINT AS lines, sum(length(value))::BIGINT AS chars
FROM ({_COUNTED}) WHERE received_at < window_end + INTERVAL 10 MINUTE
GROUP BY sender, window_start, window_end
"""

KMER_EVENT_TIME_WINDOWS_SQL = f"""
SELECT window_start, kmer, count(*)::BIGINT AS count
FROM (SELECT window_start, unnest({_kmers(3)}) AS kmer FROM ({_COUNTED}) WHERE received_at < window_end + INTERVAL 10 MINUTE)
GROUP BY window_start, kmer
"""

SENDER_SESSIONS_SQL = """
WITH o AS (
  SELECT sender, received_at, value,
         CASE WHEN lag(received_at) OVER (PARTITION BY sender ORDER BY received_at, seq) IS NULL
                OR received_at - lag(received_at) OVER (PARTITION BY sender ORDER BY received_at, seq) >= INTERVAL 30 SECOND
              THEN 1 ELSE 0 END AS starts
  FROM socket_lines),
s AS (SELECT *, sum(starts) OVER (PARTITION BY sender ORDER BY received_at ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT sender, min(received_at) AS session_start, max(received_at) + INTERVAL 30 SECOND AS session_end,
       count(*)::BIGINT AS lines, sum(length(value))::BIGINT AS chars
FROM s GROUP BY sender, sid
"""

_TRACKS_PRESENT = " + ".join(f"CASE WHEN {_ident(c)} IS NOT NULL THEN 1 ELSE 0 END" for c in TRACK_EXPORT_COLUMNS)

LIVE_TRACK_CATALOG_SQL = f"""
SELECT * FROM ({typed_sql(TRACKS, TRACK_EXPORT_COLUMNS, f"(SELECT DISTINCT * FROM track_catalog WHERE {_TRACKS_PRESENT} >= 14)")})
WHERE track_id IS NOT NULL AND duration_ms > 0 AND popularity BETWEEN 0 AND 100
QUALIFY row_number() OVER (PARTITION BY track_id, track_genre ORDER BY row_index DESC) = 1
"""

KMER_BATCH_FOLDERS_SQL = f"""
SELECT strftime(batch_start, 'batch_start=%Y%m%dT%H%M%SZ') AS folder, kmer || ': ' || count AS record
FROM ({KMER_BATCH_COUNTS_SQL})
"""
