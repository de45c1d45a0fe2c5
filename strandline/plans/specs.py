"""Declarative cleaning specs and the presets for the two music exports."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RangeRule:
    """``low <(=) column <(=) high``; a NULL value fails the rule."""

    column: str
    low: float | None = None
    high: float | None = None
    low_inclusive: bool = True
    high_inclusive: bool = True

    def predicate(self, value: Column | None = None) -> Column:
        c = F.col(f"`{self.column}`") if value is None else value
        cond = c.isNotNull()
        if self.low is not None:
            cond = cond & ((c >= self.low) if self.low_inclusive else (c > self.low))
        if self.high is not None:
            cond = cond & ((c <= self.high) if self.high_inclusive else (c < self.high))
        return cond


@dataclass(frozen=True)
class CleaningSpec:
    """What the cleaning does to one table.

    Column lists name columns that may be missing; only present ones are touched.  The
    range rules act together and only when every column they name is present.
    """

    name: str
    double_columns: tuple[str, ...] = ()
    int_columns: tuple[str, ...] = ()
    bigint_columns: tuple[str, ...] = ()
    flag_columns: tuple[str, ...] = ()
    text_columns: tuple[str, ...] = ()
    impute_columns: tuple[str, ...] = ()
    ranges: tuple[RangeRule, ...] = ()
    row_fraction: float = 0.7
    column_fraction: float = 0.7
    csv_types: dict[str, str] = field(default_factory=dict)
    output_name: str = "cleaned"

    def parser(self, column: str):
        """The parse rule of a column (identity for pass-through columns)."""
        from strandline.functions import parsing

        for cols, rule in (
            (self.double_columns, parsing.parse_double),
            (self.int_columns, parsing.parse_int),
            (self.bigint_columns, parsing.parse_bigint),
            (self.flag_columns, parsing.parse_flag),
            (self.text_columns, parsing.normalize_text),
        ):
            if column in cols:
                return rule
        return lambda c: c

    def validity(self, columns: list[str]) -> Column | None:
        """The combined range predicate, or ``None`` if a needed column is missing."""
        if not self.ranges or any(r.column not in columns for r in self.ranges):
            return None
        cond = self.ranges[0].predicate()
        for r in self.ranges[1:]:
            cond = cond & r.predicate()
        return cond


# Audio features of a track: nine descriptors plus the pitch class 'key'.
AUDIO_FEATURES = (
    "danceability", "energy", "key", "loudness", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo",
)

# The nine features that describe how a track sounds (used for profiles and similarity).
PROFILE_FEATURES = (
    "danceability", "energy", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo",
)

# Column layout of the raw track export, in order.
TRACK_EXPORT_COLUMNS = (
    "row_index", "track_id", "artists", "album_name", "track_name", "popularity", "duration_ms",
    "explicit", "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo", "time_signature", "track_genre",
)

TRACKS = CleaningSpec(
    name="track_catalog",
    double_columns=AUDIO_FEATURES + ("time_signature", "duration_ms"),
    int_columns=("mode", "popularity"),
    flag_columns=("explicit",),
    text_columns=("artists", "album_name", "track_name", "track_genre"),
    ranges=(
        RangeRule("duration_ms", low=0, low_inclusive=False),
        RangeRule("popularity", low=0, high=100),
    ),
    csv_types={"row_index": "bigint"},
    output_name="cleaned_tracks",
)

# Play counts that exceed 32 bits.
LARGE_METRICS = (
    "spotify_streams", "spotify_playlist_reach", "youtube_views", "youtube_likes",
    "tiktok_posts", "tiktok_likes", "tiktok_views", "youtube_playlist_reach",
    "deezer_playlist_reach", "pandora_streams", "shazam_counts",
)

# Smaller counts: playlists, spins and stations.
SMALL_METRICS = (
    "spotify_playlist_count", "apple_music_playlist_count", "airplay_spins",
    "deezer_playlist_count", "amazon_playlist_count", "pandora_track_stations",
)

# The 18 metrics that are widened to double and filled with their median.
FILLED_METRICS = LARGE_METRICS + SMALL_METRICS + ("spotify_popularity",)

# Column layout of the raw most-streamed export, in order.
STREAM_EXPORT_COLUMNS = (
    "track", "album_name", "artist", "release_date", "isrc", "all_time_rank", "track_score",
    "spotify_streams", "spotify_playlist_count", "spotify_playlist_reach", "spotify_popularity",
    "youtube_views", "youtube_likes", "tiktok_posts", "tiktok_likes", "tiktok_views",
    "youtube_playlist_reach", "apple_music_playlist_count", "airplay_spins", "siriusxm_spins",
    "deezer_playlist_count", "deezer_playlist_reach", "amazon_playlist_count", "pandora_streams",
    "pandora_track_stations", "soundcloud_streams", "shazam_counts", "tidal_popularity",
    "explicit_track",
)

STREAMS = CleaningSpec(
    name="top_streamed",
    bigint_columns=LARGE_METRICS,
    int_columns=("all_time_rank",) + SMALL_METRICS + ("spotify_popularity", "explicit_track"),
    text_columns=("track", "album_name", "artist"),
    impute_columns=FILLED_METRICS,
    ranges=(RangeRule("spotify_popularity", low=0, high=100),),
    output_name="cleaned_streams",
)
