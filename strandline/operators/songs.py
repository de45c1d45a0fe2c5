"""One list of songs from the track catalog and the most-streamed chart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.operators.components import connected_components
from strandline.operators.partners import artist_names


def merged_songs(tracks: DataFrame, streams: DataFrame) -> DataFrame:
    """``(song, codes, popularity, spotify_streams)`` of cleaned tracks and cleaned chart rows.

    Rows show the same song if they have the same code (``track_id`` or ``isrc``), or the same
    title and an artist in common, and so on from row to row.  A song is named by its smallest
    code.  Rows without a code are left out; null and empty titles match nothing.

    Of the codes under which a title and an artist appear together, each is linked with the
    smallest, so a title with very many codes gives no more links than it has rows.
    """
    rows = tracks.select(
        F.col("track_id").alias("code"), F.col("track_name").alias("title"), "artists", "popularity",
        F.lit(None).cast("double").alias("spotify_streams"),
    ).unionByName(streams.select(
        F.col("isrc").alias("code"), F.col("track").alias("title"), F.col("artist").alias("artists"),
        F.lit(None).cast("int").alias("popularity"), "spotify_streams",
    )).where("code is not null")
    titles = rows.where("title != ''").select("code", "title", F.explode(artist_names("artists")).alias("artist"))
    # a title with a single code links nothing, so it stays out of the search for components
    shared = (
        titles.groupBy("title", "artist").agg(F.min("code").alias("first"), F.max("code").alias("last"))
        .where("first != last")
    )
    links = titles.join(shared, ["title", "artist"]).select(F.col("code").alias("a"), F.col("first").alias("b"))
    named = connected_components(links).toDF("code", "song")
    codes = rows.groupBy("code").agg(F.max("popularity").alias("popularity"), F.max("spotify_streams").alias("spotify_streams"))
    return (
        codes.join(named, "code", "left")
        .groupBy(F.coalesce("song", "code").alias("song"))
        .agg(
            F.array_sort(F.collect_list("code")).alias("codes"),
            F.max("popularity").alias("popularity"), F.max("spotify_streams").alias("spotify_streams"),
        )
    )
