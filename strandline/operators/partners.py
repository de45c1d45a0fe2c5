"""The network of artists with joint tracks, and who is central to it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.session import reliable_checkpoint

#: Partners of one artist that are handled in one group.
SLICE = 100_000


def artist_names(artists: str | Column) -> Column:
    """The distinct names of a ``;``-separated list, without spaces at their ends."""
    names = F.split(F.col(artists) if isinstance(artists, str) else artists, ";")
    return F.array_distinct(F.filter(F.transform(names, lambda name: F.trim(name)), lambda name: name != ""))


def partner_links(tracks: DataFrame, column: str = "artists") -> DataFrame:
    """``(artist, partner)`` in both directions, once for each two artists with a joint track."""
    teams = tracks.select(artist_names(column).alias("names")).where(F.size("names") > 1).distinct()
    artist = teams.select("names", F.explode("names").alias("artist"))
    return artist.select("artist", F.explode("names").alias("partner")).where("artist != partner").distinct()


def influence(links: DataFrame, damping: float = 0.85, error: float = 5e-4) -> DataFrame:
    """``(artist, partners, influence)``: how often a walk from partner to partner meets each artist.

    The walk starts anew at a random artist with chance ``1 - damping``.  ``links`` holds each
    pair in both directions.  The Chebyshev iteration gets the solution in far fewer rounds than
    repeated steps of the walk.  It stops when one more step would change no value by more than
    ``error`` times ``(1 - damping) / artists``; as every step of the walk only passes on
    non-negative shares, each value is then within a share ``error`` of the solution.
    """
    links = reliable_checkpoint(links)
    degrees = reliable_checkpoint(links.groupBy("artist").agg(F.count("*").alias("partners")))
    count = degrees.count()
    if not count:
        return degrees.withColumn("influence", F.lit(0.0))
    start = (1 - damping) / count
    # an artist's links are kept in slices, so that one with very many partners fills no task
    slices = F.ceil(F.col("partners") / SLICE).cast("int")
    dealt = (
        links.join(degrees.select("artist", slices.alias("slices")), "artist")
        .select("artist", F.pmod(F.xxhash64("partner"), "slices").cast("int").alias("slice"), "partner")
        .repartition("artist", "slice").persist(StorageLevel.MEMORY_AND_DISK)
    )
    state = degrees.select("artist", "partners", F.lit(1 / count).alias("now"), F.lit(0.0).alias("earlier"))
    weight, rounds = 1.0, 0
    while True:
        shares = state.select("artist", F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"), (F.col("now") / F.col("partners")).alias("share"))
        received = dealt.join(shares, ["artist", "slice"]).groupBy(F.col("partner").alias("artist")).agg((start + damping * F.sum("share")).alias("next"))
        moved = state.join(received, "artist").select(
            "artist", "partners", (F.lit(weight) * (F.col("next") - F.col("earlier")) + F.col("earlier")).alias("then"), "now",
            F.abs(F.col("next") - F.col("now")).alias("change"),
        )
        moved = reliable_checkpoint(moved)
        rounds += 1
        if rounds % 3 == 0 and moved.agg(F.max("change")).first()[0] <= error * start:
            break
        state = moved.select("artist", "partners", F.col("then").alias("now"), F.col("now").alias("earlier"))
        weight = 1 / (1 - damping**2 / 2) if rounds == 1 else 1 / (1 - damping**2 * weight / 4)
    dealt.unpersist()
    return moved.select("artist", "partners", F.col("now").alias("influence"))
