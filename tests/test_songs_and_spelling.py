"""Merged songs and spelling suggestions against brute force."""

import random

import pytest

from strandline.operators import songs
from strandline.operators.songs import merged_songs
from strandline.operators.spelling import suggestions
from strandline.plans import music


def one_step(a, b):
    """Whether one inserted, removed or replaced code point turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_suggestions_equal_brute_force(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé😀", k=rng.randrange(1, 6))) for _ in range(250)}
    counts = {word: rng.randrange(1, 6) for word in sorted(words)} | {"alone-word": 9}
    want = {}
    for word, count in counts.items():
        near = [(-n, other) for other, n in counts.items() if n > count and one_step(word, other)]
        if near:
            want[word] = (count, min(near)[1], -min(near)[0])
    found = suggestions(spark.createDataFrame(list(counts.items()), "word string, count long")).collect()
    assert len(found) == len(want) and {r.word: tuple(r)[1:] for r in found} == want


def songs_by_search(rows):
    """Songs of ``(code, title, artists)`` rows, by following shared codes and titles."""
    members, codes_of = {}, {}
    for code, title, artists in rows:
        keys = {(title, name.strip(" ")) for name in (artists or "").split(";") if name.strip(" ")} if title else set()
        members.setdefault(code, set()).update(keys)
        for key in keys:
            codes_of.setdefault(key, set()).add(code)
    left = set(members)
    while left:
        song, waiting = set(), [left.pop()]
        while waiting:
            code = waiting.pop()
            song.add(code)
            near = {other for key in members[code] for other in codes_of[key]} & left
            left -= near
            waiting += near
        yield sorted(song)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_songs_of_both_tables(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    tracks, streams = music.cleaned_tracks(spark, base).toPandas(), music.cleaned_streams(spark, base).toPandas()
    tracks, streams = tracks[tracks.track_id.notna()], streams[streams.isrc.notna()]
    rows = [tuple(None if v != v else v for v in row) for part in (tracks[["track_id", "track_name", "artists"]], streams[["isrc", "track", "artist"]]) for row in part.itertuples(index=False)]
    found = music.song_master(spark, base).collect()
    assert sorted(r.codes for r in found) == sorted(songs_by_search(rows))
    popularity, plays = tracks.groupby("track_id").popularity.max(), streams.groupby("isrc").spotify_streams.max()
    for r in found:
        assert r.song == r.codes[0]
        assert r.popularity == max((popularity[c] for c in r.codes if c in popularity), default=None)
        assert r.spotify_streams == max((plays[c] for c in r.codes if c in plays), default=None)


def test_chains_of_songs(spark):
    tracks = [("b", "one", "x; y", 5), ("c", "one", "y;z", 7), ("b", "two", "q", 1), ("d", "", "x", 2), ("e", None, "x", None), (None, "one", "x", 99), ("f", "one", None, 3)]
    streams = [("a", "two", "q", 4.0), ("d", "three", "x", None)]
    found = merged_songs(
        spark.createDataFrame(tracks, "track_id string, track_name string, artists string, popularity int"),
        spark.createDataFrame(streams, "isrc string, track string, artist string, spotify_streams double"),
    )
    assert sorted(map(tuple, found.collect())) == [("a", ["a", "b", "c"], 7, 4.0), ("d", ["d"], 2, None), ("e", ["e"], None, None), ("f", ["f"], 3, None)]


def test_only_codes_that_share_a_title_are_linked(spark, monkeypatch):
    linked, components = [], songs.connected_components
    monkeypatch.setattr(songs, "connected_components", lambda links: linked.extend(map(tuple, links.collect())) or components(links))
    tracks = [("d", "one", "x", 1), ("b", "one", "x", 2), ("b", "one", "x", 2), ("c", "one", "y", 3), ("e", "two", "x", 4), ("e", "", "x", 5), ("f", None, "x", 6)]
    streams = [("a", "three", "x", 7.0), ("", "four", "x;y", 8.0), ("g", "four", "y", 9.0), ("g", "four", None, None)]
    found = merged_songs(
        spark.createDataFrame(tracks, "track_id string, track_name string, artists string, popularity int"),
        spark.createDataFrame(streams, "isrc string, track string, artist string, spotify_streams double"),
    )
    assert sorted(map(tuple, found.collect())) == [
        ("", ["", "g"], None, 9.0), ("a", ["a"], None, 7.0), ("b", ["b", "d"], 2, None),
        ("c", ["c"], 3, None), ("e", ["e"], 5, None), ("f", ["f"], 6, None),
    ]
    assert set(linked) == {("d", "b"), ("b", "b"), ("g", ""), ("", "")}
