"""Near-duplicate texts and vectors, and repeated passages, against brute force."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from strandline.llm import similar_vectors
from strandline.llm.components import split_groups
from strandline.llm.repeated_text import remove_repeated
from strandline.llm.simhash import fingerprint, fingerprint_components, near_duplicates, trie_links
from strandline.llm.similar_vectors import vector_links
from strandline.llm.suffix_sort import suffix_order
from strandline.operators.components import connected_components


def reachable(links):
    """Smallest index reachable from each, by a matrix of direct links that includes the diagonal."""
    lowest = np.arange(len(links))
    while True:
        lower = np.array([lowest[row].min() for row in links])
        if (lower == lowest).all():
            return lowest
        lowest = lower


def test_fingerprint_of_shingles():
    words = "The quick  brown\tfox JUMPS".encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert fingerprint("The quick  brown\tfox JUMPS", 3) == expected
    assert fingerprint("One", 3) == xxhash.xxh64_intdigest(b"one", 42)
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0


@pytest.mark.parametrize("seed", range(20))
def test_trie_links_equal_brute_force(seed):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(4)]
    keys = set()
    for _ in range(100):
        key = rng.choice(centres)
        for _ in range(rng.randrange(9)):
            key ^= 1 << rng.randrange(48)
        keys.add(key)
    keys = np.array(sorted(keys), np.uint64)
    top = keys >> np.uint64(48)
    close = (np.bitwise_count(keys[:, None] ^ keys) <= 3) & (top[:, None] == top)
    assert (trie_links(keys, 16, 3) == reachable(close)).all()


def test_split_fingerprint_groups_lose_no_link(spark):
    rng = random.Random(1)
    keys = sorted({(5 << 48) ^ (1 << rng.randrange(48)) ^ (1 << rng.randrange(48)) ^ (rng.getrandbits(3) << 20) for _ in range(150)})
    rows = spark.createDataFrame([(k,) for k in keys], "fingerprint long")
    found = dict(fingerprint_components(rows, 3, group_rows=20).collect())
    array = np.array(keys, np.uint64)
    lowest = reachable(np.bitwise_count(array[:, None] ^ array) <= 3)
    assert [found.get(k, k) for k in keys] == [keys[i] for i in lowest]


def test_near_duplicates_of_odd_rows(texts):
    rows = [(1, "a b c d"), (2, "A b c d"), (3, None), (4, ""), (None, "a b c d"), (5, "x " * 50_000), (5, "x " * 50_000)]
    found = sorted((r.id or 0, r.component) for r in near_duplicates(texts(rows)).collect())
    assert found == [(0, 1), (1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (5, 5)]
    assert near_duplicates(texts([])).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_pairs_meet_once_in_split_groups(spark):
    rows = split_groups(spark.range(30).withColumn("g", F.lit(1)), ["g"], "id", 7).collect()
    met = {}
    for a in rows:
        for b in rows:
            same = (a.first, a.second) == (b.first, b.second)
            if a.id < b.id and same and (a.chunk != b.chunk or a.first == a.second):
                met[a.id, b.id] = met.get((a.id, b.id), 0) + 1
    assert len(met) == 30 * 29 // 2 and set(met.values()) == {1}


def vectors_near_centres(count, dim=16):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, dim))
    return [(i, (centres[i % 6] + rng.normal(size=dim) * 0.25).tolist(), i % 2) for i in range(count)]


@pytest.mark.parametrize("bucket", [4000, 10])
def test_vector_links_equal_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(similar_vectors, "split_groups", lambda r, k, i, _: split_groups(r, k, i, bucket))
    rows = vectors_near_centres(120)
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 1), (202, None, 0), (203, [0.0] * 16, 0), (204, rows[0][1], None),
             (205, [float("nan")] * 16, 0), (206, [], 0), (207, [1.0, None], 0), (208, [1.0, 2.0], 0), (209, [2.0, 4.0], 0)]
    found = {r.id: (r.links, r.component) for r in vector_links(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = [r for r in rows if r[0] < 202]
    unit = np.array([v for _, v, _ in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([l for *_, l in good])
    close = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(close, True)
    lowest = reachable(close)
    assert [found[r[0]] for r in good] == [(close[i].sum() - 1, good[lowest[i]][0]) for i in range(len(good))]
    assert all(found[i] == (0, i) for i in range(202, 208))
    assert found[208] == found[209] == (1, 208)


@pytest.mark.parametrize("seed", range(20))
def test_suffix_order(seed):
    text = bytes(random.Random(seed).choices(b"aab\xc3", k=80)) + b"\xff"
    assert suffix_order(np.frombuffer(text, np.uint8), 100).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def stripped(texts, length):
    """What is left of each text when every byte under a repeated string goes."""
    seen = {}
    for text in texts:
        for i in range(len(text) - length + 1):
            seen[text[i : i + length]] = seen.get(text[i : i + length], 0) + 1
    for text in texts:
        gone = set()
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone.update(range(i, i + length))
        yield bytes(c for i, c in enumerate(text) if i not in gone)


def test_repeated_passages_equal_brute_force(texts, monkeypatch):
    monkeypatch.setattr("strandline.llm.repeated_text.SLICE", 700)  # texts longer than a slice
    monkeypatch.setattr("strandline.llm.repeated_text.BUNDLE_SEGMENTS", 3)  # cut bundles
    rng = random.Random(4)

    def prose(n):
        return "".join(rng.choice("abcdé \n") for _ in range(n))

    shared = [prose(250) for _ in range(3)]
    rows = [prose(rng.randrange(300)) + rng.choice(shared)[rng.randrange(60) :] + prose(rng.randrange(900)) for _ in range(40)]
    rows += [rows[0], "z" * 900, "ab" * 300, None, "", "short", rows[1] + rows[1]]
    found = {r.id: bytes(r.kept) for r in remove_repeated(texts(list(enumerate(rows)))).collect()}
    assert [found[i] for i in range(len(rows))] == list(stripped([(t or "").encode() for t in rows], 200))


def test_repeated_rows_lose_all_their_text(texts):
    text = "".join(map(str, range(200)))
    assert [bytes(r.kept) for r in remove_repeated(texts([(None, text), (None, text)])).collect()] == [b"", b""]
    assert remove_repeated(texts([])).count() == 0


def test_vectors_with_shared_or_missing_ids(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0, 0.01], 0), (None, [1.0, 0.02], 0), (None, [-1.0, 0.0], 0), (None, [-1.0, 0.0], 0)]
    found = vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, 2, 1), (1, 0, 1), (2, 2, 1), (None, 2, 1), (None, 1, None), (None, 1, None)], key=str)
