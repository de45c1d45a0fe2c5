import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strandline.operators import neighbours
from strandline.operators.clustering import lloyd_fixed_point
from strandline.operators.features import standardize
from strandline.operators.neighbours import top_k_neighbours


def _brute_force(names, vecs, k):
    norms = np.linalg.norm(vecs, axis=1)
    keep = norms > 0
    names, unit = names[keep], vecs[keep] / norms[keep, None]
    sims = unit @ unit.T
    out = {}
    for i, n in enumerate(names):
        order = sorted((j for j in range(len(names)) if j != i), key=lambda j: (-sims[i, j], names[j]))[:k]
        out[n] = [(names[j], sims[i, j]) for j in order]
    return out


@pytest.mark.parametrize("block_rows", [15, 70, 5000])
def test_exact_neighbours_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(300, 4))
    vecs[7] = 0.0  # a zero vector has no neighbours
    vecs[11] = vecs[12] * 2.0  # a tie in direction
    names = np.array([f"a{i:03d}" for i in range(300)])
    df = spark.createDataFrame([(str(n), *map(float, v)) for n, v in zip(names, vecs)], "name string, x0 double, x1 double, x2 double, x3 double")
    got = {}
    for r in top_k_neighbours(df, "name", ["x0", "x1", "x2", "x3"], k=5, block_rows=block_rows).collect():
        got.setdefault(r["name"], []).append((r["rank"], r["neighbour"], r["similarity"]))
    want = _brute_force(names, vecs, 5)
    assert set(got) == set(want) and "a007" not in got
    for n, rows in got.items():
        rows.sort()
        assert [r[1] for r in rows] == [w[0] for w in want[n]]
        assert np.allclose([r[2] for r in rows], [w[1] for w in want[n]])
        assert all("a007" != r[1] for r in rows)


def test_neighbours_compared_in_pieces_are_the_same(monkeypatch):
    vecs = np.random.default_rng(6).normal(size=(200, 3))
    rows = pd.DataFrame({"name": [None, *(f"c{i % 190:03d}" for i in range(199))], "unit": list(vecs / np.linalg.norm(vecs, axis=1)[:, None])})
    block = pd.concat([rows.assign(asks=True), rows.assign(asks=False)])
    whole = neighbours._best_of_block(5)(block)
    monkeypatch.setattr(neighbours, "PIECE", 450)
    pieces = neighbours._best_of_block(5)(block)
    pd.testing.assert_frame_equal(whole, pieces)
    assert len(whole) == 1000 and (whole.name.fillna("") != whole.neighbour.fillna("")).all()


def test_queries_are_sent_less_often_than_candidates(spark, monkeypatch):
    sent, in_blocks = {}, neighbours._in_blocks

    def counted(rows, asks, *args):
        dealt = in_blocks(rows, asks, *args)
        sent[asks] = dealt.count()
        return dealt

    monkeypatch.setattr(neighbours, "_in_blocks", counted)
    df = spark.createDataFrame([(f"d{i:03d}", 1.0, float(i)) for i in range(300)], "name string, x double, y double")
    assert top_k_neighbours(df, "name", ["x", "y"], k=5, block_rows=100).count() == 1500
    assert sent == {True: 300, False: 900}


def test_approximate_neighbours_report_true_similarities(spark):
    rng = np.random.default_rng(4)
    vecs = rng.normal(size=(400, 5))
    names = np.array([f"b{i:03d}" for i in range(400)])
    df = spark.createDataFrame([(str(n), *map(float, v)) for n, v in zip(names, vecs)], "name string, " + ", ".join(f"x{i} double" for i in range(5)))
    rows = top_k_neighbours(df, "name", [f"x{i}" for i in range(5)], k=5, approximate=True, block_rows=30).collect()
    unit = vecs / np.linalg.norm(vecs, axis=1)[:, None]
    index = {n: i for i, n in enumerate(names)}
    assert {r["name"] for r in rows} == set(names)
    for r in rows:
        assert np.isclose(r["similarity"], unit[index[r["name"]]] @ unit[index[r["neighbour"]]])


@pytest.mark.parametrize("approximate", [False, True])
def test_few_vectors_have_fewer_neighbours(spark, approximate):
    df = spark.createDataFrame([("a", 1.0, 0.0), ("b", 1.0, 1.0), ("c", 0.0, 1.0), ("zero", 0.0, 0.0)], "name string, x double, y double")
    rows = top_k_neighbours(df, "name", ["x", "y"], approximate=approximate).collect()
    assert sorted((r["name"], r["rank"], r["neighbour"]) for r in rows) == [
        ("a", 1, "b"), ("a", 2, "c"), ("b", 1, "a"), ("b", 2, "c"), ("c", 1, "b"), ("c", 2, "a"),
    ]
    assert top_k_neighbours(df.limit(0), "name", ["x", "y"], approximate=approximate).count() == 0


def test_kmeans_result_is_a_fixed_point(spark):
    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal(loc=c, scale=0.7, size=(120, 3)) for c in (0, 3, 6, 9)])
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)], "id bigint, a double, b double, c double")
    clustered, centres = lloyd_fixed_point(df, ["a", "b", "c"], k=8)
    assign = dict((r["id"], r["cluster"]) for r in clustered.collect())
    labels = np.array([assign[i] for i in range(len(pts))])
    assert set(labels) == set(range(8))
    means = np.array([pts[labels == j].mean(axis=0) for j in range(8)])
    dists = ((pts[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = dists[np.arange(len(pts)), labels]
    assert np.all(own <= dists.min(axis=1) + 1e-6)


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    out, cols = standardize(df, ["x"])
    z = [r[0] for r in out.select(cols[0]).collect()]
    assert np.allclose(z, np.array([-1.0, 0.0, 1.0]) / np.sqrt(2.0 / 3.0))


def test_artist_profiles_standardize_over_all_complete_rows(spark):
    from strandline.operators.features import artist_profiles

    rows = [("a", 1.0), ("a", 3.0), (None, 5.0), ("b", 7.0)]
    df = spark.createDataFrame(rows, "artists string, x double")
    got = {r["artist"]: r["v0"] for r in artist_profiles(df, ["x"]).collect()}
    values = np.array([1.0, 3.0, 5.0, 7.0])
    z = (values - values.mean()) / values.std()
    assert np.isclose(got["a"], z[:2].mean()) and np.isclose(got["b"], z[3])
