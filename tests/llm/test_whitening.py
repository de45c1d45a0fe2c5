"""Eigenvectors and whitening against numpy's own."""

import numpy as np
import pytest

from strandline.llm.spectral import eigen
from strandline.llm.whitening import fit_whitening, whitened, whitened_vectors

RNG = np.random.default_rng(5)
SQUARE = RNG.standard_normal((40, 40))
TURN = np.linalg.qr(SQUARE)[0]
MATRICES = {
    "random": SQUARE @ SQUARE.T,
    "equal values": TURN @ np.diag([3.0] * 10 + [1.0] * 30) @ TURN.T,
    "wide range": (TURN * 10.0 ** -np.arange(40).clip(0, 14)) @ TURN.T,
    "low rank": SQUARE[:, :5] @ SQUARE[:, :5].T,
    "value at the mean": np.diag([-1.0, 0.0, 1.0]),
    "identity": np.eye(6),
    "zero": np.zeros((3, 3)),
    "single": np.array([[2.0]]),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenvectors(name):
    a = MATRICES[name]
    values, vectors = eigen(a)
    scale = max(np.linalg.norm(a), 1e-300)
    assert np.abs(a @ vectors - vectors * values).max() / scale < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(len(a))).max() < 1e-13
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1], atol=1e-13 * scale)


def test_whitened_vectors_equal_numpy(spark, workdir):
    data = RNG.standard_normal((300, 40)).astype(np.float32) @ np.diag(np.linspace(2, 0.3, 40)).astype(np.float32)
    rows = [(i, v.tolist(), i % 3, i) for i, v in enumerate(data)]
    rows += [(500, rows[0][1], 1, 1), (501, rows[0][1], None, 1), (None, rows[1][1], 1, 1)]
    odd = [(600, None, 1, 1), (601, [None] * 40, 1, 1), (602, [float("nan")] * 40, 1, 1), (603, [float("inf")] * 40, 1, 1), (604, [1.0], 1, 1), (605, [], 1, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, x int")
    table.write.parquet(f"{workdir}/embeddings.parquet")
    found = whitened_vectors(spark, workdir).toPandas().sort_values(["vec_id", "component", "whitened"])
    assert len(found) == 32 * len(rows) and set(found.n) == {len(rows)} and found.identity_error.max() < 1e-9

    x = np.array([[int(np.floor(64 * c)) + 1_000_000 for c in v] for _, v, *_ in rows])
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :32]
    ids = [i for i, *_ in rows if i is not None]
    got = found[found.vec_id.notna()].whitened.to_numpy().reshape(-1, 32)
    want_known = want[: len(ids)]
    signs = np.sign((got * want_known).sum(axis=0))
    assert np.abs(got * signs - want_known).max() < 1e-9
    deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)[: len(ids)]
    assert (found[found.vec_id.notna()].deviation.to_numpy()[::32] == deviation).all()
    assert np.allclose(found.explained.to_numpy()[:32], values[::-1][:32] / values.sum())


def test_vectors_that_do_not_vary(spark, workdir):
    table = spark.createDataFrame([(i, [1.0, 2.0, float(i % 2)]) for i in range(6)], "vec_id long, embedding array<double>")
    fit = fit_whitening(table, "embedding")
    rows = whitened(table, "embedding", fit, 32).collect()
    assert fit.varying == 1 and [abs(round(r.whitened[0], 9)) for r in rows] == [1] * 6
    assert all(r.whitened[1:] == [None, None] for r in rows)
    same = table.selectExpr("vec_id", "array(1D, 2D) embedding")
    for name, rows_of in (("same", same), ("none", table.limit(0))):
        rows_of.write.parquet(f"{workdir}/{name}/embeddings.parquet")
        found = whitened_vectors(spark, f"{workdir}/{name}").collect()
        assert len(found) == 2 * rows_of.count() and all(r.whitened is None and r.deviation == 0 for r in found)
