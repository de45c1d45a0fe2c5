"""Tables that keep every version."""

import pytest
from pyspark.sql import functions as F

from strandline.sources import versions

EXPORTS = [
    [("a", 1), ("a", 2), ("b", 3), (None, 4)],
    [("a", 5), ("c", 6), (None, 7)],
    [("b", 8), ("c", 9), ("A", 10)],
]


def numbers(df):
    return sorted(r.n for r in df.collect())


def test_every_version_stays_readable(spark, workdir, monkeypatch):
    path = f"{workdir}/table"
    frames = [spark.createDataFrame(rows, "id string, n int") for rows in EXPORTS]
    frames[2] = frames[2].withColumn("extra", F.lit("x"))
    assert versions.store_export(frames[0], path, "monday") == 1
    with monkeypatch.context() as stopped:  # the job ends after the rows, before they count
        stopped.setattr(type(spark), "createDataFrame", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            versions.store_export(frames[1], path, "tuesday")
    assert numbers(versions.read_version(spark, path, "id", 1)) == [1, 2, 3, 4]
    for name, frame in zip(("monday", "tuesday", "wednesday", "tuesday"), [*frames, frames[1]]):
        versions.store_export(frame, path, name)
    assert [numbers(versions.read_version(spark, path, "id", v)) for v in (1, 2, 3)] == [
        [1, 2, 3, 4], [3, 4, 5, 6, 7], [4, 5, 7, 8, 9, 10]]
    changes = versions.version_changes(spark, path, "id", 1, 3)
    assert numbers(changes.where("change = 'added'")) == [5, 7, 8, 9, 10]
    assert numbers(changes.where("change = 'removed'")) == [1, 2, 3]
    assert versions.version_changes(spark, path, "id", 2, 2).count() == 0
    assert versions.read_version(spark, path, "id", 3).columns == ["id", "n", "extra"]


def test_exports_without_rows(spark, workdir):
    empty = spark.createDataFrame([], "id string, n int")
    assert [versions.store_export(empty, f"{workdir}/t", name) for name in ("x", "y", "x")] == [1, 2, 1]
    assert versions.row_versions(spark, f"{workdir}/t", "id").count() == 0
