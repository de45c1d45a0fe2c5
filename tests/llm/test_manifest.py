"""The Merkle manifest against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from strandline.llm.manifest import FAN_OUT, document_manifest, folded, row_digest, with_proofs


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root over some digests, and each one's siblings left and right of its way up."""
    paths, cover = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, covered = [], []
        for begin in range(0, len(nodes), FAN_OUT):
            run = nodes[begin : begin + FAN_OUT]
            for k in range(len(run)):
                for leaf in cover[begin + k]:
                    paths[leaf].append((run[:k], run[k + 1 :]))
            above.append(digest(*run))
            covered.append(sum(cover[begin : begin + FAN_OUT], []))
        nodes, cover = above, covered
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"b": 1}, {"b": 16, None: 17, "a": 1, "é": 273, "": 2}, {str(i): 1 + i % 3 for i in range(40)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(f"{source}-{i:03}", source, i // 2) for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "name string, source string, low int").repartition(5)
    found = with_proofs(docs.withColumn("leaf", row_digest(F.col("name"))), "leaf", "source", ["low"]).collect()
    assert len(found) == len(rows)

    def leaf(name):
        return digest(f"{len(name.encode())}:{name}")

    groups = {s: sorted((low, leaf(name), name) for name, source, low in rows if source == s) for s in sizes}
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = {s: tree([row[1] for row in groups[s]]) for s in order}
    root, upper = tree([subtrees[s][0] for s in order])
    want = {}
    for source, above in zip(order, upper):
        for (_, own, name), path in zip(groups[source], subtrees[source][1]):
            want[name] = (own, subtrees[source][0], root, [("".join(left), "".join(right)) for left, right in path + above])
    for row in found:
        path = [(bytes(step["left"]).hex(), bytes(step["right"]).hex()) for step in row.path]
        assert (bytes(row.leaf).hex(), bytes(row.subroot).hex(), bytes(row.root).hex(), path) == want[row.name]


def test_changed_rows_fail_and_odd_rows_have_proofs(spark, workdir):
    rows = [(i, f"Some Text {i}", "en", "a", 9) for i in range(50)] + [(7, "Some Text 7", "en", "a", 9)] * 3
    rows += [(None, None, None, None, None), (60, "", None, "a", None), (61, "x" * 300_000, "en", "b", 1), (62, "ß\nÄ", "de", None, 3)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema).withColumns({"tree": F.lit(1), "path": F.lit("x")})
    docs.write.parquet(f"{workdir}/documents.parquet")
    found = document_manifest(spark, workdir).collect()
    assert len(found) == len(rows) and len({r.root for r in found}) == 1
    assert all(r.verified == (r.folded_root == r.root) for r in found)
    import zlib

    changed = {i for i, text, *_ in rows if i is not None and zlib.crc32(str(i).encode()) % 5 == 0 and text != text.lower()}
    assert {r.doc_id for r in found if not r.verified} == changed and changed

    empty = f"{workdir}/empty"
    docs.limit(0).write.parquet(f"{empty}/documents.parquet")
    assert document_manifest(spark, empty).count() == 0


def test_a_null_differs_from_every_text(spark):
    rows = spark.createDataFrame([(None, "a"), ("", "a"), ("-", "a"), ("a", None), ("1:a", ""), ("a", "1:")], "x string, y string")
    assert rows.select(F.hex(row_digest(F.col("x"), F.col("y")))).distinct().count() == 6
    one = spark.range(1).select(row_digest(F.col("id")).alias("d"))
    assert one.where(folded(F.col("d"), F.array().cast("array<struct<left: binary, right: binary>>")) == F.col("d")).count() == 1
