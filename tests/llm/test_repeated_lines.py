"""Removal of shared lines against a plain count of lines."""

import numpy as np
import pytest

from strandline.llm import repeated_lines as module
from strandline.llm.perfect_hash import numbers, perfect_hash
from strandline.llm.repeated_lines import without_repeated_lines

BLANKS = " \t\n\v\f\r"
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, documents, length):
    def key(line):
        return line.strip(BLANKS).translate(SMALL)

    where = {}
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            if len(k) >= length:
                where.setdefault(k, []).append(i)
    keeper = {k: max((i for i in ids if i is not None), default=None) for k, ids in where.items() if len(ids) >= documents}
    result = []
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [line for line in lines if key(line) not in keeper or keeper[key(line)] == i]
        result.append((i, "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(result, key=str)


@pytest.mark.parametrize("sizes", [(500_000, 2_000_000), (3, 7)])
def test_equals_a_plain_count(texts, monkeypatch, sizes):
    monkeypatch.setattr(module, "SHARD_LINES", sizes[0])
    monkeypatch.setattr(module, "SHARD_PROBES", sizes[1])
    common = [f"This line number {i} is found in several texts" for i in range(12)]
    rows = [(i, "\n".join([f"only in {i}", *common[i % 5 :: 3], f"  {common[i % 7].upper()}\t", "short"])) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (None, common[0]), (None, common[1]), (103, "é" * 19), (104, "É" * 20)]
    rows += [(105 + i, "é" * 20) for i in range(3)] + [(110 + i, "é" * 19) for i in range(3)] + [(120, rows[3][1])] * 4
    rows += [(130, "\n".join(f"{common[2]} {i % 9000}" for i in range(30_000)))] + [(None, "held by rows without an id only")] * 3
    found = without_repeated_lines(texts(rows)).collect()
    assert sorted(((r.id, r.text, r.lines, r.dropped) for r in found), key=str) == plain(rows, 3, 20)
    assert all((r.widest is None) == (r.dropped == 0) for r in found)


def test_empty_table(texts):
    assert without_repeated_lines(texts([(1, "a")]).limit(0)).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 1000, 70_001])
def test_perfect_hash_numbers_every_key_once(size):
    keys = np.random.default_rng(size).integers(0, 1 << 63, (2, size), dtype=np.uint64)
    keys[0, : size // 2] = 5
    table = perfect_hash(*keys)
    assert sorted(numbers(table, *keys)) == list(range(size))
    others = numbers(table, keys[1] + np.uint64(1), keys[0])
    assert ((others >= -1) & (others < max(size, 1))).all()
