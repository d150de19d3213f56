"""Names compared tile by tile give the scores of comparing every two of a block."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from provmaster.operators import namepairs
from provmaster.operators.namepairs import compared, name_tiles


def _score(a: str, b: str) -> float:
    row = [0] * (len(b) + 1)
    for x in a:
        row, above = [0], row
        for i, y in enumerate(b):
            row.append(above[i] + 1 if x == y else max(above[i + 1], row[i]))
    return 200 * row[-1] / max(1, len(a) + len(b))


@pytest.mark.parametrize("threshold", [None, 88.0])
def test_tiles_of_a_crowded_block_give_every_pair(spark, threshold):
    rng = random.Random(3)
    names = []
    for i in range(60):  # names made up for the test, some longer than one or two machine words
        text = "".join(rng.choice("ABE 7") for _ in range(rng.choice([0, 1, 9, 63, 64, 65, 128, 150])))
        names += [(rng.choice("xy"), 2 * i, text), ("x", 2 * i + 1, text[:-2] + "Q")]
    table = spark.createDataFrame(names, "block string, id long, words string")
    a, b = name_tiles(table, "a", size=7), name_tiles(table, "b", size=11)
    assert a.where("block = 'x'").count() > 5
    got = {(r.a_id, r.b_id): r.match_score for r in compared(a.join(b, "block"), threshold).collect()}
    want = {(i, j): s for k, i, x in names for m, j, y in names if k == m and (s := _score(x, y)) >= (threshold or 0)}
    assert got == want
    counts = compared(a.join(b, "block"), threshold, counts=True).agg(F.sum("n")).first()[0]
    assert counts == len(want)
    best = {r.a_id: r.s for r in compared(a.join(b, "block"), best=1).groupBy("a_id").agg(
        F.max("match_score").alias("s")).collect()}
    assert threshold or best == {i: max(s for (k, _), s in want.items() if k == i) for i, _ in want}


def test_unlike_names_are_not_compared_one_after_the_other(monkeypatch):
    rng = random.Random(5)
    names = ["".join(rng.choice("ABCDEFGHIKLMNOPRSTUVW ") for _ in range(24)) for _ in range(1500)]  # made up
    tile = lambda words: namepairs._Names(pa.StructArray.from_arrays(
        [pa.array(range(len(words))), pa.array(words)], ["id", "words"]))
    a, b = tile([name[:-1] for name in names[:600]]), tile(names)
    common, calls = namepairs._common, []
    monkeypatch.setattr(namepairs, "_common", lambda *given: calls.append(1) or common(*given))
    found = [(i, j) for part in namepairs._pairs(a, b, 88.0, None) for i, j in zip(*part[:2])]
    assert {(a.ids[i].as_py(), b.ids[j].as_py()) for i, j in found} == {(i, i) for i in range(600)}
    assert len(calls) < 20
