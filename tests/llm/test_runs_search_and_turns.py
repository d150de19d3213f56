"""Repeated word runs, exact vector search and conversation repair against brute force.

All texts, vectors and conversations are made up for these tests, odd rows included.
"""

from __future__ import annotations

import random
from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from provmaster.llm import exact_search, jobs, periodic_runs, turn_repair


def _all_runs(words: list, shortest: int) -> list[tuple[int, int, int]]:
    """Every run, by trying every period at every word."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            own = words[start:start + length]
            if length >= max(shortest, 3 * period) and not any(
                    own[p:] == own[:-p] for p in range(1, period)):
                found.append((start, length, period))
            i += 1
    return sorted(found)


def _looping_text(rng: random.Random, size: int, words: int) -> list[str]:
    text = [f"w{rng.randrange(words)}" for _ in range(size)]
    for _ in range(rng.randint(0, 3)):
        start, period = rng.randrange(size), rng.randint(1, size // 3)
        for i in range(start + period, rng.randint(start, size)):
            text[i] = text[i - period]
    return text


def test_runs_are_all_found_and_collapsed(spark):
    rng = random.Random(1)
    texts = [_looping_text(rng, rng.choice([30, 200, 500]), rng.choice([1, 2, 3, 90])) for _ in range(150)]
    long = [f"v{i}" for i in range(3000)]
    texts += [["a"] * 23, ["a"] * 24, long[:2500] * 3 + long[2500:], [], ["\u00e9\u6f22"] * 30]
    rows = [(i, rng.choice([" ", "\n\t "]).join(text) + " ", "x") for i, text in enumerate(texts)]
    rows += [(900, None, "x"), (901, " \r\n", None), (None, "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(found) == len(rows) and found[None].text == "a b"
    assert [(found[i].n_words, found[i].runs, found[i].text) for i in (900, 901)] == [(0, [], "")] * 2
    for i, text in enumerate(texts):
        want = [(0, 7500, 2500)] if len(text) > 5000 else _all_runs(text, 24)
        assert [tuple(r) for r in found[i].runs] == want
        gone = {w for start, length, period in want for w in range(start + period, start + length)}
        assert found[i].text == " ".join(w for n, w in enumerate(text) if n not in gone)
        best = min(want, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (best and tuple(found[i].strongest)) == best
    assert periodic_runs.collapse_runs(docs.where("false")).count() == 0
    digests = {r.doc_id: r for r in jobs.periodic_passages(docs).collect()}
    assert (digests[len(texts) - 5].n_runs, digests[len(texts) - 4].exponent_milli) == (0, 24000)
    assert digests[900].start is None and digests[900].runs_sha256 == digests[900].collapsed_sha256


@pytest.mark.parametrize("values", [1 << 21, 3000])
def test_search_finds_every_best_vector(spark, monkeypatch, values):
    monkeypatch.setattr(exact_search, "INDEX_VALUES", values)
    monkeypatch.setattr(exact_search, "QUERY_VALUES", values // 10)
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(900, 16)) / 4
    rows[100:400] = rows[7]  # one vector on a third of all rows
    rows[500] = 0
    odd = [(9000, None), (9001, [float("nan")] * 16), (9002, [None] * 16), (9003, [0.5]), (9004, []),
           (9005, [float("inf")] * 16), (None, [0.5] * 16), (3, rows[3].tolist())]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)] + odd,
                                  "vec_id long, embedding array<double>")
    whole = np.floor(64 * rows).astype(int)
    ids = np.array([*range(900), 9003, 9004])
    whole = np.vstack([whole, [32] + [0] * 15, [0] * 16])
    found = defaultdict(list)
    for r in exact_search.search(table, table.where("vec_id % 20 = 0"), 15).orderBy("rank").collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 900, 20))
    for query, own in found.items():
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:15]
        assert own == [(n + 1, ids[i], scores[i]) for n, i in enumerate(order)]
    few = exact_search.search(table.where("vec_id < 5"), table, 15)
    assert few.count() == 5 * 4
    assert exact_search.search(table.where("false"), table, 15).count() == 0


def _cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The least price and the first of its edits in alphabetical order, by trying all edits."""
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}

    @cache
    def best(i: int, last: str, added: int) -> tuple[int, str]:
        options = [(0, "")] if i == len(turns) and last in ("", "a") else []
        add = lambda price, edit, rest: options.append((price + rest[0], edit + rest[1]))
        new = after[last].get("u") or after[last].get("a")
        if added < 2:
            add(2, "I", best(i, new, added + 1))
        if i < len(turns):
            speaker, fault = turns[i]
            add(3, "D", best(i + 1, last, 0))
            if fault in ("none", "truncated"):
                if speaker in after[last]:
                    add(fault == "truncated", "K", best(i + 1, speaker, 0))
                add(2 + (fault == "truncated"), "R", best(i + 1, new, 0))
        return min(options, default=(10 ** 6, ""))

    return best(0, "", 0)


def test_cheapest_edits():
    rng = random.Random(2)
    for _ in range(1500):
        turns = [rng.choice(turn_repair.SYMBOLS) for _ in range(rng.randint(0, 13))]
        symbols = "".join(f"{turn_repair.SYMBOLS.index(turn):x}" for turn in turns)
        cost, edits = turn_repair.tables().cheapest(symbols)
        assert (cost, "".join(letter for own in edits for letter, _ in own)) == _cheapest(turns)


@pytest.mark.parametrize("bits", [12, 1])
def test_conversations_are_repaired(spark, monkeypatch, bits):
    monkeypatch.setattr(turn_repair, "SEGMENT_BITS", bits)
    # Conversations made up for this test.
    rows = [(1, 1, "system", "Be kind."), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Hello! "),
            (2, None, "user", "First."), (2, 4, "user", "Hi and"), (2, 4, "user", "Hi and"), (2, 9, "assistant", None),
            (3, 1, "user", " \n"), (4, None, None, "Who?"), (4, 7, "assistant", "Me."),
            (5, 1, "user", "Yes."), (5, 2, "assistant", "Yes."), (5, 3, "user", "Yes."), (None, 1, "user", "Lost.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows],
                                  "conv_id long, turn long, role string, text string, place string")
    report, repaired = turn_repair.repair(turns)
    assert {tuple(r) for r in report.collect()} == {
        # conversation, gaps, blank, duplicate, truncated, illegal, cost, edits
        (1, 0, 0, 0, 0, 0, 0, "KKK"), (2, 4, 1, 1, 1, 2, 9, "KRDD"), (3, 0, 1, 0, 0, 0, 3, "D"),
        (4, 0, 0, 0, 0, 1, 2, "RK"), (5, 0, 0, 1, 0, 0, 3, "KKD")}
    texts = defaultdict(list)
    for r in repaired.orderBy("conv_id", "segment", "nth").collect():
        texts[r.conv_id].append(f"{r.role}:{r.text}")
    assert texts == {1: ["system:Be kind.", "user:Hello?", "assistant:Hello! "],
                     2: ["user:First.", "assistant:Hi and"], 4: ["user:Who?", "assistant:Me."],
                     5: ["user:Yes.", "assistant:Yes."]}
    empty_report, empty_turns = turn_repair.repair(turns.where("false"))
    assert empty_report.count() == empty_turns.count() == 0
