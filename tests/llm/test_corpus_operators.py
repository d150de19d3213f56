"""Corpus operators against brute force on small documents made up for these tests.

The documents hold nulls, empty texts, ties, repeated rows, long texts and characters of
several bytes; the tables carry an extra column whose name clashes with an operator's own.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from provmaster.llm import (
    exact_dedup, language_id, line_dedup, neighbours, packing, pieces, quality, repeated_text,
    sharding, simhash,
)
from provmaster.llm.corpus import tokenizer_file

SCHEMA = "doc_id long, text string, source string, size int"


def _texts() -> list[str | None]:
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeéß漢") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = prose(30)
    long = prose(3000)
    return [None, "", "", " \t\n", "a", "a ", prose(40), shared, prose(5) + " " + shared + " " + prose(9),
            shared + "\nAll rights reserved.", "x" * 9000, "x" * 8999 + "y", long, long.replace(" ", "  "),
            long[:9000] + "!" + long[9000:], "The The The. It's 3 o'clock!? ÉTÉ J̌   end", "▁a ▁▁ b\r\n",
            shared, "One. Two! Three?\nAll rights reserved.", "All rights reserved.\n\nnew"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"site{i % 4}" if i % 5 else None, 1) for i, t in texts.items()]
    rows.append((None, "no id", "site0", 1))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_equal_texts(docs, nothing, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = {(i, min(m), len(m), i == min(m), hashlib.sha256(t.encode()).hexdigest())
            for t, m in groups.items() for i in m}
    for digits in ({}, {"first_digit": 3, "next_digit": 5}):
        assert {tuple(r) for r in exact_dedup.equal_texts(docs, **digits).collect()} == want
    assert exact_dedup.equal_texts(docs.union(docs)).count() == len(want)
    assert exact_dedup.equal_texts(nothing).count() == 0


def test_groups_stay_apart_when_an_id_repeats(spark):
    # Document 1 belongs to two groups of texts that go on alike.
    one, other, ending = "a" * 70, "b" * 70, "c" * 9000
    rows = [(1, one + ending), (2, one + ending), (4, one + ending), (1, other + ending), (3, other + ending)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.equal_texts(docs).collect()}
    assert found == {(1, 1, 3), (2, 1, 3), (4, 1, 3), (1, 1, 2), (3, 1, 2)}


def test_repeated_passages(docs, nothing, texts):
    window, first, want = repeated_text.WINDOW, {}, {}
    for i, t in texts.items():
        body = (t or "").encode()
        for p in range(len(body) - window + 1):
            first.setdefault(body[p:p + window], i)
    for i, t in texts.items():
        body = (t or "").encode()
        gone = np.zeros(len(body), bool)
        for p in range(len(body) - window + 1):
            if first[body[p:p + window]] < i:
                gone[p:p + window] = True
        want[i] = bytes(b for b, g in zip(body, gone) if not g)
    assert any(len(want[i]) < len((t or "").encode()) for i, t in texts.items())
    found = repeated_text.remove_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == want
    for r in found:
        body = (texts[r.doc_id] or "").encode()
        cut = b"".join(body[a:b] for a, b in zip([0, *r.span_ends], [*r.span_starts, len(body)]))
        assert cut == bytes(r.kept)
    whole = repeated_text.remove_repeats(docs.union(docs), whole_characters=True).collect()
    assert len(whole) == len(texts)
    for r in whole:
        assert len(bytes(r.kept).decode()) <= len(texts[r.doc_id] or "")
    assert repeated_text.remove_repeats(nothing).count() == 0


def test_only_repeated_passages_are_removed(spark):
    # Made-up texts. The first two share 20 bytes, and 28 bits of their surroundings' digests
    # are equal too; the last one goes on with zero bytes where an earlier one ends.
    phrase, ending = "fuedbvszjpoavaul uff", "".join(random.Random(4).choices("abcdefgh ", k=200))
    texts = ["qmiqno mobtjwhq rwuotctn dvbpn" + phrase + "tdupfxzjxsvivyvts  utlq mwree ",
             " yhohyksuizun ayfx nwjkghcou  " + phrase + "fa zjscxhlfmzv ci lqgwmkpat qk",
             ending, ending + "\0" * 60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: bytes(r.kept).decode() for r in repeated_text.remove_repeats(docs).collect()}
    assert kept == dict(enumerate([*texts[:3], "\0" * 60]))


def test_windows_with_one_hash_are_told_apart(spark):
    # Made-up texts of 50 bytes that differ in 16 bytes and share the hash windows are sorted by.
    texts = ["riFp.47V m9dW2a4-T H:gdmxR;mb-qMl2ciF;9CQRDgGIlZ-U",
             "agryRHap>Tx.c@?z-T H:gdmxR;mb-qMl2ciF;9CQRDgGIlZ-U"]
    rows = [(0, texts[0]), (1, texts[1]), (2, "x" + texts[0]), (3, texts[1] + "y"), (4, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: bytes(r.kept).decode() for r in repeated_text.remove_repeats(docs).collect()}
    assert kept == {0: texts[0], 1: texts[1], 2: "x", 3: "y", 4: ""}


def test_repeated_passages_over_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", 1 << 12)
    monkeypatch.setattr(repeated_text, "CHUNK_BYTES", 1 << 12)
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(n))
    shared = [prose(30) for _ in range(20)]
    texts = [prose(rng.randint(0, 60)) + rng.choice(shared)[rng.randrange(40):] + prose(rng.randint(0, 60))
             for _ in range(300)]
    window, first = repeated_text.WINDOW, {}
    for i, t in enumerate(texts):
        for p in range(len(t) - window + 1):
            first.setdefault(t[p:p + window], i)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: bytes(r.kept).decode() for r in repeated_text.remove_repeats(docs).collect()}
    for i, t in enumerate(texts):
        gone = {q for p in range(len(t) - window + 1) if first[t[p:p + window]] < i for q in range(p, p + window)}
        assert found[i] == "".join(c for q, c in enumerate(t) if q not in gone)


def test_near_duplicates(spark, docs, nothing, texts):
    def mark(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]).encode(), seed=42)
                  for k in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = {r.doc_id: r for r in simhash.near_duplicates(docs, 4, 4).collect()}
    marks = {i: mark(t) for i, t in texts.items()}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == marks
    roots = {i: i for i in marks}
    for _ in marks:
        for i in marks:
            roots[i] = min(roots[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 4)
    assert {i: r.component_id for i, r in found.items()} == roots
    assert simhash.near_duplicates(nothing, 4, 4).count() == 0


@pytest.mark.parametrize("at_once", [2_000, 3_000_000])
def test_fingerprints_meet_within_the_distance(monkeypatch, at_once):
    monkeypatch.setattr(simhash, "VARIANTS_AT_ONCE", at_once)
    rng = random.Random(3)
    base = [rng.getrandbits(40) for _ in range(6)]
    values = sorted({b ^ sum(1 << k for k in rng.sample(range(40), n)) for b in base for n in range(6)})
    linked = {i: i for i in range(len(values))}
    for a, b in simhash._meeting(np.array(values, np.uint64), np.zeros(len(values), np.int64), 40, 2):
        for i, j in zip(a.tolist(), b.tolist()):
            assert (values[i] ^ values[j]).bit_count() <= 4
            old, new = linked[j], linked[i]
            linked = {k: new if v == old else v for k, v in linked.items()}
    for i, v in enumerate(values):
        for j, w in enumerate(values):
            if (v ^ w).bit_count() <= 4:
                assert linked[i] == linked[j]


def test_pieces_match_the_library(docs, nothing, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    encoded = pieces.encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"))
    for r in encoded.collect():
        assert r.ids == model.encode(texts[r.doc_id] or "")
        assert r.decoded == model.decode(r.ids)
    assert pieces.encode_and_decode(nothing, tokenizer_file("piece_bpe_32k.model")).count() == 0


@pytest.mark.parametrize("length", [64, 4096])
def test_packing_keeps_every_token_once(docs, nothing, texts, length):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs.coalesce(1), path, length).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == set(texts)
    for i, own in by_doc.items():
        own.sort(key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        assert sum(r.length for r in own) <= length
    assert packing.pack_documents(nothing, path, length).count() == 0


def test_best_cuts_are_cheapest():
    rng = random.Random(5)
    for _ in range(50):
        at = np.cumsum([rng.randint(1, 9) for _ in range(12)]).tolist()
        penalty = [rng.choice([0, 2, 7]) for _ in at]
        price = dict(zip(at, penalty))
        cost = lambda cuts: sum(20 - (b - a) + price[b] for a, b in zip([0, *cuts], cuts))
        best = {0: 0}
        for b in at:
            best[b] = min(best[a] + 20 - (b - a) + price[b] for a in best if 0 < b - a <= 20)
        assert cost(packing.best_cuts(at, penalty, 20)) == best[at[-1]]


def test_balanced_shards(docs, nothing, texts):
    rows = sharding.balanced_shards(docs, 3).collect()
    assert len(rows) == len(texts) + 1
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    sizes = [sum(r.size for r in own) for own in shards.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)
    for own in shards.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    order = sorted(rows, key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in order] == [None, *sorted(texts)]
    assert sharding.balanced_shards(nothing, 3).count() == 0


def test_boilerplate_lines(docs, nothing, texts):
    sites = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            sites[line.strip()].update({f"site{i % 4}"} if i % 5 else ())
    for r in line_dedup.remove_boilerplate(docs, 3).collect():
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [x for x in lines if not x.strip() or len(sites[x.strip()]) < 3]
        assert (r.text, r.n_removed) == ("\n".join(kept), len(lines) - len(kept))
    assert line_dedup.remove_boilerplate(docs, 3).agg(F.sum("n_removed")).first()[0] == 3
    assert line_dedup.remove_boilerplate(nothing, 3).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(3000, 24))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[100:900] = rows[7]  # one vector on many rows
    given = [(i, v.tolist()) for i, v in enumerate(rows)]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24), (9004, [1.0])]
    table = spark.createDataFrame(given + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(table, table.where("vec_id % 100 = 0"), 10).orderBy("rank").collect():
        found[r.query_id].append(r)
    assert set(found) == set(range(0, 3000, 100))
    hits = 0
    for q, own in found.items():
        scores = (rows * rows[q]).sum(axis=1)
        scores[q] = -np.inf
        want = np.lexsort((np.arange(3000), -scores))[:10].tolist()
        assert [r.rank for r in own] == list(range(1, 11))
        hits += len(set(want) & {r.vec_id for r in own})
        if 100 <= q < 900:
            assert [r.vec_id for r in own] == want
    assert hits >= 0.9 * 10 * len(found)
    assert neighbours.nearest(table.where("false"), table, 10).count() == 0


def test_language_of_unseen_texts(spark):
    rng = random.Random(2)
    words = {"aa": "the of and thing with", "bb": "der die und nicht auch", "cc": "les des une avec est"}
    made = [(i, " ".join(rng.choices(words[lang].split(), k=8)), lang)
            for i, lang in enumerate(list(words) * 40)]
    rows = spark.createDataFrame(made + [(900, None, "aa"), (901, "", None), (902, "12 !?", "bb")],
                                 "doc_id long, text string, lang string")
    model = language_id.learn(rows.where("doc_id < 90"))
    found = {r.doc_id: r for r in language_id.identify(rows, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in made)
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found.values())
    single = language_id.identify(rows, language_id.learn(rows.where("lang = 'aa'")))
    assert {r.lang_pred for r in single.collect()} == {"aa", "und"}
    unlearned = language_id.learn(rows.where("false"))
    assert {r.lang_pred for r in language_id.identify(rows, unlearned).collect()} == {"und"}


@pytest.mark.parametrize("languages", [1, 2, 5, 40])
def test_codewords_differ(languages):
    codes = language_id.codewords(languages)
    assert len(np.unique(codes, axis=0)) == languages or languages == 1


def test_quality_of_unseen_texts(spark):
    rng = random.Random(4)
    good = lambda: " ".join(rng.choices("river stone light under many paths were found".split(), k=30))
    poor = lambda: " ".join([rng.choice("river stone light".split())] * 30)
    made = [(i, good() if i % 2 else poor(), i % 2) for i in range(400)]
    rows = spark.createDataFrame(made + [(900, None, None), (901, "", 1)],
                                 "doc_id long, text string, label int")
    labels = rows.select("doc_id", F.col("label").alias("quality")).where("doc_id < 300")
    weights = quality.learn(rows, labels)
    found = {r.doc_id: r.score for r in quality.score(rows, weights).collect()}
    assert sum((found[i] > 0.5) == bool(label) for i, _, label in made[300:]) >= 95
    assert all(0 <= s <= 1 for s in found.values())
    nothing_learned = quality.learn(rows, labels.where("false"))
    assert {r.score for r in quality.score(rows, nothing_learned).collect()} == {0.5}
