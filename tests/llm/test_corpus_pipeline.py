"""The corpus pipeline on documents made up for this test, odd rows included."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_drop_copies_and_keep_clean_documents(spark):
    rng = random.Random(1)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    passage, clean, copied = prose(60), prose(400), prose(400)
    near = copied.replace(copied[1000:1005], "zzzzz", 1)
    rows = [(1, clean, "en", 7, "x"), (2, copied, "en", 7, None), (3, copied.replace(" ", "\n\t", 1), None, 7, "x"),
            (4, near, "en", 7, "x"), (5, None, "en", None, "x"), (6, "123", None, 3, "x"),
            (7, prose(50) + passage, "de", 7, "x"), (8, passage + prose(50), "de", 7, "x"),
            (None, "no id", "en", 5, "x"), (1, clean, "en", 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, size string")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, "").cache()
        assert docs.columns == columns
        left.append({r.doc_id for r in docs.collect()})
    # The document without an id and the second one with id 1 got new ids.
    assert [{i for i in own if i < 9} for own in left] == [
        {1, 2, 3, 4, 7, 8}, {1, 2, 4, 7, 8}, {1, 2, 7, 8}, {1, 2, 7, 8}]
    assert [len(own) for own in left] == [8, 6, 5, 5]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert texts[1] == clean and texts[2] == copied and passage not in texts[8]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r.doc_id for r in packed} == left[-1]


def test_unlabelled_documents_and_shared_ids_survive(spark):
    rows = [(1, "One plain text.", None), (1, "Another text with the same id.", None), (None, "A third one.", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert {r.text for r in docs.collect()} == {text for _, text, _ in rows}
    assert len({r.doc_id for r in docs.collect()}) == 3


def test_documents_in_other_languages_go(spark):
    words = {"en": "the of and thing with", "fr": "les des une avec est"}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang if i < 30 else None)
            for i, lang in enumerate(["en", "fr"] * 20)] + [(99, "12 + 7", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    stay = lambda languages: {r.doc_id for r in corpus_pipeline.known_language(
        spark, docs, "", languages).collect()}
    assert stay(["fr", "de"]) == set(range(1, 40, 2))
    assert stay(["en", "fr"]) == set(range(40))
    assert stay(["it"]) == {i for i, _, _ in rows}
