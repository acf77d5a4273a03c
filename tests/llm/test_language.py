from __future__ import annotations

import numpy as np

from tabclass.llm.language import UNKNOWN, fit_language_model, identify_languages, language_sample, train_tagger


def test_sample_does_not_depend_on_partitions(spark, documents):
    few = {(r["text"], r["lang"]) for r in language_sample(documents.coalesce(1), 20).collect()}
    many = language_sample(documents.repartition(13), 20, slices=3)
    assert {(r["text"], r["lang"]) for r in many.collect()} == few
    labelled = documents.where("lang is not null and text != ''").groupBy("lang").count().collect()
    taken = {r["lang"]: r["count"] for r in many.groupBy("lang").count().collect()}
    assert taken == {r["lang"]: min(20, r["count"]) for r in labelled}


def test_document_chances_are_the_mean_over_all_bytes():
    model = train_tagger([b"abcabc", b"xyzxyz"], ["x", "y"], size=3, window=5, steps=20)
    text = b"abcxyzabcxyza"
    # The network reads windows of its own length; the last one is filled up with zeros.
    total = np.zeros(2)
    for at in range(0, len(text), 5):
        part = text[at : at + 5]
        chances = model.positions(np.frombuffer(part.ljust(5, b"\0"), "u1").reshape(5, 1))
        total += chances[:, : len(part), 0].sum(1)
    assert np.allclose(model.documents([b"", text])[1], total / len(text), atol=1e-5)
    assert not model.documents([b"", text])[0].any()


def test_held_out_documents_get_their_language(spark, documents):
    model = fit_language_model(documents.where("doc_id % 2 = 0"), steps=150)
    rows = identify_languages(documents, model).join(documents, "doc_id").where("doc_id % 2 = 1 and lang is not null").collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in rows]) > 0.9


def test_gradients_match_differences():
    model = train_tagger([b"ab", b"cd"], ["x", "y"], size=3, window=5, steps=0)
    unit = model.forward
    unit.inputs, unit.loops = unit.inputs.astype("f8"), unit.loops.astype("f8")
    steps = np.array([[1, 2], [3, 1], [2, 2]], "u1")
    weight = np.random.default_rng(0).normal(size=(3, 2, 3))
    kept = []
    unit.states(steps, kept)
    for values, found in zip((unit.inputs, unit.loops), unit.gradients(steps, kept, weight), strict=True):
        for at in ((1, 0), (2, 4), (2, 8)):
            old = values[at]
            around = []
            for step in (0.01, -0.01):
                values[at] = old + step
                around.append((unit.states(steps) * weight).sum())
            values[at] = old
            assert abs((around[0] - around[1]) / 0.02 - found[at]) < 1e-2


def test_odd_texts_and_empty_tables(spark, documents, odd_documents):
    model = fit_language_model(documents, steps=5)
    rows = {r["doc_id"]: r for r in identify_languages(odd_documents, model).collect()}
    assert [rows[i]["lang_pred"] == UNKNOWN for i in range(8)] == [True] * 4 + [False] * 4
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    nothing = fit_language_model(documents.limit(0))
    assert {r["lang_pred"] for r in identify_languages(odd_documents, nothing).collect()} == {UNKNOWN}
    assert identify_languages(odd_documents.limit(0), model).collect() == []
