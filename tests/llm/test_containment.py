from __future__ import annotations

import random

from tabclass.llm.containment import contained_items, shingles, without_contaminated


def test_same_finds_as_comparing_everything(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([3, 6, 12, 40])))) for i in range(30)]
    docs = []
    for d in range(60):
        item = rng.choice(items)[1].split()
        if d % 3 == 0 and len(item) > 8:  # one word changed
            item[rng.randrange(len(item))] = "other"
        docs.append((d, " ".join(rng.choices(words, k=400) + item * (d % 4 > 0) + rng.choices(words, k=50)).upper()))
    expected = set()
    for i, item in items:
        n = min(5, len(item.split()))
        own = set(shingles(item, n))
        expected |= {(d, i) for d, text in docs if len(own & set(shingles(text, n))) >= 0.8 * len(own)}
    d, t = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for block in (1_000, 16_000_000):
        found = contained_items(d, t, block_bytes=block).collect()
        assert expected and {(r["doc_id"], r["item_id"]) for r in found} == expected
        left = without_contaminated(d, t, min_words=1, block_bytes=block).collect()
        assert {r["doc_id"] for r in left} == {x for x, _ in docs} - {x for x, _ in expected}


def test_odd_rows(spark, odd_documents):
    items = spark.createDataFrame([(1, "same text here"), (2, None), (3, ""), (None, "a"), (4, "?!")], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in contained_items(odd_documents, items).collect()) == [(4, None), (5, 1), (6, 1)]
    assert without_contaminated(odd_documents, items.limit(0)).count() == 8
    assert without_contaminated(odd_documents, items).columns == odd_documents.columns


def test_rows_are_judged_by_their_own_text(spark):
    items = spark.createDataFrame([(1, "what is the largest lake")], "item_id long, text string")
    clean = [(None, "nothing of it"), (1, "nothing here either")]
    held = [(None, "so what is the largest lake then"), (1, "What is the largest lake?")]
    docs = spark.createDataFrame(clean + held, "doc_id long, text string")
    assert sorted(map(tuple, without_contaminated(docs, items).collect()), key=str) == sorted(clean, key=str)


def test_items_without_id_count_and_short_answers_condemn_nothing(spark):
    items = spark.createDataFrame([(None, "what is the largest lake"), (2, "yes")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "what is the largest lake"), (2, "oh yes"), (3, "no")], "doc_id long, text string")
    found = [(r["doc_id"], r["item_id"]) for r in contained_items(docs, items).collect()]
    assert sorted(found) == [(1, None), (2, 2)]
    assert sorted(r["doc_id"] for r in without_contaminated(docs, items).collect()) == [2, 3]
