from __future__ import annotations

import random

import numpy as np
import pytest

from tabclass.llm.jaccard import Bands, signatures, similar_groups


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    bands = Bands(percent)
    for n in [*range(1, 40), 100, 333, 2000]:
        own = np.unique(rng.integers(0, 2**64, n, "u8"))
        # As many shingles more, fewer or others as similarity allows.
        fewer = own[rng.permutation(n)[: -(-percent * n // 100)]]
        more = np.append(own, rng.integers(0, 2**64, n * (100 - percent) // percent, "u8"))
        changed = n * (100 - percent) // (100 + percent)
        other = np.append(own[changed:], rng.integers(0, 2**64, changed, "u8"))
        for near in (fewer, more, other):
            near = np.unique(near)
            common = len(np.intersect1d(own, near))
            assert 100 * common >= percent * (len(own) + len(near) - common)
            assert set(signatures(own, bands)) & set(signatures(near, bands))


def expected(texts: list[str | None]) -> list[tuple[int, int]]:
    """Set sizes and components by comparing all pairs."""
    sets = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root, strict=True)]


def test_groups_against_all_pairs(spark, odd_documents, documents):
    rng = random.Random(4)
    texts = [r["text"] for r in odd_documents.orderBy("doc_id").collect()]
    texts += ["Two words", "two  WORDS", "three small words", "É a b", "é a b", "x x x x x", "x x x"]
    # Made-up chains and families of copies that differ in a few words.
    for n in (12, 40, 90, 400):
        start = [f"w{rng.randrange(5000)}" for _ in range(n)]
        for _ in range(12):
            copy = list(start)
            for _ in range(rng.randrange(1 + n // 30)):
                copy[rng.randrange(n)] = f"w{rng.randrange(5000)}"
            texts.append(" ".join(copy))
            if rng.random() < 0.5:
                start = copy
    texts += [r["text"] for r in documents.select("text").collect()]
    order = rng.sample(range(len(texts)), len(texts))
    texts = [texts[i] for i in order]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS node", "2 AS signature")
    found = similar_groups(docs.repartition(6)).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in found] == expected(texts)
    assert similar_groups(docs.limit(0)).collect() == []
