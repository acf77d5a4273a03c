from __future__ import annotations

import random

import xxhash

from tabclass.llm.components import connected
from tabclass.llm.simhash import close_fingerprints, fingerprint, near_duplicate_groups, one_of_each_group


def test_fingerprint_is_the_majority_of_the_shingle_hashes():
    text = "One two  THREE\nfour five Ärger one two three four five"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text, 4) % 2**64 == expected
    assert fingerprint("Two words", 4) % 2**64 == xxhash.xxh64_intdigest(b"two words", 42)
    assert fingerprint(None, 4) == fingerprint(" \n", 4) == 0


def test_all_close_pairs_and_no_others(spark):
    rng = random.Random(5)
    values = {0, -1, 2**63 - 1, -(2**63)}
    for _ in range(60):
        start = rng.getrandbits(64)
        for flips in range(7):
            value = start
            for bit in rng.sample(range(64), flips):
                value ^= 1 << bit
            values.add(value - 2**64 if value >> 63 else value)
    for most in (0, 1, 4, 6):
        expected = {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= most}
        found = close_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), most).collect()
        assert {(r["a"], r["b"]) for r in found} == expected and len(found) == len(expected)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(10, 60)]
    roots = {r["node"]: r["root"] for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(10, 60)}


def test_odd_rows(spark, odd_documents):
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(odd_documents).collect()}
    assert groups == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7}
    assert {r["doc_id"] for r in one_of_each_group(odd_documents).collect()} == {0, 3, 4, 5, 7}
    assert near_duplicate_groups(odd_documents.limit(0)).collect() == []


def test_one_row_stays_of_copies_and_of_rows_without_id(spark):
    rows = [(1, "a b c d e")] * 3 + [(None, "a b c d e"), (None, "only here, without an id")]
    rows += [(None, "twice without an id")] * 2 + [(2, "one id"), (2, "and two texts")]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(set(rows) - {(None, "a b c d e")}, key=str)
