from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tabclass.llm.packing import best_fit, cut, empty_bins, load_tokenizer, pack_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_are_those_of_the_tokenizers_library(path):
    from tokenizers import Tokenizer

    expected, own = Tokenizer.from_file(path), load_tokenizer(path)
    for text in ["", "  a   b \n\n c", "x<|endoftext|> y", "it's  \t\n\n  don't ", "日本 語 　 é\x85\xa0 z", "a\r\n b"]:
        assert own.encode(text, allowed_special="all") == expected.encode(text, add_special_tokens=False).ids


def test_only_the_first_piece_is_shorter():
    ids = np.arange(25, dtype="<u4")
    pieces = list(cut(ids.tobytes(), 10))
    assert [(p, s, n) for p, s, n, _ in pieces] == [(0, 0, 5), (1, 5, 10), (2, 15, 10)]
    assert pieces[1][3] == zlib.crc32(ids[5:15].tobytes())
    assert [n for _, _, n, _ in cut(ids[:20].tobytes(), 10)] == [10, 10]


def test_local_search_empties_bins():
    # 6+2, 5+3 and 4 (a poor packing) fit in two bins of 10.
    lengths = np.array([6, 2, 5, 3, 4])
    packed = empty_bins([[0, 1], [2, 3], [4]], lengths, 10)
    assert sorted(sum(lengths[b]) for b in packed) == [10, 10] and sorted(sum(packed, [])) == [0, 1, 2, 3, 4]
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 101, 500)
    poor = [[i] for i in range(500)]
    better = empty_bins(poor, lengths, 100)
    assert len(better) <= len(poor) - 100 and max(lengths[b].sum() for b in better) <= 100
    assert sorted(k for b in better for k in b) == list(range(500))
    assert len(best_fit(lengths, 100)) <= 1.05 * lengths.sum() / 100 + 1


def test_local_search_goes_on_after_a_bin_that_stays():
    lengths = np.random.default_rng(0).integers(500, 901, 1000)
    first = best_fit(lengths, 2048)
    better = empty_bins(first, lengths, 2048)
    assert len(better) <= 0.97 * len(first) and max(lengths[b].sum() for b in better) <= 2048
    assert sorted(k for b in better for k in b) == list(range(1000))


def test_any_two_pieces_of_a_bin_are_exchanged():
    # Pairs of neighbours in size alone leave 51 bins here.
    lengths = np.random.default_rng(833).integers(300, 1001, 150)
    assert len(empty_bins(best_fit(lengths, 2048), lengths, 2048)) < 51


def test_sequences_are_gapless_and_hold_everything(spark, documents, odd_documents, path):
    docs = documents.select("doc_id", "text").union(odd_documents.selectExpr("doc_id + 1000000", "text"))
    rows = pack_documents(docs, path, limit=512, group_pieces=100).collect()
    tokenizer, spans, sequences = load_tokenizer(path), defaultdict(list), defaultdict(list)
    for r in rows:
        spans[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc in docs.collect():
        ids = np.array([*tokenizer.encode(doc["text"] or "", allowed_special="all"), 0], "<u4")
        own = sorted(spans[doc["doc_id"]], key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids)
        assert all(zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"] for r in own)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    assert pack_documents(docs.limit(0), path).collect() == []


def test_ids_stay_whole_beside_rows_without_id(spark, path):
    ids = [2**53 + 1, None, 2**62 + 1, None]
    docs = spark.createDataFrame([(i, "some text") for i in ids], "doc_id long, text string").coalesce(1)
    assert sorted((r["doc_id"] for r in pack_documents(docs, path).collect()), key=str) == sorted(ids, key=str)
