from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_clean_documents_and_pack_each_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in pieces}
    assert kept <= {r["doc_id"] for r in docs.collect()} and len(kept) >= 0.5 * docs.count()
    assert len({(r["doc_id"], r["piece"]) for r in pieces}) == len(pieces)
    ends: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048
    toxic = {r["doc_id"] for r in labels.where("toxic = 1").collect()}
    assert len(kept & toxic) <= 0.3 * len(toxic)


def test_language_stage_follows_the_prediction(spark, documents):
    english = corpus_pipeline.known_language(spark, documents, "", ["en"])
    share = [r["lang"] == "en" for r in english.where("lang is not null").collect()]
    assert english.columns == documents.columns and sum(share) > 0.9 * len(share) > 0
