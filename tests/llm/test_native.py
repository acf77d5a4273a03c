"""Licence search, quality statistics and sharding against plain Python."""

from __future__ import annotations

import re
from collections import Counter

from tabclass.llm.licences import PHRASES, find_licences, joined_labels
from tabclass.llm.quality import FEATURES, Condition, judge_quality, labelled_statistics, learn_rules, text_statistics
from tabclass.llm.sharding import plan_ring, shard_rows, sized_documents


def test_licence_phrases_and_notices(spark, odd_documents):
    texts = {
        20: "Released under the MIT License. Under the mit\nlicense; under mit license",
        21: "Licensed under the Apache License, Version 2.0.  CC BY-NC 4.0",
        22: "This work is licensed under the GNU General Public License, version 3.",
        23: "Permission is hereby granted, free of charge, to any person obtaining a copy",
        24: "the GNU license is general and public, version 3",
        25: "ücc by nc \x00 cc by nc",
    }
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    found = find_licences(docs).withColumn("labels", joined_labels("notices"))
    rows = {r["doc_id"]: r for r in found.collect()}
    for doc in docs.collect():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), doc["text"] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        expected = [(p.label, i) for p in PHRASES for k in [p.notice.split()] for i in range(len(words)) if words[i : i + len(k)] == k]
        row = rows[doc["doc_id"]]
        assert row["n_words"] == len(words) and sorted((f["label"], f["start"]) for f in row["phrases"]) == sorted(expected)
    assert [rows[i]["labels"] for i in (20, 22, 23, 24)] == ["", "gpl-3", "mit", ""]


def test_statistics(spark, odd_documents):
    texts = [(30, "a b c a b c\na b c\n\na b c\n x"), (31, "x x x x"), (32, "a b c d e a b c"), (33, "$1 | é & <b>\x0b  #")]
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    rows = {r["doc_id"]: r for r in text_statistics(docs).collect()}
    for doc in docs.collect():
        text = doc["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert {k: v for k, v in rows[doc["doc_id"]].asDict().items() if k != "doc_id"} == {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_repeat_words": len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}),
            "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        }


def test_rules_find_what_makes_texts_bad(spark, odd_documents):
    rows = [({name: (i * 7 % 100) / 100 for name in FEATURES} | {"symbols": i / 300}, i > 240) for i in range(300)]
    rows = sorted(rows, key=lambda r: str(r))
    [[condition]] = learn_rules(rows)
    assert condition.feature == "symbols" and condition.above and 0.79 < condition.threshold < 0.81
    assert Condition("symbols", True, 0.8).holds({"symbols": 0.9}) and learn_rules([]) == []
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["doc_id"]: r["kept"] for r in judge_quality(odd_documents, labels).collect()} == {i: False for i in range(8)}


def test_shards_are_even_and_few_rows_move(spark, odd_documents):
    rows = sized_documents(spark.range(5003).selectExpr("id as doc_id", "'x' as text"))
    owners = {}
    for n in (40, 41):
        found = shard_rows(rows, "doc_id", n, slack=0.1).collect()
        owners[n] = {r["doc_id"]: r["shard"] for r in found}
        assert max(Counter(owners[n].values()).values()) <= 1.1 * 5003 / n + 1
    assert sum(owners[40][k] != owners[41][k] for k in owners[40]) < 0.12 * 5003
    exact = shard_rows(rows, "doc_id", 40).collect()
    slots = {s: sorted(r["slot"] for r in exact if r["shard"] == s) for s in range(40)}
    assert all(own == list(range(len(own))) and len(own) in (125, 126) for own in slots.values())
    odd = shard_rows(sized_documents(odd_documents.union(odd_documents)), "doc_id", 3).collect()
    assert sorted(Counter(r["shard"] for r in odd).values()) == [5, 5, 6] and plan_ring({}, 3) == []


def test_labelled_texts_without_words_teach_nothing(spark):
    docs = spark.createDataFrame([(1, None), (2, " \n"), (3, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "doc_id long, quality int")
    assert labelled_statistics(docs, labels) == []
