from __future__ import annotations

import itertools
import os
import re

from pyspark.sql import functions as F

from tabclass.llm.toxicity import Grammar, kind_of, learn_grammar, score_toxicity


def test_composed_machine_reads_every_clause_like_plain_patterns():
    patterns = {
        "reported": "R.*[IT]", "negated": "N.{0,3}[IT]", "aimed": "Y.*I|I.*Y", "insult": "I", "threat": "T.{0,4}Y",
    }
    clauses = ["".join(c) for n in range(7) for c in itertools.product("ITYNR.", repeat=n)]
    clauses += [a + "." * n + b for a in "NT" for b in "ITY" for n in range(8)]
    for clause in clauses:
        assert kind_of(clause) == next((k for k, p in patterns.items() if re.search(p, clause)), None), clause


def test_clauses_not_words_decide():
    # Made-up weights: quoting and denying an insult count for nothing.
    own = Grammar({"idiot ": 5.0, "lump": 4.0}, {"reported": 0.0, "negated": 0.0, "aimed": 6.0, "insult": 4.0, "threat": 5.0}, -2.0)
    names = {
        "You are an idiot": "aimed", "he said that you are an idiot": "reported", "you are not an idiot": "negated",
        "what an idiot": "insult", "lumpish thing": "insult", "I will hurt you": "threat", "burn the wood": None, "idiotic": None,
    }
    assert {text: next((name for name, _ in own.matches(text)), None) for text in names} == names
    assert own.score("A fine day. You idiot!") > 0.9 > 0.2 > own.score("He said: idiot") and own.score(None) == own.score("")


def test_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.01", f"{t}.parquet")) for t in ("documents", "labels"))
    grammar = learn_grammar(docs, labels.where("doc_id % 2 = 0"))
    rows = score_toxicity(docs, grammar).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    hits = [r["predicted"] for r in rows if r["toxic"] == 1]
    false = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert sum(hits) >= 0.7 * len(hits) and sum(false) <= 0.1 * len(false)


def test_few_false_alarms_in_every_language(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = score_toxicity(docs, learn_grammar(docs, labels.where(~held_out))).join(docs.select("doc_id", "lang"), "doc_id")
    rates = (
        scores.join(labels.where(held_out).select("doc_id", "toxic"), "doc_id")
        .groupBy((F.coalesce("lang", F.lit("")) == "en").alias("english"), "toxic")
        .agg(F.avg("predicted").alias("flagged"))
    )
    rates = {(r["english"], r["toxic"]): r["flagged"] for r in rates.collect()}
    assert max(rates[True, 0], rates[False, 0]) <= 0.02 and min(rates[True, 1], rates[False, 1]) >= 0.9, rates


def test_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "you idiot", 5, 6)], "doc_id long, text string, toxic int, labelled_id int")
    labels = spark.createDataFrame([(1, 1, "x")], "doc_id long, toxic int, text string")
    assert [r["predicted"] for r in score_toxicity(docs, learn_grammar(docs, labels)).collect()] == [1]


def test_odd_rows_and_no_labels(spark, odd_documents):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    grammar = learn_grammar(odd_documents, labels)
    assert {r["predicted"] for r in score_toxicity(odd_documents, grammar).collect()} == {0}
    assert grammar.score("you worthless idiot") > 0.7
