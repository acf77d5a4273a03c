from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tabclass.operators import keys, weights
from tabclass.schema import MEASUREMENTS, SPECIMENS_SCHEMA, TRAITS


def _weights(spark):
    rows = [
        (1, -1, None, None, 0.5),
        (1, 0, "odor", "a", 2.0),
        (1, 1, "odor", "n", -3.0),
        (1, 2, "habitat", "d", 0.0),
        (2, -1, None, None, -0.25),
        (2, 0, "odor", "a", 1.0),
        (2, 1, "odor", "n", 1.0),
        (2, 2, "habitat", "d", 4.0),
    ]
    return spark.createDataFrame(rows, "model_id long, idx int, feature string, value string, weight double")


def test_weight_scoring_matches_brute_force(spark):
    ws = _weights(spark)
    # Made-up specimens, including odd stored values that must match nothing.
    specimens = [(1, "a", "d"), (2, "n", None), (3, "N", "d "), (4, None, "d")]
    df = spark.createDataFrame(specimens, "specimen_id long, odor string, habitat string")
    got = {(r["model_id"], r["specimen_id"]): r["z"] for r in weights.weight_set_scoring(df, ws, traits=["odor", "habitat"]).collect()}
    table = {(r["model_id"], r["feature"], r["value"]): r["weight"] for r in ws.collect()}
    for m, b in ((1, 0.5), (2, -0.25)):
        for sid, odor, habitat in specimens:
            z = b + table.get((m, "odor", odor), 0.0) + table.get((m, "habitat", habitat), 0.0)
            assert got[(m, sid)] == pytest.approx(z)
    joined = weights.weight_set_scoring_by_join(df, ws, ["odor", "habitat"])
    assert sorted((r["model_id"], r["specimen_id"], round(r["z"], 9)) for r in joined.collect()) == sorted(
        (m, s, round(z, 9)) for (m, s), z in got.items()
    )


def test_weight_rankings(spark):
    ws = _weights(spark)
    ranked = {(r["model_id"], r["idx"]): r["rank"] for r in weights.ranked_weights(ws).collect()}
    assert ranked[(1, 1)] == 1 and ranked[(1, 2)] == 2 and ranked[(1, 0)] == 3
    # Model 2 has only non-negative weights; its "lowest" list is still filled.
    signed = weights.top_signed_weights(ws, 2).where("model_id = 2").collect()
    lowest = sorted((r["rank"], r["idx"]) for r in signed if r["direction"] == "lowest")
    assert lowest == [(1, 0), (2, 1)]
    top = {(r["model_id"], r["rank"]): (r["idx"], r["push"]) for r in weights.top_abs_weights(ws, 3).collect()}
    assert top[(1, 1)] == (1, "edible") and top[(1, 3)] == (2, "edible")
    assert top[(2, 1)] == (2, "poisonous")


def _walk(nodes, row):
    at = "r"
    while not nodes[at]["is_leaf"]:
        n = nodes[at]
        if n["op"] == ">=":
            x = row[n["feature"]]
            ok = x is not None and not math.isnan(x) and x >= n["threshold"]
        else:
            ok = row[n["feature"]] == n["value"]
        at += "T" if ok else "F"
    return at, nodes[at]["prediction"]


def test_keys_route_like_a_walk(spark, small_dir):
    key_nodes = spark.read.parquet(os.path.join(small_dir, "key_nodes.parquet"))
    specimens = spark.read.parquet(os.path.join(small_dir, "specimens.parquet")).dropDuplicates(["specimen_id"])
    sample = specimens.orderBy("specimen_id").limit(300).collect()
    # Made-up odd rows: nulls, NaN and padded codes fail their tests.
    odd = dict(sample[0].asDict())
    odd.update({"specimen_id": -1, "odor": None, "cap_diameter": float("nan"), "stem_height": None, "veil_color": "n "})
    rows = [r.asDict() for r in sample] + [odd]
    df = spark.createDataFrame(rows, specimens.schema)
    got = {(r["key_id"], r["specimen_id"]): (r["leaf_id"], r["prediction"]) for r in keys.key_predict(df, key_nodes).collect()}
    by_key: dict = {}
    for r in key_nodes.collect():
        by_key.setdefault(r["key_id"], {})[r["node_id"]] = r.asDict()
    assert len(got) == len(by_key) * len(rows)
    for key_id, nodes in by_key.items():
        for row in rows:
            assert got[(key_id, row["specimen_id"])] == _walk(nodes, row)
    joined = keys.key_predict_by_join(df, key_nodes, None, TRAITS, MEASUREMENTS)
    assert {(r["key_id"], r["specimen_id"]): (r["leaf_id"], r["prediction"]) for r in joined.collect()} == got


def test_site_key_accuracy_matches_walks(spark, small_dir):
    from tabclass.plans.published import site_key_accuracy

    key_nodes = spark.read.parquet(os.path.join(small_dir, "key_nodes.parquet")).collect()
    by_key: dict = {}
    for r in key_nodes:
        by_key.setdefault(r["key_id"], {})[r["node_id"]] = r.asDict()
    specimens = {
        r["specimen_id"]: r.asDict()
        for r in spark.read.parquet(os.path.join(small_dir, "specimens.parquet")).collect()
    }
    labels = {
        r["specimen_id"]: int(r["poisonous"] == "p")
        for r in spark.read.parquet(os.path.join(small_dir, "verdicts.parquet")).collect()
        if r["poisonous"] is not None and r["specimen_id"] in specimens
    }
    want: dict = {}
    for sid, label in labels.items():
        row = specimens[sid]
        for key_id, nodes in by_key.items():
            n, ok = want.get((row["site_code"], key_id), (0, 0))
            want[(row["site_code"], key_id)] = (n + 1, ok + int(_walk(nodes, row)[1] == label))
    got = site_key_accuracy(spark, small_dir).collect()
    assert {(r["site_code"], r["key_id"]): (r["n_judged"], r["n_correct"]) for r in got} == want
    for key_id in by_key:
        total = sum(n for (s, k), (n, _) in want.items() if k == key_id)
        right = sum(ok for (s, k), (_, ok) in want.items() if k == key_id)
        for r in got:
            if r["key_id"] == key_id:
                assert r["overall_accuracy"] == pytest.approx(right / total)
                assert r["accuracy_gap"] == pytest.approx(r["n_correct"] / r["n_judged"] - right / total)


def test_incomplete_key_tests_take_the_false_branch(spark):
    # Made-up key: the root lacks its compared value, its false child lacks
    # an operator and its true child lacks the feature.
    schema = (
        "key_id long, node_id string, depth int, is_leaf boolean, feature string, op string, "
        "value string, threshold double, prediction int, guide_name string"
    )
    nodes = spark.createDataFrame(
        [
            (1, "r", 0, False, "odor", "==", None, None, None, "k"),
            (1, "rT", 1, False, None, "==", "a", None, None, "k"),
            (1, "rF", 1, False, "odor", None, "a", None, None, "k"),
            (1, "rTT", 2, True, None, None, None, None, 1, "k"),
            (1, "rTF", 2, True, None, None, None, None, 0, "k"),
            (1, "rFT", 2, True, None, None, None, None, 1, "k"),
            (1, "rFF", 2, True, None, None, None, None, None, "k"),
        ],
        schema,
    )
    from helpers import specimen_row

    specimens = spark.createDataFrame(
        [specimen_row(1, traits={"odor": "a"}), specimen_row(2, traits={"odor": None})], SPECIMENS_SCHEMA
    )
    want = {(1, 1): ("rFF", None), (1, 2): ("rFF", None)}
    got = {(r["key_id"], r["specimen_id"]): (r["leaf_id"], r["prediction"]) for r in keys.key_predict(specimens, nodes).collect()}
    assert got == want
    joined = keys.key_predict_by_join(specimens, nodes, None, TRAITS, MEASUREMENTS)
    assert {(r["key_id"], r["specimen_id"]): (r["leaf_id"], r["prediction"]) for r in joined.collect()} == want


def test_fitted_weights_are_ranked_without_gaps(spark):
    from tabclass.operators.weights import rank_fitted_weights

    weights = [(-1, "(intercept)", 9.0), (0, "a", -2.0), (1, "b", 1.0), (2, "c", 1.0 + 1e-12), (3, "d", 0.0)]
    rows = rank_fitted_weights(spark.createDataFrame(weights, "idx int, name string, weight double")).orderBy("idx").collect()
    assert [(r["name"], r["rank"], r["high_rank"], r["abs_rank"], r["push"]) for r in rows] == [
        ("a", 1, 4, 1, "edible"), ("b", 3, 1, 2, "poisonous"), ("c", 4, 2, 3, "poisonous"), ("d", 2, 3, 4, "edible"),
    ]
