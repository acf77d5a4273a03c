"""Jobs that score with published keys and weight sets agree with the plain predictions."""

from __future__ import annotations

from collections import Counter

import pytest

from tabclass.plans import published


@pytest.fixture(scope="module")
def predictions(spark, small_dir):
    keys = {(r["specimen_id"], r["key_id"]): (r["leaf_id"], r["prediction"]) for r in published.key_predict(spark, small_dir).collect()}
    weights = {(r["specimen_id"], r["model_id"]): (r["probability"], r["prediction"]) for r in published.weight_set_scoring(spark, small_dir).collect()}
    return keys, weights


def test_agreement_of_keys_and_weight_sets(spark, small_dir, predictions):
    keys, weights = predictions
    models = sorted({m for _, m in weights})
    n, agree, both = Counter(), Counter(), Counter()
    for (specimen, key), (_, of_key) in keys.items():
        for model in models:
            of_weights = weights[specimen, model][1]
            n[key, model] += 1
            agree[key, model] += of_key == of_weights
            both[key, model] += of_key == of_weights == 1
    found = {(r["key_id"], r["model_id"]): (r["n"], r["n_agree"], r["both_poisonous"]) for r in published.key_vs_weights_agreement(spark, small_dir).collect()}
    assert found == {pair: (n[pair], agree[pair], both[pair]) for pair in n}


def test_triage_of_unjudged_specimens(spark, small_dir, predictions):
    keys, weights = predictions
    key, model = min(k for _, k in keys), min(m for _, m in weights)
    judged = {r["specimen_id"] for r in spark.read.parquet(f"{small_dir}/verdicts.parquet").where("poisonous is not null").collect()}
    rows = published.score_unjudged_specimens(spark, small_dir).collect()
    assert {r["specimen_id"] for r in rows} == {s for s, _ in keys} - judged and len(rows) == len({r["specimen_id"] for r in rows})
    for r in rows:
        leaf, of_key = keys[r["specimen_id"], key]
        chance, of_weights = weights[r["specimen_id"], model]
        flag = "disagree" if of_key != of_weights else "poisonous" if of_key == 1 else "edible"
        assert (r["key_leaf"], r["key_prediction"], r["weight_prediction"], r["flag"]) == (leaf, of_key, of_weights, flag)
        assert r["probability"] == pytest.approx(chance)
