from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from tabclass.operators import encode
from tabclass.operators.split import split_hash, stratified_folds
from tabclass.plans.inputs import labelled

CELLS = ["tp", "fp", "fn", "tn"]


@pytest.fixture(scope="module")
def folded(spark, small_dir):
    return stratified_folds(labelled(spark, small_dir), 2).cache()


def test_folds_deal_out_each_label_in_the_order_of_the_split(folded):
    rows = folded.select("label", "fold", "specimen_id", split_hash(F.col("specimen_id")).alias("h")).collect()
    for label in (0, 1):
        own = sorted((r["h"], r["specimen_id"], r["fold"]) for r in rows if r["label"] == label)
        assert [r[2] for r in own] == [i % 2 for i in range(len(own))]
