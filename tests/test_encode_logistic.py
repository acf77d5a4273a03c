from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabclass.operators import encode, logistic

from helpers import tiny_labelled

TINY_TRAITS = ["odor", "root", "veil"]


def _encoded(spark):
    df = tiny_labelled(spark).withColumnRenamed("row_id", "specimen_id").withColumn("split", F.lit("train"))
    vocab = encode.onehot_vocabulary(df, TINY_TRAITS)
    rows = encode.onehot_encode(df, vocab, ["specimen_id", "split", "label"], TINY_TRAITS)
    return vocab, rows


def test_vocabulary_order_and_names(spark):
    vocab, _ = _encoded(spark)
    names = [r["name"] for r in vocab.orderBy("idx").collect()]
    assert names == ["odor_a", "odor_f", "odor_n", "root_b", "root_c", "root_faltante", "veil_p"]


def test_encoding_has_one_index_per_trait_and_unseen_values_vanish(spark):
    vocab, rows = _encoded(spark)
    assert all(len(r["indices"]) == 3 for r in rows.collect())
    # A made-up row with values never seen in training.
    other = spark.createDataFrame([(99, "q", None, "p")], "specimen_id long, odor string, root string, veil string")
    got = encode.onehot_encode(other, vocab, ["specimen_id"], TINY_TRAITS).first()["indices"]
    assert got == [6]


def test_one_gradient_step_from_zero(spark):
    _, rows = _encoded(spark)
    (run,) = logistic.gradient_descent(logistic.pack_rows(rows), 7, [0.5], 1)
    assert run.model.weights == pytest.approx([-0.03125, 0.09375, -0.0625, -0.0625, 0.0625, 0.0, 0.0])
    assert run.model.bias == pytest.approx(0.0)


def _numpy_descent(x: np.ndarray, y: np.ndarray, lr: float, steps: int):
    w = np.zeros(x.shape[1])
    b = 0.0
    for _ in range(steps):
        f = 1 / (1 + np.exp(-(x @ w + b)))
        w = w - lr * ((f - y) @ x) / len(y)
        b = b - lr * np.mean(f - y)
    return w, b


def test_descent_matches_numpy_for_several_rates(spark):
    rows = [(i, [i % 3, 3 + (i % 2), 5 + (i % 4 == 0)], int(i % 3 == 0 or i % 5 == 0), "train") for i in range(40)]
    rows += [(100 + i, [i % 3, 3, 5], i % 2, "val") for i in range(10)]
    df = spark.createDataFrame(rows, "specimen_id long, indices array<int>, label int, split string")
    base = logistic.pack_rows(df).cache()
    runs = logistic.gradient_descent(base, 7, [0.1, 0.5], 6, snapshot_at=[3], trace=True)
    train = [r for r in rows if r[3] == "train"]
    x = np.zeros((len(train), 7))
    for k, r in enumerate(train):
        x[k, r[1]] = 1.0
    y = np.array([r[2] for r in train], dtype=float)
    for run in runs:
        w, b = _numpy_descent(x, y, run.lr, 6)
        assert run.model.weights == pytest.approx(list(w), abs=1e-12)
        assert run.model.bias == pytest.approx(b, abs=1e-12)
        w3, b3 = _numpy_descent(x, y, run.lr, 3)
        assert run.snapshots[3].weights == pytest.approx(list(w3), abs=1e-12)
        assert [m.step for m in run.trace] == [1, 2, 3, 4, 5, 6]
        f = 1 / (1 + np.exp(-(x @ w + b)))
        loss = float(np.mean(-y * np.log(f) - (1 - y) * np.log(1 - f)))
        assert run.trace[-1].train_log_loss == pytest.approx(loss, rel=1e-9)


def test_packed_rows_share_codes_between_columns(spark):
    # 20 narrow columns, some rows without the last ones, and one column of very many values.
    rows = [([*[4 * c + (i * (c + 3) // 2) % 4 for c in range(20 - i % 3)], 80 + i * 700 % 70001], i % 7 % 2, "train") for i in range(300)]
    width = 80 + 70001
    base = logistic.pack_rows(spark.createDataFrame(rows, "indices array<int>, label int, split string")).cache()
    x, y = np.zeros((len(rows), width)), np.array([r[1] for r in rows], dtype=float)
    for at, r in zip(x, rows, strict=True):
        at[r[0]] = 1
    (run,) = logistic.gradient_descent(base, width, [0.5], 2)
    w, b = _numpy_descent(x, y, 0.5, 2)
    assert np.allclose(run.model.weights, w, rtol=0, atol=1e-12) and run.model.bias == pytest.approx(b, abs=1e-12)
    narrow = spark.createDataFrame([(r[0][:18], *r[1:]) for r in rows], "indices array<int>, label int, split string")
    # Five columns of four values each make one code of two bytes.
    assert logistic.pack_rows(narrow).selectExpr("max(length(codes) / n)").first()[0] == 2 * 4


def test_zero_weights_give_half_and_class_zero(spark):
    df = spark.createDataFrame([(1, [0, 2])], "specimen_id long, indices array<int>")
    proba = logistic.predict_proba(df, logistic.LinearModel([0.0, 0.0, 0.0]), ["specimen_id"])
    row = proba.select("probability", logistic.predict(proba).alias("p")).first()
    assert row["probability"] == 0.5 and row["p"] == 0


def test_lbfgs_fits_separable_rows(spark):
    rows = [(i, [i % 2, 2 + (i % 3 == 0)], int(i % 2 == 1), "train") for i in range(60)]
    df = spark.createDataFrame(rows, "specimen_id long, indices array<int>, label int, split string")
    model = logistic.fit_lbfgs(df, 4, 50)
    proba = logistic.predict_proba(df, model, ["label"])
    acc = proba.select(F.avg((logistic.predict(proba) == F.col("label")).cast("double"))).first()[0]
    assert acc == 1.0
    assert all(math.isfinite(w) for w in model.weights)
