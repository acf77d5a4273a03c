from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tabclass.functions import impurity as imp
from tabclass.operators import gains, tree

from helpers import brute_tree, entropy, gini, misclassification, tiny_labelled

TINY_TRAITS = ["odor", "root", "veil"]


def fit(df, traits, measurements=(), folder=None, **options):
    """The fitted tree, and its nodes by ``node_id``."""
    folder = folder or tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fitted = tree.grow_tree(df, folder, traits, measurements, **options)
    return fitted, {n["node_id"]: n for n in fitted.nodes.collect()}


def test_tiny_impurities_and_root_candidates(spark):
    df = tiny_labelled(spark)
    parts = {r["part"]: r for r in gains.label_impurity(df.withColumn("p", F.lit("x")), "p").collect()}
    assert parts["all"]["entropy"] == pytest.approx(1.0)
    assert parts["all"]["gini"] == pytest.approx(0.5)
    g = gains.split_gains(df, TINY_TRAITS)
    valid = g.where("valid").collect()
    assert len(valid) == 6
    best = {r["criterion"]: r for r in gains.best_split(g).collect()}
    assert (best["entropy"]["feature"], best["entropy"]["value"]) == ("odor", "f")
    assert best["entropy"]["gain"] == pytest.approx(0.548795, abs=1e-6)
    assert best["gini"]["gain"] == pytest.approx(0.3, abs=1e-9)


def test_tiny_tree_shape(spark):
    _, nodes = fit(tiny_labelled(spark), TINY_TRAITS)
    assert (nodes["r"].feature, nodes["r"].value) == ("odor", "f")
    assert nodes["rT"].is_leaf and nodes["rT"].prediction == 1
    assert (nodes["rF"].feature, nodes["rF"].value) == ("root", "c")
    assert nodes["rFT"].prediction == 1 and nodes["rFF"].prediction == 0
    assert len(nodes) == 5


def test_tiny_tree_with_measurement_root(spark):
    _, nodes = fit(tiny_labelled(spark), TINY_TRAITS, ["size"])
    root = nodes["r"]
    assert (root.feature, root.op, root.threshold) == ("size", ">=", 6.0)
    assert root.gain == pytest.approx(1.0)


@pytest.mark.parametrize(
    "rows, prediction",
    [
        ([("a", "a", 0), ("a", "b", 1), ("b", "a", 1), ("b", "b", 0)] * 3, 0),
        ([("a", "a", 0), ("a", "a", 1), ("a", "a", 1)], 1),
        ([], 0),
    ],
)
def test_rows_without_a_useful_test_give_a_single_leaf(spark, rows, prediction):
    fitted, nodes = fit(spark.createDataFrame(rows, "x string, y string, label int"), ["x", "y"])
    assert list(nodes) == ["r"] and nodes["r"].is_leaf and nodes["r"].prediction == prediction
    assert fitted.predictions.count() == len(rows)


def test_two_identical_features_split_on_the_earlier(spark):
    rows = [("a", "a", 1), ("b", "b", 0), ("a", "a", 1), ("b", "b", 0)]
    _, nodes = fit(spark.createDataFrame(rows, "first string, second string, label int"), ["first", "second"])
    assert (nodes["r"].feature, nodes["r"].value) == ("first", "a")


def _random_rows(seed: int, n: int, n_traits: int, n_meas: int):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        values = [rnd.choice("abc") for _ in range(n_traits)]
        meas = []
        for _ in range(n_meas):
            roll = rnd.random()
            meas.append(None if roll < 0.1 else (float("nan") if roll < 0.15 else float(rnd.randint(0, 6))))
        signal = (values[0] == "a") ^ (values[1] == "b") if n_traits > 1 else values[0] == "a"
        label = int(signal) if rnd.random() > 0.15 else int(not signal)
        rows.append((*values, *meas, label))
    return rows


def _compare(got: dict, want: dict, features: list[str]):
    assert set(got) == set(want)
    for node_id, (is_leaf, pos, value, threshold, g, n, n_pos, pred) in want.items():
        node = got[node_id]
        assert (node.is_leaf, node.n, node.n_pos) == (is_leaf, n, n_pos), node_id
        if is_leaf:
            assert node.prediction == pred, node_id
        else:
            assert node.feature == features[pos - 1], node_id
            assert node.value == value and node.threshold == threshold, node_id
            assert node.gain == pytest.approx(g, abs=1e-12), node_id


@pytest.mark.parametrize(
    "impurity, reference",
    [(imp.entropy, entropy), (imp.gini, gini), (imp.misclassification, misclassification)],
)
def test_tree_matches_brute_force(spark, impurity, reference):
    rows = _random_rows(1, 120, 4, 0)
    names = [f"t{i}" for i in range(4)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in names) + ", label int")
    _compare(fit(df, names, impurity=impurity)[1], brute_tree(rows, 4, reference), names)


def test_tree_with_measurements_matches_brute_force(spark):
    rows = _random_rows(7, 150, 2, 2)
    df = spark.createDataFrame(rows, "t0 string, t1 string, m0 double, m1 double, label int")
    nodes = fit(df, ["t0", "t1"], ["m0", "m1"])[1]
    _compare(nodes, brute_tree(rows, 2, entropy, n_meas=2), ["t0", "t1", "m0", "m1"])


def test_threshold_counts_span_several_ranges(spark):
    rnd = random.Random(4)
    rows = [(rnd.gauss(0, 1), rnd.randint(0, 1)) for _ in range(2000)]
    got = gains.threshold_counts(spark.createDataFrame(rows, "m double, label int"), ["m"]).collect()
    want = {}
    n = n_pos = 0
    for value, label in sorted(rows, reverse=True):
        n, n_pos = n + 1, n_pos + label
        want[value] = (n, n_pos)
    assert {r["threshold"]: (r["n_true"], r["n_pos_true"]) for r in got} == want


def test_growth_classifies_counted_and_other_rows(spark):
    schema = "t0 string, t1 string, t2 string, label int"
    known = spark.createDataFrame(_random_rows(11, 200, 3, 0), schema).withColumn("part", F.lit("train"))
    # Values that no counted row has take the false branch at every test.
    unseen = spark.createDataFrame([("zz", "zz", "zz", 0)], schema).withColumn("part", F.lit("new"))
    fitted, nodes = fit(
        known.unionByName(unseen), ["t0", "t1", "t2"], keep=["part"], counted="part = 'train'"
    )
    leaves = fitted.predictions.groupBy("part", "leaf_id", "prediction").count().collect()
    trained = {r["leaf_id"]: (r["count"], r["prediction"]) for r in leaves if r["part"] == "train"}
    assert trained == {k: (n.n, n.prediction) for k, n in nodes.items() if n.is_leaf}
    (new,) = [r for r in leaves if r["part"] == "new"]
    assert set(new["leaf_id"][1:]) <= {"F"} and nodes[new["leaf_id"]].is_leaf


def test_trees_that_leave_out_a_group_grow_together(spark, scratch):
    rows = [(*r, f"g{i % 3}") for i, r in enumerate(_random_rows(11, 240, 3, 0))]
    names = ["t0", "t1", "t2"]
    df = spark.createDataFrame(rows, "t0 string, t1 string, t2 string, label int, part string")
    specs = [tree.TreeSpec(f"{name} {g}", i, g) for name, i in (("e", imp.entropy), ("g", imp.gini)) for g in ("g0", "g1", None)]
    grown = tree.grow_trees(df, scratch, specs, names, keep=["part"], group="part")
    references = {"e": entropy, "g": gini}
    for spec in specs:
        nodes = {n["node_id"]: n for n in grown.nodes.where(F.col("tree") == spec.name).collect()}
        learned = [r[:-1] for r in rows if r[-1] != spec.left_out]
        _compare(nodes, brute_tree(learned, 3, references[spec.name[0]]), names)
        reached = grown.predictions.where(F.col("tree") == spec.name).collect()
        assert len(reached) == len(rows) and all(nodes[r["leaf_id"]].is_leaf for r in reached)
        assert all(r["unseen"] == (r["part"] == spec.left_out) for r in reached)


def test_only_the_smaller_children_are_counted(spark, scratch, monkeypatch):
    df = spark.createDataFrame(_random_rows(5, 300, 3, 0), "t0 string, t1 string, t2 string, label int")
    move, seen = tree._move, []
    monkeypatch.setattr(tree, "_move", lambda rows, tests, n: seen.append(move(rows, tests, n)) or seen[-1])
    fit(df, ["t0", "t1", "t2"], folder=scratch)
    for moved in seen:
        split = moved.where("length(_node) > 1").groupBy(F.expr("substring(_node, 1, length(_node) - 1)").alias("split"))
        assert split.agg(F.count_if("_smaller").alias("n"), F.count("*").alias("all")).where("2 * n > all").isEmpty()


def test_stopped_growth_continues_from_its_last_level(spark, scratch, monkeypatch):
    df = spark.createDataFrame(_random_rows(5, 150, 3, 0), "t0 string, t1 string, t2 string, label int")
    names = ["t0", "t1", "t2"]
    _, whole = fit(df, names)
    best_tests, grown = tree._best_tests, []

    def stop_at_third(rows, features):
        grown.append(rows)
        if len(grown) == 3:
            raise KeyboardInterrupt
        return best_tests(rows, features)

    monkeypatch.setattr(tree, "_best_tests", stop_at_third)
    with pytest.raises(KeyboardInterrupt):
        fit(df, names, folder=scratch)
    monkeypatch.undo()
    recorded = set(os.listdir(scratch))
    assert {name.split("-")[0] for name in recorded} >= {"counts=00000", "tests=00001", "rows=00002"}
    _, resumed = fit(df, names, folder=scratch)
    assert resumed == whole
    # Nothing recorded before the stop was written again.
    kinds = [name.split("-")[0] for name in os.listdir(scratch)]
    assert len(kinds) == len(set(kinds))


def test_rows_are_written_every_second_level_only(spark, scratch):
    rows = [(*r, 0) for r in _random_rows(5, 150, 3, 0)]
    fit(spark.createDataFrame(rows, "t0 string, t1 string, t2 string, label int, other int"), ["t0", "t1", "t2"], folder=scratch)
    levels = sorted(int(name[5:10]) for name in os.listdir(scratch) if name.startswith("rows="))
    assert len(levels) > 1 and all(level % 2 == 0 for level in levels[:-1])


def test_written_rows_are_narrow(spark, scratch):
    df = spark.createDataFrame(_random_rows(5, 150, 3, 0), "t0 string, t1 string, t2 string, label int").withColumn("id", F.lit(1))
    fit(df, ["t0", "t1", "t2"], folder=scratch, keep=["id"])
    written = [name for name in os.listdir(scratch) if name.startswith("rows=")]
    assert written
    for name in written:
        assert spark.read.parquet(os.path.join(scratch, name)).columns == ["id", "_traits", "_node", "_state"]


def test_traits_with_very_many_values(spark):
    rows = [(f"v{i % 90}", "ab"[i % 2], int(i % 90 in (7, 70))) for i in range(180)]
    _, nodes = fit(spark.createDataFrame(rows, "t0 string, t1 string, label int"), ["t0", "t1"])
    _compare(nodes, brute_tree(rows, 2, entropy), ["t0", "t1"])


def test_rules_and_listing(spark):
    nodes = fit(tiny_labelled(spark), TINY_TRAITS)[0].nodes
    rules = {r["leaf_id"]: r["rule"] for r in tree.path_rules(nodes).collect()}
    assert rules == {
        "rT": "odor == 'f'",
        "rFT": "odor != 'f' AND root == 'c'",
        "rFF": "odor != 'f' AND root != 'c'",
    }
    lines = [r["line"] for r in tree.rule_listing(nodes, "entropy").orderBy("line_no").collect()]
    assert lines == [
        "ARBOL DE DECISION (criterio: entropy)",
        "=" * 60,
        "odor == 'f' ?",
        " Si:",
        "   --> Venenoso",
        " No:",
        "   root == 'c' ?",
        "    Si:",
        "      --> Venenoso",
        "    No:",
        "      --> Comestible",
    ]
    measured = fit(tiny_labelled(spark), TINY_TRAITS, ["size"])[0].nodes
    assert tree.rule_listing(measured, "entropy").where("line_no = 3").first()["line"] == "size >= 6.0 ?"
    spread = tree.rule_listing(nodes, "entropy", ranges=4)
    assert spread.rdd.getNumPartitions() > 1
    assert [r["line"] for r in spread.orderBy("line_no").collect()] == lines
    # Two header lines, three per test (question, Si, No) and one per leaf.
    assert len(lines) == 2 + 3 * 2 + 3
