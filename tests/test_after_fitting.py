"""Pruning, calibration, classification with saved trees, trait dependence."""

from __future__ import annotations

import math
import random
import tempfile
from collections import Counter

import pytest

from tabclass.operators import dependence, tree

NAMES = ["t0", "t1", "t2", "t3"]
SCHEMA = ", ".join(f"{c} string" for c in NAMES) + ", label int, split string"


def _noisy_rows(seed: int, n: int):
    """Made-up rows whose label follows two traits, one time in four wrongly."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        values = [rnd.choice("abc") for _ in NAMES]
        label = int((values[0] == "a") != (rnd.random() < 0.25))
        rows.append((*values, label, rnd.choice(["train", "train", "val", "test"])))
    return rows


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def grown(spark):
    rows = spark.createDataFrame(_noisy_rows(3, 300), SCHEMA)
    fitted = tree.grow_tree(rows, _folder(), NAMES, keep=[*NAMES, "label", "split"], counted="split = 'train'")
    return fitted, {r.node_id: r for r in fitted.nodes.collect()}, fitted.predictions.collect()


def _best_pruning(nodes, val, node_id="r"):
    """Brute force: ``(wrong, size, leaves)`` of the best pruning below a node."""
    here = [r for r in val if r.leaf_id.startswith(node_id)]
    n = nodes[node_id]
    guess = int(n.n_pos > n.n - n.n_pos)
    alone = (sum(r.label != guess for r in here), 1, {node_id})
    if n.is_leaf:
        return alone
    t, f = (_best_pruning(nodes, val, node_id + s) for s in "TF")
    return min(alone, (t[0] + f[0], t[1] + f[1] + 1, t[2] | f[2]), key=lambda x: x[:2])


@pytest.mark.parametrize("levels_at_once", [2, 50])
def test_saved_trees_classify_like_growth(spark, grown, levels_at_once):
    fitted, _, rows = grown
    again = tree.classify(
        fitted.nodes, fitted.predictions, _folder(), NAMES, [*NAMES, "label", "split"], levels_at_once
    )
    assert Counter(again.select(*fitted.predictions.columns).collect()) == Counter(rows)


def test_single_leaf_classifies_every_row(spark):
    rows = spark.createDataFrame([("a", 1), (None, 1)], "x string, label int")
    nodes = tree.grow_tree(rows, _folder(), ["x"]).nodes
    got = tree.classify(nodes, rows, _folder(), ["x"], ["x"]).collect()
    assert sorted((r.leaf_id, r.prediction) for r in got) == [("r", 1), ("r", 1)]


def _impurity(values, kind):
    shares = [c / len(values) for c in Counter(values).values()]
    return sum(-p * math.log2(p) if kind == "entropy" else p * (1 - p) for p in shares)


def test_trait_dependence_matches_brute_force(spark):
    rnd = random.Random(8)
    rows = []
    for _ in range(200):
        a = rnd.choice("abcde")
        rows.append((a, a.upper(), rnd.choice("xy") if a < "c" else "z", "same"))
    names = ["letter", "upper", "partly", "constant"]
    got = dependence.trait_dependence(spark.createDataFrame(rows, names), names).collect()
    assert len(got) == 12
    for r in got:
        t, g = names.index(r.target), names.index(r.given)
        for kind in ("entropy", "gini"):
            whole = _impurity([x[t] for x in rows], kind)
            left = 0.0
            for value in {x[g] for x in rows}:
                group = [x[t] for x in rows if x[g] == value]
                left += len(group) / len(rows) * _impurity(group, kind)
            assert r[kind] == pytest.approx(whole, abs=1e-12)
            assert r[f"{kind}_gain"] == pytest.approx(whole - left, abs=2e-12) and r[f"{kind}_gain"] >= 0
    assert {r.n_values for r in got if r.target == "constant"} == {1}


def test_value_pairs_are_counted_by_batch(spark):
    rows = [(f"v{i % 3}", None if i % 5 == 0 else "ab"[i % 2], f"w{i % 900}") for i in range(1800)]
    pairs = dependence.value_pairs(spark.createDataFrame(rows, "x string, y string, z string").coalesce(1), ["x", "y", "z"]).collect()
    want = Counter((i, j, r[i], r[j]) for r in rows for i in range(3) for j in range(i, 3) if r[i] is not None and r[j] is not None)
    assert len(pairs) == len(want) and {tuple(p)[:4]: p["n"] for p in pairs} == want
