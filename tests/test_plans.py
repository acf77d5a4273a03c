"""Physical plans: no Python UDFs, filters and column pruning reach the scan."""

from __future__ import annotations

from tabclass.functions.impurity import entropy
from tabclass.operators import tree
from tabclass.plans import profiling, published, rules, splitting


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _no_python(plan: str) -> bool:
    return not any(word in plan for word in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython"))


def test_best_rule_plan_prunes_and_pushes_down(spark, small_dir):
    plan = _plan(rules.best_single_rule(spark, small_dir))
    assert _no_python(plan)
    assert "PushedFilters: [IsNotNull(poisonous)" in plan
    specimen_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "odor" in line]
    assert specimen_scan and all("notes" not in line and "site_code" not in line for line in specimen_scan)


def test_scoring_plans_route_without_joins(spark, small_dir):
    for df in (published.key_predict(spark, small_dir), published.weight_set_scoring(spark, small_dir)):
        plan = _plan(df)
        assert _no_python(plan)
        assert "Join" not in plan


def test_tree_level_has_no_python(spark):
    schema = "_traits string, _meas array<double>, _label int, _counted boolean, _tree int, _node string, _n long, _n_pos long, _open int"
    rows = spark.createDataFrame([], schema)
    features = tree._Features.of(["odor"], ["size"], [tree.TreeSpec("tree", entropy)], {(0, "f"): "0"}, [[1.0]])
    counted = "_tree int, _node string, n long, n_pos long, _at int, code string, threshold double, n_at long, n_pos_at long"
    counts = spark.createDataFrame([], counted)
    tests = tree._best_tests(counts, features)
    moved = tree._move(rows, tests, 1)
    for step in (tests, moved, tree._child_counts(moved, counts, tests, features)):
        assert _no_python(_plan(step))


def test_gains_are_computed_in_no_filter(spark):
    features = tree._Features.of(["odor"], [], [tree.TreeSpec("tree", entropy)], {(0, "f"): "0"}, [])
    counted = "_tree int, _node string, n long, n_pos long, _at int, code string, threshold double, n_at long, n_pos_at long"
    plan = _plan(tree._best_tests(spark.createDataFrame([], counted), features))
    assert "LOG2" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "LOG2" in line]


def test_label_only_jobs_scan_no_trait(spark, small_dir):
    for job in (profiling.class_distribution, splitting.stratified_split):
        scans = [line for line in _plan(job(spark, small_dir)).splitlines() if "ReadSchema" in line]
        assert scans and all("odor" not in line and "cap_diameter" not in line for line in scans)
