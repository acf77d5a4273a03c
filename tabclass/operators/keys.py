"""Published identification keys: binary trees stored one node per row.

All keys are flattened into one forest: every specimen is paired with every
key's root and walks its tree with one expression (``functions.routing``),
so scoring is a projection, never a join against the node table. Published keys
are written by people and do not grow with the specimens, so they travel in the
plan. ``key_predict_by_join`` is for generated forests that no single machine holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.functions.literals import array_literal, array_sql
from tabclass.functions.ratios import confusion_counts, metric_columns
from tabclass.functions.routing import (
    AT_LEAST,
    EQUALS,
    FAILS,
    FlatTree,
    nan_to_null,
    route_sql,
)
from tabclass.operators.prepare import measurement_array, trait_array
from tabclass.schema import MEASUREMENTS, TRAITS


@dataclass
class Forest:
    key_ids: list[int]
    roots: list[int]
    flat: FlatTree
    node_ids: list[str]
    predictions: list[int | None]


def _complete_test(node: dict) -> bool:
    """Whether an internal node names its feature, operator and compared
    value; an incomplete test cannot hold, so rows take its false branch."""
    if node["feature"] is None:
        return False
    if node["op"] == "==":
        return node["value"] is not None
    if node["op"] == ">=":
        return node["threshold"] is not None
    return False


def collect_forest(
    key_nodes: DataFrame,
    traits: Sequence[str] = TRAITS,
    measurements: Sequence[str] = MEASUREMENTS,
    key_ids: Sequence[int] | None = None,
) -> Forest:
    """Flatten the node table of the given keys (all by default)."""
    nodes = key_nodes if key_ids is None else key_nodes.where(F.col("key_id").isin(list(key_ids)))
    trait_pos = {t: i for i, t in enumerate(traits, start=1)}
    meas_pos = {m: i for i, m in enumerate(measurements, start=1)}
    rows = sorted(
        (r.asDict() for r in nodes.collect()),
        key=lambda r: (r["key_id"], len(r["node_id"]), r["node_id"]),
    )
    flat = FlatTree()
    number: dict[tuple[int, str], int] = {}
    node_ids: list[str] = []
    predictions: list[int | None] = []
    for r in rows:
        if r["is_leaf"]:
            k = flat.add()
        elif not _complete_test(r):
            k = flat.add(FAILS)
        elif r["op"] == ">=":
            if r["feature"] not in meas_pos:
                raise ValueError(f"key {r['key_id']} tests unknown measurement {r['feature']!r}")
            k = flat.add(AT_LEAST, meas_pos[r["feature"]], None, r["threshold"])
        else:
            if r["feature"] not in trait_pos:
                raise ValueError(f"key {r['key_id']} tests unknown trait {r['feature']!r}")
            k = flat.add(EQUALS, trait_pos[r["feature"]], r["value"], None)
        number[(r["key_id"], r["node_id"])] = k
        node_ids.append(r["node_id"])
        predictions.append(r["prediction"])
        flat.depth = max(flat.depth, int(r["depth"]))
    for r in rows:
        if not r["is_leaf"]:
            me = number[(r["key_id"], r["node_id"])]
            flat.t_child[me - 1] = number[(r["key_id"], r["node_id"] + "T")]
            flat.f_child[me - 1] = number[(r["key_id"], r["node_id"] + "F")]
    keys = sorted({r["key_id"] for r in rows})
    roots = [number[(k, "r")] for k in keys]
    return Forest(keys, roots, flat, node_ids, predictions)


def forest_results_sql(forest: Forest, traits: str = "_traits", measurements: str = "_meas") -> str:
    """SQL for ``array<struct<key_id, leaf_id, prediction>>``: the row's leaf
    and class under every key of the forest, in key order."""
    keys = array_sql(forest.key_ids, "bigint")
    roots = array_sql(forest.roots, "int")
    walk = route_sql(forest.flat, traits, measurements, "element_at(" + roots + ", _j)")
    reached = f"transform(sequence(1, {len(forest.key_ids)}), _j -> named_struct('key_id', element_at({keys}, _j), 'node', {walk}))"
    ids = array_sql(forest.node_ids, "string")
    preds = array_sql(forest.predictions, "int")
    return (
        f"transform({reached}, _r -> named_struct('key_id', _r.key_id, "
        f"'leaf_id', element_at({ids}, _r.node), 'prediction', element_at({preds}, _r.node)))"
    )


def with_row_arrays(df: DataFrame, keep: Sequence[str], traits: Sequence[str], measurements: Sequence[str]) -> DataFrame:
    """``keep`` plus the trait and measurement arrays routing reads."""
    return df.select(
        *keep, trait_array(traits).alias("_traits"), measurement_array(measurements).alias("_meas")
    )


def key_predict(
    specimens: DataFrame,
    key_nodes: DataFrame,
    key_ids: Sequence[int] | None = None,
    traits: Sequence[str] = TRAITS,
    measurements: Sequence[str] = MEASUREMENTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``(key_id, specimen_id, *keep, leaf_id, prediction)`` for every key and
    row of ``specimens`` (expected one row per specimen). Traits are used as
    given: a null value fails every ``==`` test; null and NaN fail ``>=``
    tests."""
    forest = collect_forest(key_nodes, traits, measurements, key_ids)
    rows = with_row_arrays(specimens, ["specimen_id", *keep], traits, measurements)
    results = rows.select("specimen_id", *keep, F.explode(F.expr(forest_results_sql(forest))).alias("_r"))
    return results.select(
        F.col("_r.key_id").alias("key_id"),
        "specimen_id",
        *keep,
        F.col("_r.leaf_id").alias("leaf_id"),
        F.col("_r.prediction").alias("prediction"),
    )


def key_predict_by_join(
    specimens: DataFrame,
    key_nodes: DataFrame,
    key_ids: Sequence[int] | None = None,
    traits: Sequence[str] = TRAITS,
    measurements: Sequence[str] = MEASUREMENTS,
) -> DataFrame:
    """``key_predict`` level by level, with the nodes as a table throughout.

    Each level joins the rows still at an internal node to that node's test.
    The frontier is checkpointed every few levels so the plan stays short.
    """
    nodes = key_nodes if key_ids is None else key_nodes.where(F.col("key_id").isin(list(key_ids)))
    max_depth = nodes.agg(F.max("depth")).first()[0] or 0
    tests = nodes.where(~F.col("is_leaf")).select(
        "key_id", F.col("node_id").alias("_at"), "feature", "op", "value", "threshold", F.lit(True).alias("_test")
    )
    values = F.create_map(
        *[x for t in traits for x in (F.lit(t), F.col(t))]
    )
    numbers = F.create_map(
        *[x for m in measurements for x in (F.lit(m), nan_to_null(F.col(m).cast("double")))]
    )
    key_list = sorted(r[0] for r in nodes.select("key_id").distinct().collect())
    rows = specimens.select(
        F.explode(array_literal(key_list, "bigint")).alias("key_id"),
        "specimen_id",
        values.alias("_v"),
        numbers.alias("_m"),
        F.lit("r").alias("_at"),
    )
    for level in range(max_depth):
        j = rows.join(tests, ["key_id", "_at"], "left")
        passed = (
            F.when(
                F.col("op") == ">=",
                F.coalesce(F.element_at("_m", F.col("feature")) >= F.col("threshold"), F.lit(False)),
            )
            .when(F.col("op") == "==", F.coalesce(F.element_at("_v", F.col("feature")) == F.col("value"), F.lit(False)))
            .otherwise(F.lit(False))
        )
        nxt = F.when(F.col("_test").isNull(), F.col("_at")).otherwise(
            F.concat(F.col("_at"), F.when(passed, F.lit("T")).otherwise(F.lit("F")))
        )
        rows = j.select("key_id", "specimen_id", "_v", "_m", nxt.alias("_at"))
        if level % 4 == 3:
            rows = rows.checkpoint()
    leaves = nodes.where("is_leaf").select("key_id", F.col("node_id").alias("_at"), "prediction")
    return rows.join(leaves, ["key_id", "_at"]).select(
        "key_id", "specimen_id", F.col("_at").alias("leaf_id"), "prediction"
    )


def agreement_metrics(predictions: DataFrame, labels: DataFrame, by: Sequence[str]) -> DataFrame:
    """Confusion counts and metrics per group of predictions against labels
    (``specimen_id, label``)."""
    joined = predictions.join(labels, "specimen_id")
    return joined.groupBy(*by).agg(
        F.count("*").alias("n"), *confusion_counts(F.col("label"), F.col("prediction"))
    ).select(*by, "n", "tp", "fp", "fn", "tn", *metric_columns())
