"""Jobs over the published identification keys and weight sets."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclass.functions.ratios import sigmoid
from tabclass.operators import keys as key_ops
from tabclass.operators import weights as weight_ops
from tabclass.operators.metrics import binary_metrics, threshold_sweep
from tabclass.operators.prepare import distinct_specimens, judged_verdicts
from tabclass.operators.tree import path_rules
from tabclass.plans.inputs import specimens, verdicts
from tabclass.plans.sql import DISTINCT_SPECIMENS_SQL, long_traits_sql
from tabclass.schema import MEASUREMENTS, TRAITS
from tabclass.session import run_folder
from tabclass.sources.sinks import write_table
from tabclass.sources.tables import read_table


def _key_nodes(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "key_nodes")


def _weight_sets(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "weight_sets")


def raw_specimens(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per specimen with traits and measurements as stored."""
    return distinct_specimens(specimens(spark, table_dir), [*TRAITS, *MEASUREMENTS])


def judged_raw(spark: SparkSession, table_dir: str) -> DataFrame:
    """Judged specimens with traits as stored (published models match stored
    values) and their label."""
    v = judged_verdicts(verdicts(spark, table_dir)).select(
        "specimen_id", (F.col("poisonous") == "p").cast("int").alias("label")
    )
    return raw_specimens(spark, table_dir).join(v, "specimen_id")


def key_predict(spark: SparkSession, table_dir: str) -> DataFrame:
    """Leaf and class of every specimen under every published key."""
    return key_ops.key_predict(raw_specimens(spark, table_dir), _key_nodes(spark, table_dir))


def key_rules(spark: SparkSession, table_dir: str) -> DataFrame:
    """Readable leaf rules of every key with the specimens each covers and,
    among judged ones, gets right. Leaves nobody reaches appear with zeros."""
    nodes = _key_nodes(spark, table_dir)
    v = judged_verdicts(verdicts(spark, table_dir)).select(
        "specimen_id", (F.col("poisonous") == "p").cast("int").alias("label")
    )
    rows = raw_specimens(spark, table_dir).join(v, "specimen_id", "left")
    pred = key_ops.key_predict(rows, nodes, keep=["label"])
    counts = pred.groupBy("key_id", "leaf_id").agg(
        F.count("*").alias("n_specimens"),
        F.count("label").alias("n_judged"),
        F.count_if(F.col("label") == F.col("prediction")).alias("n_correct"),
    )
    leaves = nodes.where("is_leaf").select("key_id", F.col("node_id").alias("leaf_id"), "prediction")
    rules = path_rules(nodes, ["key_id"])
    zero = F.lit(0).cast("long")
    return (
        rules.join(leaves, ["key_id", "leaf_id"])
        .join(counts, ["key_id", "leaf_id"], "left")
        .select(
            "key_id",
            "leaf_id",
            "rule",
            "prediction",
            *[F.coalesce(F.col(c), zero).alias(c) for c in ("n_specimens", "n_judged", "n_correct")],
        )
    )


def key_leaderboard(spark: SparkSession, table_dir: str) -> DataFrame:
    """Keys ranked by recall of poisonous specimens, then F1, then key id."""
    nodes = _key_nodes(spark, table_dir)
    pred = key_ops.key_predict(judged_raw(spark, table_dir), nodes, keep=["label"])
    scores = binary_metrics(pred, ["key_id"])
    names = nodes.groupBy("key_id").agg(F.first("guide_name").alias("guide_name"))
    order = Window.orderBy(F.col("recall").desc(), F.col("f1").desc(), "key_id")
    # The ranking window runs over one row per key.
    return scores.join(names, "key_id").select(
        "key_id",
        "guide_name",
        "n",
        "tp",
        "fp",
        "fn",
        "tn",
        "accuracy",
        "precision",
        "recall",
        "f1",
        F.row_number().over(order).cast("int").alias("rank"),
    )


def site_key_accuracy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per collection site and published key: judged specimens, correct
    calls and accuracy at the site, the key's accuracy over all sites and the
    gap. A site where every key falls well below its overall accuracy holds
    records (or lab calls) that disagree with the rest.

    Counts are combined map-side per (site, key), so a hot site costs one
    partial row per partition; the all-site figures are windows over that
    small table (one row per site and key), not a second pass over the rows.
    """
    nodes = _key_nodes(spark, table_dir)
    v = judged_verdicts(verdicts(spark, table_dir)).select(
        "specimen_id", (F.col("poisonous") == "p").cast("int").alias("label")
    )
    rows = distinct_specimens(specimens(spark, table_dir), ["site_code", *TRAITS, *MEASUREMENTS]).join(
        v, "specimen_id"
    )
    pred = key_ops.key_predict(rows, nodes, keep=["site_code", "label"])
    per_site = pred.groupBy("site_code", "key_id").agg(
        F.count("*").alias("n_judged"),
        F.count_if(F.col("label") == F.col("prediction")).alias("n_correct"),
    )
    key = Window.partitionBy("key_id")
    overall = F.sum("n_correct").over(key) / F.sum("n_judged").over(key)
    accuracy = F.col("n_correct") / F.col("n_judged")
    return per_site.select(
        "site_code",
        "key_id",
        F.col("n_judged").cast("long").alias("n_judged"),
        F.col("n_correct").cast("long").alias("n_correct"),
        accuracy.alias("accuracy"),
        overall.alias("overall_accuracy"),
    ).withColumn("accuracy_gap", F.col("accuracy") - F.col("overall_accuracy"))


def weight_set_scoring(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score, probability and class of every specimen under every weight set."""
    return weight_ops.weight_set_scoring(raw_specimens(spark, table_dir), _weight_sets(spark, table_dir))


_SCORES_SQL = f"""
WITH d AS ({DISTINCT_SPECIMENS_SQL}),
l AS ({long_traits_sql('d', 'specimen_id')}),
hits AS (
  SELECT w.model_id, l.specimen_id, sum(w.weight) AS s
  FROM l JOIN weight_sets w ON w.idx >= 0 AND w.feature = l.feature AND w.value = l.value
  GROUP BY w.model_id, l.specimen_id),
b AS (SELECT model_id, weight AS b FROM weight_sets WHERE idx = -1),
scores AS (
  SELECT b.model_id, d.specimen_id, b.b + coalesce(h.s, 0.0) AS z
  FROM d CROSS JOIN b LEFT JOIN hits h ON h.model_id = b.model_id AND h.specimen_id = d.specimen_id),
scored AS (
  SELECT model_id, specimen_id, z, 1.0 / (1.0 + exp(-z)) AS probability,
         CAST(1.0 / (1.0 + exp(-z)) > 0.5 AS INTEGER) AS prediction
  FROM scores)
"""

WEIGHT_SET_SCORING_SQL = _SCORES_SQL + "SELECT * FROM scored"

_JUDGED_LABELS_SQL = """
SELECT specimen_id, CAST(any_value(poisonous) = 'p' AS INTEGER) AS label
FROM verdicts WHERE poisonous IS NOT NULL GROUP BY specimen_id
"""

CLASSIFICATION_METRICS_SQL = (
    _SCORES_SQL
    + f"""
, c AS (
  SELECT model_id, count(*) AS n,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
  FROM scored JOIN ({_JUDGED_LABELS_SQL}) j USING (specimen_id) GROUP BY model_id)
SELECT model_id, n, tp, fp, fn, tn,
       CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""
)

THRESHOLD_TRADEOFF_SQL = (
    _SCORES_SQL
    + f"""
, t AS (SELECT k / 20.0 AS threshold FROM range(1, 20) r(k)),
p AS (
  SELECT s.probability, j.label FROM scored s JOIN ({_JUDGED_LABELS_SQL}) j USING (specimen_id)
  WHERE s.model_id = (SELECT min(model_id) FROM weight_sets)),
c AS (
  SELECT threshold,
         count(*) FILTER (WHERE probability > threshold) AS n_flagged,
         count(*) FILTER (WHERE label = 1 AND probability > threshold) AS tp,
         count(*) FILTER (WHERE label = 0 AND probability > threshold) AS fp,
         count(*) FILTER (WHERE label = 1 AND NOT probability > threshold) AS fn,
         count(*) FILTER (WHERE label = 0 AND NOT probability > threshold) AS tn
  FROM t, p GROUP BY threshold)
SELECT threshold, n_flagged, tp, fp, fn, tn,
       CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""
)


def key_vs_weights_agreement(spark: SparkSession, table_dir: str) -> DataFrame:
    """How often each key and each weight set agree on the same specimens.

    Each specimen computes all key classes and all weight-set classes in one
    projection and emits one cell per (key, model) pair into a map-side
    combined count, so no prediction table is shuffled or joined.
    """
    forest = key_ops.collect_forest(_key_nodes(spark, table_dir))
    collected = weight_ops.collect_weight_sets(_weight_sets(spark, table_dir))
    rows = key_ops.with_row_arrays(raw_specimens(spark, table_dir), TRAITS, TRAITS, MEASUREMENTS).select(
        F.expr(key_ops.forest_results_sql(forest)).alias("_k"), weight_ops.model_scores(*collected).alias("_m")
    )

    def pair(k, m):
        w_pred = (sigmoid(m["z"]) > F.lit(0.5)).cast("int")
        return F.struct(
            k["key_id"].alias("key_id"),
            m["model_id"].alias("model_id"),
            (k["prediction"] == w_pred).cast("int").alias("agree"),
            ((k["prediction"] == 1) & (w_pred == 1)).cast("int").alias("both"),
        )

    cells = F.flatten(F.transform(F.col("_k"), lambda k: F.transform(F.col("_m"), lambda m: pair(k, m))))
    return (
        rows.select(F.inline(cells))
        .groupBy("key_id", "model_id")
        .agg(
            F.count("*").alias("n"),
            F.sum("agree").cast("long").alias("n_agree"),
            F.sum("both").cast("long").alias("both_poisonous"),
        )
        .select("key_id", "model_id", "n", "n_agree", "both_poisonous", (F.col("n_agree") / F.col("n")).alias("agreement"))
    )


def classification_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of every weight set on judged specimens."""
    pred = weight_ops.weight_set_scoring(judged_raw(spark, table_dir), _weight_sets(spark, table_dir), keep=["label"])
    return binary_metrics(pred, ["model_id"])


def _first_id(df: DataFrame, col: str) -> int:
    return int(df.agg(F.min(col)).first()[0])


def threshold_tradeoff(spark: SparkSession, table_dir: str, model_id: int | None = None) -> DataFrame:
    """Precision and recall of one weight set (the first by default) at
    thresholds 0.05, 0.10, ..., 0.95."""
    ws = _weight_sets(spark, table_dir)
    model_id = _first_id(ws, "model_id") if model_id is None else model_id
    proba = weight_ops.weight_set_scoring(judged_raw(spark, table_dir), ws, [model_id], keep=["label"])
    return threshold_sweep(proba, [k / 20 for k in range(1, 20)])


def ranked_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every weight of every set, ranked from edible- to poisonous-leaning."""
    return weight_ops.ranked_weights(_weight_sets(spark, table_dir))


RANKED_WEIGHTS_SQL = """
SELECT model_id, idx, feature || '_' || value AS name, weight,
       CAST(row_number() OVER (PARTITION BY model_id ORDER BY weight, idx) AS INTEGER) AS rank
FROM weight_sets WHERE idx <> -1
"""


def top_signed_weights(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    """The k highest and k lowest weights of every set."""
    return weight_ops.top_signed_weights(_weight_sets(spark, table_dir), k)


TOP_SIGNED_WEIGHTS_SQL = """
WITH w AS (
  SELECT model_id, idx, feature || '_' || value AS name, weight,
         row_number() OVER (PARTITION BY model_id ORDER BY weight DESC, idx) AS hi,
         row_number() OVER (PARTITION BY model_id ORDER BY weight, idx) AS lo
  FROM weight_sets WHERE idx <> -1)
SELECT model_id, 'highest' AS direction, CAST(hi AS INTEGER) AS rank, idx, name, weight FROM w WHERE hi <= 5
UNION ALL
SELECT model_id, 'lowest', CAST(lo AS INTEGER), idx, name, weight FROM w WHERE lo <= 5
"""


def top_abs_weights(spark: SparkSession, table_dir: str, k: int = 15) -> DataFrame:
    """The k weights of largest magnitude of every set, with their direction."""
    return weight_ops.top_abs_weights(_weight_sets(spark, table_dir), k)


TOP_ABS_WEIGHTS_SQL = """
WITH w AS (
  SELECT model_id, idx, feature || '_' || value AS name, weight,
         row_number() OVER (PARTITION BY model_id ORDER BY abs(weight) DESC, idx) AS rk
  FROM weight_sets WHERE idx <> -1)
SELECT model_id, CAST(rk AS INTEGER) AS rank, idx, name, weight,
       CASE WHEN weight > 0 THEN 'poisonous' ELSE 'edible' END AS push
FROM w WHERE rk <= 15
"""


def score_unjudged_specimens(
    spark: SparkSession, table_dir: str, key_id: int | None = None, model_id: int | None = None
) -> DataFrame:
    """Triage of specimens still lacking a verdict with one key and one
    weight set (the first of each by default); written as a table."""
    nodes = _key_nodes(spark, table_dir)
    ws = _weight_sets(spark, table_dir)
    key_id = _first_id(nodes, "key_id") if key_id is None else key_id
    model_id = _first_id(ws, "model_id") if model_id is None else model_id
    judged = judged_verdicts(verdicts(spark, table_dir)).select("specimen_id")
    waiting = raw_specimens(spark, table_dir).join(judged, "specimen_id", "left_anti")
    forest = key_ops.collect_forest(nodes, key_ids=[key_id])
    collected = weight_ops.collect_weight_sets(ws, [model_id])
    scored = key_ops.with_row_arrays(waiting, ["specimen_id", *TRAITS], TRAITS, MEASUREMENTS).select(
        "specimen_id",
        F.element_at(F.expr(key_ops.forest_results_sql(forest)), 1).alias("_k"),
        F.element_at(weight_ops.model_scores(*collected), 1).alias("_m"),
    ).select(
        "specimen_id",
        F.col("_k.leaf_id").alias("key_leaf"),
        F.col("_k.prediction").alias("key_prediction"),
        sigmoid(F.col("_m.z")).alias("probability"),
    )
    w_pred = (F.col("probability") > F.lit(0.5)).cast("int")
    flag = (
        F.when(F.col("key_prediction") != F.col("weight_prediction"), F.lit("disagree"))
        .when(F.col("key_prediction") == 1, F.lit("poisonous"))
        .otherwise(F.lit("edible"))
    )
    triage = scored.select("*", w_pred.alias("weight_prediction")).select(
        "specimen_id", "key_leaf", "key_prediction", "probability", "weight_prediction", flag.alias("flag")
    )
    out = posixpath.join(run_folder(spark, "triage", table_dir), "unjudged")
    write_table(triage, out)
    return spark.read.parquet(out)

