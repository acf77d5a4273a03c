"""Logistic regression jobs: one gradient step, fits, scoring and tuning."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.operators import logistic
from tabclass.operators.metrics import calibration
from tabclass.operators.weights import rank_fitted_weights
from tabclass.plans.models import GRID_ITS, chosen_logit, encoded, logit_grid, logit_model
from tabclass.plans.splitting import SPLIT_SQL, _VOCABULARY_SQL
from tabclass.plans.sql import long_traits_sql
from tabclass.session import run_folder
from tabclass.sources.sinks import write_table


def logit_gradient_step(spark: SparkSession, table_dir: str, lr: float = 0.5) -> DataFrame:
    """The weights after one full-batch step from zero."""
    enc = encoded(spark, table_dir)
    (run,) = logistic.gradient_descent(enc.base, enc.width, [lr], 1)
    return logistic.weight_table(spark, run.model, enc.names)


# One step from zero: every probability is 0.5, so
# w_j = -lr * mean((0.5 - y) x_j) and b = -lr * mean(0.5 - y) over training rows.
LOGIT_GRADIENT_STEP_SQL = f"""
WITH s AS ({SPLIT_SQL}), v AS ({_VOCABULARY_SQL}),
t AS (SELECT * FROM s WHERE split = 'train'),
n AS (SELECT count(*) AS n, sum(0.5 - label) AS r FROM t),
l AS ({long_traits_sql('t', 'label')}),
g AS (SELECT v.idx, v.name, sum(0.5 - l.label) AS r
      FROM v LEFT JOIN l ON l.feature = v.feature AND l.value = v.value GROUP BY v.idx, v.name)
SELECT idx, name, -0.5 * coalesce(g.r, 0) / n.n AS weight FROM g, n
UNION ALL
SELECT -1, '(intercept)', -0.5 * n.r / n.n FROM n
"""


def logit_fit(spark: SparkSession, table_dir: str, lr: float = 0.1, max_its: int = 100) -> DataFrame:
    """Weights after ``max_its + 1`` full-batch gradient steps from zero."""
    enc = encoded(spark, table_dir)
    return logistic.weight_table(spark, logit_model(spark, table_dir, lr, max_its), enc.names)


def logit_fit_lbfgs(spark: SparkSession, table_dir: str, max_iter: int = 50) -> DataFrame:
    """The same model fitted to near-minimum log-loss with L-BFGS."""
    enc = encoded(spark, table_dir)
    model = logistic.fit_lbfgs(enc.rows, enc.width, max_iter)
    return logistic.weight_table(spark, model, enc.names)


def logit_predict_proba(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score and probability of every labelled specimen (lr 0.1, 100 its)."""
    enc = encoded(spark, table_dir)
    model = logit_model(spark, table_dir, 0.1, 100)
    return logistic.predict_proba(enc.rows, model, ["specimen_id", "split"])


def logit_predict(spark: SparkSession, table_dir: str, threshold: float = 0.5) -> DataFrame:
    """Class of every labelled specimen, probability strictly above the threshold."""
    proba = logit_predict_proba(spark, table_dir)
    return proba.select("specimen_id", "split", "probability", logistic.predict(proba, threshold).alias("prediction"))


def tune_logit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validation accuracy of the six grid candidates; the best is selected."""
    choice = chosen_logit(spark, table_dir)
    rows = [
        (pos, float(lr), int(its), float(acc), lr == choice.lr and its == choice.max_its)
        for pos, lr, its, acc in choice.grid
    ]
    return spark.createDataFrame(
        rows, "grid_pos int, lr double, max_its int, val_accuracy double, selected boolean"
    )


def logit_training_trace(spark: SparkSession, table_dir: str) -> DataFrame:
    """Training log-loss and validation accuracy after every step for each
    grid learning rate (all rates advance in the same jobs)."""
    rows = [
        (float(run.lr), int(m.step), float(m.train_log_loss), float(m.val_accuracy))
        for run in logit_grid(spark, table_dir)
        for m in run.trace
        if m.step <= max(GRID_ITS) + 1
    ]
    return spark.createDataFrame(rows, "lr double, step int, train_log_loss double, val_accuracy double")


def probability_calibration(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether the chosen logistic model's probabilities can serve as risks:
    predicted and observed poisonous shares of the test rows per tenth."""
    model = chosen_logit(spark, table_dir).model
    test = encoded(spark, table_dir).rows.where("split = 'test'")
    return calibration(logistic.predict_proba(test, model, ["label"]))


def fitted_weight_ranking(spark: SparkSession, table_dir: str) -> DataFrame:
    """The chosen logistic model's own weights, ranked, to explain what it learned.

    Also writes the five highest and five lowest weights and the 15 largest by
    magnitude as tables of a fresh run folder.
    """
    model = chosen_logit(spark, table_dir).model
    ranked = rank_fitted_weights(logistic.weight_table(spark, model, encoded(spark, table_dir).names))
    root = run_folder(spark, "fitted_weight_ranking", table_dir)
    signed = [
        ranked.where(F.col(rank) <= 5).select(F.lit(name).alias("direction"), F.col(rank).alias("rank"), "idx", "name", "weight")
        for name, rank in (("highest", "high_rank"), ("lowest", "rank"))
    ]
    write_table(signed[0].unionByName(signed[1]), posixpath.join(root, "top_signed_weights"))
    largest = ranked.where("abs_rank <= 15").select(F.col("abs_rank").alias("rank"), "idx", "name", "weight", "push")
    write_table(largest, posixpath.join(root, "top_abs_weights"))
    return ranked.select("idx", "name", "weight", "rank", "abs_rank", "push")
