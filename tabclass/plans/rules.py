"""Single-rule and root-split jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabclass.operators import gains
from tabclass.plans.inputs import labelled
from tabclass.plans.models import split_rows
from tabclass.plans.sql import LABELLED_SQL, SPLIT_SQL, long_traits_sql
from tabclass.schema import MEASUREMENTS


def best_single_rule(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which single trait test best separates poisonous from edible?

    Scans the raw tables, builds the labelled set, counts every
    ``(trait, value)`` and ranks the tests by entropy gain, in one lazy plan.
    """
    return gains.best_single_rule(labelled(spark, table_dir))


def split_gains(spark: SparkSession, table_dir: str) -> DataFrame:
    """Entropy and Gini gain of every root test on the training rows."""
    train = split_rows(spark, table_dir).where("split = 'train'")
    return gains.split_gains(train)


def threshold_gains(spark: SparkSession, table_dir: str) -> DataFrame:
    """Entropy and Gini gain of every 'measurement at least t' root test."""
    train = split_rows(spark, table_dir).where("split = 'train'")
    return gains.threshold_gains(train)


def best_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """Best root test under entropy and under Gini."""
    train = split_rows(spark, table_dir).where("split = 'train'")
    return gains.best_split(gains.split_gains(train))


def _entropy_sql(k: str, n: str) -> str:
    p = f"(CAST({k} AS DOUBLE) / {n})"
    return (
        f"(CASE WHEN {n} = 0 OR {k} = 0 OR {k} = {n} THEN 0.0 "
        f"ELSE -{p} * log2({p}) - (1 - {p}) * log2(1 - {p}) END)"
    )


def _gini_sql(k: str, n: str) -> str:
    p = f"(CAST({k} AS DOUBLE) / {n})"
    return f"(CASE WHEN {n} = 0 THEN 0.0 ELSE 2 * {p} * (1 - {p}) END)"


def _gain_sql(impurity, n="n", k="n_pos", nt="n_true", kt="n_pos_true") -> str:
    share = f"(CAST({nt} AS DOUBLE) / {n})"
    return (
        f"({impurity(k, n)} - {share} * {impurity(kt, nt)} "
        f"- (1 - {share}) * {impurity(f'({k} - {kt})', f'({n} - {nt})')})"
    )


def _trait_counts_sql(src: str) -> str:
    return f"""
l AS ({long_traits_sql(src, 'label')}),
c AS (SELECT position, feature, value, count(*) AS n_true, CAST(sum(label) AS BIGINT) AS n_pos_true
      FROM l GROUP BY position, feature, value),
g AS (SELECT *, sum(n_true) OVER (PARTITION BY position) AS n,
             sum(n_pos_true) OVER (PARTITION BY position) AS n_pos FROM c)
"""


BEST_SINGLE_RULE_SQL = f"""
WITH lab AS ({LABELLED_SQL}), {_trait_counts_sql('lab')},
s AS (SELECT *, {_gain_sql(_entropy_sql)} AS gain FROM g)
SELECT feature, value, gain, n_true, n_pos_true, CAST(n - n_true AS BIGINT) AS n_false,
       CAST(n_pos - n_pos_true AS BIGINT) AS n_pos_false
FROM s WHERE n_true > 0 AND n_true < n AND round(gain, 12) > 0
ORDER BY round(gain, 12) DESC, position, value LIMIT 1
"""

_TRAIN_SQL = f"(SELECT * FROM ({SPLIT_SQL}) s0 WHERE split = 'train')"

SPLIT_GAINS_SQL = f"""
WITH {_trait_counts_sql(_TRAIN_SQL)}
SELECT feature, value, CAST(position AS INTEGER) AS position, n_true, n_pos_true,
       CAST(n - n_true AS BIGINT) AS n_false, CAST(n_pos - n_pos_true AS BIGINT) AS n_pos_false,
       {_gain_sql(_entropy_sql)} AS entropy_gain, {_gain_sql(_gini_sql)} AS gini_gain,
       n_true > 0 AND n_true < n AS valid
FROM g
"""

BEST_SPLIT_SQL = f"""
WITH gains AS ({SPLIT_GAINS_SQL}),
e AS (SELECT 'entropy' AS criterion, feature, value, entropy_gain AS gain FROM gains
      WHERE valid AND round(entropy_gain, 12) > 0
      ORDER BY round(entropy_gain, 12) DESC, position, value LIMIT 1),
gi AS (SELECT 'gini' AS criterion, feature, value, gini_gain AS gain FROM gains
       WHERE valid AND round(gini_gain, 12) > 0
       ORDER BY round(gini_gain, 12) DESC, position, value LIMIT 1)
SELECT * FROM e UNION ALL SELECT * FROM gi
"""

THRESHOLD_GAINS_SQL = f"""
WITH t AS {_TRAIN_SQL},
tot AS (SELECT count(*) AS n, CAST(sum(label) AS BIGINT) AS n_pos FROM t),
m AS ({" UNION ALL ".join(
    f"SELECT '{m}' AS feature, {m} AS x, label FROM t WHERE {m} IS NOT NULL AND NOT isnan({m})"
    for m in MEASUREMENTS
)}),
v AS (SELECT DISTINCT feature, x AS threshold FROM m),
c AS (SELECT v.feature, v.threshold, count(m.x) AS n_true, CAST(coalesce(sum(m.label), 0) AS BIGINT) AS n_pos_true
      FROM v LEFT JOIN m ON m.feature = v.feature AND m.x >= v.threshold
      GROUP BY v.feature, v.threshold),
g AS (SELECT c.*, tot.n, tot.n_pos FROM c, tot)
SELECT feature, threshold, n_true, n_pos_true, CAST(n - n_true AS BIGINT) AS n_false,
       CAST(n_pos - n_pos_true AS BIGINT) AS n_pos_false,
       {_gain_sql(_entropy_sql)} AS entropy_gain, {_gain_sql(_gini_sql)} AS gini_gain,
       n_true > 0 AND n_true < n AS valid
FROM g
"""
