"""Split, partition, impurity and encoding jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabclass.operators import encode, gains, split
from tabclass.plans.inputs import labelled, specimens, split_labelled
from tabclass.plans.sql import FILLED_SPECIMENS_SQL, LABELLED_SQL, SPLIT_SQL, long_traits_sql
from tabclass.schema import TRAITS


def stratified_holdout(spark: SparkSession, table_dir: str) -> DataFrame:
    """An exact 15% stratified test holdout; the rest is 'train'."""
    return split.stratified_holdout(labelled(spark, table_dir)).select("specimen_id", "label", "split")


STRATIFIED_HOLDOUT_SQL = f"""
WITH lab AS ({LABELLED_SQL}),
cls AS (SELECT label, count(*) AS n_c FROM lab GROUP BY label),
tot AS (SELECT sum(n_c) AS n, (sum(n_c) * 15 + 99) // 100 AS k FROM cls),
tq AS (
  SELECT label, (n_c * k) // n AS base,
         row_number() OVER (ORDER BY (n_c * k) % n DESC, label) AS rr,
         k - sum((n_c * k) // n) OVER () AS left_over
  FROM cls, tot),
quota AS (SELECT label, base + CASE WHEN rr <= left_over THEN 1 ELSE 0 END AS q_test FROM tq),
ranked AS (
  SELECT specimen_id, label, row_number() OVER (
      PARTITION BY label ORDER BY md5('42:' || CAST(specimen_id AS VARCHAR)), specimen_id) AS rk
  FROM lab)
SELECT specimen_id, label, CASE WHEN rk <= q_test THEN 'test' ELSE 'train' END AS split
FROM ranked JOIN quota USING (label)
"""


def stratified_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 70/15/15 stratified split with seed 42."""
    return split.stratified_split(labelled(spark, table_dir)).select("specimen_id", "label", "split")


STRATIFIED_SPLIT_SQL = f"SELECT specimen_id, label, split FROM ({SPLIT_SQL}) s"


def select_split(spark: SparkSession, table_dir: str, part: str = "train") -> DataFrame:
    """Traits and labels of one part of the split."""
    return split.select_split(split_labelled(spark, table_dir), part, ["specimen_id", *TRAITS, "label"])


SELECT_SPLIT_SQL = (
    "SELECT specimen_id, " + ", ".join(TRAITS) + f", label FROM ({SPLIT_SQL}) s WHERE split = 'train'"
)


def split_sizes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows and classes in each part of the split."""
    return split.split_sizes(split_labelled(spark, table_dir))


SPLIT_SIZES_SQL = f"""
SELECT split, count(*) AS n_rows, CAST(sum(label) AS BIGINT) AS n_pos,
       CAST(count(*) - sum(label) AS BIGINT) AS n_neg
FROM ({SPLIT_SQL}) s GROUP BY split
"""


def partition_by_category(
    spark: SparkSession, table_dir: str, feature: str = "odor", value: str = "n"
) -> DataFrame:
    """Specimens divided on ``feature == value``."""
    return split.partition_by_category(specimens(spark, table_dir), feature, value)


PARTITION_BY_CATEGORY_SQL = f"SELECT specimen_id, odor = 'n' AS branch FROM ({FILLED_SPECIMENS_SQL}) f"


def partition_by_threshold(
    spark: SparkSession, table_dir: str, feature: str = "cap_diameter", threshold: float = 6.0
) -> DataFrame:
    """Specimens divided on ``measurement >= threshold``."""
    return split.partition_by_threshold(specimens(spark, table_dir), feature, threshold)


PARTITION_BY_THRESHOLD_SQL = f"""
SELECT specimen_id, coalesce(NOT isnan(cap_diameter) AND cap_diameter >= 6.0, false) AS branch
FROM ({FILLED_SPECIMENS_SQL}) f
"""


def entropy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Label entropy per part of the split and overall."""
    return gains.label_impurity(split_labelled(spark, table_dir), "split", parts=("train", "val", "test")).select(
        "part", "n", "n_pos", "entropy"
    )


_PARTS_SQL = f"""
WITH s AS ({SPLIT_SQL}),
parts AS (
  SELECT split AS part, count(*) AS n, CAST(sum(label) AS BIGINT) AS n_pos FROM s GROUP BY split
  UNION ALL SELECT 'all', count(*), CAST(sum(label) AS BIGINT) FROM s),
p AS (SELECT part, n, n_pos, n_pos / n AS q FROM parts)
"""

ENTROPY_SQL = (
    _PARTS_SQL
    + """
SELECT part, n, n_pos,
       CASE WHEN n = 0 THEN 0.0 ELSE
         (CASE WHEN q > 0 THEN -q * log2(q) ELSE 0 END)
         + (CASE WHEN q < 1 THEN -(1 - q) * log2(1 - q) ELSE 0 END) END AS entropy
FROM p
"""
)


def gini_impurity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Label Gini impurity per part of the split and overall."""
    return gains.label_impurity(split_labelled(spark, table_dir), "split", parts=("train", "val", "test")).select(
        "part", "n", "n_pos", "gini"
    )


GINI_IMPURITY_SQL = _PARTS_SQL + "SELECT part, n, n_pos, 2 * q * (1 - q) AS gini FROM p"


def onehot_vocabulary(spark: SparkSession, table_dir: str) -> DataFrame:
    """One-hot columns learned from the training rows."""
    train = split_labelled(spark, table_dir).where("split = 'train'")
    return encode.onehot_vocabulary(train)


_VOCABULARY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY position, value) - 1 AS INTEGER) AS idx,
       feature, value, feature || '_' || value AS name
FROM (SELECT DISTINCT position, feature, value
      FROM ({long_traits_sql("(SELECT * FROM (" + SPLIT_SQL + ") s0 WHERE split = 'train')")}) l) d
"""

ONEHOT_VOCABULARY_SQL = _VOCABULARY_SQL


def onehot_encode(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every labelled specimen as the list of its active one-hot columns."""
    df = split_labelled(spark, table_dir)
    vocab = encode.onehot_vocabulary(df.where("split = 'train'"))
    return encode.onehot_encode(df, vocab, ["specimen_id", "split", "label"])


ONEHOT_ENCODE_SQL = f"""
WITH s AS ({SPLIT_SQL}), v AS ({_VOCABULARY_SQL}),
l AS ({long_traits_sql('s', 'specimen_id, split, label')})
SELECT l.specimen_id, any_value(l.split) AS split, any_value(l.label) AS label,
       CAST(coalesce(list_sort(list(v.idx) FILTER (WHERE v.idx IS NOT NULL)), []) AS INTEGER[]) AS indices
FROM l LEFT JOIN v ON v.feature = l.feature AND v.value = l.value
GROUP BY l.specimen_id
"""


def unseen_categories(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validation and test values the training vocabulary lacks."""
    return encode.unseen_categories(split_labelled(spark, table_dir))


UNSEEN_CATEGORIES_SQL = f"""
WITH s AS ({SPLIT_SQL}), l AS ({long_traits_sql('s', 'split')}),
seen AS (SELECT DISTINCT feature, value FROM l WHERE split = 'train')
SELECT split, feature, value, count(*) AS n
FROM l WHERE split IN ('val', 'test')
  AND NOT EXISTS (SELECT 1 FROM seen WHERE seen.feature = l.feature AND seen.value = l.value)
GROUP BY split, feature, value
"""

