"""Loading, cleaning and profiling jobs."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.operators import dependence, prepare, profile
from tabclass.plans.inputs import labelled, specimens, verdicts
from tabclass.plans.sql import (
    DISTINCT_SPECIMENS_SQL,
    FILLED_SPECIMENS_SQL,
    LABELLED_SQL,
    long_traits_sql,
)
from tabclass.schema import FILL_TOKEN, LABELLED_COLUMNS, MEASUREMENTS, TRAITS
from tabclass.session import run_folder
from tabclass.sources.sinks import write_table


def load_labeled_specimens(spark: SparkSession, table_dir: str) -> DataFrame:
    """The labelled table: one row per judged specimen, ready for profiling
    and training. The result is also written as a Parquet table below the
    checkpoint folder, so later jobs can start from it."""
    df = labelled(spark, table_dir).select(*LABELLED_COLUMNS)
    out = posixpath.join(run_folder(spark, "labelled_specimens", table_dir), "labelled")
    write_table(df, out)
    return spark.read.parquet(out)


LOAD_LABELED_SPECIMENS_SQL = LABELLED_SQL


def fill_missing(spark: SparkSession, table_dir: str, token: str = FILL_TOKEN) -> DataFrame:
    """Every specimen row with null traits replaced by ``token``."""
    rows = specimens(spark, table_dir).select("specimen_id", *TRAITS)
    return prepare.fill_missing(rows, TRAITS, token)


FILL_MISSING_SQL = (
    "SELECT specimen_id, "
    + ", ".join(f"coalesce({t}, '{FILL_TOKEN}') AS {t}" for t in TRAITS)
    + " FROM specimens"
)


def encode_target(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every verdict row with its 0/1 label and class name."""
    return prepare.encode_target(verdicts(spark, table_dir))


ENCODE_TARGET_SQL = """
WITH pos AS (
  SELECT CASE WHEN bool_or(poisonous = 'p') THEN 'p' ELSE max(poisonous) END AS positive
  FROM verdicts)
SELECT specimen_id, poisonous,
       CASE WHEN poisonous IS NULL THEN NULL WHEN poisonous = positive THEN 1 ELSE 0 END AS label,
       CASE WHEN poisonous IS NULL THEN NULL WHEN poisonous = positive THEN 'Venenoso'
            ELSE 'Comestible' END AS class_name
FROM verdicts, pos
"""


def dataset_shape(spark: SparkSession, table_dir: str) -> DataFrame:
    """Record count, specimen count and the trait names in order."""
    return profile.dataset_shape(specimens(spark, table_dir).select("specimen_id"))


DATASET_SHAPE_SQL = (
    "SELECT count(*) AS n_rows, count(DISTINCT specimen_id) AS n_specimens, "
    f"{len(TRAITS)} AS n_features, ["
    + ", ".join(f"'{t}'" for t in TRAITS)
    + "] AS feature_names FROM specimens"
)


def target_domain(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct verdict values in sorted order."""
    return profile.target_domain(verdicts(spark, table_dir))


TARGET_DOMAIN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY poisonous) AS INTEGER) AS position, poisonous
FROM (SELECT DISTINCT poisonous FROM verdicts WHERE poisonous IS NOT NULL) d
"""


def class_distribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, share and rank of each verdict class among judged specimens."""
    return profile.class_distribution(labelled(spark, table_dir))


CLASS_DISTRIBUTION_SQL = f"""
WITH lab AS ({LABELLED_SQL}),
c AS (SELECT poisonous, count(*) AS n FROM lab GROUP BY poisonous)
SELECT poisonous, n,
       round_even(100.0 * n / sum(n) OVER (), 2) AS pct,
       CAST(poisonous = 'p' AS INTEGER) AS label,
       CASE WHEN poisonous = 'p' THEN 'Venenoso' ELSE 'Comestible' END AS class_name,
       CAST(row_number() OVER (ORDER BY n DESC, poisonous) AS INTEGER) AS rank
FROM c
"""


def _filled_distinct(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = prepare.distinct_specimens(specimens(spark, table_dir), TRAITS)
    return prepare.fill_missing(rows, TRAITS)


def describe_categorical(spark: SparkSession, table_dir: str) -> DataFrame:
    """count / unique / top / freq per trait over distinct specimens."""
    return profile.describe_categorical(_filled_distinct(spark, table_dir))


_COUNTS_SQL = f"""
WITH f AS ({FILLED_SPECIMENS_SQL}),
l AS ({long_traits_sql('f')}),
c AS (SELECT position, feature, value, count(*) AS n FROM l GROUP BY position, feature, value)
"""

# ``top`` ties go to the smallest value.
DESCRIBE_CATEGORICAL_SQL = (
    _COUNTS_SQL
    + """
, r AS (SELECT *, row_number() OVER (PARTITION BY position ORDER BY n DESC, value) AS rk FROM c)
SELECT CAST(position AS INTEGER) AS position, feature, CAST(sum(n) AS BIGINT) AS count,
       count(*) AS unique,
       max(CASE WHEN rk = 1 THEN value END) AS top,
       max(n) AS freq
FROM r GROUP BY position, feature
"""
)


def feature_frequencies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Value counts of every trait, most frequent first."""
    return profile.feature_frequencies(_filled_distinct(spark, table_dir))


FEATURE_FREQUENCIES_SQL = (
    _COUNTS_SQL
    + """
SELECT feature, CAST(position AS INTEGER) AS position, value, n,
       CAST(row_number() OVER (PARTITION BY position ORDER BY n DESC, value) AS INTEGER) AS rank
FROM c
"""
)


def missing_value_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Missing traits and measurements per column, before any fill."""
    rows = prepare.distinct_specimens(specimens(spark, table_dir), [*TRAITS, *MEASUREMENTS])
    return profile.missing_value_profile(rows)


MISSING_VALUE_PROFILE_SQL = (
    f"WITH d AS ({DISTINCT_SPECIMENS_SQL}) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {i} AS position, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
        + (f"count(*) FILTER (WHERE isnan({c}))" if c in MEASUREMENTS else "CAST(0 AS BIGINT)")
        + f" AS n_nan, 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS pct_null FROM d"
        for i, c in enumerate([*TRAITS, *MEASUREMENTS], start=1)
    )
)


def duplicate_specimens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Specimens loaded more than once."""
    return profile.duplicate_specimens(specimens(spark, table_dir).select("specimen_id", "site_code"))


DUPLICATE_SPECIMENS_SQL = """
SELECT specimen_id, count(*) AS n_copies, any_value(site_code) AS site_code
FROM specimens GROUP BY specimen_id HAVING count(*) > 1
"""


def conflicting_patterns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trait patterns judged both edible and poisonous."""
    return profile.conflicting_patterns(labelled(spark, table_dir))


CONFLICTING_PATTERNS_SQL = (
    f"WITH lab AS ({LABELLED_SQL}) SELECT "
    + ", ".join(TRAITS)
    + ", count(*) AS n, CAST(sum(label) AS BIGINT) AS n_pos FROM lab GROUP BY "
    + ", ".join(TRAITS)
    + " HAVING sum(label) > 0 AND sum(label) < count(*)"
)


def value_poison_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Judged specimens and poisonous share per trait value."""
    return profile.value_poison_rates(labelled(spark, table_dir))


VALUE_POISON_RATES_SQL = f"""
WITH lab AS ({LABELLED_SQL}), l AS ({long_traits_sql('lab', 'label')})
SELECT feature, value, CAST(position AS INTEGER) AS position, count(*) AS n,
       CAST(sum(label) AS BIGINT) AS n_pos, sum(label) / count(*) AS poison_rate
FROM l GROUP BY position, feature, value
"""


def profile_specimens(spark: SparkSession, table_dir: str) -> DataFrame:
    """The report's profile of the labelled set.

    Writes three tables into a new folder of this run (``shape``,
    ``class_distribution`` and ``value_counts``) and returns the per-trait
    summary, also written there (``trait_summary``). The labelled set is kept for the four passes.
    """
    lab = labelled(spark, table_dir).persist()
    try:
        root = run_folder(spark, "profile", table_dir)
        shape = lab.agg(F.count("*").alias("n_rows")).select(
            "n_rows",
            F.lit(len(TRAITS)).alias("n_features"),
            F.array(*[F.lit(t) for t in TRAITS]).alias("feature_names"),
        )
        write_table(shape, posixpath.join(root, "shape"))
        write_table(profile.class_distribution(lab), posixpath.join(root, "class_distribution"))
        write_table(profile.feature_frequencies(lab), posixpath.join(root, "value_counts"))
        summary_path = posixpath.join(root, "trait_summary")
        write_table(profile.describe_categorical(lab), summary_path)
    finally:
        lab.unpersist()
    return spark.read.parquet(summary_path)


PROFILE_SPECIMENS_SQL = f"""
WITH lab AS ({LABELLED_SQL}), l AS ({long_traits_sql('lab')}),
c AS (SELECT position, feature, value, count(*) AS n FROM l GROUP BY position, feature, value),
r AS (SELECT *, row_number() OVER (PARTITION BY position ORDER BY n DESC, value) AS rk FROM c)
SELECT CAST(position AS INTEGER) AS position, feature, CAST(sum(n) AS BIGINT) AS count,
       count(*) AS unique, max(CASE WHEN rk = 1 THEN value END) AS top, max(n) AS freq
FROM r GROUP BY position, feature
"""


def site_poison_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per collection site: specimens, judged and poisonous ones, the
    poisonous share and the share of late-loaded records."""
    return profile.site_poison_rates(specimens(spark, table_dir), _judged_labels(spark, table_dir))


SITE_POISON_RATES_SQL = """
WITH s AS (
  SELECT specimen_id, any_value(site_code) AS site_code,
         any_value(loaded_at > collected_at + INTERVAL 30 DAY) AS late
  FROM specimens GROUP BY specimen_id),
v AS (SELECT specimen_id, CAST(any_value(poisonous) = 'p' AS INTEGER) AS label
      FROM verdicts WHERE poisonous IS NOT NULL GROUP BY specimen_id)
SELECT site_code, count(*) AS n_specimens, count(v.label) AS n_judged,
       CAST(coalesce(sum(v.label), 0) AS BIGINT) AS n_pos,
       coalesce(sum(v.label) / nullif(count(v.label), 0), 0.0) AS poison_rate,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM s LEFT JOIN v USING (specimen_id) GROUP BY site_code
"""


def _judged_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    return prepare.judged_verdicts(verdicts(spark, table_dir)).select(
        "specimen_id", (F.col("poisonous") == "p").cast("int").alias("label")
    )


def late_class_balance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Class balance of late-loaded records (loaded more than 30 days after
    collection) against on-time ones: late loads are common, and a model
    trained on one group is used on both."""
    return profile.late_class_balance(specimens(spark, table_dir), _judged_labels(spark, table_dir))


LATE_CLASS_BALANCE_SQL = """
WITH s AS (
  SELECT specimen_id, any_value(loaded_at > collected_at + INTERVAL 30 DAY) AS late
  FROM specimens GROUP BY specimen_id),
v AS (SELECT specimen_id, CAST(any_value(poisonous) = 'p' AS INTEGER) AS label
      FROM verdicts WHERE poisonous IS NOT NULL GROUP BY specimen_id)
SELECT late, count(*) AS n_specimens, count(v.label) AS n_judged,
       CAST(coalesce(sum(v.label), 0) AS BIGINT) AS n_pos,
       coalesce(sum(v.label) / nullif(count(v.label), 0), 0.0) AS poison_rate
FROM s LEFT JOIN v USING (specimen_id) GROUP BY late
"""


def late_trait_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """How each trait value's share differs between late-loaded and on-time
    specimens, to see whether late records come from a different mix."""
    return profile.late_trait_drift(specimens(spark, table_dir))


LATE_TRAIT_DRIFT_SQL = f"""
WITH s AS (
  SELECT specimen_id, any_value(loaded_at > collected_at + INTERVAL 30 DAY) AS late,
         {', '.join(f'any_value({t}) AS {t}' for t in TRAITS)}
  FROM specimens GROUP BY specimen_id),
l AS ({long_traits_sql('s', 'late')}),
c AS (SELECT position, feature, value,
             count(*) FILTER (WHERE NOT late) AS n_on_time, count(*) FILTER (WHERE late) AS n_late
      FROM l GROUP BY position, feature, value),
r AS (SELECT feature, value, CAST(position AS INTEGER) AS position, n_on_time, n_late,
             coalesce(n_on_time / nullif(sum(n_on_time) OVER (PARTITION BY position), 0), 0.0) AS on_time_share,
             coalesce(n_late / nullif(sum(n_late) OVER (PARTITION BY position), 0), 0.0) AS late_share
      FROM c)
SELECT *, late_share - on_time_share AS share_gap FROM r
"""


def trait_dependence(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much each trait tells about every other, to spot redundant traits
    before fitting."""
    return dependence.trait_dependence(_filled_distinct(spark, table_dir), TRAITS)


TRAIT_DEPENDENCE_SQL = f"""
WITH s AS ({FILLED_SPECIMENS_SQL}), l AS ({long_traits_sql('s', 'specimen_id')}),
c AS (SELECT t.feature AS target, g.feature AS given, t.value AS tv, g.value AS gv, count(*) AS n
      FROM l t JOIN l g USING (specimen_id) GROUP BY ALL),
size AS (SELECT count(*) AS total FROM s),
own AS (SELECT target, count(*) AS n_values, -sum(n / total * log2(n / total)) AS entropy,
               sum(n / total * (1 - n / total)) AS gini
        FROM c, size WHERE target = given GROUP BY target),
w AS (SELECT *, sum(n) OVER (PARTITION BY target, given, gv) AS n_given FROM c WHERE target <> given),
rest AS (SELECT target, given, -sum(n / total * log2(n / n_given)) AS e, sum(n / total * (1 - n / n_given)) AS g
         FROM w, size GROUP BY target, given)
SELECT target, given, n_values, entropy, gini, round(entropy - e, 12) AS entropy_gain, round(gini - g, 12) AS gini_gain
FROM rest JOIN own USING (target)
"""
