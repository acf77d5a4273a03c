"""Profiles of the trait table and the target.

All profiles count per ``(feature, value)`` after one unpivot: the counts are
combined map-side, so the shuffle carries one row per distinct value per
partition, not one per input row, and a hot value costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabclass.operators.prepare import class_name, long_traits
from tabclass.schema import MEASUREMENTS, POSITIVE_CODE, TRAITS


def dataset_shape(specimens: DataFrame, traits: Sequence[str] = TRAITS) -> DataFrame:
    """Rows, distinct specimens, trait count and trait names in order."""
    names = F.array(*[F.lit(t) for t in traits])
    return specimens.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("specimen_id").alias("n_specimens"),
    ).select(
        "n_rows", "n_specimens", F.lit(len(traits)).alias("n_features"), names.alias("feature_names")
    )


def target_domain(verdicts: DataFrame, target: str = "poisonous") -> DataFrame:
    """Distinct non-null target values, numbered from 1 in code-point order."""
    values = verdicts.where(F.col(target).isNotNull()).select(target).distinct()
    # The window runs over the distinct values only (a handful of classes).
    order = Window.orderBy(target)
    return values.select(F.row_number().over(order).cast("int").alias("position"), target)


def class_distribution(labelled: DataFrame, target: str = "poisonous") -> DataFrame:
    """Count, share (2 decimals, ties to even), label, class name and rank of
    each target value, largest first."""
    counts = labelled.groupBy(target).agg(F.count("*").alias("n"))
    # Windows over the per-class table (one row per class), not over rows.
    everything = Window.partitionBy()
    by_size = Window.orderBy(F.col("n").desc(), F.col(target))
    label = (F.col(target) == POSITIVE_CODE).cast("int")
    return counts.select(
        target,
        "n",
        F.bround(100.0 * F.col("n") / F.sum("n").over(everything), 2).alias("pct"),
        label.alias("label"),
        class_name(label).alias("class_name"),
        F.row_number().over(by_size).cast("int").alias("rank"),
    )


def value_counts(df: DataFrame, traits: Sequence[str] = TRAITS) -> DataFrame:
    """Rows per ``(position, feature, value)``."""
    return (
        long_traits(df, [], traits)
        .groupBy("position", "feature", "value")
        .agg(F.count("*").alias("n"))
    )


def describe_categorical(df: DataFrame, traits: Sequence[str] = TRAITS) -> DataFrame:
    """count, unique, top (ties to the smallest value) and freq per trait."""
    counts = value_counts(df, traits)
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value")))
    return (
        counts.groupBy("position", "feature")
        .agg(
            F.sum("n").alias("count"),
            F.count("*").alias("unique"),
            best.alias("_best"),
        )
        .select(
            F.col("position").cast("int").alias("position"),
            "feature",
            F.col("count").cast("long").alias("count"),
            F.col("unique").cast("long").alias("unique"),
            F.col("_best.value").alias("top"),
            (-F.col("_best.neg_n")).cast("long").alias("freq"),
        )
    )


def feature_frequencies(df: DataFrame, traits: Sequence[str] = TRAITS) -> DataFrame:
    """Value counts per trait, ranked from the most frequent (ties by the
    smaller value)."""
    counts = value_counts(df, traits)
    within = Window.partitionBy("position").orderBy(F.col("n").desc(), F.col("value"))
    return counts.select(
        "feature",
        F.col("position").cast("int").alias("position"),
        "value",
        F.col("n").cast("long").alias("n"),
        F.row_number().over(within).cast("int").alias("rank"),
    )


def value_poison_rates(labelled: DataFrame, traits: Sequence[str] = TRAITS) -> DataFrame:
    """Rows, positives and positive share per ``(feature, value)``."""
    return (
        long_traits(labelled, ["label"], traits)
        .groupBy("position", "feature", "value")
        .agg(F.count("*").alias("n"), F.sum("label").cast("long").alias("n_pos"))
        .select(
            "feature",
            "value",
            F.col("position").cast("int").alias("position"),
            "n",
            "n_pos",
            (F.col("n_pos") / F.col("n")).alias("poison_rate"),
        )
    )


def missing_value_profile(
    specimens: DataFrame,
    traits: Sequence[str] = TRAITS,
    measurements: Sequence[str] = MEASUREMENTS,
) -> DataFrame:
    """Null and NaN counts of every trait and measurement, before any fill.

    One aggregate over the rows; its single row is then unpivoted.
    """
    columns = [*traits, *measurements]
    aggs = [F.count("*").alias("_rows")]
    for c in traits:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
    for c in measurements:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(F.isnan(F.col(c))).alias(f"{c}__nan"))
    one = specimens.agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i).alias("position"),
                F.col(f"{c}__null").alias("n_null"),
                (F.col(f"{c}__nan") if c in measurements else F.lit(0).cast("long")).alias("n_nan"),
            )
            for i, c in enumerate(columns, start=1)
        ]
    )
    return one.select("_rows", F.inline(cells)).select(
        "column_name",
        F.col("position").cast("int").alias("position"),
        F.col("n_null").cast("long").alias("n_null"),
        F.col("n_nan").cast("long").alias("n_nan"),
        F.coalesce(F.try_divide(100.0 * F.col("n_null"), F.col("_rows")), F.lit(0.0)).alias("pct_null"),
    )


def duplicate_specimens(specimens: DataFrame) -> DataFrame:
    """Specimens loaded more than once, with their copy count and site."""
    return (
        specimens.groupBy("specimen_id")
        .agg(F.count("*").alias("n_copies"), F.first("site_code").alias("site_code"))
        .where(F.col("n_copies") > 1)
    )


def conflicting_patterns(labelled: DataFrame, traits: Sequence[str] = TRAITS) -> DataFrame:
    """Trait patterns held by both an edible and a poisonous specimen."""
    return (
        labelled.groupBy(*traits)
        .agg(F.count("*").alias("n"), F.sum("label").cast("long").alias("n_pos"))
        .where((F.col("n_pos") > 0) & (F.col("n_pos") < F.col("n")))
    )


def late_flag(late_days: int = 30) -> Column:
    """True when the record was loaded more than ``late_days`` after its
    collection; null when either time is missing."""
    return F.col("loaded_at") > F.col("collected_at") + F.expr(f"INTERVAL {int(late_days)} DAYS")


def late_class_balance(specimens: DataFrame, judged: DataFrame, late_days: int = 30) -> DataFrame:
    """Distinct, judged and poisonous specimens and the poisonous share,
    for on-time and late-loaded records (``late`` null: a time is missing).

    ``judged`` holds ``(specimen_id, label)``, one row per judged specimen.
    Copies of a specimen are combined first; the counts are combined map-side.
    """
    per_specimen = specimens.select("specimen_id", late_flag(late_days).alias("late")).dropDuplicates(["specimen_id"])
    rows = per_specimen.join(judged, "specimen_id", "left")
    return rows.groupBy("late").agg(
        F.count("*").alias("n_specimens"),
        F.count("label").alias("n_judged"),
        F.coalesce(F.sum("label"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.try_divide(F.sum("label").cast("double"), F.count("label").cast("double")), F.lit(0.0)).alias(
            "poison_rate"
        ),
    )


def late_trait_drift(specimens: DataFrame, late_days: int = 30, traits: Sequence[str] = TRAITS) -> DataFrame:
    """Per ``(feature, value)``: specimens on time and late, the value's share
    within each group and the gap (late share minus on-time share).

    A missing value counts as a value of its own (null), so drift in missing
    traits shows too. Specimens whose lateness is unknown are in neither group.
    The shares are windows over the per-value counts (a few hundred rows).
    """
    per_specimen = specimens.select("specimen_id", late_flag(late_days).alias("_late"), *traits).dropDuplicates(
        ["specimen_id"]
    )
    counts = (
        long_traits(per_specimen, ["_late"], traits)
        .groupBy("position", "feature", "value")
        .agg(
            F.count_if(~F.col("_late")).alias("n_on_time"),
            F.count_if(F.col("_late")).alias("n_late"),
        )
    )
    trait = Window.partitionBy("position")
    on_time_share = F.try_divide(F.col("n_on_time").cast("double"), F.sum("n_on_time").over(trait))
    late_share = F.try_divide(F.col("n_late").cast("double"), F.sum("n_late").over(trait))
    return counts.select(
        "feature",
        "value",
        F.col("position").cast("int").alias("position"),
        F.col("n_on_time").cast("long").alias("n_on_time"),
        F.col("n_late").cast("long").alias("n_late"),
        F.coalesce(on_time_share, F.lit(0.0)).alias("on_time_share"),
        F.coalesce(late_share, F.lit(0.0)).alias("late_share"),
    ).withColumn("share_gap", F.col("late_share") - F.col("on_time_share"))


def site_poison_rates(specimens: DataFrame, judged: DataFrame, late_days: int = 30) -> DataFrame:
    """Per collection site: distinct specimens, judged ones, poisonous ones,
    the poisonous share of judged specimens and the share of records loaded
    more than ``late_days`` after collection.

    ``judged`` holds ``(specimen_id, label)``, one row per judged specimen.
    Sites are skewed (one may hold a large share of all records); every count
    here is combined map-side, so a hot site costs one partial row per
    partition, never a single task holding its records.
    """
    per_specimen = specimens.select("specimen_id", "site_code", late_flag(late_days).alias("_late")).dropDuplicates(
        ["specimen_id"]
    )
    rows = per_specimen.join(judged, "specimen_id", "left")
    return rows.groupBy("site_code").agg(
        F.count("*").alias("n_specimens"),
        F.count("label").alias("n_judged"),
        F.coalesce(F.sum("label"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.try_divide(F.sum("label").cast("double"), F.count("label").cast("double")), F.lit(0.0)).alias(
            "poison_rate"
        ),
        (F.count_if(F.col("_late")) / F.count("*")).alias("late_share"),
    )
