"""Approximate profiling and sampling jobs for very large specimen tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.operators import approx
from tabclass.operators.prepare import distinct_specimens, fill_missing
from tabclass.plans.inputs import labelled, specimens
from tabclass.plans.models import split_rows
from tabclass.schema import MEASUREMENTS, SEED, TRAITS

DECILES = [round(i / 10, 1) for i in range(1, 10)]


def approx_trait_cardinality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated distinct values of every trait (null as 'faltante').

    Distinct values do not depend on repeated records, so no de-duplication
    pass is needed.
    """
    rows = fill_missing(specimens(spark, table_dir).select(*TRAITS))
    return approx.approx_cardinality(rows)


def approx_top_values(spark: SparkSession, table_dir: str) -> DataFrame:
    """Frequent trait values (about 5% of specimens or more) with
    approximate counts."""
    rows = fill_missing(distinct_specimens(specimens(spark, table_dir), TRAITS))
    return approx.heavy_hitters(rows.select(*TRAITS).persist())


def approx_measurement_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate deciles of both measurements per label."""
    return approx.measurement_quantiles(labelled(spark, table_dir), MEASUREMENTS, DECILES)


def approx_threshold_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """A near-best 'measurement at least t' root test per measurement."""
    train = split_rows(spark, table_dir).where(F.col("split") == "train")
    return approx.approx_threshold_split(train, MEASUREMENTS)


def approx_stratified_sample(
    spark: SparkSession, table_dir: str, fractions: dict[int, float] | None = None, seed: int = SEED
) -> DataFrame:
    """A seeded per-label Bernoulli sample of the labelled set (10% of each
    label by default)."""
    fractions = fractions or {0: 0.1, 1: 0.1}
    return approx.stratified_sample(labelled(spark, table_dir), fractions, seed).select("specimen_id", "label")
