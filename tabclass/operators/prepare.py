"""Cleaning and labelling: fill missing traits, encode the target, build the
labelled table (one row per judged specimen)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.functions.routing import nan_to_null
from tabclass.schema import CLASS_NAMES, FILL_TOKEN, MEASUREMENTS, POSITIVE_CODE, TRAITS


def fill_missing(
    df: DataFrame, traits: Sequence[str] = TRAITS, token: str = FILL_TOKEN
) -> DataFrame:
    """Replace null trait values with ``token``; every other value is kept as
    stored (no trimming, case folding or Unicode normalisation)."""
    return df.fillna(token, subset=list(traits))


def class_name(label: Column) -> Column:
    """'Venenoso' for label 1, 'Comestible' for 0, null for null."""
    return F.when(label == 1, F.lit(CLASS_NAMES[1])).when(label == 0, F.lit(CLASS_NAMES[0]))


def positive_class(verdicts: DataFrame, target: str = "poisonous") -> str | None:
    """The positive class: 'p' when present, else the greatest value.

    One tiny aggregate; its single value goes into later plans as a literal.
    """
    row = verdicts.agg(
        F.bool_or(F.col(target) == POSITIVE_CODE).alias("has_p"), F.max(target).alias("top")
    ).first()
    if row is None or row["top"] is None:
        return None
    return POSITIVE_CODE if row["has_p"] else row["top"]


def encode_target(
    verdicts: DataFrame, target: str = "poisonous", positive: str | None = None
) -> DataFrame:
    """Attach ``label`` (1 for the positive class, 0 for any other non-null
    value, null for null) and ``class_name`` to every verdict row."""
    if positive is None:
        positive = positive_class(verdicts, target)
    t = F.col(target)
    label = F.when(t.isNull(), F.lit(None)).otherwise((t == F.lit(positive)).cast("int"))
    return verdicts.select(
        "specimen_id",
        t.alias(target),
        label.cast("int").alias("label"),
        class_name(label).alias("class_name"),
    )


def distinct_specimens(specimens: DataFrame, columns: Sequence[str] | None = None, whole: bool = False) -> DataFrame:
    """One row per ``specimen_id``.

    Copies of a specimen are identical, so any copy represents it. The
    aggregation combines copies map-side before the shuffle, so even a
    specimen loaded millions of times costs one row per partition.
    ``whole`` combines the columns as one value. That is faster for readers of all of
    them; others would then read columns that they don't need.
    """
    df = specimens if columns is None else specimens.select("specimen_id", *columns)
    if whole:
        record = F.struct(*[c for c in df.columns if c != "specimen_id"])
        return df.groupBy("specimen_id").agg(F.first(record).alias("_record")).select("specimen_id", "_record.*")
    return df.dropDuplicates(["specimen_id"])


def judged_verdicts(verdicts: DataFrame) -> DataFrame:
    """One row per specimen with a non-null verdict."""
    return (
        verdicts.where(F.col("poisonous").isNotNull())
        .select("specimen_id", "poisonous")
        .dropDuplicates(["specimen_id"])
    )


def labelled_set(
    specimens: DataFrame,
    verdicts: DataFrame,
    traits: Sequence[str] = TRAITS,
    measurements: Sequence[str] = MEASUREMENTS,
    token: str = FILL_TOKEN,
    whole: bool = False,
) -> DataFrame:
    """The labelled table: one row per specimen with a specimen record and a
    non-null verdict, traits filled, measurements as stored, ``label`` 1 for
    poisonous.

    Both sides are de-duplicated on ``specimen_id`` and joined on it; the
    join reuses the aggregations' hash partitioning, so the plan has one
    shuffle per input and none for the join. ``whole`` is for readers of all columns,
    as in ``distinct_specimens``.
    """
    s = distinct_specimens(specimens, [*traits, *measurements], whole)
    v = judged_verdicts(verdicts)
    # Compressed verdicts look small enough to broadcast when they are not.
    joined = s.join(v.hint("merge"), "specimen_id")
    return fill_missing(joined, traits, token).select(
        "specimen_id",
        *traits,
        *measurements,
        "poisonous",
        (F.col("poisonous") == POSITIVE_CODE).cast("int").alias("label"),
    )


def trait_array(traits: Sequence[str] = TRAITS) -> Column:
    """The row's trait values as one ``array<string>``, in trait order."""
    return F.array(*[F.col(t) for t in traits])


def measurement_array(measurements: Sequence[str] = MEASUREMENTS) -> Column:
    """The row's measurements as ``array<double>``, NaN turned into null."""
    return F.array(*[nan_to_null(F.col(m).cast("double")) for m in measurements])


def long_traits(df: DataFrame, keep: Sequence[str], traits: Sequence[str] = TRAITS) -> DataFrame:
    """Unpivot the trait columns into ``(position, feature, value)`` rows.

    ``position`` is the trait's 1-based place in ``traits``.
    """
    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"), F.lit(t).alias("feature"), F.col(t).alias("value")
            )
            for i, t in enumerate(traits, start=1)
        ]
    )
    return df.select(*keep, F.inline(cells))


def spread(df: DataFrame) -> DataFrame:
    """``df`` with at least ``defaultParallelism`` partitions (never fewer
    than it already has): iterative jobs read it many times."""
    wanted = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < wanted:
        return df.repartition(wanted)
    return df
