"""Label impurity and the gain of candidate tests.

Every gain is a function of four counts: rows at the node, positives at the
node, rows passing the test and positives passing it. So one shuffle of
partial counts per ``(node, feature, value)`` scores every candidate test at
once, however many rows there are; the rows themselves never move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabclass.functions.impurity import CRITERIA, GAIN_DECIMALS, Impurity, entropy, gain, gini
from tabclass.operators.prepare import long_traits, measurement_array
from tabclass.schema import MEASUREMENTS, TRAITS


def label_impurity(
    df: DataFrame, part_col: str, all_name: str = "all", parts: Sequence[str] = ()
) -> DataFrame:
    """``(part, n, n_pos, entropy, gini)`` for each value of ``part_col`` plus
    ``all_name`` for every row; listed ``parts`` appear even when empty."""
    by_part = df.groupBy(F.col(part_col).alias("part")).agg(
        F.count("*").alias("n"), F.sum("label").alias("n_pos")
    )
    # The overall row is the sum of the per-part rows: no second scan.
    overall = by_part.agg(F.sum("n").alias("n"), F.sum("n_pos").alias("n_pos")).select(
        F.lit(all_name).alias("part"), "n", "n_pos"
    )
    counts = by_part.unionByName(overall)
    if parts:
        wanted = df.sparkSession.createDataFrame([(p,) for p in [*parts, all_name]], "part string")
        counts = wanted.join(counts, "part", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    n_pos = F.coalesce(F.col("n_pos"), F.lit(0)).cast("long")
    return counts.select(
        "part",
        n.alias("n"),
        n_pos.alias("n_pos"),
        entropy(n_pos, n).alias("entropy"),
        gini(n_pos, n).alias("gini"),
    )


def trait_counts(
    df: DataFrame, traits: Sequence[str] = TRAITS, keys: Sequence[str] = ()
) -> DataFrame:
    """Rows and positives per ``(*keys, position, feature, value)``."""
    return (
        long_traits(df, [*keys, "label"], traits)
        .groupBy(*keys, "position", "feature", "value")
        .agg(F.count("*").alias("n_true"), F.sum("label").cast("long").alias("n_pos_true"))
    )


def _with_gains(
    counts: DataFrame, criteria: dict[str, Impurity], n: str = "n", n_pos: str = "n_pos"
) -> DataFrame:
    n_c, np_c = F.col(n), F.col(n_pos)
    nt, npt = F.col("n_true"), F.col("n_pos_true")
    gains = [gain(fn, n_c, np_c, nt, npt).alias(f"{name}_gain") for name, fn in criteria.items()]
    return counts.select(
        "*",
        (n_c - nt).alias("n_false"),
        (np_c - npt).alias("n_pos_false"),
        *gains,
        ((nt > 0) & (nt < n_c)).alias("valid"),
    )


def split_gains(
    train: DataFrame,
    traits: Sequence[str] = TRAITS,
    criteria: dict[str, Impurity] | None = None,
) -> DataFrame:
    """Entropy and Gini gain of every ``trait == value`` test on ``train``.

    The node totals are the sums over any one trait's values (every row holds
    exactly one value per filled trait), taken by a window over the small
    count table rather than by another scan of the rows.
    """
    criteria = criteria or CRITERIA
    counts = trait_counts(train, traits)
    per_trait = Window.partitionBy("position")
    counts = counts.select(
        "*",
        F.sum("n_true").over(per_trait).alias("n"),
        F.sum("n_pos_true").over(per_trait).alias("n_pos"),
    )
    return _with_gains(counts, criteria).select(
        "feature",
        "value",
        "position",
        "n_true",
        "n_pos_true",
        "n_false",
        "n_pos_false",
        *[f"{name}_gain" for name in criteria],
        "valid",
    )


def range_bounds(df: DataFrame, values: str, width: int, ranges: int = 64) -> list[list[float]]:
    """For each of the ``width`` places of the array column ``values``, the
    cut points of ranges holding about equally many rows."""
    names = [f"v{i}" for i in range(width)]
    columns = df.select(*[F.get(values, F.lit(i)).alias(name) for i, name in enumerate(names)])
    found = columns.approxQuantile(names, [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    return [sorted(set(cuts)) for cuts in found]


def nested_array(bounds: list[list[float]]) -> Column:
    """The cut points of ``range_bounds`` as an ``array<array<double>>``."""
    return F.array(*[F.array(*[F.lit(b) for b in cuts]).cast("array<double>") for cuts in bounds])


def running_from_top(counts: DataFrame, keys: Sequence[str], value: str, bounds: Column) -> DataFrame:
    """Add ``n_true`` and ``n_pos_true``: the sums of ``n_at`` and ``n_pos_at``
    over the rows of the same ``keys`` whose ``value`` is at least the row's own.

    ``bounds`` (an array of cut points) divides the values into ranges. Sums run
    within each range and start from the totals of the ranges above, so the
    values of one key are spread over as many tasks as there are ranges.
    """
    ranged = counts.withColumn("_range", F.size(F.filter(bounds, lambda b: b <= F.col(value))))
    above = (
        Window.partitionBy(*keys).orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = ranged.groupBy(*keys, "_range").agg(F.sum("n_at").alias("_n_at"), F.sum("n_pos_at").alias("_pos_at"))
    offsets = totals.select(
        *keys,
        "_range",
        F.coalesce(F.sum("_n_at").over(above), F.lit(0)).alias("_n_above"),
        F.coalesce(F.sum("_pos_at").over(above), F.lit(0)).alias("_pos_above"),
    )
    down = (
        Window.partitionBy(*keys, "_range")
        .orderBy(F.col(value).desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        ranged.join(offsets, [*keys, "_range"])
        .withColumn("n_true", F.sum("n_at").over(down) + F.col("_n_above"))
        .withColumn("n_pos_true", F.sum("n_pos_at").over(down) + F.col("_pos_above"))
        .drop("_range", "_n_above", "_pos_above", "n_at", "n_pos_at")
    )


def threshold_counts(
    df: DataFrame, measurements: Sequence[str] = MEASUREMENTS, keys: Sequence[str] = ()
) -> DataFrame:
    """For every observed value ``t`` of each measurement: rows and positives
    with measurement at least ``t`` (null and NaN never pass).

    Counts per distinct value are aggregated first; the running sums then run
    over that small table, from the largest value down, range by range.
    """
    per_value = (
        df.select(*keys, "label", measurement_array(measurements).alias("_meas"))
        .select(*keys, "label", F.posexplode("_meas").alias("_at", "threshold"))
        .where(F.col("threshold").isNotNull())
        .groupBy(*keys, "_at", "threshold")
        .agg(F.count("*").alias("n_at"), F.sum("label").cast("long").alias("n_pos_at"))
    )
    bounds = range_bounds(df.select(measurement_array(measurements).alias("_meas")), "_meas", len(measurements))
    names = F.array(*[F.lit(m) for m in measurements])
    return running_from_top(per_value, [*keys, "_at"], "threshold", F.get(nested_array(bounds), F.col("_at"))).select(
        *keys, F.get(names, F.col("_at")).alias("feature"), "threshold", "n_true", "n_pos_true"
    )


def threshold_gains(
    train: DataFrame,
    measurements: Sequence[str] = MEASUREMENTS,
    criteria: dict[str, Impurity] | None = None,
) -> DataFrame:
    """Entropy and Gini gain of every ``measurement >= t`` test on ``train``,
    ``t`` each observed non-null, non-NaN value."""
    criteria = criteria or CRITERIA
    # Node totals include rows whose measurement is missing, so they come
    # from one small aggregate whose two numbers enter the plan as literals.
    totals = train.agg(F.count("*").alias("n"), F.sum("label").alias("n_pos")).first()
    counts = threshold_counts(train, measurements).select(
        "*",
        F.lit(int(totals["n"])).cast("long").alias("n"),
        F.lit(int(totals["n_pos"] or 0)).cast("long").alias("n_pos"),
    )
    return _with_gains(counts, criteria).select(
        "feature",
        "threshold",
        "n_true",
        "n_pos_true",
        "n_false",
        "n_pos_false",
        *[f"{name}_gain" for name in criteria],
        "valid",
    )


def rounded(c: str) -> F.Column:
    return F.round(F.col(c), GAIN_DECIMALS)


def best_split(gains: DataFrame, criteria: Sequence[str] = ("entropy", "gini")) -> DataFrame:
    """Best valid test per criterion: highest rounded gain above 0, then the
    earlier trait, then the smaller value."""
    per_criterion = []
    for name in criteria:
        g = f"{name}_gain"
        best = (
            gains.where(F.col("valid") & (rounded(g) > 0))
            .select(
                F.lit(name).alias("criterion"),
                "feature",
                "value",
                F.col(g).alias("gain"),
                rounded(g).alias("_rg"),
                "position",
            )
            .orderBy(F.col("_rg").desc(), "position", "value")
            .limit(1)
        )
        per_criterion.append(best.drop("_rg", "position"))
    out = per_criterion[0]
    for other in per_criterion[1:]:
        out = out.unionByName(other)
    return out


def best_single_rule(labelled: DataFrame, traits: Sequence[str] = TRAITS) -> DataFrame:
    """The single ``trait == value`` test with the highest entropy gain over
    all labelled rows: one row, or none when no test is valid."""
    gains = split_gains(labelled, traits, {"entropy": entropy})
    return (
        gains.where(F.col("valid") & (rounded("entropy_gain") > 0))
        .orderBy(rounded("entropy_gain").desc(), "position", "value")
        .limit(1)
        .select(
            "feature",
            "value",
            F.col("entropy_gain").alias("gain"),
            "n_true",
            "n_pos_true",
            "n_false",
            "n_pos_false",
        )
    )
