"""Approximate summaries for tables too large for exact counting.

* Distinct values: HyperLogLog++ (``approx_count_distinct``), then an exact
  recount only for traits whose estimate is small, where exact counting is
  cheap and small counts must be right.
* Frequent values: Misra-Gries summaries with ``k`` counters, one per
  partition, merged as in Agarwal et al., *Mergeable Summaries* (PODS 2012).
  Every count is under-estimated by at most ``N / (k + 1)``.
* Quantiles: Greenwald-Khanna sketches (``percentile_approx``).
* Threshold search: candidate thresholds from approximate percentiles, then
  exact counts for just those candidates.
* Sampling: an independent, seeded keep/drop decision per row from a hash of
  its id, so the sample does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabclass.functions.impurity import entropy, gain
from tabclass.functions.literals import array_literal
from tabclass.functions.routing import nan_to_null
from tabclass.operators.prepare import long_traits
from tabclass.schema import TRAITS

# Traits whose estimated distinct count is at most this are recounted exactly.
EXACT_RECOUNT_BELOW = 1_000


def approx_cardinality(df: DataFrame, traits: Sequence[str] = TRAITS, rsd: float = 0.01) -> DataFrame:
    """``(feature, approx_unique)``: estimated distinct values per trait,
    exact wherever the estimate is at most ``EXACT_RECOUNT_BELOW``."""
    cells = long_traits(df, [], traits)
    estimate = cells.groupBy("position", "feature").agg(
        F.approx_count_distinct("value", rsd).alias("approx_unique")
    )
    small = [r["feature"] for r in estimate.where(F.col("approx_unique") <= EXACT_RECOUNT_BELOW).collect()]
    if not small:
        return estimate.select("feature", F.col("approx_unique").cast("long").alias("approx_unique"))
    exact = (
        cells.where(F.col("feature").isin(small))
        .select("feature", "value")
        .distinct()
        .groupBy("feature")
        .agg(F.count("*").alias("exact"))
    )
    return estimate.join(exact, "feature", "left").select(
        "feature", F.coalesce(F.col("exact"), F.col("approx_unique")).cast("long").alias("approx_unique")
    )


def _misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """One partition's Misra-Gries summary per feature, at most ``k``
    counters each. Counts are vectorised per batch; after adding a batch,
    a feature with more than ``k`` counters loses its ``(k+1)``-th largest
    count from every counter and keeps the positive ones."""
    summary: dict[str, pd.Series] = {}
    for batch in batches:
        counts = batch.groupby(["feature", "value"], dropna=False).size()
        for feature, part in counts.groupby(level=0):
            part = part.droplevel(0)
            merged = part if feature not in summary else summary[feature].add(part, fill_value=0)
            if len(merged) > k:
                cut = merged.nlargest(k + 1).iloc[-1]
                merged = merged[merged > cut] - cut
            summary[feature] = merged
    frames = [
        pd.DataFrame({"feature": feature, "value": s.index, "c": s.values.astype("int64")})
        for feature, s in summary.items()
        if len(s)
    ]
    if frames:
        yield pd.concat(frames, ignore_index=True)


def heavy_hitters(
    df: DataFrame, traits: Sequence[str] = TRAITS, k: int = 400, share: float = 0.05
) -> DataFrame:
    """``(feature, value, approx_n)`` for trait values holding about
    ``share`` of the rows or more.

    Summaries are built per partition and merged by a small shuffle keyed by
    ``(feature, value)``; a per-feature window then applies the merged
    summary's single decrement. Estimates ``c`` satisfy
    ``n - N/(k+1) <= c <= n``; a value is reported when ``c >= share * N``
    and its count is reported as ``c + N / (2(k+1))``.
    """
    n_rows = df.count()
    cells = long_traits(df, [], traits).select("feature", "value")
    summaries = cells.mapInPandas(lambda it: _misra_gries(it, k), "feature string, value string, c long")
    merged = summaries.groupBy("feature", "value").agg(F.sum("c").alias("c"))
    # The window sees at most k counters per partition for one trait.
    ranked = merged.select(
        "*", F.row_number().over(Window.partitionBy("feature").orderBy(F.col("c").desc(), "value")).alias("_r")
    )
    cut = ranked.where(F.col("_r") == k + 1).select("feature", F.col("c").alias("_cut"))
    pruned = ranked.join(cut, "feature", "left").select(
        "feature", "value", (F.col("c") - F.coalesce(F.col("_cut"), F.lit(0))).alias("c")
    )
    slack = n_rows / (2.0 * (k + 1))
    return pruned.where(F.col("c") >= F.lit(share * n_rows)).select(
        "feature", "value", F.round(F.col("c") + F.lit(slack)).cast("long").alias("approx_n")
    )


def measurement_quantiles(
    labelled: DataFrame,
    measurements: Sequence[str],
    probs: Sequence[float],
    accuracy: int = 10_000,
) -> DataFrame:
    """``(feature, label, q, value, n_used)``: approximate quantiles of every
    measurement per label, nulls and NaN ignored; the rank error is at most
    ``n / accuracy``."""
    cells = F.array(
        *[F.struct(F.lit(m).alias("feature"), nan_to_null(F.col(m).cast("double")).alias("x")) for m in measurements]
    )
    long = labelled.select("label", F.inline(cells)).where(F.col("x").isNotNull())
    agg = long.groupBy("feature", "label").agg(
        F.percentile_approx("x", list(probs), accuracy).alias("_v"), F.count("*").alias("n_used")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("_v").alias("value"))
    return agg.select("feature", "label", F.inline(pairs), "n_used").select(
        "feature", F.col("label").cast("int").alias("label"), "q", "value", "n_used"
    )


def approx_threshold_split(
    train: DataFrame, measurements: Sequence[str], candidates: int = 1_000, accuracy: int = 10_000
) -> DataFrame:
    """Best ``measurement >= t`` test per measurement among approximate
    percentile candidates, with exact counts and gain for the chosen ``t``.

    Rows are placed between consecutive candidates by a binary search
    (``Bucketizer``) and counted per bucket; running sums over the bucket
    counts give every candidate's exact counts.
    """
    from pyspark.ml.feature import Bucketizer

    totals = train.agg(F.count("*").alias("n"), F.sum("label").alias("n_pos")).first()
    n, n_pos = int(totals["n"]), int(totals["n_pos"] or 0)
    probs = [i / candidates for i in range(1, candidates)]
    out = []
    for m in measurements:
        x = nan_to_null(F.col(m).cast("double"))
        present = train.select(x.alias("x"), "label").where(F.col("x").isNotNull())
        cuts = present.agg(F.percentile_approx("x", probs, accuracy)).first()[0] or []
        cuts = sorted(set(float(c) for c in cuts))
        if not cuts:
            continue
        bucketed = Bucketizer(
            splits=[float("-inf"), *cuts, float("inf")], inputCol="x", outputCol="b"
        ).transform(present)
        per_bucket = bucketed.groupBy("b").agg(F.count("*").alias("c"), F.sum("label").alias("cp"))
        # Candidate j (0-based) is passed by rows in buckets j + 1 and above.
        down = Window.orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = per_bucket.select(
            (F.col("b") - 1).cast("int").alias("j"),
            F.sum("c").over(down).alias("n_true"),
            F.sum("cp").over(down).cast("long").alias("n_pos_true"),
        ).where(F.col("j") >= 0)
        cand = array_literal(cuts, "double")
        scored = cum.select(
            F.lit(m).alias("feature"),
            F.element_at(cand, F.col("j") + 1).alias("threshold"),
            "n_true",
            "n_pos_true",
            gain(entropy, F.lit(n), F.lit(n_pos), F.col("n_true"), F.col("n_pos_true")).alias("entropy_gain"),
        ).where((F.col("n_true") > 0) & (F.col("n_true") < n))
        best = scored.orderBy(F.col("entropy_gain").desc(), "threshold").limit(1)
        out.append(best)
    if not out:
        return train.sparkSession.createDataFrame(
            [], "feature string, threshold double, n_true bigint, n_pos_true bigint, entropy_gain double"
        )
    result = out[0]
    for other in out[1:]:
        result = result.unionByName(other)
    return result


def stratified_sample(
    df: DataFrame, fractions: dict[int, float], seed: int, row_id: str = "specimen_id", label: str = "label"
) -> DataFrame:
    """Keep each row independently with its label's fraction.

    The keep decision compares a seeded 64-bit hash of the row id, scaled to
    ``[0, 1)``, with the fraction: the same seed and rows give the same
    sample however the data is partitioned.
    """
    u = F.xxhash64(F.lit(seed), F.col(row_id)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    frac = None
    for c, f in fractions.items():
        frac = F.when(F.col(label) == c, F.lit(f)) if frac is None else frac.when(F.col(label) == c, F.lit(f))
    frac = F.lit(0.0) if frac is None else frac.otherwise(F.lit(0.0))
    return df.where(u < frac)
