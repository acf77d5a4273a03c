"""Published linear weight sets: scoring and weight rankings.

A weight set maps ``(trait, value)`` pairs to weights, plus an intercept
(``idx = -1``). Scoring looks every trait value up in one map literal per
trait whose entries hold the weights of all models, so each specimen gets
all its scores in one projection. Published sets do not grow with the specimens;
``weight_set_scoring_by_join`` is for generated ones that no single machine holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabclass.functions.literals import array_literal, array_sql, map_sql
from tabclass.functions.routing import quote
from tabclass.functions.ratios import sigmoid
from tabclass.operators.prepare import long_traits
from tabclass.schema import TRAITS


def _score_columns(z) -> list:
    p = sigmoid(z)
    return [z.alias("z"), p.alias("probability"), (p > F.lit(0.5)).cast("int").alias("prediction")]


def collect_weight_sets(
    weight_sets: DataFrame, model_ids: Sequence[int] | None = None, traits: Sequence[str] = TRAITS
) -> tuple[list[int], list[float], dict[str, dict[str, list[float]]]]:
    """Model ids, intercepts and per-trait ``value -> weights by model``
    maps."""
    ws = weight_sets if model_ids is None else weight_sets.where(F.col("model_id").isin(list(model_ids)))
    rows = ws.collect()
    models = sorted({r["model_id"] for r in rows})
    slot = {m: k for k, m in enumerate(models)}
    intercept = [0.0] * len(models)
    per_trait: dict[str, dict[str, list[float]]] = {t: {} for t in traits}
    for r in rows:
        k = slot[r["model_id"]]
        if r["idx"] == -1:
            intercept[k] = float(r["weight"])
        elif r["feature"] in per_trait and r["value"] is not None:
            per_trait[r["feature"]].setdefault(r["value"], [0.0] * len(models))[k] = float(r["weight"])
    return models, intercept, per_trait


def model_scores(
    models: list[int],
    intercept: list[float],
    per_trait: dict[str, dict[str, list[float]]],
    traits: Sequence[str] = TRAITS,
) -> Column:
    """``array<struct<model_id, z>>``: the row's linear score under every
    model, in model order.

    Each trait value is looked up once, in a map whose entries hold that
    value's weight in every model; the per-trait weight arrays are then added
    element-wise, in trait order, onto the intercepts.
    """
    zeros = array_sql([0.0] * len(models), "double")
    lookups = [
        f"coalesce(try_element_at({map_sql(per_trait[t].items(), 'string', 'array<double>')}, {quote(t)}), {zeros})"
        for t in traits
        if per_trait.get(t)
    ]
    start = array_sql(intercept, "double")
    if lookups:
        z = f"aggregate(array({', '.join(lookups)}), {start}, (_acc, _w) -> zip_with(_acc, _w, (_a, _b) -> _a + _b))"
    else:
        z = start
    ids = array_sql(models, "bigint")
    return F.expr(f"zip_with({ids}, {z}, (_m, _z) -> named_struct('model_id', _m, 'z', _z))")


def weight_set_scoring(
    specimens: DataFrame,
    weight_sets: DataFrame,
    model_ids: Sequence[int] | None = None,
    traits: Sequence[str] = TRAITS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``(model_id, specimen_id, *keep, z, probability, prediction)`` for
    every model and row of ``specimens``. Values match weights exactly as
    stored; a null or unknown value adds nothing."""
    collected = collect_weight_sets(weight_sets, model_ids, traits)
    scored = specimens.select("specimen_id", *keep, F.inline(model_scores(*collected, traits)))
    return scored.select("model_id", "specimen_id", *keep, *_score_columns(F.col("z")))


def weight_set_scoring_by_join(
    specimens: DataFrame, weight_sets: DataFrame, traits: Sequence[str] = TRAITS
) -> DataFrame:
    """``weight_set_scoring`` with the weights as a table throughout."""
    models = sorted(r[0] for r in weight_sets.select("model_id").distinct().collect())
    terms = weight_sets.where(F.col("idx") >= 0).select("model_id", "feature", "value", "weight")
    hits = (
        long_traits(specimens, ["specimen_id"], traits)
        .join(terms, ["feature", "value"])
        .groupBy("model_id", "specimen_id")
        .agg(F.sum("weight").alias("_sum"))
    )
    intercepts = weight_sets.where(F.col("idx") == -1).select("model_id", F.col("weight").alias("_b"))
    pairs = specimens.select(F.explode(array_literal(models, "bigint")).alias("model_id"), "specimen_id")
    z = F.coalesce(F.col("_b"), F.lit(0.0)) + F.coalesce(F.col("_sum"), F.lit(0.0))
    return (
        pairs.join(hits, ["model_id", "specimen_id"], "left")
        .join(intercepts, "model_id", "left")
        .select("model_id", "specimen_id", *_score_columns(z))
    )


def named_weights(weight_sets: DataFrame) -> DataFrame:
    """Weight rows without the intercept, named ``feature_value``; the name
    is null when the row lacks its trait or code."""
    return weight_sets.where(F.col("idx") != -1).select(
        "model_id", "idx", F.concat("feature", F.lit("_"), "value").alias("name"), "weight"
    )


def ranked_weights(weight_sets: DataFrame) -> DataFrame:
    """Every weight ranked from the most negative (rank 1), ties by idx."""
    order = Window.partitionBy("model_id").orderBy("weight", "idx")
    return named_weights(weight_sets).select(
        "model_id", "idx", "name", "weight", F.row_number().over(order).cast("int").alias("rank")
    )


def top_signed_weights(weight_sets: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest and ``k`` lowest weights of each model."""
    named = named_weights(weight_sets)
    high = Window.partitionBy("model_id").orderBy(F.col("weight").desc(), "idx")
    low = Window.partitionBy("model_id").orderBy(F.col("weight"), "idx")
    ranked = named.select(
        "*",
        F.row_number().over(high).alias("_hi"),
        F.row_number().over(low).alias("_lo"),
    )
    highest = ranked.where(F.col("_hi") <= k).select(
        "model_id", F.lit("highest").alias("direction"), F.col("_hi").cast("int").alias("rank"), "idx", "name", "weight"
    )
    lowest = ranked.where(F.col("_lo") <= k).select(
        "model_id", F.lit("lowest").alias("direction"), F.col("_lo").cast("int").alias("rank"), "idx", "name", "weight"
    )
    return highest.unionByName(lowest)


def top_abs_weights(weight_sets: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` largest weights by magnitude, with the class they favour
    (a zero weight counts as edible)."""
    order = Window.partitionBy("model_id").orderBy(F.abs("weight").desc(), "idx")
    return (
        named_weights(weight_sets)
        .select("*", F.row_number().over(order).cast("int").alias("rank"))
        .where(F.col("rank") <= k)
        .select(
            "model_id",
            "rank",
            "idx",
            "name",
            "weight",
            F.when(F.col("weight") > 0, F.lit("poisonous")).otherwise(F.lit("edible")).alias("push"),
        )
    )


def rank_fitted_weights(weights: DataFrame) -> DataFrame:
    """Rank a fitted weight table ``(idx, name, weight)``, its intercept left out.

    ``rank`` counts from the lowest weight, ``high_rank`` from the highest and
    ``abs_rank`` from the largest magnitude. Weights are compared to 9 decimals;
    ties go to the smaller ``idx``. The table is as small as the model.
    """
    weight = F.round("weight", 9)
    places = {"rank": weight.asc(), "high_rank": weight.desc(), "abs_rank": F.abs(weight).desc()}
    return weights.where(F.col("idx") >= 0).select(
        "idx",
        "name",
        "weight",
        *[F.row_number().over(Window.orderBy(order, "idx")).cast("int").alias(name) for name, order in places.items()],
        F.when(F.col("weight") > 0, F.lit("poisonous")).otherwise(F.lit("edible")).alias("push"),
    )
