"""One-hot vocabulary and sparse encoding.

A row's encoding is the sorted list of its active column numbers
(``indices``), never a dense vector: 22 integers per row whatever the width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.functions.literals import map_literal
from tabclass.operators.numbering import number_in_order
from tabclass.operators.prepare import long_traits
from tabclass.schema import TRAITS


def onehot_vocabulary(train: DataFrame, traits: Sequence[str] = TRAITS) -> DataFrame:
    """``(idx, feature, value, name)`` for every trait value seen in
    ``train``, numbered by trait position, then value in code-point order.
    No level is dropped."""
    distinct = long_traits(train, [], traits).select("position", "feature", "value").distinct()
    return number_in_order(distinct, ["position", "value"], "idx").select(
        F.col("idx").cast("int").alias("idx"),
        "feature",
        "value",
        F.concat_ws("_", "feature", "value").alias("name"),
    )


def collect_vocabulary(vocabulary: DataFrame) -> list[tuple[int, str, str, str]]:
    """The vocabulary on the driver, for literal lookups and weight names.

    It is as wide as the model, whose weights are there too.
    """
    return sorted((r["idx"], r["feature"], r["value"], r["name"]) for r in vocabulary.collect())


def indices_column(vocab: list[tuple[int, str, str, str]], traits: Sequence[str] = TRAITS) -> F.Column:
    """Sorted active column numbers of a row, looked up in per-trait maps.

    A value missing from the vocabulary contributes nothing.
    """
    by_trait: dict[str, list[tuple[str, int]]] = {t: [] for t in traits}
    for idx, feature, value, _ in sorted(vocab):
        if feature in by_trait:
            by_trait[feature].append((value, idx))
    # A trait's columns are numbered together, so looking the traits up in that order needs no sort.
    known = sorted((pairs[0][1], t) for t, pairs in by_trait.items() if pairs)
    looked_up = [F.try_element_at(map_literal(by_trait[t], "string", "int"), F.col(t)) for _, t in known]
    if not looked_up:
        return F.array().cast("array<int>")
    return F.filter(F.array(*looked_up), lambda x: x.isNotNull())


def onehot_encode(
    df: DataFrame,
    vocabulary: DataFrame,
    keep: Sequence[str],
    traits: Sequence[str] = TRAITS,
) -> DataFrame:
    """``keep`` columns plus ``indices`` for every row of ``df``: a projection, no shuffle."""
    return df.select(*keep, indices_column(collect_vocabulary(vocabulary), traits).alias("indices"))


def unseen_categories(
    split_df: DataFrame, traits: Sequence[str] = TRAITS, parts: Sequence[str] = ("val", "test")
) -> DataFrame:
    """Trait values met in ``parts`` but in no training row, with the rows
    of each part holding them."""
    long = long_traits(split_df, ["split"], traits)
    seen = long.where(F.col("split") == "train").select("feature", "value").distinct()
    other = (
        long.where(F.col("split").isin(*parts))
        .groupBy("split", "feature", "value")
        .agg(F.count("*").alias("n"))
    )
    return other.join(seen, ["feature", "value"], "left_anti").select("split", "feature", "value", "n")
