"""How much each categorical column tells about every other."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabclass.functions.impurity import GAIN_DECIMALS, entropy_over, gini_over


def value_pairs(df: DataFrame, traits: Sequence[str]) -> DataFrame:
    """``i, j, a, b, n``: how often the traits at places ``i <= j`` have the values ``a`` and ``b``.

    Each batch of rows is counted at once, so a combination comes once a batch, not once a row.
    """
    names = ["i", "j", "a", "b", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if not rows.num_rows:
                continue
            columns = [c.dictionary_encode() for c in rows.columns]
            values = [c.dictionary for c in columns]
            # A null has the code after those of all values.
            codes = [c.indices.fill_null(len(v)).to_numpy().astype("i8") for c, v in zip(columns, values, strict=True)]
            found = []
            for i, first in enumerate(codes):
                for j, second in enumerate(codes[i:], i):
                    size = len(values[j]) + 1
                    both = first * size + second
                    if (len(values[i]) + 1) * size <= 4 * len(both):
                        n = np.bincount(both)
                        met = np.flatnonzero(n)
                        n = n[met]
                    else:
                        met, n = np.unique(both, return_counts=True)
                    a, b = met // size, met % size
                    known = (a < len(values[i])) & (b < len(values[j]))
                    places = [pa.array(np.full(known.sum(), at, "i4")) for at in (i, j)]
                    found.append([*places, values[i].take(pa.array(a[known])), values[j].take(pa.array(b[known])), pa.array(n[known].astype("i8"))])
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*found, strict=True)], names)

    return df.select(*[F.col(t).cast("string") for t in traits]).mapInArrow(count, "i int, j int, a string, b string, n long")


def trait_dependence(df: DataFrame, traits: Sequence[str]) -> DataFrame:
    """Impurity of every trait, and what is left of it knowing another trait.

    One row per ordered pair ``(target, given)`` of different traits. Rows are
    counted once per unordered pair and value combination, batch by batch; all
    later steps work on those counts. A null value takes part in
    no pair.
    """
    # Pairs of a trait with itself give the trait's own value counts.
    counts = value_pairs(df, traits).groupBy("i", "j", "a", "b").agg(F.sum("n").alias("n"))
    both_ways = counts.selectExpr(
        "inline(CASE WHEN i = j THEN array(struct(i AS target, j AS given, b AS value, n)) "
        "ELSE array(struct(i AS target, j AS given, b AS value, n), struct(j AS target, i AS given, a AS value, n)) END)"
    )
    groups = both_ways.groupBy("target", "given", "value").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.log2("n")).alias("n_log_n"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("n_squared"),
    )
    n = F.col("n")
    measured = groups.groupBy("target", "given").agg(
        F.count("*").alias("n_values"),
        entropy_over(n).alias("entropy"),
        gini_over(n).alias("gini"),
        # Mean impurity of the target within the groups of equal given value.
        (F.sum(n * F.log2(n) - F.col("n_log_n")) / F.sum(n)).alias("entropy_left"),
        (1 - F.sum(F.col("n_squared") / n) / F.sum(n)).alias("gini_left"),
    )
    # One row per pair of traits: a window takes the trait's own figures, where a join would count all rows again.
    of_target = Window.partitionBy("target")
    own = [F.max(F.when(F.expr("target = given"), F.col(c))).over(of_target).alias(c) for c in ("n_values", "entropy", "gini")]
    names = F.array(*[F.lit(t) for t in traits])

    def gained(name: str):
        # Adding 0 turns a rounded -0.0 into 0.0.
        return (F.round(F.col(name) - F.col(f"{name}_left"), GAIN_DECIMALS) + F.lit(0.0)).alias(f"{name}_gain")

    return (
        measured.select("target", "given", "entropy_left", "gini_left", *own)
        .where("target <> given")
        .select(
            F.get(names, F.col("target")).alias("target"),
            F.get(names, F.col("given")).alias("given"),
            "n_values",
            "entropy",
            "gini",
            gained("entropy"),
            gained("gini"),
        )
    )
