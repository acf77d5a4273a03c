"""Impurity of a binary label, as Column functions of class counts.

An impurity is any function ``(n_pos, n) -> Column`` of the positive count
and the total count of a set of rows. Keeping it a Column function (not a
Python callback) lets Catalyst inline it into the aggregation plan, so a
custom impurity costs the same as a built-in one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Impurity = Callable[[Column, Column], Column]


def _share(n_pos: Column, n: Column) -> Column:
    return n_pos.cast("double") / n.cast("double")


def _plogp(p: Column) -> Column:
    # 0 * log(0) is taken as 0; Spark's log2(0) is null, so guard explicitly.
    return F.when(p > 0, -p * F.log2(p)).otherwise(F.lit(0.0))


def entropy(n_pos: Column, n: Column) -> Column:
    """Base-2 entropy of the label; 0 for an empty set."""
    p = _share(n_pos, n)
    return F.when(n > 0, _plogp(p) + _plogp(1 - p)).otherwise(F.lit(0.0))


def gini(n_pos: Column, n: Column) -> Column:
    """Gini impurity ``sum p * (1 - p)`` over both labels; 0 for an empty set."""
    p = _share(n_pos, n)
    return F.when(n > 0, 2 * p * (1 - p)).otherwise(F.lit(0.0))


def misclassification(n_pos: Column, n: Column) -> Column:
    """Share of the minority label; 0 for an empty set."""
    return F.when(n > 0, F.least(n_pos, n - n_pos).cast("double") / n.cast("double")).otherwise(
        F.lit(0.0)
    )


def entropy_over(n: Column) -> Column:
    """Aggregate: base-2 entropy of any number of classes, from one row count
    ``n`` per class."""
    total = F.sum(n).cast("double")
    # A single class leaves rounding noise in this form, so it is named apart.
    spread = F.log2(total) - F.sum(n * F.log2(n)) / total
    return F.when(F.count(n) > 1, spread).otherwise(F.lit(0.0))


def gini_over(n: Column) -> Column:
    """Aggregate: Gini impurity of any number of classes, from one row count
    ``n`` per class."""
    total = F.sum(n).cast("double")
    return 1 - F.sum(n.cast("double") * n) / (total * total)


CRITERIA: dict[str, Impurity] = {"entropy": entropy, "gini": gini}


def gain(
    impurity: Impurity,
    n: Column,
    n_pos: Column,
    n_true: Column,
    n_pos_true: Column,
) -> Column:
    """Impurity decrease ``I(all) - p I(true) - (1 - p) I(false)``.

    ``p`` is the share of rows passing the test; an empty side weighs 0.
    """
    n_false = n - n_true
    n_pos_false = n_pos - n_pos_true
    p = n_true.cast("double") / n.cast("double")
    return (
        impurity(n_pos, n)
        - p * impurity(n_pos_true, n_true)
        - (1 - p) * impurity(n_pos_false, n_false)
    )


# Gains are compared after rounding to this many decimals, so that mirrored
# tests whose gains differ only in the last bit tie and the order rule decides.
GAIN_DECIMALS = 12
