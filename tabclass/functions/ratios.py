"""Ratios and classification metrics with guarded denominators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def metric_columns(tp: str = "tp", fp: str = "fp", fn: str = "fn", tn: str = "tn") -> list[Column]:
    """accuracy, precision, recall and f1 of the positive class from counts."""
    tp_, fp_, fn_, tn_ = (F.col(c) for c in (tp, fp, fn, tn))
    return [
        safe_ratio(tp_ + tn_, tp_ + fp_ + fn_ + tn_).alias("accuracy"),
        safe_ratio(tp_, tp_ + fp_).alias("precision"),
        safe_ratio(tp_, tp_ + fn_).alias("recall"),
        safe_ratio(2 * tp_, 2 * tp_ + fp_ + fn_).alias("f1"),
    ]


def confusion_counts(label: Column, prediction: Column) -> list[Column]:
    """Aggregates tp, fp, fn and tn of binary predictions against labels."""
    return [
        F.count_if((label == 1) & (prediction == 1)).alias("tp"),
        F.count_if((label == 0) & (prediction == 1)).alias("fp"),
        F.count_if((label == 1) & (prediction == 0)).alias("fn"),
        F.count_if((label == 0) & (prediction == 0)).alias("tn"),
    ]


def sigmoid(z: Column) -> Column:
    """Logistic function ``1 / (1 + exp(-z))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
