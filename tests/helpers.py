"""Small row builders and brute-force versions for the tests."""

from __future__ import annotations

import math
from collections import Counter

from tabclass.schema import MEASUREMENTS, SPECIMENS_SCHEMA, TRAITS, VERDICTS_SCHEMA

# Made-up hand-checkable rows: (row_id, odor, root, veil, size, target).
TINY = [
    (1, "n", "b", "p", 1.0, "e"),
    (2, "n", None, "p", 2.0, "e"),
    (3, "n", "b", "p", 3.0, "e"),
    (4, "n", "c", "p", 9.0, "p"),
    (5, "f", "b", "p", 7.0, "p"),
    (6, "f", None, "p", 8.0, "p"),
    (7, "f", "c", "p", 6.0, "p"),
    (8, "a", "b", "p", 4.0, "e"),
]
TINY_SCHEMA = "row_id long, odor string, root string, veil string, size double, target string"


def tiny_labelled(spark):
    """The tiny rows with null roots filled and a 0/1 label."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame(TINY, TINY_SCHEMA).fillna("faltante", subset=["odor", "root", "veil"])
    return df.select("*", (F.col("target") == "p").cast("int").alias("label"))


def entropy(pos: int, n: int) -> float:
    if n == 0:
        return 0.0
    p = pos / n
    return sum(-q * math.log2(q) for q in (p, 1 - p) if q > 0)


def gini(pos: int, n: int) -> float:
    if n == 0:
        return 0.0
    p = pos / n
    return 2 * p * (1 - p)


def misclassification(pos: int, n: int) -> float:
    return 0.0 if n == 0 else min(pos, n - pos) / n


def brute_tree(rows, n_traits, impurity, n_meas=0):
    """Brute-force tree grower over Python rows ``(values..., label)``.

    ``values`` holds ``n_traits`` strings then ``n_meas`` floats (None for
    missing). Returns ``{node_id: (is_leaf, position, value, threshold,
    gain, n, n_pos, prediction)}``.
    """
    out = {}

    def grow(node_id, subset):
        n = len(subset)
        pos = sum(r[-1] for r in subset)
        best = None
        if 0 < pos < n:
            base = impurity(pos, n)
            for p in range(n_traits + n_meas):
                if p < n_traits:
                    cands = sorted({r[p] for r in subset})
                    tests = [(v, None, lambda r, v=v, p=p: r[p] == v) for v in cands]
                else:
                    cands = sorted({r[p] for r in subset if r[p] is not None and not math.isnan(r[p])})
                    tests = [(None, t, lambda r, t=t, p=p: r[p] is not None and not math.isnan(r[p]) and r[p] >= t) for t in cands]
                for v, t, test in tests:
                    yes = [r for r in subset if test(r)]
                    nt = len(yes)
                    if nt == 0 or nt == n:
                        continue
                    pt = sum(r[-1] for r in yes)
                    share = nt / n
                    g = base - share * impurity(pt, nt) - (1 - share) * impurity(pos - pt, n - nt)
                    rg = round(g, 12)
                    if rg <= 0:
                        continue
                    key = (-rg, p, v if v is not None else "", t if t is not None else 0.0)
                    if best is None or key < best[0]:
                        best = (key, p, v, t, g, test)
        if best is None:
            out[node_id] = (True, None, None, None, None, n, pos, 1 if pos > n - pos else 0)
            return
        _, p, v, t, g, test = best
        out[node_id] = (False, p + 1, v, t, g, n, pos, None)
        grow(node_id + "T", [r for r in subset if test(r)])
        grow(node_id + "F", [r for r in subset if not test(r)])

    grow("r", rows)
    return out


def specimen_row(specimen_id, site="CST-0001", traits=None, measurements=(1.0, 2.0), notes=None):
    """A made-up specimen record; unspecified traits take the code 'x'."""
    import datetime

    values = dict.fromkeys(TRAITS, "x")
    values.update(traits or {})
    ts = datetime.datetime(2024, 10, 1, 12, 0, 0)
    return (specimen_id, site, ts, ts, *[values[t] for t in TRAITS], *measurements, notes)


def verdict_row(specimen_id, poisonous, lab="LAB-A"):
    import datetime

    return (specimen_id, poisonous, datetime.datetime(2024, 11, 1), lab)


def write_tables(spark, folder, specimens=None, verdicts=None, extra=None):
    """Write made-up rows as Parquet tables named like the specimen tables."""
    import os

    if specimens is not None:
        spark.createDataFrame(specimens, SPECIMENS_SCHEMA).write.parquet(os.path.join(folder, "specimens.parquet"))
    if verdicts is not None:
        spark.createDataFrame(verdicts, VERDICTS_SCHEMA).write.parquet(os.path.join(folder, "verdicts.parquet"))
    for name, df in (extra or {}).items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def counts(values) -> Counter:
    return Counter(values)


__all__ = ["MEASUREMENTS", "TRAITS"]
