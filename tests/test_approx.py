from __future__ import annotations

import math
import random
from collections import Counter

from tabclass.operators import approx


def test_cardinality_is_exact_for_small_domains(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("abcdefg"), str(rnd.randint(0, 5000))) for _ in range(20000)]
    df = spark.createDataFrame(rows, "small string, big string")
    got = {r["feature"]: r["approx_unique"] for r in approx.approx_cardinality(df, ["small", "big"]).collect()}
    assert got["small"] == len({r[0] for r in rows})
    exact_big = len({r[1] for r in rows})
    assert abs(got["big"] - exact_big) <= 0.05 * exact_big


def test_heavy_hitters_meet_their_bounds(spark):
    rnd = random.Random(5)
    # A skewed made-up trait: a few heavy values and a long tail.
    values = ["h1"] * 3000 + ["h2"] * 1200 + ["edge"] * 560 + ["low"] * 440
    values += [f"t{rnd.randint(0, 3000)}" for _ in range(4800)]
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "t string").repartition(6)
    n = len(values)
    exact = Counter(values)
    got = {r["value"]: r["approx_n"] for r in approx.heavy_hitters(df, ["t"], k=400).collect()}
    for value, c in exact.items():
        if c >= 0.055 * n:
            assert value in got
        if c < 0.045 * n:
            assert value not in got
    for value, c in got.items():
        assert abs(c - exact[value]) <= 0.005 * n


def test_quantile_ranks_within_tolerance(spark):
    rnd = random.Random(9)
    rows = [(rnd.randint(0, 1), rnd.random() * 20 if rnd.random() > 0.05 else float("nan")) for _ in range(5000)]
    df = spark.createDataFrame(rows, "label int, m double")
    out = approx.measurement_quantiles(df, ["m"], [0.1, 0.5, 0.9]).collect()
    for r in out:
        xs = sorted(x for lab, x in rows if lab == r["label"] and not math.isnan(x))
        assert r["n_used"] == len(xs)
        rank = sum(1 for x in xs if x <= r["value"])
        assert abs(rank - r["q"] * len(xs)) <= 0.01 * len(xs) + 1


def test_sample_is_seeded_and_near_its_fraction(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(20000)], "specimen_id long, label int")
    a = approx.stratified_sample(df, {0: 0.1, 1: 0.3}, 42)
    b = approx.stratified_sample(df.repartition(5), {0: 0.1, 1: 0.3}, 42)
    ids = sorted(r[0] for r in a.select("specimen_id").collect())
    assert ids == sorted(r[0] for r in b.select("specimen_id").collect())
    per = {r["label"]: r["count"] for r in a.groupBy("label").count().collect()}
    for label, f in ((0, 0.1), (1, 0.3)):
        assert abs(per[label] - f * 10000) <= 4 * math.sqrt(10000 * f * (1 - f))


def test_threshold_candidates_are_near_best(spark):
    rnd = random.Random(4)
    rows = []
    for _ in range(1500):
        x = rnd.random() * 10
        rows.append((x if rnd.random() > 0.03 else None, int(x > 6.3) if rnd.random() > 0.1 else int(x <= 6.3)))
    df = spark.createDataFrame(rows, "m double, label int")
    best = approx.approx_threshold_split(df, ["m"]).first()
    n, pos = len(rows), sum(r[1] for r in rows)

    def h(k, m):
        if m == 0 or k in (0, m):
            return 0.0
        p = k / m
        return -p * math.log2(p) - (1 - p) * math.log2(1 - p)

    def g(t):
        yes = [lab for x, lab in rows if x is not None and x >= t]
        nt, pt = len(yes), sum(yes)
        return h(pos, n) - nt / n * h(pt, nt) - (1 - nt / n) * h(pos - pt, n - nt), nt, pt

    scored = [g(x) for x in {x for x, _ in rows if x is not None}]
    top = max(s[0] for s in scored if 0 < s[1] < n)
    exact_gain, nt, pt = g(best["threshold"])
    assert (best["n_true"], best["n_pos_true"]) == (nt, pt)
    assert abs(best["entropy_gain"] - exact_gain) < 1e-9
    assert best["entropy_gain"] >= top - 0.01
