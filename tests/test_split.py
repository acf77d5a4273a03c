from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tabclass.operators import split


def test_quotas_reproduce_published_sizes():
    counts = {0: 4208, 1: 3916}
    test = split.quotas(counts, 15, 100)
    assert test == {0: 631, 1: 588}
    rest = {c: counts[c] - test[c] for c in counts}
    val = split.quotas(rest, 15, 85)
    assert sum(val.values()) == 1219
    assert sum(rest.values()) - sum(val.values()) == 5686


def test_quotas_leftover_goes_to_largest_remainder_then_smaller_label():
    assert split.quotas({0: 1, 1: 1}, 50, 100) == {0: 1, 1: 0}
    assert split.quotas({0: 0, 1: 0}, 15, 100) == {0: 0, 1: 0}


def _ids(spark, n_neg, n_pos):
    rows = [(i, 0) for i in range(n_neg)] + [(n_neg + i, 1) for i in range(n_pos)]
    return spark.createDataFrame(rows, "specimen_id long, label int")


def test_split_sizes_exact_and_stable_under_repartition(spark):
    df = _ids(spark, 4208, 3916)
    a = split.stratified_split(df)
    sizes = {(r["split"], r["label"]): r["count"] for r in a.groupBy("split", "label").count().collect()}
    assert sizes[("test", 0)] == 631 and sizes[("test", 1)] == 588
    assert sum(v for (s, _), v in sizes.items() if s == "val") == 1219
    assert sum(v for (s, _), v in sizes.items() if s == "train") == 5686
    b = split.stratified_split(df.repartition(7, "label").orderBy(F.rand(3)))
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())


def test_split_matches_whole_class_ranking(spark):
    # The bucketed ranking must equal a plain rank of each whole class.
    df = _ids(spark, 900, 700)
    counts = {0: 900, 1: 700}
    q_test = split.quotas(counts, 15, 100)
    q_val = split.quotas({c: counts[c] - q_test[c] for c in counts}, 15, 85)
    h = split.split_hash(F.col("specimen_id"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy(h, "specimen_id"))
    ranked = df.select("specimen_id", "label", rank.alias("rk")).collect()
    want = {}
    for r in ranked:
        qt, qv = q_test[r["label"]], q_val[r["label"]]
        want[r["specimen_id"]] = "test" if r["rk"] <= qt else ("val" if r["rk"] <= qt + qv else "train")
    got = {r["specimen_id"]: r["split"] for r in split.stratified_split(df).collect()}
    assert got == want
    # Coarse buckets straddle the cut points more often; the result is the same.
    coarse = split.assign_parts(df, [("test", q_test), ("val", q_val)], "train", hex_digits=1)
    assert {r["specimen_id"]: r["split"] for r in coarse.collect()} == want


def test_rows_find_their_part_without_a_join(spark):
    plan = split.stratified_split(_ids(spark, 90, 70))._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Join", "Exchange", "Window", "Union"))


def test_holdout_is_disjoint_and_complete(spark):
    df = _ids(spark, 50, 31)
    out = split.stratified_holdout(df).collect()
    assert len(out) == 81 and len({r["specimen_id"] for r in out}) == 81
    assert sum(r["split"] == "test" for r in out) == 13


def test_partitions_by_category_and_threshold(spark):
    rows = [(1, "n", 6.0), (2, "N", 7.0), (3, None, float("nan")), (4, "n ", None), (5, "n", 5.9)]
    df = spark.createDataFrame(rows, "specimen_id long, odor string, cap_diameter double")
    cat = {r["specimen_id"]: r["branch"] for r in split.partition_by_category(df, "odor", "n").collect()}
    assert cat == {1: True, 2: False, 3: False, 4: False, 5: True}
    thr = {r["specimen_id"]: r["branch"] for r in split.partition_by_threshold(df, "cap_diameter", 6.0).collect()}
    assert thr == {1: True, 2: True, 3: False, 4: False, 5: False}
