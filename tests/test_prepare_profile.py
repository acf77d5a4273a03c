from __future__ import annotations

import math

import pytest

from tabclass.operators import prepare, profile
from tabclass.plans import inputs
from tabclass.schema import SPECIMENS_SCHEMA, TRAITS

from helpers import specimen_row, verdict_row, write_tables


def test_fill_missing_keeps_values_and_is_idempotent(spark):
    # Made-up rows: odd codes must survive the fill untouched.
    rows = [(1, None, "N"), (2, "n ", None), (3, "ｎ", "?")]
    df = spark.createDataFrame(rows, "specimen_id long, a string, b string")
    once = prepare.fill_missing(df, ["a", "b"])
    twice = prepare.fill_missing(once, ["a", "b"])
    got = sorted(tuple(r) for r in once.collect())
    assert got == [(1, "faltante", "N"), (2, "n ", "faltante"), (3, "ｎ", "?")]
    assert sorted(tuple(r) for r in twice.collect()) == got


def test_positive_class_rules(spark):
    abc = spark.createDataFrame([(1, "a"), (2, "c"), (3, "b"), (4, None)], "specimen_id long, poisonous string")
    assert prepare.positive_class(abc) == "c"
    ep = spark.createDataFrame([(1, "p"), (2, "z"), (3, None)], "specimen_id long, poisonous string")
    assert prepare.positive_class(ep) == "p"
    out = {r["specimen_id"]: (r["label"], r["class_name"]) for r in prepare.encode_target(abc).collect()}
    assert out == {1: (0, "Comestible"), 2: (1, "Venenoso"), 3: (0, "Comestible"), 4: (None, None)}


def test_labelled_set_counts_each_specimen_once(spark, scratch):
    specimens = [
        specimen_row(1, traits={"odor": None}),
        specimen_row(1, traits={"odor": None}),  # loaded twice
        specimen_row(2, traits={"cap_color": "N"}),
        specimen_row(3),
        specimen_row(4, measurements=(float("nan"), None)),
    ]
    verdicts = [
        verdict_row(1, "p"),
        verdict_row(1, "p"),
        verdict_row(2, "e"),
        verdict_row(3, None),  # pending
        verdict_row(4, "p"),
        verdict_row(9, "e"),  # no specimen
    ]
    write_tables(spark, scratch, specimens, verdicts)
    from tabclass.plans.inputs import labelled

    rows = {r["specimen_id"]: r for r in labelled(spark, scratch).collect()}
    assert sorted(rows) == [1, 2, 4]
    assert rows[1]["odor"] == "faltante" and rows[1]["label"] == 1
    assert rows[2]["cap_color"] == "N" and rows[2]["label"] == 0
    assert math.isnan(rows[4]["cap_diameter"]) and rows[4]["stem_height"] is None


def test_describe_ties_go_to_smaller_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",)], "t string")
    row = profile.describe_categorical(df, ["t"]).first()
    assert (row["count"], row["unique"], row["top"], row["freq"]) == (5, 3, "a", 2)
    ranks = {r["value"]: r["rank"] for r in profile.feature_frequencies(df, ["t"]).collect()}
    assert ranks == {"a": 1, "b": 2, "c": 3}


def test_class_distribution_rounds_half_to_even(spark):
    # 97 of 800 is exactly 12.125%, which rounds half to even to 12.12.
    rows = [("p",)] * 97 + [("e",)] * 703
    df = spark.createDataFrame(rows, "poisonous string")
    got = {r["poisonous"]: (r["n"], r["pct"], r["rank"]) for r in profile.class_distribution(df).collect()}
    assert got["p"] == (97, 12.12, 2)
    assert got["e"] == (703, 87.88, 1)


def test_missing_value_profile_counts_nan_apart(spark):
    rows = [(1, None, float("nan")), (2, "x", None), (3, "y", 1.0)]
    df = spark.createDataFrame(rows, "specimen_id long, a string, m double")
    got = {r["column_name"]: (r["n_null"], r["n_nan"]) for r in profile.missing_value_profile(df, ["a"], ["m"]).collect()}
    assert got == {"a": (1, 0), "m": (1, 1)}


def test_conflicting_patterns(spark):
    df = spark.createDataFrame(
        [("x", "y", 1), ("x", "y", 0), ("x", "z", 1), ("x", "z", 1)], "a string, b string, label int"
    )
    got = [tuple(r) for r in profile.conflicting_patterns(df, ["a", "b"]).collect()]
    assert got == [("x", "y", 2, 1)]


def test_dataset_shape_on_table(spark, small_dir):
    from tabclass.plans.profiling import dataset_shape

    row = dataset_shape(spark, small_dir).first()
    assert row["n_features"] == 22 and row["feature_names"] == TRAITS
    assert row["n_rows"] >= row["n_specimens"] > 0


def test_hyphenated_columns_work(spark):
    df = spark.createDataFrame([("x", 1), ("y", 0), ("x", 1)], "`cap-shape` string, label int")
    got = {r["value"]: r["n"] for r in profile.value_counts(df, ["cap-shape"]).collect()}
    assert got == {"x": 2, "y": 1}


def test_late_records_profile(spark):
    import datetime

    def row(sid, odor, late, site="CST-0001"):
        r = list(specimen_row(sid, site, {"odor": odor}))
        if late is None:
            r[3] = None
        elif late:
            r[3] = r[2] + datetime.timedelta(days=60)
        return tuple(r)

    # Made-up records: two late ones, a copy of a late one, a missing odor
    # and one with no load time.
    rows = [row(1, "a", False), row(2, "a", False), row(3, None, False), row(4, "f", True), row(5, "a", True)]
    rows += [row(5, "a", True), row(6, "f", None)]
    specimens = spark.createDataFrame(rows, SPECIMENS_SCHEMA)
    drift = {r["value"]: r for r in profile.late_trait_drift(specimens).where("feature = 'odor'").collect()}
    assert set(drift) == {"a", "f", None}
    assert (drift["a"]["n_on_time"], drift["a"]["n_late"]) == (2, 1)
    assert (drift["f"]["n_on_time"], drift["f"]["n_late"]) == (0, 1)
    assert (drift[None]["n_on_time"], drift[None]["n_late"]) == (1, 0)
    assert drift["a"]["on_time_share"] == pytest.approx(2 / 3)
    assert drift["a"]["late_share"] == pytest.approx(1 / 2)
    assert drift["a"]["share_gap"] == pytest.approx(1 / 2 - 2 / 3)
    judged = spark.createDataFrame([(1, 0), (2, 1), (4, 1), (6, 0)], "specimen_id long, label int")
    balance = {r["late"]: r for r in profile.late_class_balance(specimens, judged).collect()}
    assert (balance[False]["n_specimens"], balance[False]["n_judged"], balance[False]["n_pos"]) == (3, 2, 1)
    assert (balance[True]["n_specimens"], balance[True]["n_judged"], balance[True]["n_pos"]) == (2, 1, 1)
    assert balance[True]["poison_rate"] == 1.0
    assert balance[None]["n_specimens"] == 1


def test_records_combined_whole_give_the_same_labelled_rows(spark, small_dir):
    one, other = (inputs.labelled(spark, small_dir, whole=whole) for whole in (False, True))
    assert one.columns == other.columns
    assert sorted(map(repr, one.collect())) == sorted(map(repr, other.collect()))
