from __future__ import annotations

import random

from pyspark.sql import functions as F

from tabclass.operators.numbering import number_in_order


def test_numbers_follow_the_order_over_several_ranges(spark):
    # Half of all rows share one group; nulls come first.
    rows = [(None if i % 17 == 0 else i % 2 * (i % 50), f"v{i:04d}") for i in range(1000)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "grp int, name string")
    for ranges in (None, 1, 7):
        numbered = {r["name"]: r["at"] for r in number_in_order(df, ["grp", F.col("name").desc()], "at", ranges).collect()}
        down = sorted(rows, key=lambda r: r[1], reverse=True)
        expected = sorted(down, key=lambda r: -1 if r[0] is None else r[0])
        assert numbered == {name: i for i, (_, name) in enumerate(expected)}


def test_no_rows(spark):
    assert number_in_order(spark.createDataFrame([], "a int"), ["a"]).collect() == []
