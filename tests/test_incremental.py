"""Streams and batch merges must not depend on how rows are batched."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tabclass.operators.merge import LabelledStore
from tabclass.operators.prepare import labelled_set
from tabclass.plans.upsert import upsert_labelled_specimens
from tabclass.schema import LABELLED_COLUMNS


def _split_into_files(df, folder: str, parts: int, seed: int) -> str:
    """Write the rows as several files, one arrival batch each."""
    bucket = (F.abs(F.xxhash64(F.lit(seed), *df.columns)) % parts).alias("_b")
    tagged = df.select("*", bucket)
    for b in range(parts):
        tagged.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(folder, f"part{b}"))
    return folder


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _copy_tables(spark, small_dir, scratch):
    s = spark.read.parquet(os.path.join(small_dir, "specimens.parquet"))
    v = spark.read.parquet(os.path.join(small_dir, "verdicts.parquet"))
    s_dir = _split_into_files(s, os.path.join(scratch, "specimens_in"), 3, 1)
    v_dir = _split_into_files(v, os.path.join(scratch, "verdicts_in"), 4, 2)
    return s, v, s_dir, v_dir


def test_upsert_is_order_free_and_replay_safe(spark, small_dir, scratch):
    s = spark.read.parquet(os.path.join(small_dir, "specimens.parquet"))
    v = spark.read.parquet(os.path.join(small_dir, "verdicts.parquet"))
    want = _rows(labelled_set(s, v), LABELLED_COLUMNS[:6] + ["label"])
    s_parts = [s.where(F.abs(F.xxhash64("specimen_id")) % 3 == k) for k in range(3)]
    v_parts = [v.where(F.abs(F.xxhash64("specimen_id", F.lit(7))) % 3 == k) for k in range(3)]
    first = LabelledStore(spark, os.path.join(scratch, "a"))
    for k in range(3):
        first.merge(s_parts[k], v_parts[2 - k])
    first.merge(s_parts[1], v_parts[1])  # rows that arrived before
    assert _rows(first.table(), LABELLED_COLUMNS[:6] + ["label"]) == want
    second = LabelledStore(spark, os.path.join(scratch, "b"))
    second.merge(s, spark.createDataFrame([], v.schema))
    second.merge(spark.createDataFrame([], s.schema), v)
    assert _rows(second.table(), LABELLED_COLUMNS[:6] + ["label"]) == want


def test_upsert_adds_what_arrives_later_in_a_merged_year(spark, small_dir, scratch):
    tables = {t: spark.read.parquet(os.path.join(small_dir, f"{t}.parquet")) for t in ("specimens", "verdicts")}
    compared = [*LABELLED_COLUMNS[:23], "label"]  # measurements hold NaN, which equals nothing
    for half in (0, 1):
        for name, rows in tables.items():
            own = rows.where(F.pmod(F.xxhash64("specimen_id", F.lit(name)), F.lit(2)) == half)
            own.write.mode("append").parquet(os.path.join(scratch, f"{name}.parquet"))
        got = upsert_labelled_specimens(spark, scratch)
        s, v = (spark.read.parquet(os.path.join(scratch, f"{t}.parquet")) for t in ("specimens", "verdicts"))
        assert _rows(got, compared) == _rows(labelled_set(s, v), compared)


def test_merging_broadcasts_no_ids(spark, small_dir, scratch):
    rows = spark.read.parquet(os.path.join(small_dir, "specimens.parquet"))
    missing = LabelledStore(spark, scratch)._missing("specimen_log", rows)
    assert "Broadcast" not in missing._jdf.queryExecution().sparkPlan().toString()
