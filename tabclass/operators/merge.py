"""Keep the labelled table current as batches of records and verdicts arrive.

The store is a folder of append-only Parquet tables:

* ``specimen_log`` - every specimen record received (one row per specimen
  and batch);
* ``verdict_log``  - every non-null verdict received;
* ``labelled``     - the labelled table, one row per specimen, added once.

Merging a batch appends what the logs lack, pairs the batch's specimens with
everything received so far, and appends the pairs whose ``specimen_id`` the
labelled table does not hold yet. A specimen whose verdict has not arrived
simply stays in the log until it does. Nothing is ever deleted or rewritten, and
no batch is skipped: merging one again, also after it was interrupted half-way
or has grown since, adds exactly the rows that are missing.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.operators.prepare import distinct_specimens, fill_missing, judged_verdicts
from tabclass.schema import LABELLED_COLUMNS, MEASUREMENTS, POSITIVE_CODE, TRAITS
from tabclass.session import path_exists


_RECORD = ", ".join(["specimen_id bigint", *[f"{t} string" for t in TRAITS], *[f"{m} double" for m in MEASUREMENTS]])
SCHEMAS = {
    "specimen_log": _RECORD,
    "verdict_log": "specimen_id bigint, poisonous string",
    "labelled": _RECORD + ", poisonous string, label int",
}


class LabelledStore:
    """An append-only labelled table keyed by ``specimen_id``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def _path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def _read(self, name: str) -> DataFrame:
        """A table of the store; empty before its first batch."""
        path = self._path(name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def _missing(self, name: str, rows: DataFrame) -> DataFrame:
        """The ``rows`` whose specimen the table does not hold yet.

        Compressed ids look small enough to broadcast when they are not, and would
        then pass through the driver; the hint keeps them in the shuffle.
        """
        known = self._read(name).select("specimen_id")
        return rows.join(known.hint("merge"), "specimen_id", "left_anti")

    def _add_missing(self, name: str, rows: DataFrame) -> None:
        self._missing(name, rows).write.mode("append").parquet(self._path(name))

    def table(self) -> DataFrame:
        """The labelled table as it stands."""
        return self._read("labelled").select(*LABELLED_COLUMNS)

    def merge(self, specimens: DataFrame, verdicts: DataFrame) -> None:
        """Merge one batch of specimen records and verdict rows."""
        batch_s = distinct_specimens(specimens, [*TRAITS, *MEASUREMENTS])
        batch_v = judged_verdicts(verdicts)
        self._add_missing("specimen_log", batch_s)
        self._add_missing("verdict_log", batch_v)
        # Specimens of this batch that now have both a record and a verdict.
        touched = batch_s.select("specimen_id").unionByName(batch_v.select("specimen_id")).distinct()
        pairs = (
            distinct_specimens(self._read("specimen_log"))
            .join(touched.hint("merge"), "specimen_id")
            .join(judged_verdicts(self._read("verdict_log")).hint("merge"), "specimen_id")
        )
        label = (F.col("poisonous") == POSITIVE_CODE).cast("int").alias("label")
        self._add_missing(
            "labelled", fill_missing(pairs).select("specimen_id", *TRAITS, *MEASUREMENTS, "poisonous", label)
        )


def _period(time_col: str, unit: str):
    return F.date_format(F.date_trunc(unit, F.col(time_col)), "yyyyMMdd")


def arrival_periods(df: DataFrame, time_col: str, unit: str = "year") -> list[str]:
    """The distinct periods (``yyyyMMdd`` of the truncated ``time_col``)
    present, in order: one small aggregate, bounded by the number of
    periods."""
    rows = df.select(_period(time_col, unit).alias("p")).distinct().orderBy("p").collect()
    return [r["p"] for r in rows if r["p"] is not None]


def in_period(time_col: str, period: str, unit: str = "year"):
    """Rows whose ``time_col`` falls in ``period``, as a range that scans can push down."""
    start = F.to_timestamp(F.lit(period), "yyyyMMdd")
    return (F.col(time_col) >= start) & (F.col(time_col) < start + F.expr(f"INTERVAL 1 {unit}"))


def merge_in_order(store: LabelledStore, batches: Sequence[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Merge ``(specimens, verdicts)`` batches in order and return the labelled table."""
    for specimens, verdicts in batches:
        store.merge(specimens, verdicts)
    return store.table()
