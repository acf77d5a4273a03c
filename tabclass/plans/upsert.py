"""Incremental loading of the labelled table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabclass.operators.merge import LabelledStore, arrival_periods, in_period, merge_in_order
from tabclass.plans.inputs import specimens, verdicts
from tabclass.plans.sql import LABELLED_SQL
from tabclass.session import input_tag, job_folder


def upsert_labelled_specimens(spark: SparkSession, table_dir: str, unit: str = "year") -> DataFrame:
    """Merge the tables into the labelled store one arrival period at a time.

    Specimen records arrive by their load time and verdicts by their
    examination time; period ``k`` delivers both sides' rows of that period.
    The store lives in a fixed place for the inputs, so running the job
    again adds only what has arrived since, whatever its period.
    """
    s = specimens(spark, table_dir)
    v = verdicts(spark, table_dir)
    periods = sorted(set(arrival_periods(s, "loaded_at", unit)) | set(arrival_periods(v, "examined_at", unit)))
    store = LabelledStore(spark, job_folder(spark, "upsert", input_tag(table_dir)))
    batches = [
        (s.where(in_period("loaded_at", p, unit)), v.where(in_period("examined_at", p, unit))) for p in periods
    ]
    return merge_in_order(store, batches)


UPSERT_LABELLED_SPECIMENS_SQL = LABELLED_SQL
