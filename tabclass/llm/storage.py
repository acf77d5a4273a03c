"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.session import job_folder


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of ``name``, not created yet."""
    return posixpath.join(job_folder(spark, "llm"), f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps reread the files instead of computing the rows again, also
    after an executor is lost.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def numbered(df: DataFrame, name: str, *more: Column) -> DataFrame:
    """``row, whole`` and ``more`` for every row of ``df``, stored.

    ``row`` is a number that no other row has, also among copies and rows without
    an id, and ``whole`` holds the row's columns.
    """
    return stored(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("whole"), *more), name)
