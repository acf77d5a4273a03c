"""Parquet and CSV scans with declared schemas.

Schemas are declared, never inferred: a scan then costs no extra pass over
the files, a drifting file fails loudly, and Catalyst can push filters and
column pruning into the Parquet reader.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tabclass.schema import SCHEMAS


def table_path(table_dir: str, name: str) -> str:
    """Location of table ``name`` (``<name>.parquet``) inside ``table_dir``."""
    return posixpath.join(table_dir, f"{name}.parquet")


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Scan one of the specimen tables with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(table_dir, name))


def read_csv(
    spark: SparkSession, path: str, name: str, null_value: str = ""
) -> DataFrame:
    """Scan a headed CSV export of one of the specimen tables."""
    return (
        spark.read.schema(SCHEMAS[name])
        .option("header", True)
        .option("nullValue", null_value)
        .csv(path)
    )
