"""Shared inputs of the jobs: the labelled table and its split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabclass.operators.prepare import labelled_set
from tabclass.operators.split import stratified_split
from tabclass.session import file_versions
from tabclass.sources.tables import read_table, table_path


def specimens(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "specimens")


def verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "verdicts")


def input_files(spark: SparkSession, table_dir: str) -> list[str]:
    """The files that the labelled table is made from, with their sizes and times."""
    return [v for name in ("specimens", "verdicts") for v in file_versions(spark, table_path(table_dir, name))]


def labelled(spark: SparkSession, table_dir: str, whole: bool = False) -> DataFrame:
    """One row per judged specimen, traits filled. Not kept: each job then
    reads only the columns it selects, or all of them faster if ``whole``."""
    return labelled_set(specimens(spark, table_dir), verdicts(spark, table_dir), whole=whole)


def split_labelled(spark: SparkSession, table_dir: str) -> DataFrame:
    """The labelled table with its ``split`` column (train / val / test)."""
    return stratified_split(labelled(spark, table_dir))
