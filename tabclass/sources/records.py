"""Progress of iterative jobs, kept as tables in the shared folder."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tabclass.session import is_complete, list_folders


class Records:
    """Named tables below one folder, each written once.

    ``table(name, build)`` reads the table when an earlier run completed it and
    writes it otherwise, so a job written as a chain of such tables continues
    where a stopped run left off. Every attempt writes to a folder of its own;
    Spark's ``_SUCCESS`` marker tells complete ones from interrupted ones.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._done = {
            name.rsplit("-", 1)[0]: name
            for name in list_folders(spark, folder)
            if is_complete(spark, posixpath.join(folder, name))
        }

    def __contains__(self, name: str) -> bool:
        return name in self._done

    def path(self, name: str) -> str:
        return posixpath.join(self.folder, self._done[name])

    def table(self, name: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> DataFrame:
        df = build()
        if name not in self._done:
            attempt = f"{name}-{uuid.uuid4().hex[:8]}"
            df.write.partitionBy(*partition_by).parquet(posixpath.join(self.folder, attempt), compression="zstd")
            self._done[name] = attempt
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def measured(
        self, name: str, build: Callable[[], DataFrame], values: Mapping[str, Column], partition_by: Sequence[str] = ()
    ) -> tuple[DataFrame, dict[str, int]]:
        """``table`` and aggregates of its rows, taken while they are written.

        A table that an earlier run completed is aggregated instead.
        """
        named = [value.alias(key) for key, value in values.items()]
        if name in self:
            df = self.table(name, build, partition_by)
            return df, df.agg(*named).first().asDict()
        seen = Observation()
        df = self.table(name, lambda: build().observe(seen, *named), partition_by)
        return df, seen.get

    def together(self, tables: Sequence[str], like: DataFrame) -> DataFrame:
        """Several tables named ``<kind>=<number>`` with the columns of ``like``, read as one."""
        reader = self.spark.read.schema(like.schema).option("basePath", self.folder)
        return reader.parquet(*[self.path(name) for name in tables]).select(*like.columns)
