"""Result sinks: Parquet tables and plain text rule listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a Parquet table at ``path`` and return the path.

    By default the path must not exist yet: results never silently replace
    earlier ones.
    """
    df.write.mode(mode).parquet(path)
    return path


def write_text_lines(lines: DataFrame, path: str, order_col: str = "line_no") -> str:
    """Write a ``(line_no, line)`` table as one text file, lines in order.

    Rule listings are model-sized, so a single output file is what a reader
    expects; it is gathered into one task, sorted there and written once.
    """
    (
        lines.coalesce(1)
        .sortWithinPartitions(order_col)
        .select(F.col("line").alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )
    return path
