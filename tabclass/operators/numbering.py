"""Numbering the rows of a table in order, without one task that sees them all."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.session import job_folder
from tabclass.sources.records import Records

#: ``monotonically_increasing_id`` holds a row's place in its partition in so many low bits.
PLACE_BITS = 33


def number_in_order(df: DataFrame, order: Sequence[str | Column], name: str = "number", ranges: int | None = None) -> DataFrame:
    """``df`` and each row's ``name``, from 0 in the given order (rows that tie come in any order).

    Rows are sorted in ranges of the order and written once with their place in the
    range. A row's number is that place plus the rows of all earlier ranges, of
    which there are as many as shuffle partitions, or ``ranges``.
    """
    ranged = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    at = F.monotonically_increasing_id()
    placed = ranged.sortWithinPartitions(*order).select(
        "*", F.shiftright(at, PLACE_BITS).cast("int").alias("_range"), at.bitwiseAND((1 << PLACE_BITS) - 1).alias("_place")
    )
    records = Records(df.sparkSession, job_folder(df.sparkSession, "numbered", uuid.uuid4().hex))
    placed = records.table("rows", lambda: placed)
    sizes = {r["_range"]: r["count"] for r in placed.groupBy("_range").count().collect()}
    before, offsets = 0, []
    for i in range(max(sizes, default=-1) + 1):
        offsets.append(before)
        before += sizes.get(i, 0)
    offset = F.get(F.lit(offsets) if offsets else F.array(F.lit(0)), F.col("_range"))
    return placed.select(*df.columns, (offset + F.col("_place")).cast("long").alias(name))
