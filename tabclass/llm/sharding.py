"""Deal rows to shards by consistent hashing with bounded loads.

Shards own many points on a ring; a key belongs to the next point clockwise. A
full shard passes further keys on, clockwise, to the next one with room
(Mirrokni et al., *Consistent Hashing with Bounded Loads*, 2018). So no shard
exceeds its bound, and one shard more moves few keys. The ring is cut into
slices of equal width; only the slices' counts are needed to plan it.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 8192
POINTS_PER_SHARD = 100


class Stretch(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a slice, and where they go."""

    slice: int
    first: int
    last: int
    shard: int
    slot: int


def ring_points(n_shards: int) -> list[tuple[float, int]]:
    """``(place on the ring in slices, shard)`` of all points, clockwise."""
    points = []
    for shard in range(n_shards):
        for k in range(POINTS_PER_SHARD):
            digest = hashlib.blake2b(f"{shard}/{k}".encode(), digest_size=8).digest()
            points.append((int.from_bytes(digest) / 2**64 * SLICES, shard))
    return sorted(points)


def bounds(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """How many rows each shard may hold; without slack they add up to ``n_rows``."""
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)]


def plan_ring(counts: dict[int, int], n_shards: int, slack: float = 0.0) -> list[Stretch]:
    """Divide the slices' rows among shards.

    Every shard first takes what is its own, as far as it has room; what is over
    then goes on clockwise, slice after slice.
    """
    points = ring_points(n_shards)
    room, load = bounds(sum(counts.values()), n_shards, slack), [0] * n_shards
    plan, left = [], []

    def take(place: int, first: int, last: int, shard: int) -> int:
        n = min(last - first, room[shard] - load[shard])
        if n:
            plan.append(Stretch(place, first, first + n, shard, load[shard]))
            load[shard] += n
        return first + n

    for place, n in sorted(counts.items()):
        at = bisect_left(points, (place, -1)) % len(points)
        first = take(place, 0, n, points[at][1])
        if first < n:
            left.append((place, first, n, at))
    for place, first, last, at in left:
        while first < last:
            at = (at + 1) % len(points)
            first = take(place, first, last, points[at][1])
    return plan


def ring_slice(key: Column) -> Column:
    """The slice of the ring that a key falls into."""
    return F.pmod(F.xxhash64(key), F.lit(SLICES)).cast("int")


def shard_rows(rows: DataFrame, key: str, n_shards: int, *, slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, its place there, gapless from 0.

    Without ``slack`` shards differ by one row at most; with it, a shard may hold
    that share more than the mean and fewer keys move when shards are added.
    Rows are ordered by key and, where keys repeat or are null, by the other
    columns, so exact copies may swap places and nothing else. ``rows`` should hold
    no long columns, as all of it is shuffled once.
    """
    placed = rows.withColumn("ring_slice", ring_slice(F.col(key)))
    counts = {r["ring_slice"]: r["count"] for r in placed.groupBy("ring_slice").count().collect()}
    # At most one stretch for each slice, and one more for each point that overflows.
    plan = rows.sparkSession.createDataFrame(
        plan_ring(counts, n_shards, slack), "plan_slice int, first long, last long, shard int, start long"
    )
    order = Window.partitionBy("ring_slice").orderBy(key, *[c for c in rows.columns if c != key])
    ranked = placed.withColumn("ring_rank", F.row_number().over(order) - 1)
    own = (F.col("ring_slice") == F.col("plan_slice")) & (F.col("ring_rank") >= F.col("first")) & (F.col("ring_rank") < F.col("last"))
    return ranked.join(F.broadcast(plan), own).select(
        *rows.columns, "shard", (F.col("start") + F.col("ring_rank") - F.col("first")).alias("slot")
    )


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32``: bytes of the text plus 16 for the row itself."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
