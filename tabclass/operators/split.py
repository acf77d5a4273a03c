"""Exact, seeded, stratified splits and simple row partitions.

Each class gets a quota of places (a largest-remainder share of the
requested size). Within a class, rows are ranked by
``md5('<seed>:' || row_id)`` and then ``row_id``; the first ranks fill the
first part. The ranking never depends on partitioning or row order.

Ranking a whole class with one window would put each class in a single task
(there are only two labels). Instead, rows are bucketed by the first hex
digits of their hash, so the ranks form contiguous ranges per bucket: a
small table of bucket counts gives each bucket's starting rank. Only the few
buckets that hold the last row of a part are ranked. Every other row then finds
its part by comparing its hash and id with those last rows: no shuffle, no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabclass.functions.routing import nan_to_null
from tabclass.operators.prepare import distinct_specimens, fill_missing
from tabclass.schema import SEED

# Buckets per class = 16 ** BUCKET_HEX_DIGITS. With 4 digits the bucket
# table has at most 65,536 rows per class (about 1 MB), so it is broadcast.
BUCKET_HEX_DIGITS = 4


def quotas(counts: dict[int, int], num: int, den: int) -> dict[int, int]:
    """Places per class for a part of ``ceil(n * num / den)`` rows.

    Class ``c`` gets ``floor(n_c * k / n)``; the places left over go one each
    to the largest remainders ``n_c * k mod n``, the smaller label first on a
    tie. Integer arithmetic throughout.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    k = -((-n * num) // den)
    share = {c: (n_c * k) // n for c, n_c in counts.items()}
    remainder = {c: (n_c * k) % n for c, n_c in counts.items()}
    left = k - sum(share.values())
    for c in sorted(counts, key=lambda c: (-remainder[c], c))[:left]:
        share[c] += 1
    return share


def split_hash(row_id: Column, seed: int = SEED) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<row_id>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), row_id.cast("string")))


def _keyed(df: DataFrame, row_id: str, seed: int, hex_digits: int) -> DataFrame:
    h = split_hash(F.col(row_id), seed)
    bucket = F.conv(F.substring(h, 1, hex_digits), 16, 10).cast("int")
    return df.select("*", h.alias("_h"), bucket.alias("_bucket"))


def bucket_counts(
    df: DataFrame,
    row_id: str = "specimen_id",
    label: str = "label",
    seed: int = SEED,
    hex_digits: int = BUCKET_HEX_DIGITS,
) -> DataFrame:
    """Rows per ``(label, hash bucket)``: at most ``labels * 16**hex_digits``
    rows, kept in memory because both the quotas and the assignment read it."""
    keyed = _keyed(df, row_id, seed, hex_digits)
    return keyed.groupBy(label, "_bucket").agg(F.count("*").alias("_cnt")).persist()


def class_counts(buckets: DataFrame, label: str = "label") -> dict[int, int]:
    """Rows per label, from the bucket table (no pass over the rows)."""
    return {r[0]: int(r[1]) for r in buckets.groupBy(label).agg(F.sum("_cnt")).collect()}


def assign_parts(
    df: DataFrame,
    parts: Sequence[tuple[str, dict[int, int]]],
    rest: str,
    row_id: str = "specimen_id",
    label: str = "label",
    seed: int = SEED,
    split_col: str = "split",
    hex_digits: int = BUCKET_HEX_DIGITS,
    buckets: DataFrame | None = None,
) -> DataFrame:
    """Give each row the name of its part.

    ``parts`` lists ``(name, quota per label)`` in rank order; rows ranked
    after every quota get ``rest``. ``buckets`` is the table of
    ``bucket_counts`` for the same arguments, when the caller has it.
    """
    keyed = _keyed(df, row_id, seed, hex_digits)
    if buckets is None:
        buckets = keyed.groupBy(label, "_bucket").agg(F.count("*").alias("_cnt"))

    # The last row of each part, from the bucket that holds its rank.
    ends = []
    for c in sorted({c for _, q in parts for c in q}):
        total = 0
        for i, (_, q) in enumerate(parts):
            total += q.get(c, 0)
            ends.append((c, i, total))
    spark = df.sparkSession
    wanted = spark.createDataFrame(ends, f"_class {df.schema[label].dataType.simpleString()}, _part int, _end long")
    before = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select(label, "_bucket", "_cnt", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_start"))
    holds_end = (F.col(label) == F.col("_class")) & (F.col("_start") < F.col("_end")) & (F.col("_end") <= F.col("_start") + F.col("_cnt"))
    held = starts.join(F.broadcast(wanted), holds_end).select(
        "_class", "_part", F.col("_bucket").alias("_held"), (F.col("_end") - F.col("_start")).alias("_place")
    ).collect()
    last: dict[tuple, tuple | None] = {(r["_class"], r["_part"]): None for r in held}
    in_bucket = Window.partitionBy(label, "_bucket").orderBy("_h", row_id)
    met = [(F.col(label) == r["_class"]) & (F.col("_bucket") == r["_held"]) for r in held if r["_held"] is not None]
    if met:
        ranked = keyed.select(row_id, label, "_h", "_bucket").where(reduce(or_, met))
        ranked = ranked.withColumn("_rank", F.row_number().over(in_bucket))
        at = [(F.col(label) == r["_class"]) & (F.col("_bucket") == r["_held"]) & (F.col("_rank") == r["_place"]) for r in held]
        found = {(r[label], r["_bucket"], r["_rank"]): (r["_h"], r[row_id]) for r in ranked.where(reduce(or_, at)).collect()}
        last = {(r["_class"], r["_part"]): found.get((r["_class"], r["_held"], r["_place"])) for r in held}

    def is_within(c: int, i: int, end: int) -> Column:
        """Whether a row of class ``c`` ranks before the end of part ``i``."""
        if (c, i) not in last:  # nothing to place, or more places than rows
            return F.lit(end > 0)
        if last[c, i] is None:
            return F.lit(False)
        h, key = last[c, i]
        return (F.col("_h") < h) | ((F.col("_h") == h) & (F.col(row_id) <= F.lit(key)))

    part = F.lit(rest)
    for i, (name, _) in reversed(list(enumerate(parts))):
        own = [(F.col(label) == c) & is_within(c, i, end) for c, at, end in ends if at == i]
        part = F.when(reduce(or_, own), F.lit(name)).otherwise(part) if own else part
    return keyed.where(F.col("_h").isNotNull()).withColumn(split_col, part).drop("_h", "_bucket")


def stratified_holdout(
    df: DataFrame,
    test_pct: int = 15,
    row_id: str = "specimen_id",
    label: str = "label",
    seed: int = SEED,
) -> DataFrame:
    """Two-way split: an exact ``test_pct`` % test holdout per class, the
    rest 'train'."""
    buckets = bucket_counts(df, row_id, label, seed)
    test = quotas(class_counts(buckets, label), test_pct, 100)
    return assign_parts(df, [("test", test)], "train", row_id, label, seed, buckets=buckets)


def stratified_split(
    df: DataFrame,
    test_pct: int = 15,
    val_pct: int = 15,
    row_id: str = "specimen_id",
    label: str = "label",
    seed: int = SEED,
) -> DataFrame:
    """Three-way split: ``test_pct`` % test, then ``val_pct / (100 -
    test_pct)`` of the rest for 'val', the remainder 'train'.

    With the defaults this is a 70/15/15 split of exact size per class.
    """
    buckets = bucket_counts(df, row_id, label, seed)
    counts = class_counts(buckets, label)
    test = quotas(counts, test_pct, 100)
    remaining = {c: counts[c] - test[c] for c in counts}
    val = quotas(remaining, val_pct, 100 - test_pct)
    return assign_parts(df, [("test", test), ("val", val)], "train", row_id, label, seed, buckets=buckets)


def stratified_folds(
    df: DataFrame, k: int = 5, row_id: str = "specimen_id", label: str = "label", seed: int = SEED
) -> DataFrame:
    """``df`` with ``fold``: each label's rows in the order of the split, dealt to ``k`` folds in turn."""
    keyed = _keyed(df, row_id, seed, BUCKET_HEX_DIGITS)
    counts = keyed.groupBy(label, "_bucket").agg(F.count("*").alias("_cnt"))
    before = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(label, "_bucket", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_start"))
    in_bucket = Window.partitionBy(label, "_bucket").orderBy("_h", row_id)
    fold = (F.col("_start") + F.row_number().over(in_bucket) - 1) % k
    # The bucket table is bounded by labels x 16**BUCKET_HEX_DIGITS rows.
    return keyed.join(F.broadcast(starts), [label, "_bucket"]).select(*df.columns, fold.cast("int").alias("fold"))


def select_split(split_df: DataFrame, part: str, columns: Sequence[str]) -> DataFrame:
    """Rows of one part (``'train'``, ``'val'`` or ``'test'``)."""
    return split_df.where(F.col("split") == part).select(*columns)


def split_sizes(split_df: DataFrame, parts: Sequence[str] = ("train", "val", "test")) -> DataFrame:
    """Rows, positives and negatives per part; listed parts always appear."""
    counts = split_df.groupBy("split").agg(
        F.count("*").alias("n_rows"), F.sum("label").alias("n_pos")
    )
    wanted = split_df.sparkSession.createDataFrame([(p,) for p in parts], "split string")
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    n_pos = F.coalesce(F.col("n_pos"), F.lit(0)).cast("long")
    return wanted.join(counts, "split", "left").select(
        "split", n.alias("n_rows"), n_pos.alias("n_pos"), (n - n_pos).alias("n_neg")
    )


def partition_by_category(
    specimens: DataFrame, feature: str = "odor", value: str = "n", token: str = "faltante"
) -> DataFrame:
    """``branch`` is true where the (filled) trait equals ``value`` exactly."""
    rows = fill_missing(distinct_specimens(specimens, [feature]), [feature], token)
    return rows.select("specimen_id", F.col(feature).eqNullSafe(F.lit(value)).alias("branch"))


def partition_by_threshold(
    specimens: DataFrame, feature: str = "cap_diameter", threshold: float = 6.0
) -> DataFrame:
    """``branch`` is true where the measurement is at least ``threshold``;
    null and NaN give false."""
    rows = distinct_specimens(specimens, [feature])
    m = nan_to_null(F.col(feature).cast("double"))
    return rows.select("specimen_id", F.coalesce(m >= F.lit(threshold), F.lit(False)).alias("branch"))
