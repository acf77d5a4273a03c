"""Near-duplicate detection by SimHash fingerprints and pigeonring filtering.

Fingerprints are cut into one segment more than bits may differ. Laid out as a
ring, any two fingerprints within the limit have a segment from which on every
chain of consecutive segments stays within its share of the limit (Qin and
Xiao, *Pigeonring*, VLDB 2018): no difference in the first segment, at most one
in the first two, and so on. The first two segments make the join key, with
every allowed difference tried on one side; the longer chains prune what
meets before the full distance is counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.llm.components import connected
from tabclass.llm.storage import numbered, stored

BITS = 64
SEED = 42
#: Hashes whose bits are counted at once.
BLOCK = 1 << 16


def _bit_counts(digests: bytes) -> np.ndarray:
    """How many of the 8-byte digests have each bit set, highest bit first."""
    hashes = np.frombuffer(digests, "u1").reshape(-1, 8)
    counts = np.zeros(BITS, "i8")
    for i in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[i : i + BLOCK], axis=1)
        # Eight counters of a byte each are added as one integer, at most 255 times.
        sums = np.add.reduceat(bits.view("u8"), np.arange(0, len(bits), 255), axis=0)
        counts += sums.view("u1").reshape(-1, BITS).sum(0, dtype="i8")
    return counts


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the text's word shingles as a signed 64-bit integer."""
    own = (text or "").encode().lower().split()
    if not own:
        return 0
    joined, digest = b" ".join(own), xxhash.xxh64_digest
    if len(own) <= words:
        digests = digest(joined, SEED)
    else:
        ends = np.cumsum(np.fromiter(map(len, own), "i8", len(own)) + 1)
        starts = [0, *ends[:-words].tolist()]
        digests = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[words - 1 :] - 1).tolist(), strict=True)])
    bits = _bit_counts(digests) * 2 > len(digests) // 8
    return int.from_bytes(np.packbits(bits).tobytes(), "big", signed=True)


def fingerprints(text: Column, words: int) -> Column:
    """Fingerprints of whole texts; null and texts without a word give 0."""

    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return F.pandas_udf(hashed, "long")(text)


def ring(max_distance: int) -> list[tuple[int, int]]:
    """``(first bit, width)`` of ``max_distance + 1`` segments of the 64 bits."""
    cuts = [round(i * BITS / (max_distance + 1)) for i in range(max_distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _mask(segments: list[tuple[int, int]]) -> int:
    """The segments' bits, as a signed integer."""
    bits = sum(((1 << width) - 1) << first for first, width in segments)
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def close_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """``a, b``: the pairs of distinct fingerprints at most ``max_distance`` bits apart.

    ``prints`` has distinct values ``fp``.
    """
    segments = ring(max_distance)
    m = len(segments)
    fp = F.col("fp")
    plain, tried = [], []
    for i in range(m):
        chain = [segments[(i + k) % m] for k in range(m)]
        key = fp.bitwiseAND(F.lit(_mask(chain[:2])))
        plain.append(F.struct(F.lit(i).alias("i"), key.alias("key")))
        tried.append(F.struct(F.lit(i).alias("i"), key.alias("key")))
        if max_distance:
            first, width = chain[1] if m > 1 else chain[0]
            for bit in range(first, first + width):
                tried.append(F.struct(F.lit(i).alias("i"), key.bitwiseXOR(F.lit(_mask([(bit, 1)]))).alias("key")))
    index = prints.select(fp.alias("b"), F.inline(F.array(*plain)))
    search = prints.select(fp.alias("a"), F.inline(F.array(*tried)))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    within = F.lit(False)
    for i in range(m):
        # Chains of three segments and more; the join key stands for the shorter ones.
        budgets = [
            F.bit_count(differ.bitwiseAND(F.lit(_mask([segments[(i + k) % m] for k in range(n)])))) <= n * max_distance // m
            for n in range(3, m)
        ]
        own = F.col("i") == i
        for budget in budgets:
            own = own & budget
        within = within | own
    return (
        search.join(index, ["i", "key"])
        .where((F.col("a") < F.col("b")) & within & (F.bit_count(differ) <= max_distance))
        .select("a", "b")
        .distinct()
    )


def rooted_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """``fp, least_id, root`` for every distinct fingerprint of ``prints`` (``doc_id, fp``).

    Fingerprints that links connect have the same ``root``, one of them.
    """
    least = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    links = connected(close_fingerprints(least.select("fp"), max_distance))
    rooted = least.join(links, least["fp"] == links["node"], "left").select(
        "fp", "least_id", F.coalesce("root", "fp").alias("root")
    )
    return stored(rooted, "rooted-fingerprints")


def near_duplicate_groups(docs: DataFrame, *, words: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Texts link when their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest ``doc_id`` that links lead to. Only distinct
    fingerprints are searched, so copies cost nothing. Null and empty texts have
    fingerprint 0 and link like any other; a text of fewer than ``words`` words is
    one shingle. Rows without ``doc_id`` get no component unless others reach them.
    """
    prints = stored(docs.select("doc_id", fingerprints(F.col("text"), words).alias("fp")), "fingerprints")
    rooted = rooted_fingerprints(prints, max_distance)
    roots = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    # Stored, so that the join below can split a fingerprint that very many rows share.
    component = stored(rooted.join(roots, "root").select("fp", "component_id"), "components")
    return prints.join(component, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, *, words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one row of every group of near duplicates: the smallest ``doc_id``.

    Of rows that share this ``doc_id`` one stays. A row without ``doc_id`` stays when
    its group has no row with one.
    """
    rows = numbered(docs, "fingerprinted-rows", fingerprints(F.col("text"), words).alias("fp"))
    prints = rows.select(F.col("whole.doc_id").alias("doc_id"), "fp", "row")
    order = F.struct(F.isnull("doc_id").alias("without_id"), "doc_id", "row")
    first = prints.groupBy("fp").agg(F.min(order).alias("first"))
    rooted = rooted_fingerprints(prints, max_distance)
    kept = rooted.join(first, "fp").groupBy("root").agg(F.min("first").alias("first"))
    return rows.join(kept.select("first.row"), "row", "left_semi").select("whole.*")
