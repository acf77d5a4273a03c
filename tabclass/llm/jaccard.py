"""Link documents whose sets of word shingles are nearly equal (PartEnum).

Sets are compared within bands of about equal size. For a band it is known how many
shingles two similar sets can differ in. The domain of shingles is cut into just so
many partitions that in one of them at most one shingle differs, and each partition
into three parts, of which two are then equal. Every choice of two parts gives a
signature, so similar sets share one (Arasu, Ganti and Kaushik, *Efficient Exact
Set-Similarity Joins*, VLDB 2006).

Of the sets that share a signature, each is first compared with one of them. Only
sets that are then in different components are compared among each other, so a
large group of near copies never meets pairwise. Before sets are compared, short
sketches tell pairs that certainly differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.llm.components import connected
from tabclass.llm.storage import stored

#: Odd 64-bit constants for hashing.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], "u8")
PARTS = 3
#: A signature of fewer shingles is too common alone and is joined with a further shingle.
FEW_SHINGLES = 2
#: Bits of a sketch, each the parity of the shingles that fall on it.
SKETCH_BITS = 512


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * FACTORS[1]
    values = (values ^ (values >> np.uint64(27))) * FACTORS[2]
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased text's word shingles.

    A text of fewer words is one shingle; without a word the set is empty.
    """
    own = (text or "").encode().lower().split()
    if len(own) < words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(own), len(own))] if own else [], "u8")
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, own)), ">u8").astype("u8")
    total = np.zeros(len(own) - words + 1, "u8")
    for i in range(words):
        total = mixed(total + hashes[i : len(own) - words + 1 + i] + FACTORS[0])
    return np.unique(total)


class Bands:
    """Bands of set sizes, and how many shingles similar sets of a band may differ in."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        #: The smallest size of each band; a band spans about two steps of similarity.
        self.starts = [1]

    def of(self, size: int) -> list[int]:
        """The band of ``size``, and the next if similar sets can lie there."""
        while len(self.starts) < 3 or self.starts[-3] <= size:
            self.starts.append(self.starts[-1] * 10_000 // self.percent**2 + 1)
        band = int(np.searchsorted(self.starts, size, "right")) - 1
        return [band, band + 1] if 100 * size >= self.percent * self.starts[band + 1] else [band]

    def most_differences(self, band: int) -> int:
        """Differences of two similar sets of which the larger one is in ``band``."""
        return (100 - self.percent) * 2 * (self.starts[band + 1] - 1) // (100 + self.percent)


def signatures(own: np.ndarray, bands: Bands) -> np.ndarray:
    """Signatures of a sorted set; any two similar sets have one in common."""
    if not len(own):
        return own
    # Similar sets also share one of their smallest hashes.
    prefix = own[: len(own) - -(-bands.percent * len(own) // 100) + 1]
    found = []
    for band in bands.of(len(own)):
        differences = bands.most_differences(band)
        if not differences:
            found.append(mixed(own.sum(keepdims=True) + mixed(np.array([band], "u8"))))
            continue
        partitions = differences // 2 + 1
        high, low = own >> np.uint64(32), own & np.uint64(0xFFFFFFFF)
        part = ((high * np.uint64(partitions) >> np.uint64(32)) * np.uint64(PARTS) + (low * np.uint64(PARTS) >> np.uint64(32))).astype("i8")
        sums = np.zeros(partitions * PARTS, "u8")
        np.add.at(sums, part, mixed(own))
        sizes = np.bincount(part, minlength=len(sums))
        # All parts of a partition but one.
        chosen = np.repeat(sums.reshape(-1, PARTS).sum(1), PARTS) - sums
        n_chosen = np.repeat(sizes.reshape(-1, PARTS).sum(1), PARTS) - sizes
        place = np.arange(len(sums), dtype="u8") + (np.uint64(band) << np.uint64(40))
        signed = mixed(chosen + mixed(place + FACTORS[0]))
        few = n_chosen < FEW_SHINGLES
        found += [signed[~few], mixed(signed[few][:, None] + prefix[None, :]).ravel()]
    return np.concatenate(found)


def sketch(own: np.ndarray) -> np.ndarray:
    """Parities of a set's shingles; two sets differ in at least as many shingles as bits."""
    odd = np.bincount((own & np.uint64(SKETCH_BITS - 1)).astype("i8"), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype("u1")).view("i8")


def _may_be_similar(percent: int) -> Column:
    """Whether sizes and sketches of the sets ``a`` and ``b`` leave room for enough similarity."""
    differing = sum(F.bit_count(F.get("sketch_a", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i)))) for i in range(SKETCH_BITS // 64))
    most = (100 - percent) * (F.col("n_a") + F.col("n_b"))
    return ((100 + percent) * F.abs(F.col("n_a") - F.col("n_b")) <= most) & ((100 + percent) * differing <= most)


def _described(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, node, signatures, sketch`` of every row.

    ``node`` numbers a distinct set. A task gives the signatures and the sketch of a set once.
    """
    names = ["doc_id", "n_shingles", "node", "signatures", "sketch"]
    longs = pa.list_(pa.int64())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = Bands(percent), set()
        for rows in batches:
            sizes, nodes, signed, sketches = [], [], [], []
            for text in rows["text"]:
                own = shingle_set(text.as_py(), words)
                node = int.from_bytes(xxhash.xxh3_64_digest(own.tobytes()), "big", signed=True) if len(own) else None
                sizes.append(len(own))
                nodes.append(node)
                new = node is not None and node not in seen
                signed.append(signatures(own, bands).view("i8") if new else None)
                sketches.append(sketch(own) if new else None)
                seen.add(node)
            columns = [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(signed, longs), pa.array(sketches, longs)]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], *columns], names)

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, node long, signatures array<long>, sketch array<long>"
    )


def _similar(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b``) of nodes whose sets are similar enough.

    The sets are made again from one text for each node, of those in pairs only.
    """

    def make(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shingle_set(t.as_py(), words).view("i8") for t in texts], pa.list_(pa.int64()))

    pairs = stored(pairs.select("a", "b"), "candidate-pairs")
    met = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "doc_id"), "node")
    texts = docs.select("doc_id", "text").join(met, "doc_id")
    sets = stored(texts.select("node", F.arrow_udf(make, "array<long>")("text").alias("own")), "shingle-sets")
    first, second = (sets.select(F.col("node").alias(c), F.col("own").alias(f"own_{c}")) for c in "ab")
    common = F.size(F.array_intersect("own_a", "own_b"))
    either = F.size("own_a") + F.size("own_b") - common
    return pairs.join(first, "a").join(second, "b").where(100 * common >= percent * either).select("a", "b")


def similar_groups(docs: DataFrame, *, words: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two texts link when their sets of distinct ``words``-word shingles have at least
    ``percent`` % of their union in common; ``component_id`` is the smallest ``doc_id``
    that links lead to. Equal sets count once, under a 64-bit number. Null texts and
    those without a word have no shingles and stay alone. Of rows that share a
    ``doc_id`` any text may stand for it; rows without one stay alone unless others
    have the same set. Other columns are not read.
    """
    described = stored(_described(docs, words, percent), "set-signatures")
    nodes = stored(
        described.where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("sketch", ignorenulls=True).alias("sketch")),
        "sets",
    )
    as_a, as_b = (nodes.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}")) for c in "ab")
    near = _may_be_similar(percent)
    signed = described.select("node", F.explode("signatures").alias("signature"))
    shared = signed.groupBy("signature").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last")
    members = stored(signed.join(shared.drop("last"), "signature").distinct(), "shared-signatures")

    first = members.where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    links = stored(_similar(first.join(as_a, "a").join(as_b, "b").where(near), docs, nodes, words, percent), "first-links")

    # What is left: sets with a common signature in different components.
    placed = members.select("signature", "node").join(connected(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    by_root = placed.groupBy("signature", "root").agg(F.count(F.lit(1)).alias("n"))
    main = by_root.groupBy("signature").agg(F.max_by("root", "n").alias("main"), F.count(F.lit(1)).alias("roots")).where("roots > 1")
    rest = stored(placed.join(main, "signature").select("signature", F.col("node").alias("b"), "root", "main").join(as_b, "b"), "parted-signatures")
    outside = rest.where("root != main").select(
        "signature", F.col("b").alias("a"), F.col("root").alias("root_a"), F.col("n_b").alias("n_a"), F.col("sketch_b").alias("sketch_a")
    )
    apart = (
        outside.join(rest, "signature")
        .where(F.expr("root_a != root AND (root = main OR a < b)") & near)
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    more = _similar(apart, docs, nodes, words, percent)

    rooted = nodes.join(connected(links.union(more)), "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    # Stored, so that the join below can split a set that very many rows share.
    component = stored(rooted.join(least, "root").select("node", "component_id"), "set-components")
    return described.join(component, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
