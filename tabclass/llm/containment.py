"""Find short benchmark items inside long documents (decontamination).

A document is compared with an item by containment: the share of the item's
word shingles that the document has. Items are partitioned by their number
of shingles. Each size class has a MinHash sketch length of its own: the
item's smallest shingle hashes, just as many that a document with enough of the
item's shingles must have at least one of them. So the sketch search misses
nothing, and every find is verified by counting the exact shingles.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.llm.storage import fresh_folder, stored

#: ASCII characters that are no letters or digits separate words.
SEPARATORS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
PAIRS = "doc_id long, item_id long, containment double"


def shingles(text: str | None, words: int) -> list[bytes]:
    """Runs of ``words`` words of the lower-cased text, in order, with repeats."""
    own = (text or "").lower().encode().translate(SEPARATORS).split()
    if len(own) < words:
        return []
    joined, starts, at = b" ".join(own), [], 0
    for word in own:
        starts.append(at)
        at += len(word) + 1
    ends = [*starts[words:], at]
    return [joined[a : b - 1] for a, b in zip(starts, ends, strict=False)]


def size_class(n: int) -> int:
    """Items of 2**k to 2**(k+1)-1 shingles form class ``k``."""
    return n.bit_length() - 1


def sketch_lengths(sizes: set[int], threshold: float) -> dict[int, int]:
    """For each size class the number of smallest hashes that cannot all be missed."""
    longest: dict[int, int] = defaultdict(int)
    for n in sizes:
        may_miss = n - math.ceil(threshold * n - 1e-9)
        longest[size_class(n)] = max(longest[size_class(n)], may_miss + 1)
    return dict(longest)


class ItemIndex:
    """Sketches and shingles of a bounded block of items."""

    def __init__(self, items: list[tuple[int | None, str]], words: int, threshold: float, min_words: int = 1) -> None:
        self.threshold = threshold
        self.items: list[tuple[int | None, int, frozenset[bytes]]] = []
        self.probes: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            # An item of fewer words is one shingle of that many words.
            length = len(shingles(text, 1))
            n = min(words, length)
            if length >= min_words:
                self.items.append((item_id, n, frozenset(shingles(text, n))))
        lengths = sketch_lengths({len(own) for _, _, own in self.items}, threshold)
        for k, (_, n, own) in enumerate(self.items):
            by_hash = sorted(own, key=lambda s: (xxhash.xxh64_intdigest(s), s))
            for s in by_hash[: lengths[size_class(len(own))]]:
                self.probes[n][s].append(k)
        self.probes = {n: dict(own) for n, own in self.probes.items()}

    def find(self, text: str | None) -> list[tuple[int | None, float]]:
        """``(item_id, containment)`` of every item that the whole text holds."""
        found = []
        for n, probes in self.probes.items():
            own = shingles(text, n)
            candidates = {k for s in own if s in probes for k in probes[s]}
            if candidates:
                held = set(own)
                for k in candidates:
                    share = len(self.items[k][2] & held) / len(self.items[k][2])
                    if share >= self.threshold:
                        found.append((self.items[k][0], share))
        return found


def item_indexes(items: DataFrame, words: int, threshold: float, block_bytes: int, min_words: int = 1) -> Iterator[ItemIndex]:
    """Indexes over all items with at least ``min_words`` words, each of about ``block_bytes`` of text."""
    texts = items.where("text is not null").select("item_id", "text")
    volume = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = max(1, math.ceil(volume / block_bytes))
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    for block in range(n_blocks):
        yield ItemIndex([tuple(r) for r in texts.where(block_of == block).collect()], words, threshold, min_words)


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    *,
    words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = 16_000_000,
) -> DataFrame:
    """``doc_id, item_id, containment`` for every item that a document holds.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``. Items go to
    the executors in blocks of about ``block_bytes`` of text, one after the other,
    each held against all documents; more items mean more passes, not more
    memory. Nulls and texts without a word hold nothing and are in nothing;
    equal items are found each under its own id, and one without id is found with a
    null in its place; a repeated row is found again. Documents without id are left out.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "contained-items")
    for index in item_indexes(items, words, threshold, block_bytes):

        def search(batches: Iterator[pd.DataFrame], index: ItemIndex = index) -> Iterator[pd.DataFrame]:
            for rows in batches:
                found = [
                    (d, i, share)
                    for d, text in zip(rows["doc_id"], rows["text"], strict=True)
                    for i, share in index.find(text)
                ]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "containment"]).astype({"item_id": "Int64"})

        docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(search, PAIRS).write.mode(
            "append"
        ).parquet(folder)
    return spark.read.schema(PAIRS).parquet(folder)


def _holds_none(index: ItemIndex, text: Column) -> Column:
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([not index.find(text) for text in texts], dtype="bool")

    return F.pandas_udf(judged, "boolean")(text)


def without_contaminated(
    docs: DataFrame,
    items: DataFrame,
    *,
    words: int = 5,
    threshold: float = 0.8,
    min_words: int = 5,
    block_bytes: int = 16_000_000,
) -> DataFrame:
    """``docs`` without the rows that hold an item; other rows stay as they are.

    Each row is judged by its own text, whether or not its ``doc_id`` is null or repeated,
    and items count with or without an id. An item of fewer than ``min_words`` words, such
    as the answer "yes", condemns no document: clean texts have it too.
    """
    kept = docs
    for block, index in enumerate(item_indexes(items, words, threshold, block_bytes, min_words)):
        # A further block works on what the ones before it left, so only one index is held at a time.
        kept = (stored(kept, "clean-rows") if block else kept).where(_holds_none(index, F.col("text")))
    return kept
