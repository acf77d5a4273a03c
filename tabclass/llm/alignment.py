"""Align the tokens of two tokenizers over the same texts.

The tokens of a text under a byte-level BPE vocabulary (A) and a SentencePiece
model (B) cover the same bytes. Offsets where tokens of both end cut them into
groups, found by pointer jumping: every token points to the token of the other
side that overlaps it and reaches farthest to the right, and successors are
doubled until each token points at the last one of its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.llm.packing import load_tokenizer

#: Characters of text whose alignments go back to Spark in one batch.
BATCH_CHARACTERS = 2_000_000
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, alignment string, links binary"


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece of a SentencePiece model stands for."""
    return [
        bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    ]


def possible_links(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """All pairs of ids whose tokens can end together, as sorted ``a * len(b) + b``.

    Of two tokens that end together one is a suffix of the other. So there are no more
    pairs than the vocabularies have bytes, however large the corpus is.
    """

    def by_bytes(tokens: list[bytes]) -> dict[bytes, list[int]]:
        ids: dict[bytes, list[int]] = {}
        for i, token in enumerate(tokens):
            if token:
                ids.setdefault(token, []).append(i)
        return ids

    def suffixes(tokens: list[bytes], others: dict[bytes, list[int]]) -> Iterator[tuple[int, int]]:
        for i, token in enumerate(tokens):
            for start in range(len(token)):
                for j in others.get(token[start:], ()):
                    yield i, j

    pairs = {i * len(b) + j for i, j in suffixes(a, by_bytes(b))} | {i * len(b) + j for j, i in suffixes(b, by_bytes(a))}
    return np.array(sorted(pairs), "i8")


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of A and of B the B token that its group ends with.

    The arguments are the rising end offsets of two tokenizations of the same bytes.
    """
    # The other side's token at the last byte reaches as far as any that overlaps.
    over_b = np.searchsorted(ends_b, ends_a)
    over_a = np.searchsorted(ends_a, ends_b)
    own = np.arange(len(ends_b))
    # A token of B that none overruns is the last of its group and points to itself.
    farthest = np.concatenate([np.where(ends_a[over_a] > ends_b, len(ends_b) + over_a, own), over_b])
    while True:
        doubled = farthest[farthest]
        if np.array_equal(doubled, farthest):
            return farthest[len(ends_b) :], farthest[: len(ends_b)]
        farthest = doubled


class Aligner:
    """Two tokenizers and the texts of their ids, loaded once by every task."""

    def __init__(self, path_a: str, path_b: str) -> None:
        self.a = load_tokenizer(path_a)
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.bytes_a = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        self.bytes_b = piece_bytes(self.b)
        self.lengths_a = np.array([len(t) for t in self.bytes_a])
        self.lengths_b = np.array([len(t) for t in self.bytes_b])
        #: Each id followed by a comma, a bar, a semicolon or nothing.
        self.written = [f"{i}{mark}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in (",", "|", ";", "")]

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both sides, or None where they do not cover the same bytes."""
        if not text:
            return None
        a = self.a.encode_to_numpy(" " + text, disallowed_special=()).astype("i8")
        b = self.b.encode(text)
        plain = b" " + text.encode()
        if b"".join(map(self.bytes_b.__getitem__, b)) != plain or b"".join(map(self.bytes_a.__getitem__, a.tolist())) != plain:
            return None
        return a, np.array(b, "i8")

    def align(self, text: str | None) -> tuple[int, int, int, str, np.ndarray]:
        """Token counts, group count, the groups as text, and ``a * len(b) + b`` of each link."""
        found = self.tokens(text)
        if found is None:
            return 0, 0, 0, "", np.empty(0, "i8")
        a, b = found
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        last_a, last_b = last_of_group(ends_a, ends_b)
        group_ends = np.flatnonzero(last_b == np.arange(len(b)))
        linked = np.searchsorted(ends_a, ends_b[group_ends])
        # Groups in order, in each the ids of A before those of B.
        at_a = np.arange(len(a)) + np.append(-1, group_ends)[np.searchsorted(group_ends, last_a)] + 1
        at_b = np.arange(len(b)) + linked[np.searchsorted(group_ends, last_b)] + 1
        codes = np.empty(len(a) + len(b), "i8")
        codes[at_a], codes[at_b] = a * 4, b * 4
        codes[at_a[linked]] += 1
        codes[at_b[group_ends]] += 2
        codes[-1] += 1
        return len(a), len(b), len(group_ends), "".join(map(self.written.__getitem__, codes.tolist())), a[linked] * len(self.bytes_b) + b[group_ends]


def _rows(found: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*found, strict=True) if found else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, alignment, links`` for every row of ``docs``.

    ``path_a`` is a byte-level BPE file of the ``tokenizers`` library and reads the text
    after a space; ``path_b`` is a SentencePiece model, which adds that space itself.
    Special tokens' names in a text are plain text. ``alignment`` writes the groups as
    ``a1,a2|b1;a3|b2,b3``; ``links`` numbers the pairs of ids that end together, for
    ``count_links``. Null and empty texts, and those of which a tokenizer changes the
    bytes, have no tokens. Repeated rows are aligned each; other columns are not read.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("alignment", pa.string()), ("links", pa.binary())]
    )
    aligner = Aligner(path_a, path_b)
    pairs = possible_links(aligner.bytes_a, aligner.bytes_b)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(path_a, path_b)
        found, size = [], 0
        for rows in batches:
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                text = text.as_py()
                *counts, alignment, links = aligner.align(text)
                found.append((doc_id.as_py(), *counts, alignment, np.searchsorted(pairs, links).astype("<i4").tobytes()))
                size += len(text or "")
                if size > BATCH_CHARACTERS:
                    yield _rows(found, schema)
                    found, size = [], 0
        yield _rows(found, schema)

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED)


def count_links(aligned: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``aligned`` with ``n_links, n_best, count_sum`` in place of ``links``.

    A pair's count is the number of links in the whole table that hold it. ``n_best``
    counts the links whose pair no other pair of the same B id exceeds, ``count_sum``
    adds up the counts of all links. ``aligned`` is read twice, so store it first. The
    table of counts goes to every task: ``possible_links`` bounds its size.
    """
    aligner = Aligner(path_a, path_b)
    pairs = possible_links(aligner.bytes_a, aligner.bytes_b)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(pairs), "i8")
        for rows in batches:
            links = np.frombuffer(b"".join(rows["links"].to_pylist()), "<i4")
            counts += np.bincount(links, minlength=len(pairs))
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[met])], ["link", "n"])

    parts = aligned.select("links").mapInArrow(count, "link long, n long")
    total = parts.groupBy("link").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(pairs), "i8")
    counts[total["link"]] = total["n"]
    highest = np.zeros(len(aligner.bytes_b), "i8")
    np.maximum.at(highest, pairs % len(highest), counts)
    best = counts == highest[pairs % len(highest)]

    def measured(links: np.ndarray) -> list[int]:
        return [len(links), np.count_nonzero(best[links]), int(counts[links].sum())]

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for links in batches:
            yield pa.array([measured(np.frombuffer(x, "<i4")) for x in links.to_pylist()], pa.list_(pa.int64()))

    own = [c for c in aligned.columns if c != "links"]
    found = F.arrow_udf(measure, "array<long>")(F.col("links"))
    return aligned.select(*own, found.alias("_found")).select(
        *own, *[F.col("_found")[i].alias(name) for i, name in enumerate(["n_links", "n_best", "count_sum"])]
    )
