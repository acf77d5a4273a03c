"""Pack tokenized documents into training sequences of a fixed length.

Best-fit decreasing gives a first packing. A local search then exchanges
documents between underfull sequences (one for one, two for one, or a move),
always so that the sum of squared fills grows, until sequences run empty.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.llm.storage import stored

END_OF_DOCUMENT = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = PIECES + ", sequence_id long, offset long"


#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes of Latin-1 stand for themselves; the others, in order, are the
    characters from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level BPE file of the ``tokenizers`` library, with the same ids.

    ``tiktoken`` gives them about five times faster. It needs ids in merge order,
    which such vocabularies have.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    characters = byte_characters()
    ranks = {bytes(characters[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut(ids: bytes, limit: int) -> Iterator[tuple[int, int, int, int]]:
    """``piece, start, length, crc32`` of a document's ids; only long ones are cut.

    The first piece takes what is over, so that all others fill a sequence.
    """
    n = len(ids) // 4
    start, end = 0, n % limit or min(n, limit)
    piece = 0
    while start < n:
        yield piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])
        piece, start, end = piece + 1, end, end + limit


def token_pieces(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Pieces of at most ``limit`` tokens of every document, its end token included.

    ``tokenizer_path`` is a ``tokenizers`` file that every executor can read. A null
    text counts as empty and yields the end token alone.
    """

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    # Arrow keeps ids whole beside nulls, where pandas would make them floats.
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)

        def encode(text: str | None) -> bytes:
            ids = tokenizer.encode_to_numpy(text or "", allowed_special="all")
            return np.append(ids, END_OF_DOCUMENT).astype("<u4").tobytes()

        for rows in batches:
            found = [
                (doc_id.as_py(), *piece)
                for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True)
                for piece in cut(encode(text.as_py()), limit)
            ]
            columns = zip(*found, strict=True) if found else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def best_fit(lengths: np.ndarray, limit: int) -> list[list[int]]:
    """Best-fit decreasing: each piece goes where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(limit + 1)]
    open_rooms = 0  # bit r is set when a bin with room r exists
    for k in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[k])
        fitting = open_rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                open_rooms &= ~(1 << room)
            bins[own].append(k)
        else:
            room, own = limit, len(bins)
            bins.append([k])
        if room > n:
            by_room[room - n].append(own)
            open_rooms |= 1 << (room - n)
    return bins


def empty_bins(bins: list[list[int]], lengths: np.ndarray, limit: int) -> list[list[int]]:
    """Local search over the underfull bins, from the emptiest on.

    What a bin gives to a fuller one makes the squared fills grow; a bin that can
    give everything disappears. All are tried, again after any has disappeared,
    until none does or no packing could have fewer.
    """
    least = math.ceil(lengths.sum() / limit)
    full = [own for own in bins if lengths[own].sum() == limit]
    bins = [own for own in bins if lengths[own].sum() < limit]
    if len(full) + len(bins) <= least:
        return full + bins
    pieces = np.array([k for own in bins for k in own])
    where = np.repeat(np.arange(len(bins)), [len(own) for own in bins])
    lengths = lengths[pieces]
    fill = np.bincount(where, lengths).astype("i8")
    alive, least = len(bins), least - len(full)
    # What a bin can give back: each of its pieces or, in the places after them, nothing.
    where = np.append(where, np.arange(len(bins)))
    given = np.append(lengths, np.zeros(len(bins), "i8"))
    before = alive + 1
    while least < alive < before:
        before, order = alive, np.argsort(fill, kind="stable")
        for source in order[fill[order] > 0].tolist():
            if alive <= least:
                break
            while fill[source]:
                room = np.where(fill < fill[source], -1 - limit, limit - fill)
                room[source] = -1 - limit
                takes = np.maximum(room[where] + given, -1)
                # For each total that may leave, the least that its taker gives back; the last place is for no taker.
                least_back = np.full(limit + 2, limit + 1)
                np.minimum.at(least_back, takes, given)
                least_back = np.minimum.accumulate(least_back[limit::-1])[::-1]
                own = np.flatnonzero(where[: len(pieces)] == source)
                own = own[np.argsort(-lengths[own], kind="stable")]
                # A third piece of the same length makes no new total.
                own = np.append(own[:2], own[2:][lengths[own[2:]] != lengths[own[:-2]]])
                # Every single piece (twice the same place) and every pair.
                one, other = np.triu_indices(len(own))
                totals = lengths[own[one]] + np.where(one == other, 0, lengths[own[other]])
                gains = totals - least_back[totals]
                best = int(gains.argmax())
                gain, total = gains[best], totals[best]
                if gain <= 0:
                    break
                back = int(np.where((takes >= total) & (given == total - gain), takes, limit + 1).argmin())
                target = where[back]
                where[own[[one[best], other[best]]]] = target
                if back < len(pieces):
                    where[back] = source
                fill[target] += gain
                fill[source] -= gain
            alive -= not fill[source]
    packed: list[list[int]] = [[] for _ in bins]
    for k, b in zip(pieces.tolist(), where[: len(pieces)].tolist(), strict=True):
        packed[b].append(k)
    return full + [own for own in packed if own]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, *, limit: int = 2048, group_pieces: int = 8192
) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``limit`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: the span
    of the document's ids, a checksum of them, and their place. Pieces are dealt by
    a hash to groups of about ``group_pieces``, each packed by one task; a group
    leaves at most about one sequence partly empty. Repeated rows are packed each
    for itself, also without ``doc_id``; an empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, limit), "token-pieces")
    n_groups = max(1, math.ceil(pieces.count() / group_pieces))
    # The span and checksum make equal ids of odd tables fall apart.
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(n_groups))

    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("doc_id", "piece", "start")])
        lengths = rows["length"].to_numpy()
        bins = empty_bins(best_fit(lengths, limit), lengths, limit)
        number, offset = np.empty(len(rows), "i8"), np.empty(len(rows), "i8")
        for k, own in enumerate(bins):
            number[own] = k
            offset[own] = np.cumsum(lengths[own]) - lengths[own]
        number += key[0].as_py() << 32
        rows = rows.drop_columns("pack_group")
        return rows.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    return pieces.withColumn("pack_group", group).groupBy("pack_group").applyInArrow(pack, PLACES)
