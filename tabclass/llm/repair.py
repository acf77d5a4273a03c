"""Repair the structure of damaged conversations at the least cost.

Roles must read ``(s?(ua)+)?``: an optional system turn, then user and assistant in
turns. Rows are kept (K), given another role (R) or deleted (D), and empty turns
are inserted (I). Dynamic programming prices every state of a conversation; among
the cheapest edits the one whose audit, the edits' letters in order, sorts first is
found by ranking: every edit on a cheapest path is ranked by audits of one letter,
then of two, four and so on, each time from the ranks of its own half and of the
edit that its doubled pointer leads to.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabclass.llm.expressions import SPACES
from tabclass.llm.storage import stored

COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5
#: What a row can be: sound, to be deleted, truncated.
SOUND, USELESS, TRUNCATED = range(3)
ROLES = {"u": "user", "a": "assistant"}
#: The role that may follow each state (nothing yet, after system, user, assistant); a system turn may only come first.
EXPECTED = "uuau"
AFTER = {"s": 1, "u": 2, "a": 3}
COMPLETE = (0, 3)
#: Rows ranked at once; longer conversations are worked off in blocks.
BLOCK = 4096
NEVER = 1 << 60


def _edits(row: tuple[str, int] | None, state: int) -> Iterator[tuple[str, int, int, int]]:
    """``letter, cost, rows used, next state`` of each edit before ``row``, sorted by letter."""
    expected = AFTER[EXPECTED[state]]
    if row is not None:
        yield "D", COSTS["D"], 1, state
    yield "I", COSTS["I"], 0, expected
    if row is not None and row[1] != USELESS:
        more = TRUNCATED_COST if row[1] == TRUNCATED else 0
        if row[0] == EXPECTED[state] or (row[0] == "s" and state == 0):
            yield "K", COSTS["K"] + more, 1, AFTER[row[0]]
        yield "R", COSTS["R"] + more, 1, expected


def _with_insertions(layer: list[int], edits: list[list[tuple[str, int, int, int]]], after: list[int]) -> list[int]:
    """Costs of one layer of states; no cheapest path has more than two insertions in a row."""
    for _ in range(3):
        layer = [
            min([own, *[cost + (after if used else layer)[to] for _, cost, used, to in choices]])
            for own, choices in zip(layer, edits, strict=True)
        ]
    return layer


def _costs(rows: list[tuple[str, int]], end: list[int]) -> list[list[int]]:
    """The least cost from every state before each row, given the costs ``end`` after the last."""
    layers = [end]
    for row in reversed(rows):
        edits = [list(_edits(row, state)) for state in range(len(EXPECTED))]
        layers.append(_with_insertions([NEVER] * len(EXPECTED), edits, layers[-1]))
    return layers[::-1]


def _least_path(rows: list[tuple[str, int] | None], costs: list[list[int]], state: int) -> tuple[str, int]:
    """The audit of the cheapest edits of ``rows`` that sorts first, and the state after them.

    A last row of None stands for the end of the conversation.
    """
    letters, heads, leaving = [], [], {}
    for i, row in enumerate(rows):
        for q in range(len(EXPECTED)):
            for letter, cost, used, to in _edits(row, q):
                if costs[i][q] == cost + costs[i + used][to] < NEVER:
                    leaving.setdefault((i, q), []).append(len(letters))
                    letters.append(letter)
                    heads.append((i + used, to))
    if (0, state) not in leaving:
        return "", state
    end = len(letters)
    # Letters of one node differ, so the edit after another is known from its letter alone.
    pointers = [np.array([*[leaving.get(head, [end])[0] for head in heads], end])]
    rank = np.unique([*letters, " "], return_inverse=True)[1]
    while (pointers[-1] != end).any():
        rank = np.unique(rank * (end + 1) + rank[pointers[-1]], return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])
    steps = np.arange(1 << (len(pointers) - 1))
    path = np.full(len(steps), min(leaving[0, state], key=rank.__getitem__))
    for k, doubled in enumerate(pointers):
        path = np.where(steps >> k & 1, doubled[path], path)
    path = path[path != end]
    return "".join([letters[e] for e in path]), heads[path[-1]][1]


def cheapest_edits(codes: str, block: int = BLOCK) -> tuple[int, str]:
    """Cost and audit of the cheapest repair, of several the audit that sorts first.

    ``codes`` has two characters for each row: its role's initial, and what it is.
    """
    rows = [(codes[i], int(codes[i + 1])) for i in range(0, len(codes), 2)]
    starts = range(0, max(len(rows), 1), block)
    done = [0 if q in COMPLETE else NEVER for q in range(len(EXPECTED))]
    ends = [_with_insertions(done, [list(_edits(None, q)) for q in range(len(EXPECTED))], done)]
    for start in reversed(starts[1:]):
        ends.append(_costs(rows[start : start + block], ends[-1])[0])
    state, audit, total = 0, [], None
    for start in starts:
        own, end = rows[start : start + block], ends.pop()
        costs = _costs(own, end)
        total = costs[0][0] if total is None else total
        edits, state = _least_path(own if ends else [*own, None], costs, state)
        audit.append(edits)
    return total, "".join(audit)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    while part := list(itertools.islice(rows, size)):
        columns = zip(*part, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _by_conversation(rows: DataFrame, work: Callable[[object, Iterator[tuple]], Iterator[tuple]], schema: pa.Schema, ddl: str) -> DataFrame:
    """``work(conv_id, rows)`` for every conversation, its rows streaming in order of ``place``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        found = (out for conv_id, own in itertools.groupby(flat, lambda row: row[0]) for out in work(conv_id, own))
        yield from _in_batches(found, schema)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(run, ddl)


def marked_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with each row's ``place`` and first fault, stored.

    Rows are in order of turn (nulls first), then role and text; a null role or text is
    one blank. A row is ``blank`` without a visible character, else ``duplicate`` if an
    earlier row has the same role and text, else ``truncated`` unless its last visible
    character ends a sentence. ``illegal`` marks roles that may not follow the row before.
    Rows without ``conv_id`` are one conversation. Other columns are not read.
    """
    own = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = own.select("*", F.row_number().over(order).alias("place"), F.lag(F.left("role", F.lit(1))).over(order).alias("before"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    visible = F.rtrim(F.col("text"), F.lit(SPACES))
    fault = (
        F.when(visible == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    illegal = ~F.concat("before", F.left("role", F.lit(1))).isin("su", "ua", "au")
    marked = placed.select("conv_id", "turn", "role", "text", "place", fault.alias("fault"), F.coalesce(illegal, F.lit(False)).alias("illegal"))
    return stored(marked, "marked-turns")


def audit_conversations(marked: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` of every conversation.

    ``gaps`` counts the turn numbers missing between the first and the last one. ``marked``
    comes from ``marked_turns``.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])
    role = F.left("role", F.lit(1))
    useless = F.col("fault").isin("blank", "duplicate")
    kind = F.when(useless, str(USELESS)).when(F.col("fault") == "truncated", str(TRUNCATED)).otherwise(str(SOUND))
    codes = marked.select("conv_id", "place", F.concat(F.when(role.isin(*AFTER), role).otherwise("-"), kind).alias("code"))
    # Short conversations repeat the same codes; each task works them out once.
    known: dict[str, tuple[int, str]] = {}

    def audit(conv_id: object, own: Iterator[tuple]) -> Iterator[tuple]:
        codes = "".join([code for _, _, code in own])
        edits = known.get(codes) or cheapest_edits(codes)
        if len(codes) < 40 and len(known) < 50_000:
            known[codes] = edits
        yield conv_id, *edits

    turn = F.col("turn")
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
    )
    audits = _by_conversation(codes, audit, schema, "audited long, cost long, audit string")
    return counts.join(audits, F.col("conv_id").eqNullSafe(F.col("audited"))).drop("audited")


def repaired_turns(marked: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` of the conversations after their edits.

    Inserted turns have an empty text. Conversations stream through one task each, so
    only their audits are held in memory.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def repair(conv_id: object, own: Iterator[tuple]) -> Iterator[tuple]:
        state, place = 0, 0
        for letter in next(own)[3]:
            role, text = (None, "") if letter == "I" else next(own)[2:]
            if letter != "D":
                role = role if letter == "K" else ROLES[EXPECTED[state]]
                state, place = AFTER[role[0]], place + 1
                yield conv_id, place, role, text

    first = audits.select("conv_id", F.lit(0).alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = first.unionByName(marked.select("conv_id", "place", "role", "text"))
    return _by_conversation(rows, repair, schema, "conv_id long, place long, role string, text string")


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines in order of ``place``."""
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])

    def digest(conv_id: object, own: Iterator[tuple]) -> Iterator[tuple]:
        found, before = hashlib.sha256(), ""
        for _, _, role, text in own:
            found.update(f"{before}{role}:{text}".encode())
            before = "\n"
        yield conv_id, found.hexdigest()

    return _by_conversation(turns.select("conv_id", "place", "role", "text"), digest, schema, "conv_id long, sha256 string")
