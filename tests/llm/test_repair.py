from __future__ import annotations

import hashlib
import itertools
import random
import re

from tabclass.llm.repair import audit_conversations, cheapest_edits, marked_turns, repaired_turns, transcript_digests

RIGHT = re.compile(r"(s?(ua)+)?")


def every_repair(rows: list[tuple[str, int]]) -> tuple[int, str]:
    """The cheapest repair of a few rows by trying all edits and up to three insertions."""
    best = []
    for n_inserted in range(4):
        for places in itertools.combinations_with_replacement(range(len(rows) + 1), n_inserted):
            options = []
            for i in range(len(rows) + 1):
                options += [[("I", 5, "u"), ("I", 5, "a")]] * places.count(i)
                if i < len(rows):
                    role, kind = rows[i]
                    more = 5 * (kind == 2)
                    kept = [("K", more, role), ("R", 1 + more, "u"), ("R", 1 + more, "a")] if kind != 1 else []
                    options.append([("D", 2, ""), *kept])
            for edits in itertools.product(*options):
                if RIGHT.fullmatch("".join(r for _, _, r in edits)):
                    best.append((sum(c for _, c, _ in edits), "".join(e for e, _, _ in edits)))
    return min(best)


def test_cheapest_edits_against_all_edits():
    rng = random.Random(2)
    for _ in range(150):
        rows = [(rng.choice("ssuuuaaa-"), rng.choice([0, 0, 0, 1, 2])) for _ in range(rng.randrange(6))]
        codes = "".join(f"{role}{kind}" for role, kind in rows)
        expected = every_repair(rows)
        for block in (1, 2, 100):
            assert cheapest_edits(codes, block) == expected


def test_long_conversations_in_blocks():
    rng = random.Random(7)
    codes = "".join(rng.choice(["u0", "a0", "a2", "u1", "s0"]) for _ in range(1000))
    assert cheapest_edits(codes, 37) == cheapest_edits(codes)


def test_faults_edits_and_transcripts(spark):
    # Chat turns made up for the test, with faults in them.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 3, "user", " \t"), (2, 4, "user", "Why?"), (2, 4, "user", "Why?"), (2, 9, "assistant", "So."),
        (3, None, None, None), (3, 5, "tool", "Yes."),
        (4, 0, "user", "Why?"), (4, 1, "assistant", "So"), (4, 2, "user", "And?"), (4, 3, "assistant", "Well."),
        (None, 0, "assistant", "Alone."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' AS place", "1 AS fault")
    marked = marked_turns(turns.repartition(4))
    audits = audit_conversations(marked)
    assert {r["conv_id"]: tuple(r)[1:] for r in audits.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (4, 1, 1, 0, 2, 4, "DKDK"),
        3: (0, 1, 0, 0, 1, 4, "DD"),
        4: (0, 0, 0, 1, 0, 4, "DDKK"),
        None: (0, 0, 0, 0, 0, 2, "D"),
    }
    digests = {r["conv_id"]: r["sha256"] for r in transcript_digests(repaired_turns(marked, audits)).collect()}
    expected = {1: "user:Hi.\nassistant:Hello!", 2: "user:Why?\nassistant:So.", 4: "user:And?\nassistant:Well."}
    assert digests == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in expected.items()}
    assert audit_conversations(marked_turns(turns.limit(0))).collect() == []
