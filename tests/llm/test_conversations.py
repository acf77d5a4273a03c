from __future__ import annotations

from tabclass.llm.conversations import maximal_conversations

SCHEMA = "conv_id long, turn long, role string, text string, n_turns string"


def made_up(spark, conversations):
    """Rows of made-up chats: {conv_id: [text, ...]}, roles alternating."""
    rows = [(c, i, ("user", "assistant")[i % 2], t, None) for c, own in conversations.items() for i, t in enumerate(own)]
    return spark.createDataFrame(rows, SCHEMA)


def test_only_conversations_that_nothing_continues_stay(spark):
    chats = {1: ["hi"], 2: ["hi", "hello"], 3: ["hi", "hello", "bye"], 4: ["hi", "no"], 5: ["hello", "hi"], 6: ["hi", "no"], 7: [None]}
    expected = {}
    for c, own in sorted(chats.items()):
        if not any(len(o) > len(own) and o[: len(own)] == own for o in chats.values()):
            expected.setdefault(tuple(own), [c, 0])[1] += 1
    rows = maximal_conversations(made_up(spark, chats)).collect()
    assert sorted((r["conv_id"], r["n_turns"], r["n_copies"]) for r in rows) == sorted((c, len(own), n) for own, (c, n) in expected.items())
    text = next(r["text"] for r in rows if r["conv_id"] == 3)
    assert text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nbye<|im_end|>\n"


def test_repeated_rows_nulls_and_empty_tables(spark):
    rows = [(1, None, None, "last", ""), (1, 0, "user", "first", ""), (1, 0, "user", "first", ""), (None, 0, "user", "nobody", "")]
    [row] = maximal_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert row["n_turns"] == 2 and row["text"].index("first") < row["text"].index("last")
    assert maximal_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
