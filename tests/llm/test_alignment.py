from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tabclass.llm.alignment import align_tokens, count_links, last_of_group

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_groups_end_where_both_sides_end():
    rng = np.random.default_rng(3)
    for size in (1, 2, 5, 40, 400):
        ends = [np.append(np.flatnonzero(rng.random(size - 1) < share) + 1, size) for share in rng.random(2)]
        last_a, last_b = last_of_group(*ends)
        both = np.intersect1d(*ends)
        for own, last in zip(ends, (last_a, last_b), strict=True):
            assert (ends[1][last] == both[np.searchsorted(both, own)]).all()


def expected(texts: list[str | None]) -> list[tuple]:
    """Tokens of both libraries, cut wherever their byte offsets meet."""
    plain = Tokenizer.from_file(PATHS[0])
    plain.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    rows, links = [], []
    for text in texts:
        groups: list[tuple[list[int], list[int]]] = []
        found = plain.encode(" " + (text or ""), add_special_tokens=False)
        # Offsets in bytes: each id decoded on its own would lose split characters.
        printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
        a = [(i, bytes(to_byte[c] for c in token)) for i, token in zip(found.ids, found.tokens, strict=True)]
        b = []
        for i in pieces.encode(text or ""):
            piece = pieces.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
        if text and b"".join(t for _, t in a) == b"".join(t for _, t in b) == b" " + text.encode():
            while a:
                own_a, own_b = [a.pop(0)], [b.pop(0)]
                while (x := sum(len(t) for _, t in own_a)) != (y := sum(len(t) for _, t in own_b)):
                    (own_a if x < y else own_b).append((a if x < y else b).pop(0))
                groups.append(([i for i, _ in own_a], [i for i, _ in own_b]))
        rows.append(groups)
        links.append([(x[-1], y[-1]) for x, y in groups])
    counts = Counter(pair for own in links for pair in own)
    highest: Counter = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    return [
        (
            sum(len(x) for x, _ in groups),
            sum(len(y) for _, y in groups),
            len(groups),
            ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups),
            len(own),
            sum(counts[pair] == highest[pair[1]] for pair in own),
            sum(counts[pair] for pair in own),
        )
        for groups, own in zip(rows, links, strict=True)
    ]


@pytest.fixture(scope="module")
def texts(documents) -> list[str | None]:
    """Documents and made-up odd texts: nulls, blanks, special tokens' names, joined and cut characters."""
    odd = [None, "", " ", "  two  blanks ", "tab\tand\r\nlines\n\n", "<|endoftext|> <s> </s> <0x41>", "A" * 3000, "한국어 ½ ﬁ Å é 👩‍👩‍👧", "\x00\x7f", "▁ low line", "same text", "same text"]
    return odd + [r["text"] for r in documents.select("text").collect()]


def test_alignment_and_corpus_wide_counts(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS links", "2 AS n").repartition(5)
    found = count_links(align_tokens(docs, *PATHS).cache(), *PATHS).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == expected(texts)
    assert count_links(align_tokens(docs.limit(0), *PATHS), *PATHS).collect() == []
