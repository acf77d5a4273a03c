"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in windows, once forwards and once backwards,
and gives every byte a probability for each language; a document's
probabilities are the means over all its bytes. It is trained here, in numpy,
by backpropagation through time on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"


class GatedUnit:
    """One direction: a gated recurrent layer whose input is one byte.

    ``inputs[b]`` holds what byte ``b`` adds to the update gate, the reset
    gate and the candidate state, side by side; ``loops`` does so for the
    previous state.
    """

    def __init__(self, size: int, rng: np.random.Generator) -> None:
        self.size = size
        self.inputs = rng.normal(0, 0.3, (256, 3 * size)).astype("f4")
        self.loops = rng.normal(0, size**-0.5, (size, 3 * size)).astype("f4")

    def states(self, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each of ``steps`` (time x batch bytes)."""
        n = self.size
        out = np.empty((*steps.shape, n), "f4")
        h = np.zeros((steps.shape[1], n), "f4")
        to_gates, to_new = np.ascontiguousarray(self.loops[:, : 2 * n]), np.ascontiguousarray(self.loops[:, 2 * n :])
        of_gates, of_new = np.ascontiguousarray(self.inputs[:, : 2 * n]), np.ascontiguousarray(self.inputs[:, 2 * n :])
        for t, x in enumerate(steps):
            gates = h @ to_gates
            gates += of_gates.take(x, 0)
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            z, r, g = gates[:, :n], gates[:, n:], h @ to_new
            new = r * g
            new += of_new.take(x, 0)
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((h, z, r, new, g))
            h = np.subtract(h, new, out=out[t])
            h *= z
            h += new
        return out

    def gradients(self, steps: np.ndarray, kept: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagation through time: gradients of ``inputs`` and ``loops``."""
        n = self.size
        d_in = np.empty((*steps.shape, 3 * n), "f4")
        d_loops = np.zeros_like(self.loops)
        dh = np.zeros((steps.shape[1], n), "f4")
        for t in range(len(steps) - 1, -1, -1):
            h, z, r, new, g = kept[t]
            dh = dh + d_states[t]
            d_new = dh * (1 - z) * (1 - new**2)
            d_z = dh * (h - new) * z * (1 - z)
            d_r = d_new * g * r * (1 - r)
            d_in[t] = np.concatenate([d_z, d_r, d_new], 1)
            d_loop = np.concatenate([d_z, d_r, d_new * r], 1)
            d_loops += h.T @ d_loop
            dh = dh * z + d_loop @ self.loops.T
        flat, seen = d_in.reshape(-1, 3 * n), steps.ravel()
        d_inputs = np.stack([np.bincount(seen, flat[:, k], 256) for k in range(3 * n)], 1)
        return d_inputs.astype("f4"), d_loops


@dataclass
class ByteTagger:
    """Both directions and the layer that turns their states into languages."""

    languages: list[str]
    forward: GatedUnit
    backward: GatedUnit
    out: np.ndarray
    bias: np.ndarray
    window: int

    def positions(self, steps: np.ndarray) -> np.ndarray:
        """Probabilities of each language at every byte (language x time x batch)."""
        n = self.forward.size
        there = self.forward.states(steps).reshape(-1, n)
        back = self.backward.states(steps[::-1])[::-1].reshape(-1, n)
        # Languages come first: sums over them are then long vector operations.
        chances = self.out[:n].T @ there.T
        chances += self.out[n:].T @ back.T
        chances += self.bias[:, None]
        chances -= chances.max(0)
        np.exp(chances, out=chances)
        chances /= chances.sum(0)
        return chances.reshape(-1, *steps.shape)

    def documents(self, texts: list[bytes], batch: int = 2048) -> np.ndarray:
        """Mean probabilities over all bytes of each text; rows of empty texts are 0."""
        sizes = np.array([len(t) for t in texts], "i8")
        windows = -(-sizes // self.window)
        padded = b"".join(t.ljust(w * self.window, b"\0") for t, w in zip(texts, windows.tolist(), strict=True))
        cut = np.frombuffer(padded, "u1").reshape(-1, self.window)
        owner = np.repeat(np.arange(len(texts)), windows)
        last = np.cumsum(windows) - 1
        filled = np.full(len(cut), self.window)
        filled[last[windows > 0]] = (sizes - (windows - 1) * self.window)[windows > 0]
        total = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(cut), batch):
            part = slice(i, i + batch)
            chances = self.positions(np.ascontiguousarray(cut[part].T))
            chances *= np.arange(self.window)[:, None] < filled[part]
            np.add.at(total, owner[part], chances.sum(1).T)
        return total / np.maximum(sizes, 1)[:, None]


def train_tagger(
    texts: list[bytes],
    labels: list[str],
    *,
    size: int = 8,
    window: int = 64,
    steps: int = 350,
    batch: int = 160,
    rate: float = 0.01,
    seed: int = 7,
) -> ByteTagger:
    """Fit a tagger on labelled texts; every byte is taught its text's language.

    Each step takes ``batch`` windows at random places, as many of each
    language, and moves all weights by Adam.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    model = ByteTagger(
        languages,
        GatedUnit(size, rng),
        GatedUnit(size, rng),
        rng.normal(0, 0.1, (2 * size, len(languages))).astype("f4"),
        np.zeros(len(languages), "f4"),
        window,
    )
    by_language = [[t for t, x in zip(texts, labels, strict=True) if x == k and t] for k in languages]
    weights = [model.forward.inputs, model.forward.loops, model.backward.inputs, model.backward.loops, model.out, model.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    present = [k for k, own in enumerate(by_language) if own]
    for step in range(1, steps + 1 if present else 1):
        truth = np.array(present)[np.arange(batch) % len(present)]
        x = np.zeros((window, batch), "u1")
        for i, k in enumerate(truth):
            text = by_language[k][rng.integers(len(by_language[k]))]
            at = rng.integers(max(1, len(text) - window + 1))
            part = np.frombuffer(text[at : at + window], "u1")
            x[: len(part), i] = part
        kept_f, kept_b = [], []
        states = np.concatenate(
            [model.forward.states(x, kept_f), model.backward.states(x[::-1], kept_b)[::-1]], -1
        )
        scores = states @ model.out + model.bias
        scores = np.exp(scores - scores.max(-1, keepdims=True))
        scores /= scores.sum(-1, keepdims=True)
        scores[:, np.arange(batch), truth] -= 1
        scores = (scores * (x > 0)[:, :, None] / max(1, np.count_nonzero(x))).astype("f4")
        d_states = scores @ model.out.T
        found = [
            *model.forward.gradients(x, kept_f, d_states[:, :, :size]),
            *model.backward.gradients(x[::-1], kept_b, d_states[::-1, :, size:]),
            states.reshape(-1, 2 * size).T @ scores.reshape(-1, len(languages)),
            scores.sum((0, 1)),
        ]
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(weights, found, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= now * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def language_sample(docs: DataFrame, per_language: int = 400, chars: int = 2000, slices: int = 64) -> DataFrame:
    """``text, lang``: up to ``per_language`` labelled texts of each language.

    The smallest hashes of ``doc_id`` decide, so the choice is the same in every
    run. Of a long text, ``chars`` characters from a place that the hash
    chooses are taken. Most rows may share a language, so the choice is first made
    among the input partitions of each of ``slices`` groups, then among its results.
    Rows without language or text are left out; a repeated row can be taken again.
    """
    order = F.xxhash64(F.lit("sample"), "doc_id")
    start = F.pmod(F.xxhash64(F.lit("start"), "doc_id"), F.greatest(F.length("text") - chars, F.lit(1)))
    rows = docs.where("lang is not null and text is not null and text != ''").select(
        "lang",
        order.alias("order"),
        F.col("text").substr(start.cast("int") + 1, F.lit(chars)).alias("text"),
        (F.spark_partition_id() % slices).alias("slice"),
    )
    for group in (["lang", "slice"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("order", "text"))
        rows = rows.withColumn("rank", rank).where(F.col("rank") <= per_language).drop("rank")
    return rows.select("text", "lang")


def fit_language_model(docs: DataFrame, **options) -> ByteTagger:
    """Train on a bounded sample of ``docs`` (``doc_id, text, lang``)."""
    rows = language_sample(docs).collect()
    rows.sort()
    return train_tagger([r["text"].encode() for r in rows], [r["lang"] for r in rows], **options)


def language_of(model: ByteTagger, text: Column) -> Column:
    """A struct ``lang, score`` for each whole text.

    ``und`` with score 0 stands for null, for texts without a letter, and for
    every text when the model has learned no language.
    """

    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            known = [bool(t) and bool(model.languages) and any(map(str.isalpha, t)) for t in texts]
            lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if any(known):
                chances = model.documents([t.encode() for t, k in zip(texts, known, strict=True) if k])
                lang[known] = np.array(model.languages, object)[chances.argmax(1)]
                score[known] = chances.max(1).clip(0, 1)
            yield pd.DataFrame({"lang": lang, "score": score})

    return F.pandas_udf(label, "lang string, score double")(text)


def identify_languages(docs: DataFrame, model: ByteTagger) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``."""
    return docs.select("doc_id", language_of(model, F.col("text")).alias("found")).select(
        "doc_id", F.col("found.lang").alias("lang_pred"), "found.score"
    )
