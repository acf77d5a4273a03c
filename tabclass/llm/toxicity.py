"""Toxicity scores from a weighted finite-state grammar of clauses.

An insult transducer first rewrites words to symbols: insult, threat, target, negation
and reported speech. Further transducers rewrite these by what came before them, so
that a plain insult differs from one that is aimed at someone, denied or merely quoted,
and a threat from a harmless verb. They are composed into one machine, which reads each
clause once. Insult stems and the weight of every kind of clause are learned from
labelled clauses; a text's score adds up the weights of its matched clauses. How much a
text says that has one such word only is learned apart: the beginning of an insult may
also begin a harmless word, but seldom do several meet by chance.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.llm.storage import stored

#: Known insults; each counts as a few toxic clauses before any label is read.
INSULTS = "idiot moron imbecile stupid loser scum worthless pathetic disgusting trash".split()
THREATS = "kill hurt destroy burn stab shoot strangle beat".split()
TARGETS = "you your yours he she they him her them du dich dir ihr euch tu toi vous te tú usted ustedes".split()
NEGATIONS = "not never no isn't aren't don't nicht kein keine nie ne pas jamais nunca".split()
REPORTS = "said says say told called calls wrote quoted sagte sagt nannte dit disait appelé dijo dice llamó".split()

#: A clause's symbols: insult, threat, target, negation, report, any other word; then what
#: the transducers make of them: quoted, denied, aimed at someone, threatened.
SYMBOLS = "ITYNR." + "qdah"
#: The clause is of the first kind whose symbol the composed machine puts out.
KINDS = {"q": "reported", "d": "negated", "a": "aimed", "I": "insult", "h": "threat"}

Transducer = dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], str]]


def rewriting(mark: str, changes: dict[str, str], reach: int | None = None) -> Transducer:
    """Rewrites the symbols in ``changes`` up to ``reach`` places after ``mark``.

    Without ``reach``, anywhere after it. The state counts the places left.
    """
    moves = {}
    for left in range((reach or 1) + 1):
        for symbol in SYMBOLS:
            after = (reach or 1) if symbol == mark else left if reach is None else max(left - 1, 0)
            moves[(left,), symbol] = (after,), changes.get(symbol, symbol) if left else symbol
    return moves


def composed(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does to the output of ``first``."""
    states = {state for state, _ in second}
    moves = {}
    for (state, symbol), (after, passed) in first.items():
        for other in states:
            then, out = second[other, passed]
            moves[state + other, symbol] = after + then, out
    return moves


STEPS = [
    rewriting("R", {"I": "q", "T": "q"}),
    rewriting("N", {"I": "d", "T": "d"}, 4),
    rewriting("Y", {"I": "a"}),
    rewriting("I", {"Y": "a"}),
    rewriting("T", {"Y": "h"}, 5),
]
MACHINE = reduce(composed, STEPS)


def kind_of(symbols: str) -> str | None:
    """What the composed machine makes of a clause's symbols; None if nothing matches."""
    state, seen = (0,) * len(STEPS), set()
    for symbol in symbols:
        state, out = MACHINE[state, symbol]
        seen.add(out)
    return next((kind for out, kind in KINDS.items() if out in seen), None)


#: What each kind of clause counts as before any label is read: toxic and clean clauses.
BELIEFS = {"reported": (1, 2), "negated": (1, 2), "aimed": (4, 0.5), "insult": (3, 0.5), "threat": (3, 0.5)}

#: The same for texts with a single insult, by whether that word or only its beginning is known.
LONE_BELIEFS = {"word": (3, 0.5), "stem": (1, 0.5)}

CLAUSE_END = r"[.!?;\n]+"
WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
STEM_LENGTHS = range(3, 9)


@dataclass
class Grammar:
    """Learned weights; ``stems`` ending in a blank stand for whole words.

    ``lone`` holds the most that a text's clauses weigh together if they have one
    insult only: a whole ``word`` or a known ``stem``.
    """

    stems: dict[str, float]
    patterns: dict[str, float]
    prior: float
    lone: dict[str, float] = field(default_factory=dict)
    symbols: dict[str, str] = field(init=False)

    def __post_init__(self) -> None:
        words = ((TARGETS, "Y"), (NEGATIONS, "N"), (REPORTS, "R"), (THREATS, "T"))
        self.symbols = {w: s for own, s in words for w in own}
        starts = [re.escape(s[:-1]) + r"(?![^\W_])" if s[-1] == " " else re.escape(s) for s in sorted(self.stems, key=len, reverse=True)]
        starts += [re.escape(w) + r"(?![^\W_])" for w in THREATS]
        self.start = re.compile(r"(?<![^\W_])(?:" + "|".join(starts) + ")")

    def insult(self, word: str) -> float:
        """Weight of the longest stem that the word begins with; 0 for none."""
        if word + " " in self.stems:
            return self.stems[word + " "]
        for n in range(min(len(word), STEM_LENGTHS[-1]), STEM_LENGTHS[0] - 1, -1):
            if word[:n] in self.stems:
                return self.stems[word[:n]]
        return 0.0

    def clause(self, clause: str) -> tuple[str, float, set[str]] | None:
        """The clause's kind, weight and insults; None if nothing matches."""
        words = WORD.findall(clause)
        weights = [self.insult(w) for w in words]
        kind = kind_of("".join("I" if k else self.symbols.get(w, ".") for w, k in zip(words, weights, strict=True)))
        if kind is None:
            return None
        insults = {w for w, k in zip(words, weights, strict=True) if k}
        return kind, min(self.patterns[kind], max(weights)) if insults else self.patterns[kind], insults

    def clauses(self, text: str | None) -> list[tuple[str, float, set[str]]]:
        """Kind, weight and insults of every matched clause of a whole text."""
        lowered = (text or "").lower()
        if not self.start.search(lowered):
            return []
        return [m for c in re.split(CLAUSE_END, lowered) if self.start.search(c) and (m := self.clause(c))]

    def matches(self, text: str | None) -> list[tuple[str, float]]:
        """Kind and weight of every matched clause of a whole text."""
        return [(kind, weight) for kind, weight, _ in self.clauses(text)]

    def lone_insult(self, found: list[tuple[str, float, set[str]]]) -> tuple[str, str] | None:
        """``word`` or ``stem``, and the insult, if matched clauses have no other and no threat."""
        insults = set().union(*(own for _, _, own in found))
        if len(insults) != 1 or not all(own for _, _, own in found):
            return None
        (only,) = insults
        return "word" if only + " " in self.stems else "stem", only

    def score(self, text: str | None) -> float:
        """Chance that the text is toxic; equal clauses of it add up."""
        found = self.clauses(text)
        total = sum(weight for _, weight, _ in found)
        if lone := self.lone_insult(found):
            total = min(total, self.lone.get(lone[0], total))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.prior + total))))


def labelled_texts(docs: DataFrame, labels: DataFrame, toxic: int = 2000, clean: int = 6000) -> DataFrame:
    """``text, toxic`` of a bounded number of labelled texts, in lower case.

    ``labels`` has ``doc_id, toxic``; other columns of either table play no part.
    """
    known = labels.where("doc_id is not null").select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic"))

    def some(label: int, most: int) -> DataFrame:
        return known.where(F.col("toxic") == label).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most)

    chosen = some(1, toxic).union(some(0, clean))
    # At most toxic + clean rows of two numbers.
    texts = docs.select("doc_id", F.lower("text").alias("text")).where("text is not null")
    return texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("text", "toxic")


def clauses_of(texts: DataFrame) -> DataFrame:
    """``clause, toxic``: the distinct clauses of labelled texts.

    Taking each clause once keeps copies and common passages from looking like evidence.
    """
    return texts.select(F.explode(F.split("text", CLAUSE_END)).alias("clause"), "toxic").where("trim(clause) != ''").distinct()


def _evidence(toxic: float, clean: float, n_toxic: float, n_clean: float) -> float:
    """Log-likelihood ratio statistic (G) of a count against the classes' sizes."""
    n, share = toxic + clean, n_toxic / (n_toxic + n_clean)
    expected = (n * share, n * (1 - share))
    return 2 * sum(k * math.log(k / e) for k, e in zip((toxic, clean), expected, strict=True) if k)


def choose_stems(counts: dict[str, tuple[float, float]], n_toxic: float, n_clean: float, evidence: float = 30) -> dict[str, float]:
    """Stems that mark toxic clauses beyond chance, with their log-odds weights.

    A longer stem stays beside a shorter one only if it is much more telling;
    a shorter one goes if a longer one has nearly all its toxic clauses.
    """
    weights = {}
    for stem, (toxic, clean) in counts.items():
        weight = math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))
        if weight > math.log(20) and _evidence(toxic, clean, n_toxic, n_clean) > evidence:
            weights[stem] = weight
    longer = {}
    for stem in weights:
        for n in range(STEM_LENGTHS[0], len(stem)):
            longer[stem[:n]] = max(longer.get(stem[:n], 0), counts[stem][0])
    chosen: dict[str, float] = {}
    for stem in sorted(weights, key=lambda s: (len(s), s)):
        shorter = max((chosen.get(stem[:n], 0) for n in range(STEM_LENGTHS[0], len(stem))), default=0)
        if longer.get(stem, 0) < 0.97 * counts[stem][0] and weights[stem] > shorter + (math.log(3) if shorter else 0):
            chosen[stem] = weights[stem]
    return chosen


def lone_weights(texts: DataFrame, grammar: Grammar) -> dict[str, float]:
    """Weights of texts with one insult only, from labelled texts; equal clauses count once."""

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for text, toxic in zip(rows["text"], rows["toxic"], strict=True):
                if lone := grammar.lone_insult(grammar.clauses(text)):
                    known, insult = lone
                    clause = next((c for c in re.split(CLAUSE_END, text.lower()) if insult in c), text)
                    found.append((known, clause, toxic))
            yield pd.DataFrame(found, columns=["known", "clause", "toxic"])

    seen = texts.mapInPandas(single, "known string, clause string, toxic int").distinct().groupBy("known", "toxic").count()
    counts = {(r["known"], r["toxic"]): r["count"] for r in seen.collect()}
    sizes = {r["toxic"]: r["count"] for r in texts.distinct().groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0) + 10, sizes.get(0, 0) + 90
    return {
        known: math.log((counts.get((known, 1), 0) + toxic) / n_toxic) - math.log((counts.get((known, 0), 0) + clean) / n_clean)
        for known, (toxic, clean) in LONE_BELIEFS.items()
    }


def learn_grammar(docs: DataFrame, labels: DataFrame) -> Grammar:
    """Learn stems and pattern weights from ``labels`` (``doc_id, toxic``).

    Without any label the known insults and beliefs alone make the grammar. Rows without
    id, label or text teach nothing, and repeated rows no more than one.
    """
    texts = stored(labelled_texts(docs, labels), "labelled-texts")
    clauses = stored(clauses_of(texts), "labelled-clauses")
    # A word counts once for each word before it: near copies repeat both.
    own = F.split("clause", r"[^\p{L}\p{N}']+")
    words = (
        clauses.select(F.explode(F.arrays_zip(own.alias("word"), F.concat(F.array(F.lit("")), own).alias("before"))).alias("at"), "toxic")
        .select("at.word", "at.before", "toxic")
        .distinct()
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )
    words = stored(words, "labelled-words")
    sizes = words.agg(F.sum("toxic"), F.sum("clean")).first()
    n_toxic, n_clean = (sizes[0] or 0) + 100, (sizes[1] or 0) + 900
    stems = F.array(F.concat("word", F.lit(" ")), *[F.substring("word", 1, n) for n in STEM_LENGTHS])
    found = (
        words.where(F.length("word") >= STEM_LENGTHS[0])
        .select(F.explode(F.array_distinct(stems)).alias("stem"), "toxic", "clean")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") * n_clean > 5 * F.col("clean") * n_toxic)
        .where("toxic >= 4")
    )
    counts = {r["stem"]: (r["toxic"], r["clean"]) for r in found.collect()}
    for word in INSULTS:
        toxic, clean = counts.get(word + " ", (0, 0))
        counts[word + " "] = (toxic + 8, clean)
    grammar = Grammar(choose_stems(counts, n_toxic, n_clean), {name: 9.0 for name in BELIEFS}, math.log(n_toxic / n_clean))

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for rows in batches:
            seen.update((name, t) for c, t in zip(rows["clause"], rows["toxic"], strict=True) for name, _ in grammar.matches(c))
        yield pd.DataFrame([(name, t, n) for (name, t), n in seen.items()], columns=["pattern", "toxic", "n"])

    seen = clauses.mapInPandas(tally, "pattern string, toxic long, n long").groupBy("pattern", "toxic").agg(F.sum("n").alias("n"))
    matched = {(r["pattern"], r["toxic"]): r["n"] for r in seen.collect()}
    sizes = {r["toxic"]: r["count"] for r in clauses.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0) + 10, sizes.get(0, 0) + 90
    for name, (toxic, clean) in BELIEFS.items():
        t, c = matched.get((name, 1), 0) + toxic, matched.get((name, 0), 0) + clean
        grammar.patterns[name] = math.log(t / n_toxic) - math.log(c / n_clean)
    grammar.lone = lone_weights(texts, grammar)
    base = labels.where("toxic in (0, 1)").agg(F.sum("toxic"), F.count("toxic")).first()
    grammar.prior = math.log(((base[0] or 0) + 1) / (base[1] - (base[0] or 0) + 9))
    return grammar


def toxicity_of(grammar: Grammar, text: Column) -> Column:
    """Score of each whole text; null and empty texts get the labels' base rate."""

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([grammar.score(t) for t in texts], dtype="float64")

    return F.pandas_udf(scored, "double")(text)


def score_toxicity(docs: DataFrame, grammar: Grammar, threshold: float = 0.7) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``."""
    return docs.select("doc_id", toxicity_of(grammar, F.col("text")).alias("score")).select(
        "doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
