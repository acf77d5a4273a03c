"""Quality rules for texts: fixed limits and a learned decision list.

Statistics of every text are plain Spark expressions. From labelled statistics,
sequential covering learns rules one after another: each grows by the threshold
that gains most, is pruned on rows it was not grown on, and takes the rows it
covers out of play. The list becomes one Spark conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.llm.expressions import let, spaced_words

#: What the learned rules may test; all are shares or means, so length does not decide.
#: A text without words has 0 of each.
FEATURES: dict[str, str] = {
    "mean_word": "word_chars / greatest(n_words, 1L)",
    "symbols": "n_symbols / greatest(n_words, 1L)",
    "dup_lines": "n_dup_lines / greatest(n_lines, 1L)",
    "repeats": "n_repeat_words / greatest(n_words, 1L)",
    "words_per_line": "n_words / greatest(n_lines, 1L)",
}


def _repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window which the text has twice or more.

    One sort by the windows' hashes puts equal ones side by side, each with its place.
    """

    def window(i: Column) -> Column:
        return F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))

    def twice(ordered: Column) -> Column:
        def repeated(x: Column, k: Column) -> Column:
            before, after = F.get(ordered, k - 1)["hash"], F.get(ordered, k + 1)["hash"]
            return F.coalesce(x["hash"] == before, F.lit(False)) | F.coalesce(x["hash"] == after, F.lit(False))

        return F.sort_array(F.transform(F.filter(ordered, repeated), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        # Each window adds the words up to the next one's start, three at most.
        added = F.transform(at, lambda p, k: F.least(F.coalesce(F.get(at, k + 1) - p, F.lit(3)), F.lit(3)).cast("long"))
        return F.aggregate(added, F.lit(0).cast("long"), lambda total, x: total + x)

    windows = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window))
    return F.when(F.size(words) >= 4, let(let(windows, twice), covered)).otherwise(F.lit(0).cast("long"))


def text_statistics(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, the columns ``more`` and the statistics of every whole text.

    ``n_words, word_chars, n_symbols, n_lines`` (with a word), ``n_dup_lines`` (equal
    to an earlier one) and ``n_repeat_words``. A null text has none of anything.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\f\r")) != "")
    return docs.select(
        "doc_id",
        *more,
        let(
            spaced_words(F.col("text")),
            lambda words: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                _repeated_words(words).alias("n_repeat_words"),
            ),
        ).alias("of_words"),
        let(
            lines,
            lambda x: F.struct(
                F.size(x).cast("long").alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            ),
        ).alias("of_lines"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
    ).select("doc_id", *more, "of_words.*", "of_lines.*", "n_symbols")


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, row: dict[str, float]) -> bool:
        return row[self.feature] > self.threshold if self.above else row[self.feature] <= self.threshold

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


Row = tuple[dict[str, float], bool]
Rule = list[Condition]


def _counts(rule: Rule, rows: list[Row]) -> tuple[int, int]:
    """Covered rows that are bad, and covered rows."""
    covered = [bad for row, bad in rows if all(c.holds(row) for c in rule)]
    return sum(covered), len(covered)


def _best_condition(rows: list[Row]) -> Condition | None:
    """The threshold with the largest information gain of FOIL over ``rows``."""
    n_bad = sum(bad for _, bad in rows)
    if not n_bad or n_bad == len(rows):
        return None
    before, best, found = math.log2(n_bad / len(rows)), 0.0, None
    for feature in FEATURES:
        ordered = sorted((row[feature], bad) for row, bad in rows)
        below = n = 0
        for (value, bad), (following, _) in zip(ordered, ordered[1:], strict=False):
            below, n = below + bad, n + 1
            if value == following:
                continue
            for above, k, m in ((False, below, n), (True, n_bad - below, len(rows) - n)):
                gain = k * (math.log2(k / m) - before) if k else 0
                if gain > best * (1 + 1e-9):
                    best, found = gain, Condition(feature, above, (value + following) / 2)
    return found


def learn_rules(rows: list[Row], *, most_rules: int = 8, precision: float = 0.9, support: int = 5) -> list[Rule]:
    """An ordered list of rules, each covering bad rows.

    Every third row is kept for pruning: a rule loses its last conditions while
    that does not lower its precision there. A rule below ``precision`` or
    covering fewer than ``support`` rows ends the list.
    """
    rules: list[Rule] = []
    while len(rules) < most_rules:
        growing, pruning = [r for i, r in enumerate(rows) if i % 3], rows[::3]
        rule: Rule = []
        covered = growing
        while len(rule) < 4 and (condition := _best_condition(covered)):
            rule.append(condition)
            covered = [r for r in covered if condition.holds(r[0])]

        def worth(own: Rule, pruning: list[Row] = pruning) -> float:
            bad, n = _counts(own, pruning)
            return (bad + 0.5) / (n + 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        bad, n = _counts(rule, rows)
        if not rule or n < support or bad < precision * n or worth(rule) < 0.5:
            break
        rules.append(rule)
        rows = [r for r in rows if not all(c.holds(r[0]) for c in rule)]
    return rules


def labelled_statistics(docs: DataFrame, labels: DataFrame, most: int = 12_000) -> list[Row]:
    """Features and verdicts of at most ``most`` labelled texts, chosen by a hash of the id.

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad). Texts that the fixed limits
    refuse teach nothing and are left out, and equal statistics count once, so that
    copies do not weigh more.
    """
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .select(F.col("doc_id").alias("labelled_id"), "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    # At most ``most`` rows of two numbers.
    own = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    found = (
        text_statistics(own, "quality")
        .select("quality", *[F.expr(e).alias(name) for name, e in FEATURES.items()], base_failed().alias("failed"))
        .distinct()
    )
    # Spark would move this filter below the join and take the statistics of all texts.
    rows = sorted(tuple(r)[:-1] for r in found.collect() if not r["failed"])
    rows = sorted(rows, key=lambda r: hash(r[1:]))
    return [(dict(zip(FEATURES, r[1:], strict=True)), r[0] == 0) for r in rows]


def decision(rules: list[Rule]) -> Column:
    """True to keep: the first rule that covers a text refuses it."""
    chain = F
    for rule in rules:
        both = rule[0].column()
        for condition in rule[1:]:
            both = both & condition.column()
        chain = chain.when(both, F.lit(False))
    return chain.otherwise(F.lit(True)) if rules else F.lit(True)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of every text with ``base_failed`` and ``kept``.

    Without labels the learned list is empty and the fixed limits alone decide.
    """
    rules = learn_rules(labelled_statistics(docs, labels))
    return (
        text_statistics(docs)
        .withColumn("base_failed", base_failed())
        .withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(decision(rules)))
    )
