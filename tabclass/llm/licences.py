"""Find licence notices in whole texts with a positional rare-token index.

Each licence notice is a template. Its two highest-IDF words (rarest among all
templates) and their places form the index. A text's occurrences of these
words are looked up, their postings are intersected by relative position, and a
template is found only where its mandatory key phrase stands word for word. All
steps are Spark expressions on one row at a time, so nothing is shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.llm.expressions import let


@dataclass(frozen=True)
class Template:
    """A notice; ``key`` is the phrase of it that must be present in full."""

    label: str
    notice: str
    key: str


#: Phrases that each stand for a licence by themselves.
PHRASES = [
    Template("mit", "under the mit license", "under the mit license"),
    Template("apache-2", "apache license version 2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
]

#: First sentences of common licence notices, in lower case and without punctuation.
NOTICES = [
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    Template("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Template("agpl-3", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify and or distribute this software"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Template("cc0", "dedicated to the public domain under cc0", "cc0"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Template("all-rights-reserved", "all rights reserved", "all rights reserved"),
]


def idf(templates: list[Template]) -> dict[str, float]:
    """Rarity of each word among the templates."""
    texts = [set(t.notice.split()) for t in templates]
    return {w: math.log((1 + len(texts)) / sum(w in t for t in texts)) for w in set().union(*texts)}


def rare_places(template: Template, rarity: dict[str, float], n: int = 2) -> list[tuple[str, int]]:
    """The ``n`` rarest words of the template's key phrase, with their places in the notice."""
    notice, key = template.notice.split(), template.key.split()
    first = next(i for i in range(len(notice)) if notice[i : i + len(key)] == key)
    places = {w: first + i for i, w in reversed(list(enumerate(key)))}
    return sorted(places.items(), key=lambda p: (-rarity[p[0]], p[1]))[:n]


def text_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, ASCII digits and non-ASCII characters."""
    # translate, unlike lower, leaves non-ASCII letters as they are.
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), F.lit(1))


def _strings(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _found(words: Column, hits: Column, template: Template, rarity: dict[str, float]) -> Column:
    """Structs ``start, share``: where the template stands, and the share of its words in place."""
    notice, key = template.notice.split(), template.key.split()
    (rarest, place), *others = rare_places(template, rarity)
    first = next(i for i in range(len(notice)) if notice[i : i + len(key)] == key)

    def postings(word: str, place: int) -> Column:
        # Starts are counted from the key phrase, so that a notice may lack its beginning.
        return F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"] - (place - first))

    starts = postings(rarest, place)
    for word, there in others:
        starts = F.array_intersect(starts, postings(word, there))
    whole = F.filter(starts, lambda s: (s >= 0) & (F.slice(words, F.greatest(s, F.lit(0)) + 1, len(key)) == _strings(key)))

    def share(s: Column) -> Column:
        in_place = [F.coalesce(F.get(words, s + (i - first)) == w, F.lit(False)).cast("int") for i, w in enumerate(notice)]
        return sum(in_place[1:], in_place[0]) / len(notice)

    return F.transform(whole, lambda s: F.struct(s.cast("long").alias("start"), share(s).alias("share")))


def find_licences(docs: DataFrame, phrases: list[Template] = PHRASES, notices: list[Template] = NOTICES) -> DataFrame:
    """Every licence phrase and notice in each whole text of ``docs``.

    Returns ``doc_id, n_words, phrases, notices``; the last two are arrays of
    ``(label, start, share)``: where the key phrase starts, in words from 0, and the
    share of the template's words in place. Null and empty texts have no word
    and no licence; repeated rows are searched each for itself.
    """
    templates = [*phrases, *notices]
    rarity = idf(templates)
    indexed = sorted({w for t in templates for w, _ in rare_places(t, rarity)})

    def search(words: Column) -> Column:
        at = F.transform(words, lambda w, i: F.when(w.isin(indexed), F.struct(w.alias("word"), i.alias("at"))))
        none = F.array().cast("array<struct<label:string,start:bigint,share:double>>")

        def one(hits: Column, template: Template) -> Column:
            label = F.lit(template.label).alias("label")
            return F.transform(_found(words, hits, template, rarity), lambda f: F.struct(label, f["start"], f["share"]))

        def labelled(hits: Column, group: list[Template]) -> Column:
            return F.when(F.size(hits) > 0, F.concat(*[one(hits, t) for t in group])).otherwise(none)

        return let(
            F.filter(at, lambda h: h.isNotNull()),
            lambda hits: F.struct(
                F.size(words).cast("long").alias("n_words"),
                labelled(hits, phrases).alias("phrases"),
                labelled(hits, notices).alias("notices"),
            ),
        )

    return docs.select("doc_id", let(text_words(F.col("text")), search).alias("found")).select("doc_id", "found.*")


def joined_labels(found: Column) -> Column:
    """Distinct labels in order, separated by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")
