"""From raw documents to packed training sequences, stage by stage.

Each stage takes what its predecessor kept and is written to the shared folder,
so a lost executor or a failed stage never repeats the earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm import containment, language, packing, queries, simhash, toxicity
from tabclass.llm.storage import stored


def known_language(
    spark: SparkSession, docs: DataFrame, table_dir: str, languages: Sequence[str] | None = None, min_score: float = 0.3
) -> DataFrame:
    """Documents in one of ``languages``, by default in any that was learned.

    Texts without a letter go, and so do those for which no language reaches
    ``min_score``: the network is undecided then. Without a learned language
    nothing stays.
    """
    found = language.language_of(queries.language_model(docs), F.col("text"))
    wanted = F.lit(True) if languages is None else found["lang"].isin(*languages)
    return docs.where((found["lang"] != language.UNKNOWN) & (found["score"] >= min_score) & wanted)


def not_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.7."""
    grammar = queries.toxicity_grammar(docs, queries.table(spark, table_dir, "labels"))
    return docs.where(toxicity.toxicity_of(grammar, F.col("text")) < 0.7)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each_group(docs, words=4, max_distance=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return containment.without_contaminated(docs, queries.table(spark, table_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The places of all documents in training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_near_duplicates),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``table_dir``."""
    docs = queries.table(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, table_dir), name.replace(" ", "-"))
    return docs
