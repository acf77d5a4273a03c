"""The operators applied to the tables of a folder, one function per job.

Every function takes ``(spark, table_dir)`` and works on the whole tables.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm import alignment, containment, conversations, jaccard, language, licences, packing, quality, sharding, simhash, toxicity
from tabclass.llm.expressions import share_of_hash
from tabclass.llm.storage import stored


def table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(table_dir, f"{name}.parquet"))


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def maximal_conversations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Conversations that no longer one begins with, rendered for training."""
    return conversations.maximal_conversations(table(spark, table_dir, "conversations"))


def language_model(docs: DataFrame) -> language.ByteTagger:
    """Learned from the documents that are not held out."""
    return language.fit_language_model(docs.where(share_of_hash("doc_id") % 4 != 2))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from training."""
    docs = table(spark, table_dir, "documents")
    found = language.identify_languages(docs, language_model(docs))
    return found.select("doc_id", (share_of_hash("doc_id") % 4 == 2).alias("held_out"), "lang_pred", "score")


def contaminated_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its share."""
    return containment.contained_items(table(spark, table_dir, "documents"), table(spark, table_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, table_dir, "documents"), words=4, max_distance=4)


def toxicity_grammar(docs: DataFrame, labels: DataFrame) -> toxicity.Grammar:
    """Learned from the labels that are not held out."""
    return toxicity.learn_grammar(docs, labels.where(share_of_hash("doc_id") % 3 != 1))


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from learning."""
    docs = table(spark, table_dir, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_grammar(docs, table(spark, table_dir, "labels")))
    return scores.select("doc_id", (share_of_hash("doc_id") % 3 == 1).alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, table_dir, "documents"), tokenizer_path())


def document_licences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Licences that each document names, with the places of the plain phrases."""
    found = licences.find_licences(table(spark, table_dir, "documents"))
    starts = F.transform("phrases", lambda f: f["start"])
    both = F.concat("phrases", "notices")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        licences.joined_labels(F.col("phrases")).alias("base_labels"),
        licences.joined_labels(both).alias("labels"),
        F.coalesce(F.array_max(F.transform(both, lambda f: f["share"])), F.lit(0.0)).alias("score"),
    )


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    judged = quality.judge_quality(table(spark, table_dir, "documents"), table(spark, table_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def sharded_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most."""
    rows = sharding.sized_documents(table(spark, table_dir, "documents"))
    return sharding.shard_rows(rows, "doc_id", 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def aligned_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each other in every document.

    The groups of a document are returned as the SHA-256 of their written form.
    """
    paths = tokenizer_path(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    groups = F.when(F.col("n_a") > 0, F.sha2("alignment", 256)).otherwise("")
    aligned = alignment.align_tokens(table(spark, table_dir, "documents"), *paths)
    digests = aligned.select("doc_id", "n_a", "n_b", "n_groups", groups.alias("groups_sha256"), "links")
    return alignment.count_links(stored(digests, "aligned-tokens"), *paths)


def similar_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of documents that have nine tenths of their three-word shingles in common."""
    return jaccard.similar_groups(table(spark, table_dir, "documents"), words=3, percent=90)
