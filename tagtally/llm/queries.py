"""The corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm import (
    exact_dedup,
    fingerprints,
    jaccard_join,
    middle,
    mixing,
    packing,
    quality,
    recompression,
    repeats,
    surrogates,
    token_records,
    warc,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of all sources, weighing 5, 2 and 1 in turn, takes each document."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays and how many there are."""
    marked = exact_dedup.mark_exact_copies(_table(spark, folder, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.coalesce(
        "text_sha256", F.sha2(exact_dedup.normalized("text"), 256)).alias("text_sha256"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, and their likeness."""
    return fingerprints.fingerprint_edits(_table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are alike to 85 percent."""
    return jaccard_join.near_copies(_table(spark, folder, "documents"), words=4, threshold=(85, 100))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' token ids written as binary records, and what the files then hold."""
    return token_records.tokenize_to_files(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives and looked up again through the capture index."""
    captures = warc.archive_pages(_table(spark, folder, "pages"))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def surrogate_texts(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """All documents with their personal data replaced by surrogates."""
    replaced = surrogates.replace_entities(_table(spark, folder, "documents"), key)
    return replaced.select("doc_id", "text", "n_replaced")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without the 50-byte strings that earlier documents have."""
    return repeats.remove_repeats(_table(spark, folder, "documents"), length=50).drop("kept")


def moved_middles(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged to learn filling gaps from, and whether each can be restored."""
    moved = middle.move_middles(_table(spark, folder, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                        F.sha2(middle.restored("text", "form"), 256).alias("restored_sha256"))


def repeated_word_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without the 50-word sequences that earlier documents have."""
    return recompression.remove_repeated_words(_table(spark, folder, "documents"), length=50).drop("kept")
