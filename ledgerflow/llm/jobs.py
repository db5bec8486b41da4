"""Corpus operators applied to whole tables, one row per document.

Each job takes ``(spark, tables_dir)`` and reads every row and the whole
text of a table.  Long results are returned as SHA-256 digests, so results
stay small and can be compared with other implementations.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    alignment,
    bpe,
    exact_dedup,
    licenses,
    line_dedup,
    mixing,
    ngram_join,
    quality,
    rule_votes,
    search,
    token_counts,
)
from ledgerflow.llm.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document to token ids and decode them again."""
    tokenizer = tokenizer or tokenizer_file("byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(read_table(spark, tables_dir, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all sources with the weights 1, 2, 3 in turn, at most three epochs of each."""
    documents = read_table(spark, tables_dir, "documents")
    return mixing.mix(documents, mixing.cycled_weight((1, 2, 3))).select("doc_id", "size", "source_size", "target", "taken")


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines that three or more documents share, except from the newest document."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def mark_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents with equal texts and mark the one that stays."""
    return exact_dedup.mark_copies(read_table(spark, tables_dir, "documents"))


def count_tokens(spark: SparkSession, tables_dir: str, model: str | None = None, limit: int = 4096) -> DataFrame:
    """Token count of every document, and whether it exceeds the limit of a context window."""
    counts = token_counts.token_counts(read_table(spark, tables_dir, "documents"), model or tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and licence notices in every document."""
    found = licenses.scan_licenses(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word runs."""
    return ngram_join.similar_documents(read_table(spark, tables_dir, "documents"))


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether its language's threshold keeps it."""
    trusted = quality.trusted_documents(read_table(spark, tables_dir, "labels"))
    return quality.score_documents(read_table(spark, tables_dir, "documents"), trusted)


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.top_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def align_tokenizers(spark: SparkSession, tables_dir: str, bytes_file: str | None = None, pieces_file: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary lie over every document."""
    return alignment.align_tokenizers(read_table(spark, tables_dir, "documents"), bytes_file or tokenizer_file("byte_bpe_50k.json"),
                                      pieces_file or tokenizer_file("piece_bpe_32k.model"))


def judge_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules combined by weak supervision, for every document."""
    return rule_votes.judge_texts(read_table(spark, tables_dir, "documents"))
