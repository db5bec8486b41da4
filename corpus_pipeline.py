"""Corpus pipeline: from raw documents to a clean, de-duplicated and balanced training corpus in tokens.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, tables_dir)``
and returns a DataFrame; all but the last return the columns of documents.
``run`` writes the result of every stage as Parquet and reads it again as
the next one's input, so a failed stage can be repeated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, exact_dedup, mixing, ngram_join, quality
from ledgerflow.llm.jobs import tokenizer_file
from ledgerflow.llm.tables import read_table, written


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose perplexity is unusual for their language."""
    return quality.drop_rejected(docs, quality.trusted_documents(read_table(spark, tables_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.drop_near_copies(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources, so that a large one weighs less.

    Weights are the tenth root short of the source's size; the total is the
    least that still gives every source one whole epoch, so nothing is lost.
    """
    share = F.pow(F.greatest("source_size", F.lit(1)), F.lit(0.9))
    epoch = mixing.over_sources(F.max(F.col("source_size") / F.col("weight"))) * mixing.over_sources(F.sum("weight"))
    return mixing.mixed_documents(docs, share, epoch)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mixing", balance_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
