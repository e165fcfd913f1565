"""From raw documents to token ids: the steps that make a training corpus, in order.

Each step takes ``(spark, docs, root)`` and works on what the one before it kept; ``root``
holds the tables that a step needs beside the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landframe.llm import bpe, jobs, leaks, near, quality, secrets
from landframe.llm.texts import stored


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs, jobs.table(spark, root, "labels"))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near.one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return leaks.without_leaks(docs, jobs.table(spark, root, "benchmark"))


def masked_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask secrets in the texts."""
    return secrets.masked(docs, jobs.byte_ranks())


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts."""
    return bpe.encode_documents(docs, jobs.word_vocabulary())


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark leaks", without_benchmarks),
    ("secrets", masked_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All steps over the documents in ``root``, each written to the shared folder and read again."""
    docs = jobs.table(spark, root, "documents")
    for name, step in STAGES:
        docs = stored(step(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
