"""A ready-made job for each operation, over the tables in a folder.

``root`` holds one Parquet dataset per table: ``documents`` (``doc_id``, ``text``, ``lang``),
``labels`` (``doc_id``, ``quality``), ``benchmark`` (``item_id``, ``text``), ``pages``
(``page_id``, ``url``, ``html``) and ``embeddings`` (``vec_id``, ``embedding``, ``label``). Vocabulary files are looked up in the folder that the
environment variable ``TOKENIZER_DIR`` names unless a path is given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe.functions.keyed import checkpoint_dir
from landframe.llm import bpe, html_text, leaks, licenses, near, negatives, packing, pii, quality, secrets, sharding, whitening
from landframe.llm.texts import stored


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def word_vocabulary() -> str:
    """Path of the vocabulary with word ends."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_ranks() -> str:
    """Path of the byte-level rank file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def slot_shards(spark: SparkSession, root: str, shards: int = 16, maps: str | None = None) -> DataFrame:
    """All documents in shards of near equal size in bytes.

    ``maps`` is the folder of an earlier slot map, which is rebalanced into its next version.
    Without it a first map is stored in the session's shared folder. ``slot`` is a document's
    place in its shard.
    """
    current = sharding.load_map(spark, maps) if maps else None
    maps = maps or f"{checkpoint_dir(spark).rstrip('/')}/slot-map-{uuid.uuid4().hex}"
    records = stored(sharding.document_records(table(spark, root, "documents")), "slot-records")
    sharding.save_map(sharding.rebalance(sharding.slot_sizes(records), shards, current), maps)
    placed = sharding.place(records, sharding.load_map(spark, maps))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Figures and verdict of every document, with cutoffs from the labelled ones."""
    return quality.judge(table(spark, root, "documents"), table(spark, root, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "stratum"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, with weights from pages that mark theirs."""
    pages = table(spark, root, "pages")
    return html_text.extract(pages, html_text.fit(html_text.labelled_sample(pages)))


def token_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    return bpe.token_digests(table(spark, root, "documents"), vocabulary or word_vocabulary())


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return pii.scan(table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The component of near duplicates that each document belongs to."""
    return near.near_groups(table(spark, root, "documents"))


def found_secrets(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Secrets in every document."""
    return secrets.scan(table(spark, root, "documents"), ranks or byte_ranks())


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document."""
    return licenses.scan(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage similar to a benchmark item, with the item."""
    return leaks.find(table(spark, root, "documents"), table(spark, root, "benchmark"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's place on the leading principal components, in units of its deviation."""
    return whitening.whiten(table(spark, root, "embeddings"))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth embedding."""
    return negatives.mine(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of at most 1,024 tokens."""
    cut = packing.pieces(table(spark, root, "documents"), ranks or byte_ranks())
    cut = stored(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces")
    return packing.placed(cut).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
