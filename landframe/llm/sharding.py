"""Byte-balanced shards over fixed virtual slots.

Each record's key hashes to one of a few thousand slots, and that never changes. Only the
slot-to-shard map does: it is a small versioned table, and rebalancing edits it by moving as
few slots as possible. A record is found by hashing its key and looking up its slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SLOTS = 4096


def slot_of(key: str, fallback: str, slots: int = SLOTS) -> Column:
    """Virtual slot of a record: a hash of its key, or of ``fallback`` where the key is null."""
    own = F.when(F.col(key).isNull(), F.xxhash64(fallback)).otherwise(F.xxhash64(key))
    return F.pmod(own, F.lit(slots))


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Rows and bytes of every virtual slot, those without records too, so that later records find a shard."""
    filled = records.groupBy("virtual_slot").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    every = records.sparkSession.range(slots).select(F.col("id").alias("virtual_slot"))
    return every.join(filled, "virtual_slot", "left").fillna(0)


def _least_loaded(loads: Column) -> Column:
    return F.array_position(loads, F.array_min(loads))


def rebalance(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map: ``virtual_slot``, ``shard``, ``version``, ``rows``, ``bytes``.

    A shard keeps its slots, largest first, up to an equal share of all bytes. Slots beyond
    that, new slots and those of shards that no longer exist go, largest first, to the shard
    with the fewest bytes. Without a current map all slots are new. Only the map's rows, one
    for each slot, come together in one task.
    """
    if current is None:
        held = sizes.withColumns({"shard": F.lit(None).cast("int"), "old": F.lit(0)})
    else:
        held = sizes.join(current.select("virtual_slot", "shard", F.col("version").alias("old")), "virtual_slot", "left")
    held = held.withColumn("shard", F.when(F.col("shard") < shards, F.col("shard")))
    share = F.sum("bytes").over(W.partitionBy()) / shards
    filled = F.sum("bytes").over(W.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot"))
    version = F.coalesce(F.max("old").over(W.partitionBy()), F.lit(0)) + 1
    held = held.withColumns({"share": share, "version": version.cast("int")})
    held = held.withColumn("shard", F.when(F.col("shard").isNotNull() & (filled <= F.col("share")), F.col("shard")))

    slot = F.struct("bytes", "virtual_slot", "rows", "version")
    kept = F.array(*[F.coalesce(F.sum(F.when(F.col("shard") == i, F.col("bytes"))), F.lit(0)) for i in range(shards)])
    packed = held.agg(
        kept.alias("loads"),
        F.sort_array(F.collect_list(F.when(F.col("shard").isNull(), slot)), asc=False).alias("loose"),
    ).select("loose", F.aggregate(
        "loose",
        F.struct(F.col("loads").alias("loads"), F.array().cast("array<int>").alias("picks")),
        lambda state, x: F.struct(
            F.transform(state.loads, lambda v, i: F.when(i + 1 == _least_loaded(state.loads), v + x.bytes).otherwise(v)).alias("loads"),
            F.concat(state.picks, F.array((_least_loaded(state.loads) - 1).cast("int"))).alias("picks"),
        ),
        lambda state: state.picks,
    ).alias("picks"))
    moved = packed.select(F.explode(F.arrays_zip("loose", "picks")).alias("x"))
    columns = ("virtual_slot", "shard", "version", "rows", "bytes")
    moved = moved.select("x.loose.*", F.col("x.picks").alias("shard")).select(*columns)
    return held.where("shard IS NOT NULL").select(*columns).unionByName(moved)


def save_map(slot_map: DataFrame, path: str) -> None:
    """Add a version to the stored map; earlier versions stay readable."""
    slot_map.write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """A stored version of the map, the newest by default."""
    versions = spark.read.parquet(path)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == version)


def place(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Each record with its shard and its position there, counted from 0 without gaps.

    Positions follow the virtual slots and, inside a slot, the records' keys, so no task
    orders more than one slot.
    """
    before = W.partitionBy("shard").orderBy("virtual_slot").rowsBetween(W.unboundedPreceding, -1)
    starts = slot_map.select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(W.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return (
        records.withColumn("inside", inside)
        .join(starts, "virtual_slot")
        .withColumn("position", F.col("start") + F.col("inside"))
        .drop("start", "inside")
    )


def document_records(docs: DataFrame) -> DataFrame:
    """Key, size in bytes, checksum and virtual slot of each document.

    A null or empty text counts one byte; a document without an id is placed by its text, and
    repeated ids share a slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        slot_of("doc_id", "text").alias("virtual_slot"),
    )
