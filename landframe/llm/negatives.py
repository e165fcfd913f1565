"""Hard negatives: rows of another label that score close below an anchor's positives.

Scores are computed block against block, anchors against all rows. What a block can add to the
result is sent on under the key (anchor, falling score, id). Each partition is then read in that
order: a positive opens a window of scores, and the next negatives that fall into an open window
belong to it. Nothing is held but the open windows of one anchor.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import count, groupby, islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from landframe.llm.texts import stored
from landframe.llm.vectors import whole_vectors
from landframe.llm.whitening import matrix

#: Rows of a block, and anchors of a block; their scores are one matrix in a task.
ROWS, ANCHORS = 4096, 512
#: Anchor, complement of the score, 0 for positives and 1 for negatives, id: bytes that sort as the numbers do.
KEY = struct.Struct(">QQBQ")
SIGN, FULL = 1 << 63, (1 << 64) - 1
#: Stands for a positive that an anchor doesn't have.
NONE = -SIGN
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def key(anchor: int, score: int, kind: int, row: int) -> bytes:
    return KEY.pack(anchor + SIGN, FULL - (score + SIGN), kind, row + SIGN)


def parts(packed: bytes) -> tuple[int, int, int, int]:
    """Anchor, score, kind and id of a key."""
    anchor, score, kind, row = KEY.unpack(packed)
    return anchor - SIGN, FULL - score - SIGN, kind, row - SIGN


def blocks(rows: DataFrame, size: int) -> DataFrame:
    """Up to ``size`` rows at a time in order of their first column: each column as the bytes of its 64-bit integers."""
    names = rows.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                some = batch.slice(at, size)
                columns = {n: matrix(c) if pa.types.is_list(c.type) else c.to_numpy() for n, c in zip(names, some.columns)}
                order = np.argsort(columns[names[0]], kind="stable")
                yield pa.RecordBatch.from_pydict({n: [c[order].astype("<i8").tobytes()] for n, c in columns.items()})

    return rows.mapInArrow(pack, ", ".join(f"{n} binary" for n in names))


def longs(packed: bytes, rows: int = -1) -> np.ndarray:
    """Packed integers, as a matrix if the number of rows is given."""
    flat = np.frombuffer(packed, "<i8")
    return flat if rows < 0 else flat.reshape(rows, -1)


def scored(pair: Row) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Each anchor of a pair of blocks with its label and the keys, labels and scores of the rows, best first."""
    anchors, keys, labels = longs(pair.anchor), longs(pair.key), longs(pair.label)
    left, right = longs(pair.anchor_vector, len(anchors)), longs(pair.vector, len(keys))
    most = np.abs(left.astype(float)).max() * np.abs(right.astype(float)).max() * left.shape[1]
    kind = np.float64 if most < 2**53 else np.int64  # both are exact, and the first is much faster
    scores = (left.astype(kind) @ right.astype(kind).T).astype(np.int64)
    for anchor, own, row in zip(anchors.tolist(), longs(pair.anchor_label).tolist(), scores):
        order = np.argsort(-row, kind="stable")
        yield anchor, own, keys[order], labels[order], row[order]


def window(positive: int, low: int, high: int) -> tuple[int, int]:
    """Least and greatest score of a negative, ``low`` and ``high`` per cent of the positive's."""
    return -(-low * positive // 100), high * positive // 100


def mine(
    rows: DataFrame, anchors: Column, key_column: str = "vec_id", label: str = "label", vector: str = "embedding",
    positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
) -> DataFrame:
    """The first ``negatives`` rows of another label for each anchor and each of its best positives.

    ``anchors`` is a condition on ``rows``. A score is the inner product of two vectors taken as
    whole numbers (see ``whole_vectors``, which says which vectors are left out); it must fit a
    long. Higher scores come first, ties by smaller key. An anchor's positives are its best other
    rows of the same label; its negatives score between ``low`` and ``high`` per cent of the
    positive. Rows with a null key or label take no part. Rows that share a key each count, but
    never as partners of that key's anchor, of which only one row is taken. A positive without
    negatives has no rows. Other columns of ``rows`` are not read.
    """
    spark = rows.sparkSession
    named = F.col(key_column).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")
    known = rows.select(*named, F.coalesce(anchors, F.lit(False)).alias("asks")).where("key IS NOT NULL AND label IS NOT NULL")
    known = stored(whole_vectors(known, "vector"), "whole-vectors")
    asking = known.where("asks").groupBy("key").agg(F.min(F.struct("label", "vector")).alias("row"))
    asking = asking.select(F.col("key").alias("anchor"), F.col("row.label").alias("anchor_label"), F.col("row.vector").alias("anchor_vector"))
    against = stored(blocks(known.drop("asks"), ROWS), "row-blocks")
    groups = 1 + asking.count() // ANCHORS
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def pairs(anchored: DataFrame) -> RDD[Row]:
        """Every block of anchors beside every block of rows."""
        return blocks(anchored.repartition(groups), ANCHORS).crossJoin(against).rdd

    def ordered(keys: RDD[bytes]) -> RDD[tuple[bytes, None]]:
        """Keys dealt out by their anchor, each partition sorted by the whole key."""
        return keys.map(lambda k: (k, None)).repartitionAndSortWithinPartitions(tasks, lambda k: crc32(k[:8]))

    def friends(pair: Row) -> Iterator[bytes]:
        for anchor, own, keys, labels, scores in scored(pair):
            best = np.flatnonzero((labels == own) & (keys != anchor))[:positives]
            yield from (key(anchor, score, 0, row) for score, row in zip(scores[best].tolist(), keys[best].tolist()))

    def first(keys: Iterator[tuple[bytes, None]]) -> Iterator[tuple[int, int, int]]:
        for _, of_anchor in groupby((k for k, _ in keys), lambda k: k[:8]):
            for anchor, score, _, row in map(parts, islice(of_anchor, positives)):
                yield anchor, score, row

    fields = "anchor long, score long, row long"
    found = stored(spark.createDataFrame(ordered(pairs(asking).flatMap(friends)).mapPartitions(first), fields, verifySchema=False), "positives")
    padded = F.slice(F.concat(F.collect_list("score"), F.array_repeat(F.lit(NONE), positives)), 1, positives)
    opened = asking.join(found.groupBy("anchor").agg(padded.alias("scores")), "anchor")

    def rivals(pair: Row) -> Iterator[bytes]:
        opened = longs(pair.scores, len(pair.anchor) // 8).tolist()
        for (anchor, own, keys, labels, scores), wanted in zip(scored(pair), opened):
            other = labels != own
            keys, scores, taken = keys[other], scores[other], set()
            for least, most in (window(p, low, high) for p in wanted if p != NONE):
                start, stop = np.searchsorted(-scores, -most), np.searchsorted(-scores, -least, "right")
                taken.update(range(start, min(stop, start + negatives)))
            yield from (key(anchor, int(scores[i]), 1, int(keys[i])) for i in taken)

    def read(keys: Iterator[tuple[bytes, None]]) -> Iterator[tuple]:
        for _, of_anchor in groupby((k for k, _ in keys), lambda k: k[:8]):
            opened = []
            for anchor, score, kind, row in map(parts, of_anchor):
                if not kind:
                    opened.append((row, score, *window(score, low, high), count(1)))
                    continue
                for positive, reached, least, most, ranks in opened:
                    if least <= score <= most and (rank := next(ranks)) <= negatives:
                        yield anchor, positive, rank, row, reached, score

    both = pairs(opened).flatMap(rivals).union(found.rdd.map(lambda p: key(p.anchor, p.score, 0, p.row)))
    return spark.createDataFrame(ordered(both).mapPartitions(read), RESULT, verifySchema=False)
