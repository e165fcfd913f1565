"""Whitening of embeddings: their leading principal components, scaled to unit variance.

The covariance matrix is never built. Tasks multiply it with a few vectors at a time, block by
block of centred rows, and the eigen solver needs only the sums. The driver holds vectors of one
row's length, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landframe.llm.eigen import EPS, leading_eigenpairs
from landframe.llm.texts import stored
from landframe.llm.vectors import whole_vectors

#: Bytes of one block of rows.
BLOCK = 4 << 20
LONG = 2**63


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length as one matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows, each as the bytes of its 64-bit integers."""
    for batch in batches:
        if batch.num_rows:
            rows = matrix(batch.column(0)).astype("<i8")
            step = max(1, BLOCK // rows[0].nbytes)
            yield pa.RecordBatch.from_pydict({"block": [rows[i : i + step].tobytes() for i in range(0, len(rows), step)]})


def exact_sums(block: np.ndarray) -> np.ndarray:
    """Number of rows and sum of each column as Python integers, which can't overflow."""
    high, low = (block >> 32).sum(0).astype(object), (block & 0xFFFFFFFF).sum(0).astype(object)
    return np.append((high << 32) + low, len(block))


def deviations(rows: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sum over columns of ``(n * x - sum)**2``; null where it doesn't fit a long."""
    most = n * max(int(rows.max(initial=0)), -int(rows.min(initial=0))) + max(map(abs, sums))
    kind = np.int64 if most**2 * len(sums) < LONG else object
    off = rows.astype(kind) * n - np.array(sums, dtype=kind)
    return [int(x) if x < LONG else None for x in (off * off).sum(1)]


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = 4) -> DataFrame:
    """Every sound row's place on each of the first ``count`` principal components, in units of its deviation.

    Vectors are taken as whole numbers (see ``whole_vectors``, which also says which rows are
    left out). Mean and covariance are those of the distinct vectors, so copies don't weigh more;
    all rows get a result, copies and rows with a null or repeated key too. Returns ``key``,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (exact,
    times ``n**2``), ``whitened``, ``explained`` (share of the variance) and ``identity_error``
    (how far the covariance of the result is from the identity). Directions without variance
    can't be scaled and have no rows: the result is empty if all vectors are equal. Other columns
    of ``rows`` are not read.
    """
    kept = whole_vectors(rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")), "vector")
    fields = f"{key} {dict(rows.dtypes)[key]}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fit = stored(kept.select("vector").distinct().mapInArrow(packed, "block binary"), "distinct-vectors")
    some = kept.select(F.size("vector").alias("size")).first()
    if not some:
        return rows.sparkSession.createDataFrame([], fields)
    size = some[0]
    blocks = fit.rdd.map(lambda row: np.frombuffer(row.block, "<i8").reshape(-1, size)).persist(StorageLevel.MEMORY_AND_DISK)
    *sums, n = blocks.map(exact_sums).treeReduce(np.add)
    mean = np.array([s / n for s in sums])

    def centred(function, zero):
        """The sum of ``function`` over all blocks of rows less their mean."""
        return blocks.map(lambda block: function(block - mean)).treeAggregate(zero, np.add, np.add)

    def product(right: np.ndarray) -> np.ndarray:
        return centred(lambda block: block.T @ (block @ right), np.zeros(right.shape)) / n

    total = float(centred(lambda block: (block * block).sum(), 0.0)) / n
    values, vectors = leading_eigenpairs(product, size, count) if total else (np.zeros(0), np.zeros((size, 0)))
    real = values > size * EPS * total
    values, scaled = values[real], vectors[:, real] / np.sqrt(values[real])
    spread = centred(lambda block: (block @ scaled).T @ (block @ scaled), np.zeros((len(values),) * 2)) / n
    error = float(np.abs(spread - np.eye(len(values))).max(initial=0.0))
    blocks.unpersist()
    names = [f.split()[0] for f in fields.split(", ")]

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, k = matrix(batch.column(1)), len(values)
            if not len(whole) or not k:
                continue
            columns = [
                batch.column(0).take(np.repeat(np.arange(len(whole)), k)), np.tile(np.arange(1, k + 1, dtype=np.int32), len(whole)),
                np.full(len(whole) * k, n, np.int64), pa.array([d for d in deviations(whole, n, sums) for _ in range(k)], pa.int64()),
                ((whole - mean) @ scaled).ravel(), np.tile(values / total, len(whole)), np.full(len(whole) * k, error),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

    return kept.mapInArrow(projected, fields)
