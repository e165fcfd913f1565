"""Embeddings as exact whole numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256


def whole_vectors(rows: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Rows with their vector as ``array<bigint>``: ``floor(scale * component)``.

    Rows whose vector is null, empty or holds a null, NaN or infinite component are left out, and
    so are those with another number of components than most rows have (more, on a tie).
    """
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    sound = rows.where(~odd & (F.size(vector) > 0))
    usual = sound.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale))
    return sound.where(F.size(vector) == (usual.n if usual else 0)).withColumn(vector, whole)
