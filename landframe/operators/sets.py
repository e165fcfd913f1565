"""Set operations and row generators: guarded appends, key sets, unit expansion, recasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landframe.operators.windows import null_safe_join


def append_if_absent(df: DataFrame, extra: DataFrame, key: str) -> DataFrame:
    """Append ``extra`` only if none of its keys already exists in ``df``; else ``df`` unchanged.

    The overlap count is one aggregate; it gates the extra rows through a one-row join, so
    no data passes through the driver.
    """
    overlap = df.select(key).join(extra.select(key), key, "left_semi").agg(F.count(F.lit(1)).alias("__overlap"))
    gated = null_safe_join(extra, overlap, [], "inner").where(F.col("__overlap") == 0).drop("__overlap")
    return df.unionByName(gated, allowMissingColumns=True)


def append_rows(*frames: DataFrame) -> DataFrame:
    """Union all by name, missing columns null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def key_sets(a: DataFrame, b: DataFrame, key: str, op: str) -> DataFrame:
    """Distinct keys of a and b combined by 'union', 'intersect', 'difference' or 'symmetric'."""
    ka, kb = a.select(key).distinct(), b.select(key).distinct()
    if op == "union":
        return ka.union(kb).distinct()
    if op == "intersect":
        return ka.intersect(kb)
    if op == "difference":
        return ka.subtract(kb)
    if op == "symmetric":
        return ka.subtract(kb).union(kb.subtract(ka))
    raise ValueError(op)


def expand(df: DataFrame, count: str, out: str = "slot") -> DataFrame:
    """One row per unit of ``count`` (1..count); rows with count <= 0 give none."""
    n = F.greatest(F.col(count).cast("int"), F.lit(0))
    return df.select("*", F.posexplode(F.array_repeat(F.lit(0), n)).alias("__expand_pos", "__expand_val")).withColumn(
        out, (F.col("__expand_pos") + 1).cast("int")
    ).drop("__expand_pos", "__expand_val")


def gq_as_households(gq: DataFrame, households: DataFrame, missing: int = -9) -> DataFrame:
    """Group-quarters residents as one-person households for reporting.

    household_id = person_id shifted past every existing household id (one aggregate
    each), so ids are distinct without any global numbering pass.
    """
    hmax = households.agg(F.max("household_id").alias("__hmax"))
    pmin = gq.agg(F.min("person_id").alias("__pmin"))
    j = null_safe_join(null_safe_join(gq, hmax, [], "inner"), pmin, [], "inner")
    new_id = F.col("person_id") - F.col("__pmin") + F.coalesce(F.col("__hmax"), F.lit(0)) + F.lit(1)
    return j.select(
        "person_id",
        new_id.cast("long").alias("household_id"),
        "building_id",
        F.lit(1).alias("persons"),
        F.when(F.col("gq_code") < 500, F.lit(2)).otherwise(F.lit(3)).alias("gq_type"),
        F.col("age").alias("age_of_head"),
        *[F.lit(missing).alias(c) for c in ("workers", "children", "cars", "income")],
    )
