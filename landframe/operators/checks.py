"""Data checks. Each returns a DataFrame of findings rather than raising."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landframe.functions.keyed import deal_by
from landframe.operators.geography import is_unplaced


def profile_columns(df: DataFrame, table_name: str, expected: Sequence[str] = ()) -> DataFrame:
    """Per column: simple type name, null count, non-finite count (doubles), presence.

    One aggregation pass computes every count; expected columns that are absent get a
    row with ``present`` false.
    """
    fields = df.schema.fields
    aggs = []
    for f in fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            bad = F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))
            aggs.append(F.count_if(bad).alias(f"f_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"f_{f.name}"))
    stats = df.agg(*aggs)
    present = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"n_{f.name}").cast("long").alias("nulls"),
            F.col(f"f_{f.name}").cast("long").alias("non_finite"),
            F.lit(True).alias("present"),
        )
        for f in fields
    ]
    names = {f.name for f in fields}
    absent = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.lit(None).cast("string").alias("data_type"),
            F.lit(None).cast("long").alias("nulls"),
            F.lit(None).cast("long").alias("non_finite"),
            F.lit(False).alias("present"),
        )
        for n in expected
        if n not in names
    ]
    return stats.select(F.explode(F.array(*present, *absent)).alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.column_name", "r.data_type", "r.nulls", "r.non_finite", "r.present"
    )


def check_keys(parcels: DataFrame, buildings: DataFrame, households: DataFrame, persons: DataFrame, jobs: DataFrame) -> DataFrame:
    """Duplicate keys, orphans and empty households as (check, id, n) findings.

    Tables are dealt by key to as many tasks as their rows ask for. Placements are checked
    building by building, so one that holds a large share of all jobs isn't sorted in one task.
    """
    rows = max(df.count() for df in (parcels, buildings, households, persons, jobs))

    def dup(df: DataFrame, key: str, name: str) -> DataFrame:
        counts = deal_by(df.select(key), key, rows).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        return counts.where(F.col("n") > 1).select(F.lit(name).alias("check"), F.col(key).cast("long").alias("id"), "n")

    def one(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("check"), F.col(key).cast("long").alias("id"), F.lit(1).cast("long").alias("n"))

    def without(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
        return deal_by(df, key, rows).join(deal_by(parent.select(key), key, rows), key, "left_anti")

    def dangling(agents: DataFrame, key: str) -> DataFrame:
        placed = agents.where(~is_unplaced()).select(key, "building_id")
        return placed.join(without(placed.select("building_id").distinct(), buildings, "building_id"), "building_id", "left_semi")

    orphans = without(persons.select("person_id", "household_id"), households, "household_id")
    orphan_person = deal_by(orphans.select("person_id"), "person_id", rows).distinct()
    empty = without(households.select("household_id"), persons, "household_id")
    orphan_b = without(buildings.select("building_id", "parcel_id"), parcels, "parcel_id")
    dang_h = dangling(households, "household_id")
    dang_j = dangling(jobs, "job_id").select("job_id").distinct()
    parts = [
        dup(persons, "person_id", "duplicate_person"),
        dup(jobs, "job_id", "duplicate_job"),
        one(orphan_person, "person_id", "orphan_person"),
        one(empty, "household_id", "empty_household"),
        one(orphan_b, "building_id", "orphan_building"),
        one(dang_h, "household_id", "dangling_household"),
        one(dang_j, "job_id", "dangling_job"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_levels(indicators: DataFrame, additive: Sequence[str], level: str = "level", rel: float = 1e-9) -> DataFrame:
    """Additive indicators whose total differs between geography levels.

    Sums per level in one aggregation, then compares each level's total with the largest
    and smallest across levels; a finding is one (indicator, min_total, max_total) row.
    """
    per_level = indicators.groupBy(level).agg(*[F.sum(c).cast("double").alias(c) for c in additive])
    long = per_level.select(
        level, F.explode(F.array(*[F.struct(F.lit(c).alias("indicator"), F.col(c).alias("total")) for c in additive])).alias("x")
    ).select(level, "x.indicator", "x.total")
    spread = long.groupBy("indicator").agg(F.min("total").alias("min_total"), F.max("total").alias("max_total"))
    return spread.where(F.abs(F.col("max_total") - F.col("min_total")) > F.lit(rel) * F.greatest(F.abs("max_total"), F.lit(1.0)))
