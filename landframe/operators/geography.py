"""Locating agents: households, jobs and residents get the geography of their building's parcel.

The entity chain is agent -> building -> parcel. Reports never join record-level agents to
parcels directly: agents are first reduced to one row per building (partial aggregation
absorbs buildings that hold a large share of all rows), and only those per-building
figures are joined to the building-parcel map.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_unplaced(col: str = "building_id") -> Column:
    """A location of -1 or null means the row has no place."""
    return F.col(col).isNull() | (F.col(col) == F.lit(-1))


def building_places(buildings: DataFrame, parcels: DataFrame, cols: Sequence[str]) -> DataFrame:
    """building_id with the listed parcel attributes; buildings on absent parcels drop out."""
    p = parcels.select("parcel_id", *cols)
    return buildings.select("building_id", "parcel_id").join(p, "parcel_id", "inner")


def per_building(agents: DataFrame, *aggs: Column) -> DataFrame:
    """One row per building_id holding at least one agent, with the given aggregates."""
    return agents.where(~is_unplaced()).groupBy("building_id").agg(*aggs)


def roll_up(
    per_bldg: DataFrame,
    places: DataFrame,
    level: str | Sequence[str],
    sums: Sequence[str],
) -> DataFrame:
    """Sum per-building figures to a geography level through the building-parcel map."""
    keys = [level] if isinstance(level, str) else list(level)
    joined = per_bldg.join(places.select("building_id", *keys), "building_id", "inner")
    return joined.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def roll_up_all(parts: Sequence[DataFrame], places: DataFrame, level: str | Sequence[str]) -> DataFrame:
    """Sum several per-building figure tables to a level with one map join and one grouping.

    The tables (one row per building each, different figures) are stacked with missing
    figures as nulls, so the building-parcel map is read and joined once for all of them.
    """
    sums = [c for part in parts for c in part.columns if c != "building_id"]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return roll_up(stacked, places, level, sums)


def complete(levels: DataFrame, key: str | Sequence[str], parts: Sequence[DataFrame], zero: Sequence[str]) -> DataFrame:
    """Left-join aggregates onto the full list of geography ids, counts defaulting to 0."""
    keys = [key] if isinstance(key, str) else list(key)
    out = levels
    for p in parts:
        out = out.join(p, keys, "left")
    return out.fillna(0, subset=list(zero))


def push_down(
    agents: DataFrame,
    buildings: DataFrame,
    parcels: DataFrame,
    cols: Sequence[str],
    default=None,
    prefix: str = "",
) -> DataFrame:
    """Many-to-one lookup: every agent row gets its parcel's attributes (default if none)."""
    places = building_places(buildings, parcels, cols)
    renamed = places.select("building_id", *[F.col(c).alias(prefix + c) for c in cols])
    out = agents.join(renamed, "building_id", "left")
    if default is not None:
        out = out.fillna(default, subset=[prefix + c for c in cols])
    return out


def first_parent(parcels: DataFrame, child: str, parent: str, default=0) -> DataFrame:
    """Per child id, the parent value of its lowest parcel_id with a non-null parent."""
    return (
        parcels.where(F.col(parent).isNotNull())
        .groupBy(child)
        .agg(F.min_by(parent, "parcel_id").alias(parent))
        .join(parcels.select(child).distinct(), child, "right")
        .fillna(default, subset=[parent])
    )
