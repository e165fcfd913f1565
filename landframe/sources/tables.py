"""Declared schemas of the record and control tables, and their readers.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Reading never collects
anything: a scan is returned and Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "parcels": _schema(
        ("parcel_id", L), ("zone_id", I), ("city_id", I), ("large_area_id", I), ("school_id", I),
        ("land_use_type_id", I), ("pct_undev", I), ("is_developable", I), ("max_far", D),
        ("max_dua", D), ("max_height", D), ("parcel_sqft", D), ("centroid_x", D), ("centroid_y", D),
        ("nodeid_walk", L), ("nodeid_drv", L),
    ),
    "buildings": _schema(
        ("building_id", L), ("parcel_id", L), ("building_type_id", I), ("residential_units", I),
        ("non_residential_sqft", I), ("sqft_per_unit", D), ("stories", I), ("year_built", I),
        ("land_area", D), ("market_value", D), ("sqft_price_res", D), ("sqft_price_nonres", D),
        ("mcd_model_quota", I), ("hu_filter", I), ("sp_filter", I), ("event_id", L), ("year_removed", I),
    ),
    "households": _schema(
        ("household_id", L), ("building_id", L), ("large_area_id", I), ("persons", I), ("workers", I),
        ("children", I), ("cars", I), ("race_id", I), ("income", I), ("age_of_head", I),
        ("seed_id", L), ("blkgrp", L),
    ),
    "persons": _schema(
        ("person_id", L), ("household_id", L), ("member_id", I), ("relate", I), ("age", I),
        ("sex", I), ("race_id", I), ("worker", I),
    ),
    "jobs": _schema(
        ("job_id", L), ("building_id", L), ("sector_id", I), ("home_based_status", I), ("sqft", I),
        ("large_area_id", I),
    ),
    "group_quarters": _schema(
        ("person_id", L), ("building_id", L), ("gq_code", I), ("city_id", I), ("age", I),
    ),
    "household_controls": _schema(
        ("year", I), ("large_area_id", I), ("race_id", I),
        ("age_of_head_min", I), ("age_of_head_max", I), ("persons_min", I), ("persons_max", I),
        ("children_min", I), ("children_max", I), ("cars_min", I), ("cars_max", I),
        ("workers_min", I), ("workers_max", I), ("income_min", I), ("income_max", I),
        ("total_number_of_households", I),
    ),
    "employment_controls": _schema(
        ("year", I), ("large_area_id", I), ("sector_id", I), ("total_number_of_jobs", I),
    ),
    "municipal_targets": _schema(
        ("city_id", I), ("year", I), ("households", I), ("gq_population", I), ("res_target_vacancy_rate", D),
    ),
    "edit_transactions": _schema(
        ("transaction_id", I), ("year", I), ("action", S), ("agents", S), ("agent_expression", S),
        ("location_expression", S), ("amount", I),
    ),
    "zone_skims": _schema(
        ("from_zone_id", I), ("to_zone_id", I), ("highway_distance", D), ("am_travel_time", D),
        ("generalized_cost", D), ("transit_time", D),
    ),
    "road_links": _schema(
        ("network", S), ("from_node_id", L), ("to_node_id", L), ("cost", D),
        ("from_x", D), ("from_y", D), ("to_x", D), ("to_y", D),
    ),
    "construction_costs": _schema(("form", S), ("height_to", D), ("cost_per_sqft", D)),
    "worker_rates": _schema(("year", I), ("large_area_id", I), ("age_min", I), ("age_max", I), ("employed_rate", D)),
    "demolition_rates": _schema(
        ("city_id", I), ("nonres_sqft", L), ("single_family_units", L), ("multi_family_units", L), ("condo_units", L),
    ),
    "block_group_history": _schema(("blkgrp", L), ("year", I), ("households", I)),
}

# Primary key of each record table; persons and jobs may arrive with identical copies.
KEYS: dict[str, str] = {
    "parcels": "parcel_id",
    "buildings": "building_id",
    "households": "household_id",
    "persons": "person_id",
    "jobs": "job_id",
    "group_quarters": "person_id",
}

RECORD_TABLES = ("parcels", "buildings", "households", "persons", "jobs", "group_quarters")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table. Extra columns in the file pass through untouched."""
    return spark.read.parquet(table_path(root, name))


def load_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Scan several tables; absent ones are skipped, as a partial store allows."""
    hadoop_fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    out: dict[str, DataFrame] = {}
    for name in names:
        path = hadoop_fs.Path(table_path(root, name))
        if path.getFileSystem(hconf).exists(path):
            out[name] = read_table(spark, root, name)
    return out


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project and cast a frame to the declared schema of ``name`` (missing columns null)."""
    schema = SCHEMAS[name]
    cols = []
    present = set(df.columns)
    for f in schema.fields:
        c = F.col(f.name) if f.name in present else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)
