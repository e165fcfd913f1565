"""Household, person and job jobs: imputation, features, bins, lookups, extracts and key sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe.operators import clean, joins, reports
from landframe.operators.geography import building_places, first_parent, is_unplaced
from landframe.operators.sets import expand, gq_as_households
from landframe.operators.windows import global_rank
from landframe.plans._io import new_output, tables
from landframe.sources.delimited import export_delimited


def impute_household_columns(spark: SparkSession, root: str) -> DataFrame:
    """Households with workers and children filled by their column mode, area by 0, building by -1."""
    (h,) = tables(spark, root, "households")
    return clean.impute_modes(h, ["workers", "children"], {"large_area_id": 0, "building_id": -1})


def household_features(spark: SparkSession, root: str) -> DataFrame:
    """Row-level household features for location choice."""
    (h,) = tables(spark, root, "households")
    hq = reports.with_income_quartile(h, reports.income_quartile_cuts(h))
    return hq.select(
        "household_id",
        (F.col("persons") > 2).cast("int").alias("hhsize_gt_2"),
        F.when(F.col("workers").isNotNull(), (F.col("workers") > F.col("cars")).cast("int")).alias("workers_gt_cars"),
        F.when(F.col("children").isNotNull(), (F.col("children") > 0).cast("int")).alias("has_children"),
        F.log(F.lit(1.0) + F.greatest(F.col("income"), F.lit(0)).cast("double")).alias("ln_income"),
        clean.head_age_bin("age_of_head").cast("int").alias("age_of_head_bin"),
        F.col("income_quartile").cast("int").alias("income_quartile"),
    )


def persons_age_bins(spark: SparkSession, root: str) -> DataFrame:
    """Distinct persons per race and fourteen right-closed age bins, with worker counts."""
    (pe,) = tables(spark, root, "persons")
    d = pe.dropDuplicates().withColumn("age_bin", clean.person_age_bin("age").cast("int"))
    return d.groupBy("race_id", "age_bin").agg(
        F.count(F.lit(1)).alias("persons"), F.count_if(F.col("worker") == 1).alias("workers")
    )


def household_size_panel(spark: SparkSession, root: str) -> DataFrame:
    """Mean household size by large area, race and head-age bin; occupants of special buildings apart."""
    h, b = tables(spark, root, "households", "buildings")
    cell = h.select(
        "building_id",
        F.coalesce(F.col("large_area_id"), F.lit(0)).cast("int").alias("large_area_id"),
        "race_id",
        clean.head_age_bin("age_of_head").cast("int").alias("age_bin"),
        "persons",
    ).groupBy("building_id", "large_area_id", "race_id", "age_bin").agg(
        F.count(F.lit(1)).alias("n"), F.sum("persons").alias("persons")
    )
    special = b.where(F.col("sp_filter").isin(-1, -2)).select("building_id", F.lit(True).alias("__special"))
    j = cell.join(special, "building_id", "left")
    return j.groupBy("large_area_id", "race_id", "age_bin").agg(
        F.sum("n").cast("long").alias("households"),
        (F.sum("persons") / F.sum("n")).alias("mean_size"),
        F.coalesce(F.sum(F.when(F.col("__special"), F.col("n"))), F.lit(0)).cast("long").alias("in_special"),
    )


SEED_ATTRIBUTES = ("persons", "workers", "children", "cars", "race_id", "income", "age_of_head")


def seed_household_representatives(spark: SparkSession, root: str) -> DataFrame:
    """Per survey seed: the first non-null value of each attribute, in household_id order."""
    (h,) = tables(spark, root, "households")
    return joins.representatives(h, "seed_id", "household_id", SEED_ATTRIBUTES).select(
        "seed_id", "n_households", *SEED_ATTRIBUTES
    )


def unplaced_agents_report(spark: SparkSession, root: str) -> DataFrame:
    """Per agent table: rows, unplaced, dangling and the placed share."""
    h, j, g, b = tables(spark, root, "households", "jobs", "group_quarters", "buildings")
    ids = b.select("building_id", F.lit(True).alias("__known"))
    parts = []
    for name, df in (("households", h), ("jobs", j), ("group_quarters", g)):
        per = df.groupBy("building_id").agg(F.count(F.lit(1)).alias("n"))
        k = per.join(ids, "building_id", "left")
        parts.append(
            k.agg(
                F.sum("n").alias("rows"),
                F.coalesce(F.sum(F.when(is_unplaced(), F.col("n"))), F.lit(0)).alias("unplaced"),
                F.coalesce(F.sum(F.when(~is_unplaced() & F.col("__known").isNull(), F.col("n"))), F.lit(0)).alias("dangling"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "table_name",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.col("unplaced").cast("long").alias("unplaced"),
        F.col("dangling").cast("long").alias("dangling"),
        F.try_divide((F.col("rows") - F.col("unplaced") - F.col("dangling")).cast("double"), F.col("rows").cast("double")).alias("placed_share"),
    )


def agents_with_geography(spark: SparkSession, root: str) -> DataFrame:
    """Every jobs row with the zone, city, school, area and road nodes of its building's parcel."""
    j, b, p = tables(spark, root, "jobs", "buildings", "parcels")
    cols = ["zone_id", "city_id", "school_id", "nodeid_walk", "nodeid_drv", "large_area_id"]
    places = building_places(b, p, cols).withColumn("__found", F.lit(True))
    x = joins.lookup(
        j.select("job_id", "building_id", F.col("large_area_id").alias("__own_la")),
        places.select("building_id", "__found", *[F.col(c).alias(f"p_{c}") for c in cols]), "building_id",
    )

    def pick(c, dtype):
        return F.when(F.col("__found").isNull(), F.lit(-1)).otherwise(F.col(f"p_{c}")).cast(dtype)

    return x.select(
        "job_id",
        "building_id",
        pick("zone_id", "int").alias("zone_id"),
        pick("city_id", "int").alias("city_id"),
        pick("school_id", "int").alias("school_id"),
        pick("nodeid_walk", "long").alias("nodeid_walk"),
        pick("nodeid_drv", "long").alias("nodeid_drv"),
        pick("large_area_id", "int").alias("large_area_parcel"),
        F.coalesce(F.col("__own_la"), pick("large_area_id", "int"), F.lit(-1)).cast("int").alias("large_area_id_out"),
    )


def person_full_context(spark: SparkSession, root: str) -> DataFrame:
    """Distinct persons of existing households with household, building and parcel attributes."""
    pe, h, b, p = tables(spark, root, "persons", "households", "buildings", "parcels")
    return joins.denormalize(
        pe.dropDuplicates().select("person_id", "household_id", "age", "worker"),
        [
            (h.select("household_id", "building_id", "income", F.col("persons").alias("household_size"), "cars"), "household_id", "inner"),
            (b.select("building_id", "parcel_id", "building_type_id", "year_built"), "building_id", "left"),
            (p.select("parcel_id", "zone_id", "city_id"), "parcel_id", "left"),
        ],
    ).select(
        "person_id", "household_id", "age", "worker", "income", "household_size", "cars",
        "building_type_id", "year_built", "zone_id", "city_id",
    )


def household_extract(spark: SparkSession, root: str) -> DataFrame:
    """Households with the zone, city and area of their building's parcel, -1 when missing."""
    h, b, p = tables(spark, root, "households", "buildings", "parcels")
    places = building_places(b, p, ["zone_id", "city_id", "large_area_id"])
    x = joins.lookup(h.select("household_id", "persons", "income", "building_id"), places.drop("parcel_id"), "building_id")
    return x.select(
        "household_id", "persons", "income",
        *[F.coalesce(F.col(c), F.lit(-1)).cast("int").alias(c) for c in ("zone_id", "city_id", "large_area_id")],
    )


def export_household_extract(spark: SparkSession, root: str) -> DataFrame:
    """Write the record-level household extract with geography as text, and return it."""
    return write_household_extract(spark, root, new_output(spark, "export_household_extract"))


def write_household_extract(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the extract as comma-separated text with a header, one part per task."""
    df = household_extract(spark, root)
    export_delimited(df, path, sep=",", single_file=False)
    return df


def placed_building_key_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per building: used by households and jobs, by only one of them, or by none."""
    h, j, b = tables(spark, root, "households", "jobs", "buildings")
    hs = h.select("building_id").where(~is_unplaced()).distinct().withColumn("__h", F.lit(True))
    js = j.select("building_id").where(~is_unplaced()).distinct().withColumn("__j", F.lit(True))
    x = b.select("building_id").join(hs, "building_id", "left").join(js, "building_id", "left")
    usage = (
        F.when(F.col("__h").isNotNull() & F.col("__j").isNotNull(), F.lit("both"))
        .when(F.col("__h").isNotNull(), F.lit("households_only"))
        .when(F.col("__j").isNotNull(), F.lit("jobs_only"))
        .otherwise(F.lit("none"))
    )
    return x.select("building_id", usage.alias("usage"))


def geography_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per city and per school district with its parent area and city; first parent wins."""
    (p,) = tables(spark, root, "parcels")
    city = first_parent(p, "city_id", "large_area_id").select(
        F.lit("city").alias("level"), F.col("city_id").alias("geo_id"), F.lit(None).cast("int").alias("city_id_parent"), "large_area_id"
    )
    school_city = p.groupBy("school_id").agg(F.min_by("city_id", "parcel_id").alias("city_id_parent"))
    school = first_parent(p, "school_id", "large_area_id").join(school_city, "school_id").select(
        F.lit("school").alias("level"), F.col("school_id").alias("geo_id"), "city_id_parent", "large_area_id"
    )
    return city.unionByName(school).select(
        "level", F.col("geo_id").cast("int"), F.col("city_id_parent").cast("int"), F.col("large_area_id").cast("int")
    )


def dedupe_agent_records(spark: SparkSession, root: str) -> DataFrame:
    """Write persons and jobs with one row per key; report repeated keys with their number of copies."""
    write_deduplicated(spark, root, new_output(spark, "dedupe_agent_records"))
    pe, j = tables(spark, root, "persons", "jobs")
    rep = []
    for name, df, key in (("persons", pe, "person_id"), ("jobs", j, "job_id")):
        rep.append(
            df.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2).select(
                F.lit(name).alias("table_name"), F.col(key).alias("key_id"), "copies"
            )
        )
    return rep[0].unionByName(rep[1])


def write_deduplicated(spark: SparkSession, root: str, out_root: str) -> None:
    """Write persons and jobs with one row per key (the first in order of all columns)."""
    pe, j = tables(spark, root, "persons", "jobs")
    joins.dedupe(pe, "person_id").write.mode("overwrite").parquet(f"{out_root}/persons.parquet")
    joins.dedupe(j, "job_id").write.mode("overwrite").parquet(f"{out_root}/jobs.parquet")


def vacant_unit_slots(spark: SparkSession, root: str) -> DataFrame:
    """One row per vacant unit of each available residential building."""
    b, h = tables(spark, root, "buildings", "households")
    vac = joins.vacant_units(b, h)
    return expand(vac.where(F.col("vacant") > 0), "vacant", "slot").select("building_id", "slot")


def group_quarters_as_households(spark: SparkSession, root: str) -> DataFrame:
    """Group-quarters residents recast as one-person households with fresh household ids."""
    g, h = tables(spark, root, "group_quarters", "households")
    return gq_as_households(g, h)


def limit_to_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Unplaced households kept per large area up to its vacant available units, by household_id."""
    h, b, p = tables(spark, root, "households", "buildings", "parcels")
    vac = joins.vacant_units(b, h).where(F.col("vacant") > 0)
    cap = vac.join(building_places(b, p, ["large_area_id"]), "building_id").groupBy("large_area_id").agg(
        F.sum("vacant").alias("capacity")
    )
    un = h.where(is_unplaced() & F.col("large_area_id").isNotNull()).select("household_id", "large_area_id")
    ranked = global_rank(un.join(cap, "large_area_id", "inner"), "household_id", "__r", by="large_area_id")
    return ranked.where(F.col("__r") <= F.col("capacity")).select("household_id", "large_area_id")
