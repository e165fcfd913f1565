"""Zone and city reports: totals, densities, cross-tabulations, composition, school children."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe.operators import reports
from landframe.operators.windows import null_safe_join
from landframe.plans._io import new_output, tables
from landframe.sources.delimited import export_delimited


def city_area_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per city: acres, placed households, their population, distinct jobs and densities."""
    parcels, buildings, households, jobs = tables(spark, root, "parcels", "buildings", "households", "jobs")
    return reports.area_totals(parcels, buildings, households, jobs, "city_id")


def zonal_profile_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the zonal profile as a text file, and return it."""
    return write_zonal_profile(spark, root, new_output(spark, "zonal_profile_export"))


def zonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per zone: land, households, household and group-quarters population, jobs, densities."""
    p, b, h, g, j = tables(spark, root, "parcels", "buildings", "households", "group_quarters", "jobs")
    return reports.zonal_profile(p, b, h, g, j)


def write_zonal_profile(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the zonal profile as one tab-delimited file with a header, for a travel model."""
    df = zonal_profile(spark, root)
    export_delimited(df.repartition(1).sortWithinPartitions("zone_id"), path, sep="\t", single_file=False)
    return df


def zone_household_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Per zone: households by income quartile x size and by workers x cars."""
    p, b, h = tables(spark, root, "parcels", "buildings", "households")
    return reports.household_crosstab(p, b, h)


def zone_age_and_sector_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per zone: persons in five age groups, jobs per sector and a health-sector total."""
    p, b, h, pe, j = tables(spark, root, "parcels", "buildings", "households", "persons", "jobs")
    return reports.age_and_sector_counts(p, b, h, pe, j)


def school_children_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Per zone: children aged 5-17 apportioned from school districts, rounded half to even."""
    p, b, h, pe = tables(spark, root, "parcels", "buildings", "households", "persons")
    return reports.apportion_children(p, b, h, pe)


def zone_composition_features(spark: SparkSession, root: str) -> DataFrame:
    """Per zone: mean household size, modal income quartile, race-1 share, job density, FAR."""
    p, b, h, j = tables(spark, root, "parcels", "buildings", "households", "jobs")
    return reports.zone_composition(p, b, h, j)


def income_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Per large area: income quartile cuts and the households in each right-closed bin."""
    (h,) = tables(spark, root, "households")
    cuts = reports.income_quartile_cuts(h, "large_area_id")
    binned = reports.with_income_quartile(h, cuts, "large_area_id", "quartile")
    counts = binned.groupBy("large_area_id", "quartile").agg(F.count(F.lit(1)).alias("households"))
    grid = cuts.select("large_area_id", "income_cuts", F.explode(F.array(*[F.lit(q) for q in (1, 2, 3, 4)])).alias("quartile"))
    out = null_safe_join(grid, counts, ["large_area_id", "quartile"], "left")
    return out.select(
        "large_area_id",
        F.col("quartile").cast("int").alias("quartile"),
        F.col("income_cuts")[0].alias("cut_25"),
        F.col("income_cuts")[1].alias("cut_50"),
        F.col("income_cuts")[2].alias("cut_75"),
        F.coalesce(F.col("households"), F.lit(0)).cast("long").alias("households"),
    )
