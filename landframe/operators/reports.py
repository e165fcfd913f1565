"""Aggregate reports over geographies: totals, densities, cross-tabulations, indicators.

Every report follows one shape: reduce each agent table to one row per building (or per
household for persons), join those small per-building rows to the building-parcel map,
sum to the geography, then left-join onto the full list of geography ids so that empty
places appear with zero counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landframe.functions.columns import is_non_finite, safe_div
from landframe.operators.geography import building_places, complete, per_building, roll_up, roll_up_all
from landframe.operators.windows import bin_by_cuts, null_safe_join, quantile_cuts

SQFT_PER_ACRE = 43560.0
RESIDENTIAL_TYPES = (81, 82, 83, 84)


def distinct_jobs(jobs: DataFrame) -> DataFrame:
    """Jobs rows with copies removed (copies share job_id and all other values)."""
    return jobs.dropDuplicates(["job_id"])


def acres_by(parcels: DataFrame, level: str) -> DataFrame:
    return parcels.groupBy(level).agg((F.sum("parcel_sqft") / F.lit(SQFT_PER_ACRE)).alias("acres"))


def household_figures(households: DataFrame) -> DataFrame:
    """Per building: households and household population."""
    return per_building(households, F.count(F.lit(1)).alias("households"), F.sum("persons").alias("population"))


def job_figures(jobs: DataFrame) -> DataFrame:
    """Per building: distinct jobs (repeated job rows count once)."""
    return per_building(jobs, F.countDistinct("job_id").alias("jobs"))


def area_totals(parcels: DataFrame, buildings: DataFrame, households: DataFrame, jobs: DataFrame, level: str) -> DataFrame:
    """Acres, households, household population, jobs and both densities per geography."""
    places = building_places(buildings, parcels, [level])
    figs = roll_up_all([household_figures(households), job_figures(jobs)], places, level)
    out = complete(acres_by(parcels, level), level, [figs], ["households", "population", "jobs"])
    return out.select(
        level,
        "acres",
        F.col("households").cast("long").alias("households"),
        F.col("population").cast("long").alias("population"),
        F.col("jobs").cast("long").alias("jobs"),
        safe_div("households", F.nullif(F.col("acres"), F.lit(0.0))).alias("household_density"),
        safe_div("jobs", F.nullif(F.col("acres"), F.lit(0.0))).alias("job_density"),
    )


def employment_acres(parcels: DataFrame, buildings: DataFrame, level: str, residential_types=RESIDENTIAL_TYPES) -> DataFrame:
    """Acres of parcels holding at least one non-residential building, per geography."""
    emp = buildings.where(~F.col("building_type_id").isin(*residential_types)).select("parcel_id")
    sites = parcels.join(emp, "parcel_id", "left_semi")
    return sites.groupBy(level).agg((F.sum("parcel_sqft") / F.lit(SQFT_PER_ACRE)).alias("employment_acres"))


def zonal_profile(
    parcels: DataFrame, buildings: DataFrame, households: DataFrame, group_quarters: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Zone totals for a travel model: land, households, population, jobs and densities."""
    level = "zone_id"
    places = building_places(buildings, parcels, [level])
    figs = roll_up_all(
        [household_figures(households), per_building(group_quarters, F.count(F.lit(1)).alias("gq")), job_figures(jobs)], places, level
    )
    ea = employment_acres(parcels, buildings, level)
    out = complete(acres_by(parcels, level), level, [figs, ea], ["households", "population", "gq", "jobs", "employment_acres"])
    acres = F.nullif(F.col("acres"), F.lit(0.0))
    total_pop = (F.col("population") + F.col("gq")).cast("long")
    return out.select(
        level,
        "acres",
        F.col("households").cast("long").alias("households"),
        F.col("population").cast("long").alias("household_population"),
        F.col("gq").cast("long").alias("gq_population"),
        total_pop.alias("total_population"),
        F.col("jobs").cast("long").alias("total_jobs"),
        safe_div(total_pop, acres).alias("population_density"),
        safe_div("jobs", acres).alias("employment_density"),
        F.col("employment_acres").cast("double").alias("employment_acres"),
    )


def income_quartile_cuts(households: DataFrame, by=None) -> DataFrame:
    """Interpolated 25th, 50th and 75th income percentiles per group (region-wide if none)."""
    return quantile_cuts(households, "income", by, (0.25, 0.5, 0.75), "income_cuts")


def with_income_quartile(households: DataFrame, cuts: DataFrame, by=None, out: str = "income_quartile") -> DataFrame:
    keys = [] if by is None else ([by] if isinstance(by, str) else list(by))
    j = null_safe_join(households, cuts, keys, "left")
    return j.withColumn(out, bin_by_cuts("income", "income_cuts")).drop("income_cuts")


def household_crosstab(parcels: DataFrame, buildings: DataFrame, households: DataFrame) -> DataFrame:
    """Placed households per zone by (income quartile, size) and by (workers, cars)."""
    hh = with_income_quartile(households, income_quartile_cuts(households))
    classes = hh.select(
        "building_id",
        "income_quartile",
        F.least(F.col("persons"), F.lit(5)).alias("size_class"),
        F.when(F.col("workers").isNull(), F.lit(-1)).otherwise(F.least(F.col("workers"), F.lit(3))).alias("workers_class"),
        F.least(F.col("cars"), F.lit(3)).alias("cars_class"),
    )
    cell = classes.groupBy("building_id", "income_quartile", "size_class", "workers_class", "cars_class").agg(
        F.count(F.lit(1)).alias("n")
    )
    places = building_places(buildings, parcels, ["zone_id"])
    located = cell.join(places.select("building_id", "zone_id"), "building_id", "inner")
    dims = F.explode(
        F.array(
            F.struct(F.lit("income_size").alias("dimension"), F.col("income_quartile").alias("class_a"), F.col("size_class").alias("class_b")),
            F.struct(F.lit("workers_cars").alias("dimension"), F.col("workers_class").alias("class_a"), F.col("cars_class").alias("class_b")),
        )
    ).alias("d")
    long = located.select("zone_id", "n", dims).select("zone_id", "d.dimension", "d.class_a", "d.class_b", "n")
    return (
        long.groupBy("zone_id", "dimension", "class_a", "class_b")
        .agg(F.sum("n").cast("long").alias("households"))
        .where(F.col("households") > 0)
        .select(
            "zone_id",
            "dimension",
            F.col("class_a").cast("int").alias("class_a"),
            F.col("class_b").cast("int").alias("class_b"),
            "households",
        )
    )


AGE_GROUPS = (("age_0_4", 0, 4), ("age_5_17", 5, 17), ("age_18_34", 18, 34), ("age_35_64", 35, 64), ("age_65_up", 65, None))


def persons_per_building(persons: DataFrame, households: DataFrame, aggs: Sequence) -> DataFrame:
    """Aggregate distinct persons rows to their household's building (placed households only)."""
    per_hh = persons.dropDuplicates().groupBy("household_id").agg(*aggs)
    names = [c for c in per_hh.columns if c != "household_id"]
    hh = households.where(F.col("building_id").isNotNull() & (F.col("building_id") != -1)).select("household_id", "building_id")
    return per_hh.join(hh, "household_id", "inner").groupBy("building_id").agg(*[F.sum(c).alias(c) for c in names])


def age_and_sector_counts(parcels: DataFrame, buildings: DataFrame, households: DataFrame, persons: DataFrame, jobs: DataFrame, sectors: int = 18, health=(14, 15, 19)) -> DataFrame:
    """Per zone: persons in five age groups; distinct jobs per sector and a health total."""
    level = "zone_id"
    places = building_places(buildings, parcels, [level])
    age_aggs = []
    for name, lo, hi in AGE_GROUPS:
        cond = F.col("age") >= lo if hi is None else F.col("age").between(lo, hi)
        age_aggs.append(F.count_if(cond).alias(name))
    ages = persons_per_building(persons, households, age_aggs)
    dj = distinct_jobs(jobs)
    sec_aggs = [F.count_if(F.col("sector_id") == k).alias(f"s{k}") for k in range(1, sectors + 1)]
    sec_aggs.append(F.count_if(F.col("sector_id").isin(*health)).alias("health_jobs"))
    sec_names = [f"s{k}" for k in range(1, sectors + 1)] + ["health_jobs"]
    figs = roll_up_all([ages, per_building(dj, *sec_aggs)], places, level)
    zones = parcels.select(level).distinct()
    out = complete(zones, level, [figs], [a[0] for a in AGE_GROUPS] + sec_names)
    return out.select(
        level,
        *[F.col(a[0]).cast("long").alias(a[0]) for a in AGE_GROUPS],
        F.array(*[F.col(f"s{k}").cast("long") for k in range(1, sectors + 1)]).alias("jobs_sector"),
        F.col("health_jobs").cast("long").alias("health_jobs"),
    )


def apportion_children(parcels: DataFrame, buildings: DataFrame, households: DataFrame, persons: DataFrame, lo: int = 5, hi: int = 17) -> DataFrame:
    """Children of each school district spread to zones by the district's parcel share."""
    places = building_places(buildings, parcels, ["school_id"])
    kids = persons_per_building(persons, households, [F.count_if(F.col("age").between(lo, hi)).alias("children")])
    per_school = roll_up(kids, places, "school_id", ["children"])
    pair = parcels.groupBy("school_id", "zone_id").agg(F.count(F.lit(1)).alias("pair_parcels"))
    school = parcels.groupBy("school_id").agg(F.count(F.lit(1)).alias("school_parcels"))
    xwalk = pair.join(school, "school_id").withColumn(
        "enroll_ratio", F.col("pair_parcels").cast("double") / F.col("school_parcels").cast("double")
    )
    terms = xwalk.join(per_school, "school_id", "inner").select(
        "zone_id", F.bround(F.col("children") * F.col("enroll_ratio"), 0).alias("term")
    )
    by_zone = terms.groupBy("zone_id").agg(F.sum("term").alias("children_5_17"))
    zones = parcels.select("zone_id").distinct()
    return complete(zones, "zone_id", [by_zone], ["children_5_17"]).select(
        "zone_id", F.col("children_5_17").cast("long").alias("children_5_17")
    )


def zone_composition(parcels: DataFrame, buildings: DataFrame, households: DataFrame, jobs: DataFrame) -> DataFrame:
    """Zone composition: mean size, modal income quartile, race share, job density, floor-area ratio."""
    level = "zone_id"
    places = building_places(buildings, parcels, [level])
    hh = with_income_quartile(households, income_quartile_cuts(households))
    per_b = hh.where(F.col("building_id").isNotNull() & (F.col("building_id") != -1)).groupBy("building_id", "income_quartile").agg(
        F.count(F.lit(1)).alias("n"), F.sum("persons").alias("persons"), F.count_if(F.col("race_id") == 1).alias("race_1")
    )
    located = per_b.join(places, "building_id", "inner")
    by_q = located.groupBy(level, "income_quartile").agg(
        F.sum("n").alias("n"), F.sum("persons").alias("persons"), F.sum("race_1").alias("race_1")
    )
    hz = by_q.groupBy(level).agg(
        (F.sum("persons") / F.sum("n")).alias("mean_zonal_hhsize"),
        (F.sum("race_1") / F.sum("n")).alias("prop_race_1"),
        F.max(F.struct(F.col("n"), (-F.col("income_quartile")).alias("neg_q"))).alias("__mode"),
    ).select(level, "mean_zonal_hhsize", "prop_race_1", (-F.col("__mode.neg_q")).cast("int").alias("mode_income_quartile"))
    jz = roll_up(job_figures(jobs), places, level, ["jobs"])
    floor = buildings.select(
        "parcel_id",
        (F.col("non_residential_sqft").cast("double") + F.col("residential_units") * F.coalesce(F.col("sqft_per_unit"), F.lit(0.0))).alias("floor"),
    ).groupBy("parcel_id").agg(F.sum("floor").alias("floor"))
    land = parcels.select("parcel_id", level, "parcel_sqft").join(floor, "parcel_id", "left").groupBy(level).agg(
        F.sum("parcel_sqft").alias("sqft"), F.sum("floor").alias("floor")
    )
    out = land.join(hz, level, "left").join(jz, level, "left").fillna(0, subset=["jobs"])
    acres = F.col("sqft") / F.lit(SQFT_PER_ACRE)
    return out.select(
        level,
        "mean_zonal_hhsize",
        "mode_income_quartile",
        "prop_race_1",
        F.when(acres != 0, F.log(F.lit(1.0) + F.col("jobs") / acres)).alias("ln_empden"),
        F.when(F.col("sqft") != 0, F.coalesce(F.col("floor"), F.lit(0.0)) / F.col("sqft")).alias("far"),
    )


def reshape_wide_by_year(long: DataFrame, keys: list[str], indicator: str, value: str, years: list[int], grid: DataFrame) -> DataFrame:
    """Long (keys, indicator, year, value) to one row per (keys, indicator) with a column per year.

    ``grid`` lists every (keys, indicator) row wanted; missing values become 0. The pivot
    names its years, so Spark needs no extra pass to find them.
    """
    wide = long.groupBy(*keys, indicator).pivot("year", years).agg(F.sum(value))
    out = grid.join(wide, [*keys, indicator], "left")
    return out.select(*keys, indicator, *[F.coalesce(F.col(str(y)), F.lit(0)).cast("long").alias(f"y{y}") for y in years])


def compound_growth(buildings: DataFrame, parcels: DataFrame, factors: DataFrame, year: int) -> DataFrame:
    """Residential price grown by the product of its area's yearly factors up to ``year``.

    ``factors`` has (large_area_id, year, factor). Prices with no area, or not finite,
    stay as they are (+Infinity becomes null).
    """
    growth = factors.where(F.col("year") <= year).groupBy("large_area_id").agg(F.product("factor").alias("__g"))
    b = buildings.join(parcels.select("parcel_id", "large_area_id"), "parcel_id", "left").join(growth, "large_area_id", "left")
    price = F.col("sqft_price_res")
    finite = price.isNotNull() & ~is_non_finite(price)
    out = F.when(finite & F.col("__g").isNotNull(), price * F.col("__g")).when(finite, price)
    return b.select("building_id", out.alias("price_out"))


def publication_views(long: DataFrame, indicator: str = "indicator", year: str = "year", alt_base: int = 2019, base: int = 2020,
                      step: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Two publishing views of long indicators.

    The first shows the alternative base year as the base year (and drops the original
    base); the second keeps the alternative base year only for indicators whose name
    contains "jobs". With ``step``, both keep only every step-th year from the base.
    """
    a = long.where(F.col(year) != base).withColumn(year, F.when(F.col(year) == alt_base, F.lit(base)).otherwise(F.col(year)))
    b = long.where((F.col(year) != alt_base) | F.col(indicator).contains("jobs"))
    if step:
        keep = (F.col(year) < base) | (((F.col(year) - F.lit(base)) % F.lit(step)) == 0)
        a, b = a.where(keep), b.where(keep)
    return a, b
