"""Yearly steps and their bookkeeping: planned buildings, demolitions, unit quotas,
indicators by geography, base-year preparation and year snapshots."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe.functions.columns import is_non_finite
from landframe.operators.allocate import allocate_quota
from landframe.operators.checks import check_levels
from landframe.operators.geography import building_places, is_unplaced, per_building, roll_up
from landframe.operators.reports import household_figures, publication_views
from landframe.operators.windows import lagged_trend
from landframe.plans._io import new_output, output_folder, tables
from landframe.sources import snapshots
from landframe.sources.delimited import export_delimited
from landframe.sources.published import publish, published
from landframe.sources.tables import RECORD_TABLES, SCHEMAS, read_table


def planned_additions(buildings: DataFrame, parcels: DataFrame, year: int) -> DataFrame:
    """Buildings planned to open in ``year`` with zone and city of their parcel.

    Non-residential ones (no units) are protected (sp_filter -1); the event id is kept.
    """
    planned = buildings.where(F.col("event_id").isNotNull() & (F.col("year_built") == year))
    p = parcels.select("parcel_id", "zone_id", "city_id")
    return planned.join(p, "parcel_id", "left").withColumn(
        "sp_filter_out", F.when(F.col("residential_units") == 0, F.lit(-1)).otherwise(F.lit(0))
    )


def scheduled_building_additions(spark: SparkSession, root: str, year: int = 2030) -> DataFrame:
    """Write the year's buildings with the planned openings; return those, with zone, city and the protection flag they get."""
    b, p = tables(spark, root, "buildings", "parcels")
    buildings_of_year(b, p, year).write.parquet(f"{new_output(spark, 'scheduled_building_additions')}/buildings.parquet")
    return planned_additions(b, p, year).select(
        "building_id", "event_id", "zone_id", "city_id", "residential_units", "non_residential_sqft", "sp_filter_out"
    )


def buildings_of_year(buildings: DataFrame, parcels: DataFrame, year: int) -> DataFrame:
    """The buildings table of a year: standing buildings plus that year's planned openings appended."""
    standing = buildings.where(
        (F.col("event_id").isNull() | (F.col("year_built") < year)) & (F.col("year_removed").isNull() | (F.col("year_removed") > year))
    )
    added = planned_additions(buildings, parcels, year).withColumn("sp_filter", F.col("sp_filter_out")).select(*buildings.columns)
    return standing.unionByName(added)


def demolition_log(gone: DataFrame, remaining: DataFrame, households: DataFrame, jobs: DataFrame, gq: DataFrame, year: int) -> DataFrame:
    """Per removed building: the occupants it unplaces and whether its parcel has none of the ``remaining`` buildings."""
    hh = per_building(households, F.count(F.lit(1)).alias("households_unplaced"))
    jb = per_building(jobs, F.countDistinct("job_id").alias("jobs_unplaced"))
    gg = per_building(gq, F.count(F.lit(1)).alias("gq_unplaced"))
    log = gone.select("building_id", "parcel_id").join(hh, "building_id", "left").join(jb, "building_id", "left").join(gg, "building_id", "left")
    log = log.join(remaining.select("parcel_id", F.lit(True).alias("__stays")).distinct(), "parcel_id", "left")
    return log.select(
        "building_id", "parcel_id", F.lit(int(year)).alias("year_demo"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("households_unplaced", "jobs_unplaced", "gq_unplaced")],
        F.col("__stays").isNull().alias("parcel_emptied"),
    )


def demolitions(buildings: DataFrame, households: DataFrame, jobs: DataFrame, gq: DataFrame, year: int) -> DataFrame:
    """Log of buildings removed in ``year``: occupants unplaced and whether the parcel empties."""
    remaining = buildings.where(F.col("year_removed").isNull() | (F.col("year_removed") != year))
    return demolition_log(buildings.where(F.col("year_removed") == year), remaining, households, jobs, gq, year)


def scheduled_demolitions(spark: SparkSession, root: str, year: int = 2030) -> DataFrame:
    """Carry out the year's demolitions in new tables; log removed buildings, occupants unplaced and parcels emptied."""
    return apply_demolitions(spark, root, new_output(spark, "scheduled_demolitions"), year)


def apply_demolitions(spark: SparkSession, root: str, out: str, year: int = 2030) -> DataFrame:
    """Write the year's tables after the planned demolitions; return their log."""
    b, h, j, g = tables(spark, root, "buildings", "households", "jobs", "group_quarters")
    return write_demolished(spark, root, out, demolitions(b, h, j, g, year), "scheduled")


def write_unplaced(spark: SparkSession, root: str, out: str, gone: DataFrame) -> None:
    """Write households, jobs and group quarters with those of the ``gone`` buildings unplaced."""
    marked = gone.select("building_id", F.lit(True).alias("__gone"))
    for name in AGENT_TABLES:
        (agents,) = tables(spark, root, name)
        agents.join(marked, "building_id", "left").withColumn(
            "building_id", F.when(F.col("__gone"), F.lit(-1).cast("long")).otherwise(F.col("building_id"))
        ).select(*agents.columns).write.parquet(f"{out}/{name}.parquet")


def write_demolished(spark: SparkSession, root: str, out: str, log: DataFrame, cause: str) -> DataFrame:
    """Write the tables after the demolitions in ``log``, and the log with its cause; return the log as written.

    Buildings are dropped, their occupants unplaced, and emptied parcels can be built on whole.
    """
    b, p = tables(spark, root, "buildings", "parcels")
    log.withColumn("cause", F.lit(cause)).write.parquet(f"{out}/dropped_buildings.parquet")
    log = spark.read.parquet(f"{out}/dropped_buildings.parquet").drop("cause")
    write_unplaced(spark, root, out, log)
    b.join(log.select("building_id"), "building_id", "left_anti").select(*b.columns).write.parquet(f"{out}/buildings.parquet")
    emptied = log.where("parcel_emptied").select("parcel_id", F.lit(True).alias("__e")).distinct()
    p.join(emptied, "parcel_id", "left").withColumn(
        "pct_undev", F.when(F.col("__e"), F.lit(0)).otherwise(F.col("pct_undev"))
    ).select(*p.columns).write.parquet(f"{out}/parcels.parquet")
    return log


def unit_quotas(buildings: DataFrame, parcels: DataFrame, households: DataFrame, targets: DataFrame, year: int) -> DataFrame:
    """Per building: quota of the city's household gap, filling the newest vacant units first.

    age is standardized over the city's eligible vacant units, each building weighted by
    its vacant units (population deviation); score = -z(age). The quota is a running-sum
    allocation over buildings (one row per building, never one row per unit).
    """
    occ = households.where(~is_unplaced()).groupBy("building_id").agg(F.count(F.lit(1)).alias("__occ"))
    elig = buildings.where((F.col("residential_units") > 0) & (F.col("hu_filter") == 0) & (F.col("sp_filter") == 0))
    elig = elig.join(occ, "building_id", "left").withColumn("vacant", F.col("residential_units") - F.coalesce(F.col("__occ"), F.lit(0)))
    elig = elig.where(F.col("vacant") > 0).join(parcels.select("parcel_id", "city_id"), "parcel_id", "inner")
    age = F.lit(year) - F.when(F.col("year_built").isNull() | (F.col("year_built") == 0), F.lit(year)).otherwise(F.col("year_built"))
    elig = elig.select("building_id", "city_id", "vacant", age.cast("double").alias("age"))
    mom = elig.groupBy("city_id").agg(
        (F.sum(F.col("vacant") * F.col("age")) / F.sum("vacant")).alias("__m"),
        F.sum("vacant").alias("__w"),
        F.sum(F.col("vacant") * F.col("age") * F.col("age")).alias("__s2"),
    )
    mom = mom.withColumn("__sd", F.sqrt(F.greatest(F.col("__s2") / F.col("__w") - F.col("__m") ** 2, F.lit(0.0))))
    scored = elig.join(mom, "city_id").withColumn(
        "score", F.when(F.col("__sd") > 1e-12, -(F.col("age") - F.col("__m")) / F.col("__sd")).otherwise(F.lit(0.0))
    )
    places = building_places(buildings, parcels, ["city_id"])
    placed = roll_up(household_figures(households), places, "city_id", ["households"])
    tgt = targets.where(F.col("year") == year).groupBy("city_id").agg(F.sum("households").alias("__t"))
    gaps = tgt.join(placed, "city_id", "left").select("city_id", (F.col("__t") - F.coalesce(F.col("households"), F.lit(0))).alias("gap"))
    gaps = gaps.where(F.col("gap") > 0)
    q = allocate_quota(scored.select("building_id", "city_id", "vacant", "score"), gaps, "city_id", "score")
    out = buildings.select("building_id").join(q.select("building_id", "quota"), "building_id", "left")
    return out.select("building_id", F.coalesce(F.col("quota"), F.lit(0)).cast("int").alias("mcd_model_quota_out"))


def municipal_unit_quota(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    """Per building: its share of the city's positive household gap, newest vacant units first."""
    b, p, h, t = tables(spark, root, "buildings", "parcels", "households", "municipal_targets")
    return unit_quotas(b, p, h, t, year)


LEVELS = ("region", "large_area", "city", "school", "zone")
ADDITIVE = ("households", "household_population", "residential_units", "jobs", "gq_population")


def indicators(parcels: DataFrame, buildings: DataFrame, households: DataFrame, persons: DataFrame, jobs: DataFrame,
               gq: DataFrame, year: int) -> DataFrame:
    """Indicators of one year for every geography level."""
    given = zip(RECORD_TABLES, (parcels, buildings, households, persons, jobs, gq))
    return indicators_by_year({name: df.withColumn("years", F.array(F.lit(int(year)))) for name, df in given})


def indicators_by_year(t: Mapping[str, DataFrame]) -> DataFrame:
    """Indicators for every year and geography level in one pass over the record tables.

    Column ``years`` of each table lists the years for which a row holds, so agents that stay
    the same are counted once for all years. Figures are summed per combination of areas and
    years before they are spread over (year, level, geo_id); ratios are taken after summing.
    """
    areas = ["la", "city", "school", "zone"]
    p = t["parcels"].select("parcel_id", "years", F.coalesce("large_area_id", F.lit(0)).alias("la"), F.coalesce("city_id", F.lit(0)).alias("city"),
                            F.coalesce("school_id", F.lit(0)).alias("school"), F.coalesce("zone_id", F.lit(0)).alias("zone"))

    def within(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        """Join by key, for the years that both rows hold for."""
        both = left.join(right.withColumnRenamed("years", "__too"), key)
        return both.withColumn("years", F.filter("years", lambda y: F.array_contains("__too", y))).where(F.size("years") > 0).drop("__too")

    def expand(df: DataFrame) -> DataFrame:
        levels = F.array(F.struct(F.lit("region").alias("level"), F.lit(1).cast("long").alias("geo_id")), *[
            F.struct(F.lit(level).alias("level"), F.col(c).cast("long").alias("geo_id")) for level, c in zip(LEVELS[1:], areas)
        ])
        return df.withColumn("year", F.explode("years")).select("*", F.explode(levels).alias("__g")).select("*", "__g.*").drop("__g")

    stock = t["buildings"].groupBy("building_id", "parcel_id", "residential_units").agg(F.sort_array(F.flatten(F.collect_list("years"))).alias("years"))
    places = within(stock, p, "parcel_id").drop("parcel_id")

    def figures(name: str, *aggs) -> DataFrame:
        return t[name].where(~is_unplaced()).groupBy("building_id", "years").agg(*aggs)

    counted = [
        figures("households", F.count(F.lit(1)).alias("households"), F.sum("persons").alias("household_population")),
        figures("jobs", F.countDistinct("job_id").alias("jobs")),
        figures("group_quarters", F.count(F.lit(1)).alias("gq_population")),
    ]
    agents = within(places.drop("residential_units"), reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counted), "building_id")
    units = places.groupBy(*areas, "years").agg(F.sum("residential_units").alias("residential_units"))
    parts = [p.select(*areas, "years").distinct(), units, agents.drop("building_id")]
    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    facts = facts.groupBy(*areas, "years").agg(*[F.sum(c).alias(c) for c in ADDITIVE])
    sums = expand(facts).groupBy("year", "level", "geo_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ADDITIVE])
    # Median age: distinct persons of placed households. All rows of a household lie together, so they travel once.
    people = t["persons"].where("household_id IS NOT NULL").repartition("household_id").dropDuplicates().where("age IS NOT NULL")
    ages = people.groupBy("household_id", "age", "years").agg(F.count(F.lit(1)).alias("__n"))
    # Homes take their areas along to the persons, who then needn't travel again to the buildings.
    homes = t["households"].where(~is_unplaced()).select("household_id", "building_id", "years")
    homes = within(places.drop("residential_units"), homes, "building_id").drop("building_id")
    ages = within(homes, ages, "household_id").groupBy(*areas, "years", "age").agg(F.sum("__n").alias("__n"))
    med = expand(ages).groupBy("year", "level", "geo_id").agg(
        F.percentile(F.col("age").cast("double"), F.lit(0.5), F.col("__n")).alias("median_person_age")
    )
    return sums.join(med, ["year", "level", "geo_id"], "left").select(
        "year", "level", "geo_id", "households", "household_population",
        F.try_divide(F.col("household_population").cast("double"), F.nullif(F.col("households"), F.lit(0)).cast("double")).alias("household_size"),
        "residential_units",
        F.try_divide((F.col("residential_units") - F.col("households")).cast("double"), F.nullif(F.col("residential_units"), F.lit(0)).cast("double")).alias(
            "residential_vacancy_rate"
        ),
        "jobs", "gq_population", "median_person_age",
    )


def geography_indicators(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Write base-year indicators for region, large areas, cities, school districts and zones, and totals that differ between levels."""
    p, b, h, pe, j, g = tables(spark, root, "parcels", "buildings", "households", "persons", "jobs", "group_quarters")
    found, out = indicators(p, b, h, pe, j, g, year), new_output(spark, "geography_indicators")
    write_geography_indicators(found, f"{out}/indicators").write.parquet(f"{out}/level_differences")
    return found


def write_geography_indicators(ind: DataFrame, out: str) -> DataFrame:
    """Write indicators partitioned by year and return the additive totals that disagree across levels."""
    ind.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(out)
    return check_levels(ind, list(ADDITIVE))


INDICATORS = (
    "households", "household_population", "household_size", "residential_units", "residential_vacancy_rate", "jobs", "gq_population",
    "median_person_age",
)


def saved_tables(spark: SparkSession, store: str, years: list[int]) -> dict[str, DataFrame]:
    """The record tables as saved for ``years``; agents without a large area get that of their building, as last saved."""
    t = {name: snapshots.read_years(spark, store, name, years) for name in RECORD_TABLES}
    p = t["parcels"].groupBy("parcel_id").agg(F.max_by("large_area_id", F.array_max("years")).alias("__area"))
    last = t["buildings"].groupBy("building_id").agg(F.max_by("parcel_id", F.array_max("years")).alias("parcel_id"))
    area = last.join(p, "parcel_id").select("building_id", "__area")
    for name in ("households", "jobs"):
        agents = t[name]
        filled = agents.where("large_area_id IS NULL").join(area, "building_id", "left").withColumn("large_area_id", F.col("__area"))
        t[name] = agents.where("large_area_id IS NOT NULL").unionByName(filled.select(*agents.columns))
    return t


def indicators_over_years(spark: SparkSession, store: str, years: list[int], out: str) -> DataFrame:
    """Long indicators (year, level, geo_id, indicator, value) of saved years; undefined values are 0.

    Writes the indicators by year under ``out``, and additive totals that differ between levels.
    """
    indicators_by_year(saved_tables(spark, store, years)).write.partitionBy("year").parquet(f"{out}/indicators")
    written = spark.read.parquet(f"{out}/indicators")
    check_levels(written, list(ADDITIVE)).write.parquet(f"{out}/level_differences")
    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in INDICATORS]
    return written.select("year", "level", "geo_id", *values).unpivot(["year", "level", "geo_id"], list(INDICATORS), "indicator", "value")


def year_columns(long: DataFrame, years: list[int]) -> DataFrame:
    """Long indicators with a column for each year, null where a year has no row."""
    wide = long.groupBy("level", "geo_id", "indicator").pivot("year", years).agg(F.first("value"))
    return wide.select("level", "geo_id", "indicator", *[F.col(str(y)).alias(f"yr{y}") for y in years])


def indicator_views(long: DataFrame, years: list[int], out: str) -> DataFrame:
    """The internal and the external publication view, each also written as text with a header.

    ``internal`` shows 2019 in place of 2020; ``external`` keeps 2019 beside it for job figures only.
    """
    views = []
    for name, rows in zip(("internal", "external"), publication_views(long)):
        view = year_columns(rows, years)
        export_delimited(view, f"{out}/{name}")
        views.append(view.select(F.lit(name).alias("view"), "*"))
    return views[0].unionByName(views[1])


def block_group_household_trend(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Households of each block group and year, and their change over two years, up to the tables' ``year``."""
    past, h = tables(spark, root, "block_group_history", "households")
    now = h.where(F.col("blkgrp").isNotNull()).groupBy("blkgrp").agg(F.count(F.lit(1)).alias("households"))
    counts = past.dropDuplicates().select("blkgrp", "year", F.col("households").cast("long")).where(F.col("year") < year).unionByName(
        now.withColumn("year", F.lit(year))
    )
    return lagged_trend(counts, "blkgrp", "year", "households", 2).select(
        "blkgrp", F.col("year").cast("int"), F.col("households").cast("long"), F.col("trend").cast("long")
    )


AGENT_TABLES = ("households", "jobs", "group_quarters")


def base_year_report(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Clean base-year tables, quarantined persons and the load report."""
    raw = {t: read_table(spark, root, t) for t in RECORD_TABLES}
    known = raw["buildings"].select("building_id")
    clean: dict[str, DataFrame] = {}
    rows = []
    quarantine = None
    for t in RECORD_TABLES:
        df = raw[t]
        distinct = df.dropDuplicates()
        if t == "persons":
            quarantine = distinct.join(raw["households"].select("household_id"), "household_id", "left_anti")
            kept = distinct.join(raw["households"].select("household_id"), "household_id", "left_semi")
        else:
            kept = distinct
        fixed = []
        for f in kept.schema.fields:
            c = F.col(f.name)
            if f.dataType.typeName() == "double":
                c = F.when(~is_non_finite(c), c)
            if f.name == "building_id" and t in AGENT_TABLES:
                c = F.coalesce(c, F.lit(-1).cast("long"))
            fixed.append(c.alias(f.name))
        clean[t] = kept.select(*fixed)
        stats = df.agg(F.count(F.lit(1)).alias("rows_read")).join(
            distinct.agg(F.count(F.lit(1)).alias("__distinct")), F.lit(True)
        )
        q = quarantine.agg(F.count(F.lit(1)).alias("q")) if t == "persons" else spark.range(1).select(F.lit(0).cast("long").alias("q"))
        if t in AGENT_TABLES:
            un = kept.join(known.withColumn("__k", F.lit(True)), "building_id", "left").agg(
                F.count_if(is_unplaced() | F.col("__k").isNull()).alias("u")
            )
        else:
            un = spark.range(1).select(F.lit(None).cast("long").alias("u"))
        r = stats.join(q, F.lit(True)).join(un, F.lit(True)).select(
            F.lit(t).alias("table_name"),
            F.col("rows_read").cast("long"),
            (F.col("rows_read") - F.col("__distinct")).cast("long").alias("repeated_rows"),
            F.col("q").cast("long").alias("quarantined_rows"),
            (F.col("__distinct") - F.col("q")).cast("long").alias("rows_kept"),
            F.col("u").cast("long").alias("unplaced_rows"),
        )
        rows.append(r)
    report = rows[0]
    for r in rows[1:]:
        report = report.unionByName(r)
    return report, clean, quarantine


def base_year_preparation(spark: SparkSession, root: str) -> DataFrame:
    """Validate, clean and write the base-year tables; return the load report."""
    return prepare_base_year(spark, root, new_output(spark, "base_year_preparation"))


def validate_schema(df: DataFrame, name: str) -> list[str]:
    """Problems of a table against its declared schema: missing columns and type changes."""
    have = dict(df.dtypes)
    problems = []
    for f in SCHEMAS[name].fields:
        if f.name not in have:
            problems.append(f"{name}.{f.name} missing")
        elif have[f.name] != f.dataType.simpleString():
            problems.append(f"{name}.{f.name} is {have[f.name]}, declared {f.dataType.simpleString()}")
    return problems


def prepare_base_year(spark: SparkSession, root: str, store: str, year: int = 2020) -> DataFrame:
    """Validate, clean and write the base-year snapshot, quarantined persons and the load report."""
    problems = [p for t in RECORD_TABLES for p in validate_schema(read_table(spark, root, t), t)]
    if problems:
        raise ValueError("; ".join(problems))
    report, clean, quarantine = base_year_report(spark, root)
    for t, df in clean.items():
        snapshots.write_snapshot(df, store, t, year)
    quarantine.write.mode("overwrite").parquet(f"{store}/quarantine/persons")
    report.write.mode("overwrite").parquet(f"{store}/load_report")
    return report


def save_year(spark: SparkSession, root: str | Mapping[str, DataFrame], year: int) -> DataFrame:
    """Save every record table as the snapshot of ``year``, replacing only that year; rows of each table."""
    counts = []
    for name, df in zip(RECORD_TABLES, tables(spark, root, *RECORD_TABLES)):
        saved = publish(df.withColumn("year", F.lit(int(year))), f"{output_folder(spark)}/snapshots/{name}", str(year))
        counts.append(saved.agg(F.lit(name).alias("table_name"), F.lit(int(year)).alias("year"), F.count("*").alias("rows_written")))
    return reduce(DataFrame.unionByName, counts)


def saved_year(spark: SparkSession, name: str, year: int) -> DataFrame | None:
    """A record table as last saved for ``year``."""
    return published(spark, f"{output_folder(spark)}/snapshots/{name}", str(year))


def snapshot_tables_by_year(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Save the record tables as the year's snapshot in the session's output folder."""
    return save_year(spark, root, year)
