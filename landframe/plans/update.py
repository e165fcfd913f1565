"""A whole year in one run: every record table brought from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe.functions.keyed import cut_lineage
from landframe.operators.geography import is_unplaced
from landframe.plans._io import new_output, tables
from landframe.plans.development import build_housing, build_workplaces
from landframe.plans.estimation import location_models
from landframe.plans.households import match_participation, transition_households
from landframe.plans.locations import assign_locations
from landframe.plans.transitions import household_relocation, job_relocation, scale_group_quarters, transition_jobs
from landframe.plans.yearly import apply_demolitions, buildings_of_year, save_year

SEED = 271828
TABLES = (
    "parcels", "buildings", "households", "persons", "jobs", "group_quarters", "household_controls", "employment_controls",
    "municipal_targets", "worker_rates", "construction_costs",
)
#: Tables that a demolition or a new building changes.
PLACES = ("parcels", "buildings", "households", "jobs", "group_quarters")


def moved(agents: DataFrame, key: str, places: DataFrame, column: str) -> DataFrame:
    """Agents with the building that ``places`` gives them; the others keep theirs."""
    told = places.select(key, F.col(column).alias("to"))
    return agents.join(told, key, "left").withColumn("building_id", F.coalesce("to", "building_id")).select(*agents.columns)


def update_tables_for_year(spark: SparkSession, root: str, year: int = 2021, seed: int = SEED) -> DataFrame:
    """Bring all record tables to ``year`` and save them as its snapshot; the state of each large area.

    In order: planned demolitions and openings, household, population and job targets, labor
    participation, movers, new housing and workplaces where space is short, placement by the
    stored location models, and group quarters. Each step reads what the one before it wrote.
    Buildings planned for later years are kept for them but hold nobody yet. Households and jobs
    count for their own area; jobs that occur twice become one.
    """
    t = dict(zip(TABLES, tables(spark, root, *TABLES)))
    out = new_output(spark, "update_tables_for_year")

    def take(step: str, names=PLACES) -> None:
        t.update({name: spark.read.parquet(f"{out}/{step}/{name}.parquet") for name in names})

    def write(step: str, **changed: DataFrame) -> None:
        for name, df in changed.items():
            df.write.parquet(f"{out}/{step}/{name}.parquet")
        take(step, changed)

    apply_demolitions(spark, t, f"{out}/demolished", year)
    take("demolished")
    later = t["buildings"].where((F.col("year_built") > year) & F.col("event_id").isNotNull())
    t["buildings"] = buildings_of_year(t["buildings"], t["parcels"], year)

    households, persons, _, areas = transition_households(spark, t, year, seed)
    write("counted", households=households, persons=persons, jobs=transition_jobs(spark, t, year, seed)[0])
    households, persons, _ = match_participation(spark, t, year, seed)
    write("working", households=households, persons=persons)

    write(
        "moving",
        households=moved(t["households"], "household_id", household_relocation(spark, t, seed=seed, year=year), "building_id_out"),
        jobs=moved(t["jobs"], "job_id", job_relocation(spark, t, seed, year), "building_id_out"),
    )
    build_housing(spark, t, f"{out}/housing", year, seed)
    take("housing")
    build_workplaces(spark, t, f"{out}/workplaces", year, seed=seed)
    take("workplaces")

    models = [location_models(spark, root, kind) for kind in ("households", "jobs")]
    placed = cut_lineage(assign_locations(spark, t, *models, seed))
    for name, key in (("households", "household_id"), ("jobs", "job_id")):
        own = placed.where(F.col("agent") == name).withColumnRenamed("agent_id", key)
        t[name] = moved(t[name], key, own, "building_id")
    t["group_quarters"] = scale_group_quarters(spark, t, year, seed)[0]
    write("placed", households=t["households"], jobs=t["jobs"], group_quarters=t["group_quarters"])
    save_year(spark, {**t, "buildings": t["buildings"].unionByName(later)}, year)

    def state(name: str) -> DataFrame:
        return t[name].groupBy("large_area_id").agg(F.count("*").alias(name), F.count_if(is_unplaced()).alias(f"unplaced_{name}"))

    told = t["parcels"].where("large_area_id IS NOT NULL").select("large_area_id").distinct()
    told = told.join(areas.drop("households"), "large_area_id", "left").join(state("households"), "large_area_id", "left").join(state("jobs"), "large_area_id", "left")
    nobody = F.array(*[F.lit(0).cast("long")] * 3)
    return told.fillna(0).select(
        "large_area_id", "households", "population_target", F.coalesce("trial_populations", nobody).alias("trial_populations"), "population",
        "jobs", "unplaced_households", "unplaced_jobs",
    )
