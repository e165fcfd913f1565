"""Placing households and jobs by the location models that were fitted for their segment."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe.functions.keyed import cut_lineage
from landframe.operators.allocate import assign_units
from landframe.operators.geography import building_places, is_unplaced
from landframe.operators.joins import vacant_units
from landframe.plans._io import tables
from landframe.plans.estimation import HOUSEHOLD_TERMS, JOB_TERMS, building_features, location_models
from landframe.plans.transitions import place_home_based_jobs

SEED = 271828
JOB_SPACE_SQFT = 400
#: Sectors in the order in which they choose; the others follow.
SECTOR_ORDER = (3, 6, 10, 11, 14, 9, 4, 2, 5, 16, 17, 8)


def weights(models: DataFrame, terms: Sequence[str]) -> DataFrame:
    """One row for each segment with the weight of each term in its own unit; terms that a model lacks weigh nothing."""
    weight = F.try_divide("coef", "scale")
    return models.groupBy("segment").agg(*[F.coalesce(F.sum(F.when(F.col("term") == t, weight)), F.lit(0.0)).alias(f"w_{t}") for t in terms])


def model_utility(models: DataFrame, terms: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Function that adds each chooser's utility of a building by the model of the chooser's segment.

    ``a_x_b`` is chooser column ``a`` times building column ``b``. Rows have ``segment`` and the
    columns of all terms. Without a model all buildings are equal.
    """
    told = cut_lineage(weights(models, terms))

    def term(name: str):
        parts = name.split("_x_")
        value = F.col(parts[0]) if len(parts) == 1 else F.col(parts[0]) * F.col(parts[1])
        return F.coalesce(F.col(f"w_{name}") * value, F.lit(0.0))

    def add(claims: DataFrame) -> DataFrame:
        known = claims.join(F.broadcast(told), "segment", "left")
        return known.select(*claims.columns, sum((term(t) for t in terms), F.lit(0.0)).alias("utility"))

    return add


def job_spaces(buildings: DataFrame, jobs: DataFrame) -> DataFrame:
    """Free job spaces (``JOB_SPACE_SQFT`` each) of buildings that aren't protected."""
    used = jobs.where(~is_unplaced()).groupBy("building_id").agg(F.count("*").alias("used"))
    spaces = F.floor(F.col("non_residential_sqft") / JOB_SPACE_SQFT) - F.coalesce("used", F.lit(0))
    open_ = buildings.where("sp_filter != -1").join(used, "building_id", "left")
    return open_.select("building_id", spaces.cast("int").alias("vacant")).where("vacant > 0")


def assign_locations(
    spark: SparkSession, root: str | Mapping[str, DataFrame], household_models: DataFrame, job_models: DataFrame, seed: int = SEED
) -> DataFrame:
    """``agent``, ``agent_id``, ``large_area_id`` and ``building_id`` (-1: none left) of all unplaced households and jobs.

    Households use the model of their large area and take vacant units there. Jobs use the model
    of their sector and area; all sectors of an area share its free job spaces, and sectors that
    come first in ``SECTOR_ORDER`` are served first where they want the same. Home-based jobs
    take the building of a household. Agents without an area stay unplaced, and jobs that occur
    twice are placed once.
    """
    h, j, b, p = tables(spark, root, "households", "jobs", "buildings", "parcels")
    areas = building_places(b, p, ["large_area_id"]).drop("parcel_id").join(building_features(b), "building_id")
    homeless = h.where(is_unplaced()).select(
        F.col("household_id").alias("agent_id"), "large_area_id", F.col("large_area_id").cast("long").alias("segment"),
        F.log1p(F.greatest(F.coalesce("income", F.lit(0)), F.lit(0)).cast("double")).alias("ln_income"),
        F.coalesce("persons", F.lit(0)).cast("double").alias("persons"),
    )
    homeless = cut_lineage(homeless)
    units = vacant_units(b, h).where("vacant > 0").join(areas, "building_id")
    utility = model_utility(household_models, HOUSEHOLD_TERMS)
    homes = assign_units(homeless.where("large_area_id IS NOT NULL"), units, "large_area_id", "agent_id", seed, utility)

    jobs = j.dropDuplicates(["job_id"])
    turn = F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, SECTOR_ORDER)), F.col("sector_id")), F.lit(0)) - 1, F.lit(len(SECTOR_ORDER)))
    idle = jobs.where(is_unplaced() & F.coalesce(F.col("home_based_status") != 1, F.lit(True))).select(
        F.col("job_id").alias("agent_id"), "large_area_id", turn.alias("turn"),
        (F.col("sector_id").cast("long") * 100000 + F.col("large_area_id")).alias("segment"),
    )
    idle = cut_lineage(idle)
    utility = model_utility(job_models, JOB_TERMS)
    spaces = job_spaces(b, jobs).join(areas, "building_id")
    work = assign_units(
        idle.where("large_area_id IS NOT NULL"), spaces, "large_area_id", "agent_id", seed, utility, turns=len(SECTOR_ORDER) + 1
    )
    at_home = place_home_based_jobs(spark, {**dict(zip(("households", "buildings"), (h, b))), "jobs": jobs}, seed)

    def told(agents: DataFrame, placed: DataFrame, kind: str) -> DataFrame:
        found = agents.select("agent_id", "large_area_id").join(placed, "agent_id", "left")
        return found.select(F.lit(kind).alias("agent"), "agent_id", "large_area_id", F.coalesce("building_id", F.lit(-1)).cast("long").alias("building_id"))

    near = at_home.select(F.lit("jobs").alias("agent"), F.col("job_id").alias("agent_id"), "large_area_id", F.col("donor_building_id").alias("building_id"))
    return told(homeless, homes, "households").unionByName(told(idle, work, "jobs")).unionByName(near)


def annual_location_assignment(spark: SparkSession, root: str, year: int = 2021, seed: int = SEED) -> DataFrame:
    """All unplaced households and jobs with the building that their segment's stored model gives them."""
    models = (location_models(spark, root, kind) for kind in ("households", "jobs"))
    return assign_locations(spark, root, *models, seed).select(
        "agent", "agent_id", "large_area_id", F.col("building_id").alias("building_id_out"), F.lit(int(year)).alias("year")
    )
