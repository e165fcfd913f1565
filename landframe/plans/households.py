"""The yearly household steps: control totals with persons, and labor participation by donor households."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landframe.functions.keyed import cut_lineage
from landframe.operators import controls, joins
from landframe.operators.sampling import expand_large
from landframe.operators.windows import null_safe_join
from landframe.plans._io import new_output, tables
from landframe.plans.targets import CONTROL_BOUNDS
from landframe.plans.transitions import worker_donor_pairs

SEED = 271828
#: Draws of a segment that is open to large households, of which the best for the area's population counts.
TRIALS = 3
#: What a household, and each of its members, takes over from its donor.
HOUSEHOLD_ATTRIBUTES = ("persons", "workers", "children", "cars", "race_id", "income", "age_of_head", "seed_id")
PERSON_ATTRIBUTES = ("relate", "age", "sex", "race_id", "worker")


def control_rules(household_controls: DataFrame, year: int) -> DataFrame:
    """The year's distinct control rows, numbered in order of all their columns."""
    rows = household_controls.where(F.col("year") == year).distinct()
    return rows.withColumn("rule", F.row_number().over(Window.orderBy(*rows.columns)))


def household_rules(households: DataFrame, rules: DataFrame) -> DataFrame:
    """``household_id`` and the lowest control row that the household fits, if any.

    Households with equal attributes are matched once.
    """
    keys = ["large_area_id", "race_id", *CONTROL_BOUNDS]
    cells = households.select(*keys).distinct()
    fits = joins.band_join(cells, rules, ["large_area_id", "race_id"], CONTROL_BOUNDS, "rule").groupBy(*keys).agg(F.min("__r_rule").alias("rule"))
    return null_safe_join(households, fits, keys, "inner").select("household_id", "rule")


def transition_households(
    spark: SparkSession, root: str | Mapping[str, DataFrame], year: int = 2021, seed: int = SEED
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Households cloned or removed to each control segment's total, persons following.

    Segments without an upper household size are drawn ``TRIALS`` times. In each large area the
    draw counts whose persons are nearest to the area's target, the first on a tie; the target
    grows with the households. Clones are unplaced and get new ids, also for their persons.
    Households in no segment stay. Returns households, persons, a report by segment (wanted,
    before, achieved, short) and one by large area (households, population_target,
    trial_populations, population).
    """
    h, pe, c = tables(spark, root, "households", "persons", "household_controls")
    # All rows of a household lie together, so persons travel once for all that is asked of them by household.
    people = pe.where("household_id IS NOT NULL").repartition("household_id").dropDuplicates()
    rules = cut_lineage(control_rules(c, year))
    sizes = people.groupBy("household_id").agg(F.count("*").alias("size"))
    slim = h.select("household_id", "large_area_id").join(household_rules(h, rules), "household_id", "left").join(sizes, "household_id", "left")
    slim = cut_lineage(slim.fillna(0, subset=["size"]))
    trials = F.sequence(F.lit(0), F.when(F.col("persons_max") == -1, F.lit(TRIALS - 1)).otherwise(F.lit(0)))
    drawn_for = rules.select("rule", "total_number_of_households", F.explode(trials).alias("trial"))
    rows = slim.join(drawn_for.select("rule", "trial"), "rule").select("rule", "trial", "household_id")
    copies = controls.draw_copies(rows, drawn_for, ["rule", "trial"], "total_number_of_households", seed, "household_id", f"households:{year}")

    open_rules = rules.where("persons_max = -1").select("rule", F.lit(True).alias("drawn_again"))
    copies = copies.join(open_rules, "rule", "left").withColumn("trial", F.when(F.col("drawn_again"), F.col("trial"))).drop("drawn_again", "rule")
    copies = slim.join(copies, "household_id", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    copies = cut_lineage(copies.select("household_id", "large_area_id", "rule", "size", "trial", "copies"))

    def total(what, trial: int | None = None):
        own = F.col("trial").isNull() if trial is None else F.col("trial").isNull() | (F.col("trial") == trial)
        return F.coalesce(F.sum(F.when(own, what)), F.lit(0)).cast("long")

    before = slim.groupBy("large_area_id").agg(F.count("*").alias("n"), F.sum("size").alias("persons"))
    areas = copies.where("large_area_id IS NOT NULL").groupBy("large_area_id").agg(
        total(F.col("copies"), 0).alias("households"),
        F.array(*[total(F.col("copies") * F.col("size"), i) for i in range(TRIALS)]).alias("trial_populations"),
    ).join(before, "large_area_id")
    target = F.expr("persons * households div n")
    off = F.transform("trial_populations", lambda p: F.abs(p - F.col("population_target")))
    best = (F.array_position(off, F.array_min(off)) - 1).cast("int")
    areas = areas.withColumn("population_target", target).withColumn("best", best).withColumn("population", F.get("trial_populations", "best"))
    areas = cut_lineage(areas)

    final = copies.join(areas.select("large_area_id", "best"), "large_area_id", "left").where("trial IS NULL OR trial = best")
    final = cut_lineage(final.select("household_id", "rule", "copies"))
    clones = expand_large(final.where("copies > 1").select(F.col("household_id").alias("source"), (F.col("copies") - 1).alias("more")), "more", "draw")
    clones = cut_lineage(controls.clone_with_new_ids(clones, h, "household_id", seed, f"households:{year}:ids", ["source", "draw"]))
    stay = final.where("copies > 0").select("household_id")
    new = h.withColumnRenamed("household_id", "source").join(clones.select("source", "household_id"), "source").withColumn("building_id", F.lit(-1).cast("long"))
    households = h.join(stay, "household_id", "left_semi").unionByName(new.select(*h.columns))
    members = people.withColumnsRenamed({"household_id": "source", "person_id": "original"}).join(clones.select("source", "household_id"), "source")
    members = controls.clone_with_new_ids(members, pe, "person_id", seed, f"persons:{year}", ["household_id", "original"])
    persons = people.join(stay, "household_id", "left_semi").unionByName(members.select(*pe.columns))

    achieved = final.groupBy("rule").agg(F.count("*").alias("before"), F.sum("copies").alias("achieved"))
    segments = rules.join(achieved, "rule", "left").fillna(0, subset=["before", "achieved"]).select(
        "large_area_id", "race_id", "age_of_head_min", "age_of_head_max", "persons_min", "persons_max",
        F.col("total_number_of_households").cast("long").alias("wanted"), "before", "achieved",
        (F.col("total_number_of_households") - F.col("achieved")).cast("long").alias("short"),
    )
    return households, persons, segments, areas.select("large_area_id", "households", "population_target", "trial_populations", "population")


def household_transition(spark: SparkSession, root: str, year: int = 2021, seed: int = SEED) -> DataFrame:
    """Write the year's households and persons; per control segment: wanted, before, achieved and short."""
    households, persons, segments, _ = transition_households(spark, root, year, seed)
    out = new_output(spark, "household_transition")
    households.write.parquet(f"{out}/households.parquet")
    persons.write.parquet(f"{out}/persons.parquet")
    return segments


def match_participation(
    spark: SparkSession, root: str | Mapping[str, DataFrame], year: int = 2021, seed: int = SEED
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Households take over donors' attributes until workers per large area and age band meet the year's rates.

    A band's target is its persons times the rate, rounded down. A household may take the
    attributes of a donor that differs by one worker (see ``worker_donor_pairs``), member by
    member; it keeps its id, place and area. As members' ages come along, one swap can move two
    bands; it is made only where both need it. Persons that several rows repeat count once.
    Returns households, persons and a report by area and band.
    """
    h, pe, rates = tables(spark, root, "households", "persons", "worker_rates")
    people = pe.dropDuplicates(["person_id"])
    bands = rates.where(F.col("year") == year).select("large_area_id", "age_min", "age_max", "employed_rate")
    by = ["large_area_id", "age_min", "age_max"]
    order = Window.partitionBy("household_id").orderBy("member_id", "person_id")
    members = cut_lineage(people.withColumn("place", F.row_number().over(order)))

    def banded(rows: DataFrame) -> DataFrame:
        return rows.join(bands, (rows.area == bands.large_area_id) & rows.age.between(bands.age_min, bands.age_max))

    own = members.join(h.select("household_id", F.col("large_area_id").alias("area")), "household_id")
    now = banded(own).groupBy(*by).agg(F.count("*").alias("persons"), F.sum(F.coalesce("worker", F.lit(0))).alias("workers_before"))
    target = F.floor(F.col("persons") * F.col("employed_rate")).cast("long")
    now = cut_lineage(now.join(bands, by).withColumn("target", target).withColumn("gap", F.col("target") - F.col("workers_before")))

    sizes = members.groupBy("household_id").agg(F.count("*").alias("size"))
    seeds = h.groupBy("seed_id").agg(F.min("household_id").alias("donor")).join(sizes.withColumnsRenamed({"household_id": "donor", "size": "donor_size"}), "donor")
    pairs = worker_donor_pairs(spark, root).join(seeds.withColumnRenamed("seed_id", "donor_seed_id"), "donor_seed_id").select("seed_id", "donor", "donor_size")
    options = h.select("household_id", "seed_id", F.col("large_area_id").alias("area")).join(sizes, "household_id").join(pairs, "seed_id")
    options = cut_lineage(options.where("size = donor_size AND area IS NOT NULL").select("household_id", "donor", "area"))
    workers = members.where("worker = 1").select("household_id", "age")
    gained = options.join(workers.withColumnRenamed("household_id", "donor"), "donor").withColumn("sign", F.lit(1))
    lost = options.join(workers, "household_id").withColumn("sign", F.lit(-1))
    effects = banded(gained.unionByName(lost)).groupBy("household_id", "donor", *by).agg(F.sum("sign").alias("change")).where("change != 0")
    swaps, left = controls.choose_swaps(effects, now, "household_id", "donor", by, seed, f"participation:{year}")
    swaps = cut_lineage(swaps)

    taken = h.select(F.col("household_id").alias("donor"), F.struct(*HOUSEHOLD_ATTRIBUTES).alias("new"))
    households = h.join(swaps.join(taken, "donor"), "household_id", "left").select(
        *[F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) if c in HOUSEHOLD_ATTRIBUTES else c for c in h.columns]
    )
    taken = members.select(F.col("household_id").alias("donor"), "place", F.struct(*PERSON_ATTRIBUTES).alias("new"))
    persons = members.join(swaps.join(taken, "donor"), ["household_id", "place"], "left").select(
        *[F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) if c in PERSON_ATTRIBUTES else c for c in pe.columns]
    )
    report = now.drop("gap").join(left, by).select(*by, "persons", "workers_before", "target", (F.col("target") - F.col("gap")).alias("workers_after"))
    return households, persons, report


def labor_participation_swap(spark: SparkSession, root: str, year: int = 2021, seed: int = SEED) -> DataFrame:
    """Write households and persons after the swaps; per area and age band: persons, target, workers before and after."""
    households, persons, report = match_participation(spark, root, year, seed)
    out = new_output(spark, "labor_participation_swap")
    households.write.parquet(f"{out}/households.parquet")
    persons.write.parquet(f"{out}/persons.parquet")
    return report
