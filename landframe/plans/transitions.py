"""Yearly transition and placement steps: control totals, scaling, sampling, relocation, repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe.functions.keyed import keyed_uniform
from landframe.operators import clean, controls, reports, sampling
from landframe.operators.allocate import assign_units
from landframe.operators.geography import building_places, is_unplaced
from landframe.operators.joins import lookup, vacant_units
from landframe.operators.sampling import exact_share_count
from landframe.operators.windows import running_total_by_order
from landframe.plans._io import new_output, tables

SEED = 271828


def institutional():
    """Group-quarters codes of institutions (101-199, 501-599 and 701), spared when possible."""
    return F.col("gq_code").between(101, 199) | F.col("gq_code").between(501, 599) | (F.col("gq_code") == 701)


def transition_jobs(spark: SparkSession, root: str, year: int = 2021, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Distinct jobs cloned or removed to each (large area, sector) control total of the year."""
    j, c = tables(spark, root, "jobs", "employment_controls")
    ctl = c.where(F.col("year") == year).groupBy("large_area_id", "sector_id").agg(F.sum("total_number_of_jobs").alias("total"))
    return controls.match_totals(j.dropDuplicates(), ctl, ["large_area_id", "sector_id"], "total", seed, "job_id", purpose=f"jobs:{year}")


def employment_transition(spark: SparkSession, root: str, year: int = 2021, seed: int = SEED) -> DataFrame:
    """Write the transitioned jobs; per control segment: wanted, before, achieved and short."""
    return write_employment_transition(spark, root, new_output(spark, "employment_transition"), year, seed)


def write_employment_transition(spark: SparkSession, root: str, out: str, year: int = 2021, seed: int = SEED) -> DataFrame:
    """Write the transitioned jobs table; return the segment report."""
    table, report = transition_jobs(spark, root, year, seed)
    table.write.mode("overwrite").parquet(out)
    return report


def grow_households_by_rate(spark: SparkSession, root: str, rate: float = 0.015, seed: int = SEED) -> DataFrame:
    """The household table grown (or shrunk) to floor(n * (1 + rate)) rows."""
    (h,) = tables(spark, root, "households")
    out = controls.grow_by_rate(h, rate, seed, "household_id", purpose="grow_households")
    return out.select("household_id", "building_id", "persons", "income", "is_clone")


def scale_group_quarters(spark: SparkSession, root: str, year: int = 2021, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    g, t = tables(spark, root, "group_quarters", "municipal_targets")
    targets = t.where(F.col("year") == year).groupBy("city_id").agg(F.coalesce(F.sum("gq_population"), F.lit(0)).alias("target"))
    return controls.scale_with_spared(g, targets, "city_id", institutional(), seed, "person_id", purpose=f"gq:{year}")


def group_quarters_scaling(spark: SparkSession, root: str, year: int = 2021, seed: int = SEED) -> DataFrame:
    """Write the scaled residents; per city: target of the year, residents before and after."""
    return write_group_quarters_scaling(spark, root, new_output(spark, "group_quarters_scaling"), year, seed)


def write_group_quarters_scaling(spark: SparkSession, root: str, out: str, year: int = 2021, seed: int = SEED) -> DataFrame:
    table, report = scale_group_quarters(spark, root, year, seed)
    table.write.mode("overwrite").parquet(out)
    return report


def income_cars_hot_deck(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Inconsistent or zero-income households take income and cars from a donor of their cell."""
    (h,) = tables(spark, root, "households")
    recipient = (F.col("workers") > F.col("persons") - F.col("children")) | (F.col("income") <= 0)
    out = controls.hot_deck(
        h, F.coalesce(recipient, F.lit(False)), F.col("income") > 0,
        ["persons", "race_id", "workers", "children", "large_area_id"], ["income", "cars"], seed, "household_id",
    )
    return out.select("household_id", F.col("income").alias("income_out"), F.col("cars").alias("cars_out"), "donor_id")


def release_placeholder_households(spark: SparkSession, root: str, k: int = 90, seed: int = SEED) -> DataFrame:
    """Per placeholder building: households before and after releasing up to k of them."""
    h, b = tables(spark, root, "households", "buildings")
    return controls.release_placeholders(h, b, k, seed)[1]


def top_up_units(spark: SparkSession, root: str, year: int = 2021, margin: float = 1.1, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Buildings with raised units where a city's target exceeds its units, and the city report."""
    t, b, p = tables(spark, root, "municipal_targets", "buildings", "parcels")
    bc = b.join(p.select("parcel_id", "city_id"), "parcel_id", "left")
    units = bc.groupBy("city_id").agg(F.sum("residential_units").alias("__units"))
    tgt = t.where(F.col("year") == year).groupBy("city_id").agg(F.sum("households").alias("__target"))
    gap = tgt.join(units, "city_id", "left").fillna(0, subset=["__units"]).select(
        "city_id", (F.col("__target") - F.col("__units")).cast("long").alias("gap")
    ).where(F.col("gap") > 0)
    elig = bc.where(F.col("building_type_id").isin(81, 82, 83) & (F.col("hu_filter") == 0) & (F.col("sp_filter") == 0) & (F.col("residential_units") > 0))
    iv = running_total_by_order(elig.select("city_id", "building_id", "residential_units"), "city_id", "building_id", "building_id",
                                "residential_units", "__hi")
    iv = iv.withColumn("__hi", F.col("__hi").cast("long")).withColumn("__lo", F.col("__hi") - F.col("residential_units"))
    eu = elig.groupBy("city_id").agg(F.sum("residential_units").cast("long").alias("eligible_units"))
    g2 = gap.join(eu, "city_id", "left").fillna(0, subset=["eligible_units"])
    g2 = g2.withColumn("__m", F.when(F.col("eligible_units") > 0, F.floor(F.col("gap") * F.lit(margin))).otherwise(F.lit(0)).cast("long"))
    draws = sampling.expand_large(g2.where(F.col("__m") > 0).select("city_id", "__m", "eligible_units"), "__m", "draw")
    draws = draws.withColumn(
        "__x", F.floor(keyed_uniform(seed, f"top_up:{year}", "city_id", "draw") * F.col("eligible_units")).cast("long")
    )
    hit = controls.interval_draws(draws, iv, "city_id", "__x", "__lo", "__hi")
    added = hit.groupBy("building_id").agg(F.count(F.lit(1)).alias("__add"))
    raised = b.join(added, "building_id", "left").withColumn(
        "residential_units", (F.col("residential_units") + F.coalesce(F.col("__add"), F.lit(0))).cast("int")
    ).drop("__add")
    report = g2.select("city_id", "gap", F.col("__m").alias("added"), "eligible_units")
    return raised, report


def top_up_housing_units(spark: SparkSession, root: str, year: int = 2021, margin: float = 1.1, seed: int = SEED) -> DataFrame:
    """Write the buildings with raised units; per city short of units: the gap, units added and eligible existing units."""
    raised, report = top_up_units(spark, root, year, margin, seed)
    raised.write.parquet(f"{new_output(spark, 'top_up_housing_units')}/buildings.parquet")
    return report


def repair_unplaced_locations(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Unplaced and dangling households pointed at a random residential building of their area."""
    h, b, p = tables(spark, root, "households", "buildings", "parcels")
    known = b.select("building_id")
    targets = h.where(is_unplaced()).unionByName(h.where(~is_unplaced()).join(known, "building_id", "left_anti"))
    cand = b.where((F.col("residential_units") > 0) & (F.col("sp_filter") == 0)).select("building_id", "parcel_id").join(
        p.select("parcel_id", "large_area_id").where(F.col("large_area_id").isNotNull()), "parcel_id"
    )
    picked = controls.draw_locations(
        targets.where(F.col("large_area_id").isNotNull()), cand, "large_area_id", seed, "household_id", "building_id", "repair"
    )
    out = targets.select("household_id", "large_area_id").join(picked, "household_id", "left")
    return out.select(
        "household_id",
        F.coalesce(F.col("__loc"), F.lit(-1)).cast("long").alias("building_id_out"),
        F.col("large_area_id").cast("int").alias("large_area_id_out"),
    )


def place_home_based_jobs(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Unplaced home-based jobs take the building of a random placed household of their area."""
    j, h, b = tables(spark, root, "jobs", "households", "buildings")
    jobs = j.dropDuplicates().where((F.col("home_based_status") == 1) & is_unplaced())
    ok = b.where(F.col("sp_filter") == 0).select("building_id")
    donors = h.join(ok, "building_id", "left_semi").where(F.col("large_area_id").isNotNull()).select("large_area_id", "building_id", "household_id")
    drawn = sampling.resample(
        donors, jobs.where(F.col("large_area_id").isNotNull()).select("job_id", "large_area_id").withColumn("__one", F.lit(1)),
        "large_area_id", "__one", seed, "household_id", "home_based",
    ).select("job_id", F.col("building_id").alias("__b"))
    out = jobs.select("job_id", "large_area_id").join(drawn, "job_id", "left")
    return out.select("job_id", "large_area_id", F.coalesce(F.col("__b"), F.lit(-1)).cast("long").alias("donor_building_id"))


PROPORTIONAL_SECTORS = (1, 7, 12, 13, 15, 18)


def place_jobs_proportionally(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Unplaced jobs of selected sectors drawn into buildings in proportion to placed jobs there."""
    (j,) = tables(spark, root, "jobs")
    d = j.dropDuplicates().where(F.col("sector_id").isin(*PROPORTIONAL_SECTORS) & F.col("large_area_id").isNotNull())
    seg = ["large_area_id", "sector_id"]
    placed = d.where(~is_unplaced()).select(*seg, "job_id", "building_id")
    todo = d.where(F.col("building_id") == -1).select("job_id", *seg).withColumn("__one", F.lit(1))
    drawn = sampling.resample(placed.withColumnRenamed("job_id", "__donor"), todo, seg, "__one", seed, "__donor", "proportional")
    out = todo.select("job_id").join(drawn.select("job_id", F.col("building_id").alias("__b")), "job_id", "left")
    return out.select("job_id", F.coalesce(F.col("__b"), F.lit(-1)).cast("long").alias("building_id_out"))


def sample_households_per_area(spark: SparkSession, root: str, n: int = 100, seed: int = SEED) -> DataFrame:
    """Exactly min(n, size) households per large area (null its own group), uniformly."""
    (h,) = tables(spark, root, "households")
    return sampling.sample_n(h.select("household_id", "large_area_id"), "large_area_id", n, seed, "household_id", "per_area")


def hold_off_vacant_units(spark: SparkSession, root: str, cities=(1, 2, 3, 4, 5, 6), share: float = 0.8, seed: int = SEED) -> DataFrame:
    """In chosen cities, exactly round_half_even(share * m) empty residential buildings held off."""
    b, p, h = tables(spark, root, "buildings", "parcels", "households")
    occupied = h.select("building_id").distinct()
    empty = b.where(F.col("residential_units") > 0).join(occupied, "building_id", "left_anti").join(
        p.select("parcel_id", "city_id").where(F.col("city_id").isin(*cities)), "parcel_id"
    ).select("building_id", "city_id")
    m = empty.groupBy("city_id").agg(exact_share_count(F.count(F.lit(1)), share).alias("__k"))
    chosen = sampling.sample_count_per_group(empty, "city_id", m, "__k", seed, "building_id", "hold_off").select(
        "building_id", F.lit(1).alias("__held")
    )
    return b.select("building_id").join(chosen, "building_id", "left").select(
        "building_id", F.coalesce(F.col("__held"), F.lit(0)).cast("int").alias("hu_filter_out")
    )


def sample_buildings_weighted(spark: SparkSession, root: str, n: int = 20, seed: int = SEED) -> DataFrame:
    """Per city: min(n, candidates) buildings drawn without replacement, weight residential units."""
    b, p = tables(spark, root, "buildings", "parcels")
    cand = b.where(F.col("residential_units") > 0).join(p.select("parcel_id", "city_id"), "parcel_id").select(
        "city_id", "building_id", "residential_units"
    )
    out = sampling.sample_weighted(cand, "city_id", n, "residential_units", seed, "building_id", "weighted_buildings")
    return out.select("city_id", "building_id", F.col("draw_order").cast("int"))


def draw_residential_type(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """A residential building type drawn for each vacant developable parcel from its area's mix."""
    p, b = tables(spark, root, "parcels", "buildings")
    vacant = p.where(F.col("is_developable").isin(1, 2)).join(b.select("parcel_id"), "parcel_id", "left_anti").select(
        "parcel_id", "large_area_id"
    )
    mix = b.where(F.col("building_type_id").isin(81, 82, 83, 84)).join(
        p.select("parcel_id", "large_area_id").where(F.col("large_area_id").isNotNull()), "parcel_id"
    ).groupBy("large_area_id", "building_type_id").agg(F.count(F.lit(1)).alias("n"))
    out = sampling.draw_category(vacant, mix, "large_area_id", "building_type_id", "n", seed, "parcel_id", "residential_type")
    return out.select("parcel_id", "large_area_id", F.col("building_type_id").cast("int"))


HOUSEHOLD_MOVE_RATES = ((0, 34, 0.20), (35, 64, 0.08), (65, None, 0.05))


def household_relocation(spark: SparkSession, root: str, scale: float = 0.2, seed: int = SEED, year: int = 2021) -> DataFrame:
    """Households that move this year by head-age rate (scaled), unplaced; special buildings exempt."""
    h, b = tables(spark, root, "households", "buildings")
    rate = F.lit(0.0)
    for lo, hi, r in reversed(HOUSEHOLD_MOVE_RATES):
        cond = F.col("age_of_head") >= lo if hi is None else F.col("age_of_head").between(lo, hi)
        rate = F.when(cond, F.lit(r * scale)).otherwise(rate)
    special = b.where(F.col("sp_filter").isin(-1, -2)).select("building_id")
    x = lookup(h, special.withColumn("__exempt", F.lit(True)), "building_id")
    eligible = ~is_unplaced() & F.col("__exempt").isNull()
    sel = sampling.select_by_rate(x, F.when(eligible, rate).otherwise(F.lit(0.0)), seed, "household_id", f"move_households:{year}", "moved")
    return sel.select(
        "household_id", F.when(F.col("moved"), F.lit(-1).cast("long")).otherwise(F.col("building_id")).alias("building_id_out"), "moved"
    )


def job_relocation(spark: SparkSession, root: str, seed: int = SEED, year: int = 2021) -> DataFrame:
    """Non-home-based placed jobs that move this year by sector rate, unplaced."""
    (j,) = tables(spark, root, "jobs")
    d = j.dropDuplicates(["job_id"])
    rate = F.when(F.col("sector_id").between(1, 9), F.lit(0.05)).when(F.col("sector_id").between(10, 18), F.lit(0.03)).otherwise(F.lit(0.0))
    eligible = ~is_unplaced() & (F.col("home_based_status") != 1)
    sel = sampling.select_by_rate(d, F.when(eligible, rate).otherwise(F.lit(0.0)), seed, "job_id", f"move_jobs:{year}", "moved")
    return sel.select("job_id", F.when(F.col("moved"), F.lit(-1).cast("long")).otherwise(F.col("building_id")).alias("building_id_out"), "moved")


def choice_sample(spark: SparkSession, root: str, per_area: int = 1000, alternatives: int = 50, built_after: int = 2005, seed: int = SEED) -> DataFrame:
    """Sampled households (recent buildings) with their building and 49 others from their area."""
    h, b, p = tables(spark, root, "households", "buildings", "parcels")
    recent = b.where(F.col("year_built") > built_after).select("building_id")
    ch = h.join(recent, "building_id", "left_semi").select("household_id", "building_id", "large_area_id")
    ch = sampling.sample_n(ch, "large_area_id", per_area, seed, "household_id", "choosers")
    pool = b.where((F.col("residential_units") > 0) & (F.col("sp_filter") == 0)).select("building_id", "parcel_id").join(
        p.select("parcel_id", "large_area_id").where(F.col("large_area_id").isNotNull()), "parcel_id"
    ).select("building_id", "large_area_id")
    return sampling.sample_alternatives(ch, pool, "large_area_id", alternatives, seed, "household_id", "building_id", "building_id")


def sample_choice_alternatives(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Chooser-alternative rows for fitting a household location model."""
    return choice_sample(spark, root, seed=seed).select("household_id", F.col("slot").cast("int"), "building_id", "chosen")


def assign_with_capacity(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Unplaced households placed into vacant units of their area, each unit taken at most once."""
    h, b, p = tables(spark, root, "households", "buildings", "parcels")
    vac = vacant_units(b, h).where(F.col("vacant") > 0).join(building_places(b, p, ["large_area_id"]), "building_id")
    choosers = h.where(is_unplaced() & F.col("large_area_id").isNotNull()).select("household_id", "large_area_id")
    placed = assign_units(choosers, vac, "large_area_id", "household_id", seed)
    out = choosers.join(placed, "household_id", "left")
    return out.select("household_id", "large_area_id", F.coalesce(F.col("building_id"), F.lit(-1)).cast("long").alias("building_id_out"))


def seed_signatures(households: DataFrame, persons: DataFrame) -> DataFrame:
    """Per survey seed: size, race, head-age bin, children, workers, income quartile and
    the sorted multiset of its members' age bins (from the seed's first household)."""
    hq = reports.with_income_quartile(households, reports.income_quartile_cuts(households))
    first = hq.groupBy("seed_id").agg(F.min("household_id").alias("household_id"))
    rep = hq.join(first, ["seed_id", "household_id"], "left_semi").select(
        "seed_id", "household_id", "persons", "race_id", clean.head_age_bin("age_of_head").alias("hbin"),
        F.coalesce("children", F.lit(0)).alias("children"), F.coalesce("workers", F.lit(0)).alias("workers"), "income_quartile",
    )
    labels = list(clean.PERSON_AGE_LABELS)
    idx = F.array_position(F.array(*[F.lit(v) for v in labels]), clean.person_age_bin("age")) - 1
    bins = persons.dropDuplicates().join(rep.select("household_id"), "household_id", "left_semi").groupBy("household_id").agg(
        F.sort_array(F.collect_list(idx.cast("int"))).alias("bins")
    )
    return rep.join(bins, "household_id", "inner")


def worker_donor_pairs(spark: SparkSession, root: str) -> DataFrame:
    """For each seed, the first seed with one worker more (income quartile no lower) or fewer,
    equal size, race, head-age bin and children, whose member age bins differ by one shift.

    Neighbour signatures (one member's bin moved up or down by one) are generated per seed
    and equi-joined to donor signatures reduced to the lowest seed per (signature,
    quartile), so no group is ever paired all-with-all.
    """
    h, pe = tables(spark, root, "households", "persons")
    sig = seed_signatures(h, pe).withColumn("sig", F.array_join(F.col("bins"), ","))
    n_bins = 14
    shifted = F.flatten(F.transform(F.sequence(F.lit(0), F.size("bins") - 1), lambda i: F.array(
        F.array_join(F.array_sort(F.transform(F.col("bins"), lambda v, j: F.when(j == i, v + 1).otherwise(v))), ","),
        F.array_join(F.array_sort(F.transform(F.col("bins"), lambda v, j: F.when(j == i, v - 1).otherwise(v))), ","),
    )))
    valid = F.filter(shifted, lambda s: ~s.rlike(rf"(^|,)(-1|{n_bins})(,|$)"))
    near = sig.select("seed_id", "persons", "race_id", "hbin", "children", "workers", "income_quartile",
                      F.explode(F.array_distinct(valid)).alias("nsig"))
    keys = ["persons", "race_id", "hbin", "children"]
    donors = sig.groupBy(*keys, "workers", "income_quartile", "sig").agg(F.min("seed_id").alias("donor_seed_id"))
    out = []
    for step in (1, -1):
        d = donors.select(*keys, (F.col("workers") - step).alias("workers"), F.col("income_quartile").alias("__dq"),
                          F.col("sig").alias("nsig"), "donor_seed_id")
        m = near.join(d, [*keys, "workers", "nsig"], "inner")
        if step == 1:
            m = m.where(F.col("__dq") >= F.col("income_quartile"))
        m = m.where(F.col("donor_seed_id") != F.col("seed_id"))
        out.append(m.groupBy("seed_id").agg(F.min("donor_seed_id").alias("donor_seed_id")).withColumn("direction", F.lit(step)))
    return out[0].unionByName(out[1]).select("seed_id", "direction", "donor_seed_id")
