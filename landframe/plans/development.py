"""Development and demolition: random demolitions under a budget, site feasibility, projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe.functions.keyed import cut_lineage, keyed_uniform
from landframe.operators import sampling
from landframe.operators.controls import clone_with_new_ids
from landframe.operators.geography import per_building
from landframe.operators.windows import running_total_by_order
from landframe.plans._io import new_output, tables
from landframe.plans.buildings import housing_supply_gap
from landframe.plans.yearly import demolition_log, write_demolished, write_unplaced

SEED = 271828
#: Building type codes of each form that can be built.
FORM_TYPES = {
    "residential": (81, 82, 83), "industrial": (31, 32, 33), "retail": (21, 65), "office": (23,),
    "medical": (51, 52, 53), "entertainment": (61, 63, 91),
}
#: Demolition class of each residential type; all other buildings count by their floor area.
CLASS_OF_TYPE = {81: "single_family_units", 82: "multi_family_units", 83: "condo_units"}
FLOOR_CLASS = "nonres_sqft"
FAR_LEVELS = (0.25, 0.5, 1.0, 2.0, 3.0, 5.0, 7.5, 10.0)
#: Share of gross floor area that can be let, and share of a parcel that a building covers.
EFFICIENCY = 0.85
COVERAGE = 0.85
STOREY_FEET = 12.0
SQFT_PER_UNIT = 900.0
SQFT_PER_JOB_SPACE = 1000


def demolition_candidates(buildings: DataFrame, parcels: DataFrame, households: DataFrame, jobs: DataFrame, gq: DataFrame) -> DataFrame:
    """Buildings with their city, demolition class, size in that class and occupants."""
    occ_h = per_building(households, F.count(F.lit(1)).alias("h"))
    occ_j = per_building(jobs, F.countDistinct("job_id").alias("j"))
    occ_g = per_building(gq, F.count(F.lit(1)).alias("g"))
    b = buildings.where(F.col("sp_filter") == 0).join(parcels.select("parcel_id", "city_id"), "parcel_id")
    b = b.join(occ_h, "building_id", "left").join(occ_j, "building_id", "left").join(occ_g, "building_id", "left").fillna(0, subset=["h", "j", "g"])
    names = F.create_map(*[F.lit(x) for pair in CLASS_OF_TYPE.items() for x in pair])
    cls = F.coalesce(F.try_element_at(names, F.col("building_type_id")), F.lit(FLOOR_CLASS))
    size = F.when(cls == FLOOR_CLASS, F.col("non_residential_sqft")).otherwise(F.col("residential_units"))
    return b.select("building_id", "parcel_id", "city_id", cls.alias("class"), size.cast("double").alias("size"),
                    (F.col("h") + F.col("j") + F.col("g")).alias("occupants"))


def select_removals(cand: DataFrame, budgets: DataFrame, year: int, seed: int, last_year: int = 2050, horizon: int = 30) -> DataFrame:
    """Buildings to demolish per (city, class) by weighted draws under a shrinking budget.

    budget(year) = budget * (0.1 + 0.9 * (last_year - year) / horizon); weight
    1 / (1 + log1p(occupants)); buildings larger than the budget are never taken. The
    draw order is Efraimidis-Spirakis keys, and the prefix within the budget is taken.
    """
    factor = 0.1 + 0.9 * (last_year - year) / horizon
    b = cand.join(budgets, ["city_id", "class"]).withColumn("__budget", F.col("budget") * F.lit(factor))
    b = b.where((F.col("size") > 0) & (F.col("size") <= F.col("__budget")))
    w = F.lit(1.0) / (F.lit(1.0) + F.log1p(F.col("occupants").cast("double")))
    b = b.withColumn("__k", -F.log(keyed_uniform(seed, f"demolish:{year}", "building_id")) / w)
    b = running_total_by_order(b, ["city_id", "class"], "__k", "building_id", "size", "__run")
    return b.where(F.col("__run") <= F.col("__budget")).select("building_id", "parcel_id", "city_id", "class", "size", "occupants")


def random_demolitions(spark: SparkSession, root: str, year: int = 2021, seed: int = SEED) -> DataFrame:
    """Draw buildings for demolition within each city's budgets and write the tables without them.

    Returns the buildings drawn. Their occupants are unplaced, and parcels left without a
    building can be built on whole.
    """
    b, p, h, j, g, rates = tables(spark, root, "buildings", "parcels", "households", "jobs", "group_quarters", "demolition_rates")
    budgets = rates.unpivot("city_id", [FLOOR_CLASS, *CLASS_OF_TYPE.values()], "class", "budget")
    drawn = cut_lineage(select_removals(demolition_candidates(b, p, h, j, g), budgets, year, seed))
    log = demolition_log(drawn, b.join(drawn.select("building_id"), "building_id", "left_anti"), h, j, g, year)
    write_demolished(spark, root, new_output(spark, "random_demolitions"), log, "random")
    return drawn.withColumn("year_demo", F.lit(int(year)))


def _zone_prices(buildings: DataFrame, parcels: DataFrame) -> DataFrame:
    """Mean finite price per square foot by zone, residential and non-residential."""
    bp = buildings.join(parcels.select("parcel_id", "zone_id"), "parcel_id")

    def ok(c):
        return F.when((F.col(c) > 0) & (F.col(c) < 1000) & ~F.isnan(c), F.col(c))

    return bp.groupBy("zone_id").agg(F.avg(ok("sqft_price_res")).alias("p_res"), F.avg(ok("sqft_price_nonres")).alias("p_nonres"))


def building_options(costs: DataFrame) -> DataFrame:
    """Form and floor-area ratio with height and cost per gross square foot; forms end with their last height band."""
    storeys = F.ceil(F.col("far") / F.lit(COVERAGE))
    far = costs.select("form").distinct().select("form", F.explode(F.array(*[F.lit(x) for x in FAR_LEVELS])).alias("far"))
    far = far.withColumn("height", storeys * F.lit(STOREY_FEET))
    bands = far.join(costs, "form").where(F.col("height_to") >= F.col("height"))
    return bands.groupBy("form", "far", "height").agg(F.min_by("cost_per_sqft", "height_to").alias("cost"))


def feasibility(parcels: DataFrame, buildings: DataFrame, costs: DataFrame) -> DataFrame:
    """Per parcel and form: the most profitable density that zoning allows, if it earns a profit.

    Profit is the zone's mean price for the net floor area, less the cost of the gross floor
    area and the value of what stands on the parcel. Zoning limits the floor-area ratio, the
    height and the housing units an acre; a limit that is null doesn't bind. The options are
    a few dozen rows, put on each parcel as one array.
    """
    land = buildings.groupBy("parcel_id").agg(F.sum(F.greatest(F.coalesce(F.nanvl("market_value", F.lit(0.0)), F.lit(0.0)), F.lit(0.0))).alias("land"))
    p = parcels.where(F.col("is_developable").isin(1, 2) & (F.col("parcel_sqft") > 0)).select(
        "parcel_id", "zone_id", "city_id", "large_area_id", "parcel_sqft", "max_far", "max_dua", "max_height", "pct_undev"
    )
    x = p.join(_zone_prices(buildings, parcels), "zone_id", "left").join(land, "parcel_id", "left").fillna(0.0, subset=["land"])
    options = building_options(costs).agg(F.collect_list(F.struct("form", "far", "height", "cost")).alias("options"))
    x = x.join(F.broadcast(options), F.lit(True)).select("*", F.explode("options").alias("o")).select("*", "o.*").drop("o", "options")
    housing = F.col("form") == "residential"
    usable = F.col("parcel_sqft") * (F.lit(1.0) - F.coalesce(F.col("pct_undev"), F.lit(0)) / F.lit(100.0))
    x = x.withColumn("gross_sqft", usable * F.col("far")).withColumn("net_sqft", F.col("gross_sqft") * F.lit(EFFICIENCY))
    x = x.withColumn("units", F.when(housing, F.floor(F.col("net_sqft") / F.lit(SQFT_PER_UNIT))).otherwise(F.lit(0)).cast("long"))
    price = F.when(housing, F.col("p_res")).otherwise(F.col("p_nonres"))
    x = x.withColumn("profit", F.col("net_sqft") * price - F.col("gross_sqft") * F.col("cost") - F.col("land"))
    allowed = (
        (F.col("max_far").isNull() | (F.col("far") <= F.col("max_far")))
        & (F.col("max_height").isNull() | (F.col("height") <= F.col("max_height")))
        & (F.col("max_dua").isNull() | (F.col("units") <= F.col("max_dua") * F.col("parcel_sqft") / F.lit(43560.0)))
    )
    kept = ["far", "height", "gross_sqft", "net_sqft", "units", "profit", "parcel_sqft", "city_id", "large_area_id"]
    best = x.where(allowed & (F.col("profit") > 0)).groupBy("parcel_id", "form").agg(
        F.max_by(F.struct(*kept), F.struct("profit", -F.col("far"))).alias("b")
    )
    return best.select("parcel_id", "form", "b.*")


def site_feasibility(spark: SparkSession, root: str) -> DataFrame:
    """Per developable parcel and building form: the most profitable allowed density if profitable."""
    return feasibility(*tables(spark, root, "parcels", "buildings", "construction_costs"))


def with_type_and_id(sites: DataFrame, buildings: DataFrame, parcels: DataFrame, year: int, seed: int) -> DataFrame:
    """Chosen sites with a new building id and a type drawn from those of their form in the large area.

    Where the area has no building of the form, the form's first type is taken.
    """
    forms = F.create_map(*[F.lit(x) for form, codes in FORM_TYPES.items() for code in codes for x in (code, form)])
    area = parcels.where(F.col("large_area_id").isNotNull()).select("parcel_id", "large_area_id")
    mix = buildings.join(area, "parcel_id").withColumn("form", F.try_element_at(forms, F.col("building_type_id")))
    mix = mix.where(F.col("form").isNotNull()).groupBy("large_area_id", "form", "building_type_id").agg(F.count(F.lit(1)).alias("n"))
    typed = sampling.draw_category(sites, mix, ["large_area_id", "form"], "building_type_id", "n", seed, "parcel_id", f"develop_type:{year}")
    first = F.create_map(*[F.lit(x) for form, codes in FORM_TYPES.items() for x in (form, codes[0])])
    typed = typed.withColumn("building_type_id", F.coalesce("building_type_id", F.try_element_at(first, F.col("form"))).cast("int"))
    return clone_with_new_ids(typed, buildings, "building_id", seed, f"develop_ids:{year}", ["parcel_id"])


def write_built(spark: SparkSession, root: str, out: str, new: DataFrame, year: int) -> DataFrame:
    """Write the tables after ``new`` buildings replace what stands on their parcels; return them as written.

    ``new`` has building and parcel id, type, and units or net floor area. Columns of new
    buildings that aren't known are 0, occupants of replaced buildings are unplaced, and built
    parcels have no room left.
    """
    b, p = tables(spark, root, "buildings", "parcels")
    new.write.parquet(f"{out}/projects.parquet")
    new = spark.read.parquet(f"{out}/projects.parquet")
    built = new.select("parcel_id").distinct()
    known = {
        "building_id": F.col("building_id"), "parcel_id": F.col("parcel_id"), "building_type_id": F.col("building_type_id"),
        "residential_units": F.col("units"), "year_built": F.lit(year),
        "non_residential_sqft": F.when(F.col("form") == "residential", F.lit(0)).otherwise(F.floor("net_sqft")),
        "event_id": F.lit(None), "year_removed": F.lit(None),
    }
    added = new.select(*[known.get(f.name, F.lit(0)).cast(f.dataType).alias(f.name) for f in b.schema.fields])
    b.join(built, "parcel_id", "left_anti").select(*b.columns).unionByName(added).write.parquet(f"{out}/buildings.parquet")
    write_unplaced(spark, root, out, b.join(built, "parcel_id", "left_semi"))
    p.join(built.withColumn("__built", F.lit(True)), "parcel_id", "left").withColumn(
        "pct_undev", F.when(F.col("__built"), F.lit(100)).otherwise(F.col("pct_undev"))
    ).select(*p.columns).write.parquet(f"{out}/parcels.parquet")
    return new


def developer_projects(spark: SparkSession, root: str, year: int = 2021, seed: int = SEED) -> DataFrame:
    """Add housing on sites in profit-weighted random order until each city's gap is covered.

    What a site adds is its new units less those that it replaces. Returns the new buildings;
    the changed tables are written.
    """
    return build_housing(spark, root, new_output(spark, "developer_projects"), year, seed)


def build_housing(spark: SparkSession, root: str, out: str, year: int = 2021, seed: int = SEED) -> DataFrame:
    """The work of ``developer_projects``, with the changed tables in ``out``."""
    p, b, costs = tables(spark, root, "parcels", "buildings", "construction_costs")
    gap = housing_supply_gap(spark, root, year).where(F.col("gap") > 0).select("city_id", "gap")
    now = b.groupBy("parcel_id").agg(F.sum("residential_units").alias("__now"))
    sites = feasibility(p, b, costs).where(F.col("form") == "residential").join(now, "parcel_id", "left")
    sites = sites.withColumn("net_units", F.col("units") - F.coalesce(F.col("__now"), F.lit(0))).where(F.col("net_units") > 0)
    sites = sites.join(gap, "city_id").withColumn("__k", -F.log(keyed_uniform(seed, f"develop:{year}", "parcel_id")) / F.col("profit"))
    sites = running_total_by_order(cut_lineage(sites), "city_id", "__k", "parcel_id", "net_units", "__before", exclusive=True)
    new = with_type_and_id(sites.where(F.col("__before") < F.col("gap")), b, p, year, seed)
    built = write_built(spark, root, out, new, year)
    return built.select("building_id", "parcel_id", "city_id", "building_type_id", F.col("units").cast("int").alias("residential_units"),
                        "net_units", "net_sqft", "profit", F.lit(int(year)).alias("year_built"))


def nonresidential_sites(parcels: DataFrame, buildings: DataFrame, jobs: DataFrame, costs: DataFrame, vacancy: float) -> DataFrame:
    """Sites whose new job spaces cover each large area's gap, most profit per square foot of land first."""
    spaces = F.floor(F.coalesce(F.col("non_residential_sqft"), F.lit(0)) / F.lit(SQFT_PER_JOB_SPACE))
    now = buildings.groupBy("parcel_id").agg(F.sum(spaces).alias("__now"))
    area = parcels.where(F.col("large_area_id").isNotNull()).select("parcel_id", "large_area_id")
    supply = now.join(area, "parcel_id").groupBy("large_area_id").agg(F.sum("__now").alias("supply"))
    demand = jobs.where((F.col("home_based_status") == 0) & F.col("large_area_id").isNotNull()).groupBy("large_area_id").agg(
        F.countDistinct("job_id").alias("demand")
    )
    gap = demand.join(supply, "large_area_id", "left").select(
        "large_area_id", F.floor(F.col("demand") / F.lit(1.0 - vacancy) - F.coalesce(F.col("supply"), F.lit(0))).alias("gap")
    )
    sites = cut_lineage(feasibility(parcels, buildings, costs).where(F.col("form") != "residential"))
    best = sites.groupBy("parcel_id").agg(F.max("profit").alias("profit"))
    form = sites.join(best, ["parcel_id", "profit"]).groupBy("parcel_id").agg(F.min("form").alias("form"))
    sites = sites.join(form, ["parcel_id", "form"]).join(now, "parcel_id", "left")
    sites = sites.withColumn(
        "net_spaces", (F.floor(F.col("net_sqft") / F.lit(SQFT_PER_JOB_SPACE)) - F.coalesce(F.col("__now"), F.lit(0))).cast("long")
    ).where(F.col("net_spaces") > 0)
    sites = sites.join(gap.where(F.col("gap") > 0), "large_area_id").withColumn("__rate", F.round(F.col("profit") / F.col("parcel_sqft"), 2))
    run = running_total_by_order(cut_lineage(sites), "large_area_id", "__rate", "parcel_id", "net_spaces", "__before", ascending=False, exclusive=True)
    return run.where(F.col("__before") < F.col("gap")).drop("__before", "__rate", "__now", "gap")


def nonresidential_projects(spark: SparkSession, root: str, year: int = 2021, vacancy: float = 0.1, seed: int = SEED) -> DataFrame:
    """Add non-residential buildings until each large area has room for its jobs at the target vacancy.

    Returns the sites taken; the changed tables are written.
    """
    return build_workplaces(spark, root, new_output(spark, "nonresidential_projects"), year, vacancy, seed)


def build_workplaces(spark: SparkSession, root: str, out: str, year: int = 2021, vacancy: float = 0.1, seed: int = SEED) -> DataFrame:
    """The work of ``nonresidential_projects``, with the changed tables in ``out``."""
    p, b, j, costs = tables(spark, root, "parcels", "buildings", "jobs", "construction_costs")
    new = with_type_and_id(nonresidential_sites(p, b, j, costs, vacancy), b, p, year, seed)
    built = write_built(spark, root, out, new, year)
    return built.select("parcel_id", "large_area_id", "form", "net_sqft", "net_spaces")
