"""Building and parcel jobs: prices, zoning shares, flags, features, stock, vacancy, supply gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landframe.functions.columns import finite_or_null
from landframe.operators import clean
from landframe.operators.fitting import price_training_rows
from landframe.operators.geography import building_places
from landframe.operators.windows import standardize
from landframe.plans._io import tables

SQFT_PER_ACRE = 43560.0


def _building_area(buildings: DataFrame, parcels: DataFrame, missing=0) -> DataFrame:
    """Buildings with the large area of their parcel; missing parcel or null area -> ``missing``."""
    p = parcels.select("parcel_id", F.col("large_area_id").alias("__la"))
    return buildings.join(p, "parcel_id", "left").withColumn(
        "large_area_id", F.coalesce(F.col("__la"), F.lit(missing)).cast("int")
    ).drop("__la")


def unit_prices(spark: SparkSession, root: str) -> DataFrame:
    """Per building: residential and non-residential price per square foot from market value."""
    (b,) = tables(spark, root, "buildings")
    return clean.unit_prices(b)


def undevelopable_share(spark: SparkSession, root: str) -> DataFrame:
    """Per parcel: percent of land that cannot be developed, from its zoning status."""
    (p,) = tables(spark, root, "parcels")
    return clean.undevelopable_share(p)


def flag_protected_buildings(spark: SparkSession, root: str) -> DataFrame:
    """Per building: recomputed protection flag and whether it changed."""
    (b,) = tables(spark, root, "buildings")
    return clean.flag_protected(b)


def sanitize_building_features(spark: SparkSession, root: str) -> DataFrame:
    """Numeric building features as doubles with undefined values made 0."""
    (b,) = tables(spark, root, "buildings")
    skip = ("building_id", "parcel_id", "event_id", "year_removed", "hu_filter", "sp_filter", "mcd_model_quota")
    return clean.sanitize_features(b, skip, "building_id")


def general_building_types(spark: SparkSession, root: str) -> DataFrame:
    """Buildings, units and floor area per large area and general building type."""
    b, p = tables(spark, root, "buildings", "parcels")
    t = _building_area(b, p).withColumn("general_type", clean.recode_ranges("building_type_id"))
    return t.groupBy("large_area_id", "general_type").agg(
        F.count(F.lit(1)).alias("buildings"),
        F.sum("residential_units").cast("long").alias("residential_units"),
        F.sum("non_residential_sqft").cast("long").alias("non_residential_sqft"),
    )


def building_type_shares_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Share of each building type among the buildings of each large area."""
    b, p = tables(spark, root, "buildings", "parcels")
    counts = _building_area(b, p).groupBy("large_area_id", "building_type_id").agg(F.count(F.lit(1)).alias("buildings"))
    total = F.sum("buildings").over(Window.partitionBy("large_area_id"))
    return counts.select("large_area_id", "building_type_id", "buildings", (F.col("buildings") / total).alias("share"))


def residential_vacancy(spark: SparkSession, root: str) -> DataFrame:
    """Per large area: units, occupants, vacant units, overfull buildings and vacancy rate."""
    b, p, h = tables(spark, root, "buildings", "parcels", "households")
    occ = h.groupBy("building_id").agg(F.count(F.lit(1)).alias("occupants"))
    bb = _building_area(b, p).join(occ, "building_id", "left").fillna(0, subset=["occupants"])
    vacant = F.col("residential_units") - F.col("occupants")
    return bb.groupBy("large_area_id").agg(
        F.sum("residential_units").cast("long").alias("units"),
        F.sum("occupants").cast("long").alias("households"),
        F.sum(F.greatest(vacant, F.lit(0))).cast("long").alias("vacant_units"),
        F.count_if(vacant < 0).alias("overfull_buildings"),
    ).withColumn("vacancy_rate", F.try_divide((F.col("units") - F.col("households")).cast("double"), F.nullif(F.col("units"), F.lit(0)).cast("double")))


def housing_supply_gap(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    """Per city with a target: units needed for target households at the target vacancy rate."""
    t, b, p = tables(spark, root, "municipal_targets", "buildings", "parcels")
    supply = building_places(b.select("building_id", "parcel_id"), p, ["city_id"]).join(
        b.select("building_id", "residential_units"), "building_id"
    ).groupBy("city_id").agg(F.sum("residential_units").alias("supply"))
    tt = t.where(F.col("year") == year).select("city_id", F.col("households").alias("demand"), "res_target_vacancy_rate")
    j = tt.join(supply, "city_id", "left").fillna(0, subset=["supply"])
    need = F.col("demand") / (F.lit(1.0) - F.col("res_target_vacancy_rate")) - F.col("supply")
    return j.select(
        "city_id",
        F.col("demand").cast("long").alias("demand"),
        F.col("supply").cast("long").alias("supply"),
        F.floor(F.greatest(need, F.lit(0.0))).cast("long").alias("gap"),
    )


def job_space_gap(spark: SparkSession, root: str, vacancy: float = 0.1, sqft_per_job: int = 400) -> DataFrame:
    """Per large area: job spaces needed for non-home-based jobs at a target vacancy."""
    j, b, p = tables(spark, root, "jobs", "buildings", "parcels")
    demand = (
        j.where((F.col("home_based_status") == 0) & F.col("large_area_id").isNotNull())
        .groupBy("large_area_id")
        .agg(F.countDistinct("job_id").alias("demand"))
    )
    spaces = F.floor(F.col("non_residential_sqft") / F.lit(sqft_per_job))
    supply = (
        b.join(p.select("parcel_id", "large_area_id").where(F.col("large_area_id").isNotNull()), "parcel_id", "inner")
        .groupBy("large_area_id")
        .agg(F.sum(spaces).alias("supply"))
    )
    out = demand.join(supply, "large_area_id", "full_outer").fillna(0, subset=["demand", "supply"])
    need = F.col("demand") / F.lit(1.0 - vacancy) - F.col("supply")
    return out.select(
        "large_area_id",
        F.col("demand").cast("long").alias("demand"),
        F.col("supply").cast("long").alias("supply"),
        F.floor(F.greatest(need, F.lit(0.0))).cast("long").alias("gap"),
    )


def parcel_land_use_from_new_buildings(spark: SparkSession, root: str, year: int = 2030) -> DataFrame:
    """A parcel's land use becomes the median type code of buildings newly built on it that year."""
    p, b = tables(spark, root, "parcels", "buildings")
    med = b.where(F.col("year_built") == year).groupBy("parcel_id").agg(F.median("building_type_id").alias("__med"))
    j = p.select("parcel_id", "land_use_type_id").join(med, "parcel_id", "left")
    return j.select(
        "parcel_id",
        F.coalesce(F.col("__med"), F.col("land_use_type_id").cast("double")).alias("land_use_type_id_out"),
        F.col("__med").isNotNull().alias("changed"),
    )


def building_stock_changes(spark: SparkSession, root: str, first: int = 2021, last: int = 2050) -> DataFrame:
    """Buildings planned to open or be demolished in each forecast year, with city and area."""
    b, p = tables(spark, root, "buildings", "parcels")
    bp = b.join(p.select("parcel_id", "city_id", "large_area_id"), "parcel_id", "left")
    cols = ["building_id", "city_id", "large_area_id", "residential_units", "non_residential_sqft"]
    built = bp.where(F.col("year_built").between(first, last)).select(
        F.col("year_built").alias("year"), F.lit("built").alias("change"), *cols
    )
    gone = bp.where(F.col("year_removed").isNotNull()).select(
        F.col("year_removed").alias("year"), F.lit("demolished").alias("change"), *cols
    )
    return built.unionByName(gone).select(
        F.col("year").cast("int"), "change", "building_id", "city_id", "large_area_id", "residential_units", "non_residential_sqft"
    )


def standardized_building_features(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of building features within each large area (sample deviation, undefined as 0)."""
    b, p = tables(spark, root, "buildings", "parcels")
    feats = ["stories", "year_built", "land_area", "residential_units"]
    bb = _building_area(b, p).select(
        "building_id", "large_area_id", *[F.coalesce(finite_or_null(F.col(c).cast("double")), F.lit(0.0)).alias(c) for c in feats]
    )
    z = standardize(bb, feats, "large_area_id", ddof=1)
    return z.select("building_id", *[f"z_{c}" for c in feats])


CONSTANT_FEATURES = (
    "stories", "year_built", "land_area", "residential_units", "non_residential_sqft", "sqft_per_unit",
    "hu_filter", "mcd_model_quota",
)


def constant_features(spark: SparkSession, root: str) -> DataFrame:
    """Building features whose minimum equals their maximum within a large area."""
    b, p = tables(spark, root, "buildings", "parcels")
    bb = _building_area(b, p).select(
        "large_area_id", *[F.coalesce(finite_or_null(F.col(c).cast("double")), F.lit(0.0)).alias(c) for c in CONSTANT_FEATURES]
    )
    stats = bb.groupBy("large_area_id").agg(
        *[F.min(c).alias(f"mn_{c}") for c in CONSTANT_FEATURES], *[F.max(c).alias(f"mx_{c}") for c in CONSTANT_FEATURES]
    )
    long = stats.select(
        "large_area_id",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"mn_{c}").alias("mn"), F.col(f"mx_{c}").alias("mx")) for c in CONSTANT_FEATURES])
        ).alias("f"),
    )
    return long.where(F.col("f.mn") == F.col("f.mx")).select("large_area_id", F.col("f.feature").alias("feature"), F.col("f.mn").alias("value"))


def geography_overlay_cells(spark: SparkSession, root: str, year: int = 2020, min_acres: float = 2.0) -> DataFrame:
    """Distinct cells of all parcel geographies; the parcel id is kept only for large active parcels."""
    p, b = tables(spark, root, "parcels", "buildings")
    active = b.where((F.col("year_built") > year) | F.col("year_removed").isNotNull()).select("parcel_id").distinct()
    pa = p.join(active.withColumn("__active", F.lit(True)), "parcel_id", "left")
    key = F.when((F.col("parcel_sqft") / F.lit(SQFT_PER_ACRE) > min_acres) & F.col("__active").isNotNull(), F.col("parcel_id")).otherwise(F.lit(0))
    cells = pa.select(
        F.coalesce(F.col("large_area_id"), F.lit(0)).cast("int").alias("large_area_id"),
        "city_id", "school_id", "zone_id", key.cast("long").alias("parcel_key"),
    )
    return cells.groupBy("large_area_id", "city_id", "school_id", "zone_id", "parcel_key").agg(F.count(F.lit(1)).alias("parcels"))


def price_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Training rows per price segment: residential units or floor area above 0, price in (1, 650)."""
    b, p = tables(spark, root, "buildings", "parcels")
    return price_training_rows(b, p).select("building_id", "hedonic_id", "label")
