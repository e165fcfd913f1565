"""Network and skim accessibility jobs: snapping, reach, walk and drive access, zone access."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe.operators import network
from landframe.operators.geography import building_places, roll_up_all
from landframe.operators.reports import household_figures, job_figures
from landframe.plans._io import new_output, tables
from landframe.plans.zones import zone_composition_features

WALK_HORIZON = 26_500.0
WALK_RADIUS = 2_640.0
DRIVE_RADIUS = 30.0


def _cell_size(nodes: DataFrame) -> float:
    """A grid cell of about two node spacings, from the nodes' extent (one small aggregate)."""
    r = nodes.agg(
        F.count(F.lit(1)).alias("n"), (F.max("x") - F.min("x")).alias("w"), (F.max("y") - F.min("y")).alias("h")
    ).first()
    if not r or not r["n"]:
        return 1.0
    area = max(float(r["w"] or 0.0), 1.0) * max(float(r["h"] or 0.0), 1.0)
    return max(2.0 * math.sqrt(area / r["n"]), 1.0)


def snap_parcels_to_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Per parcel: the nearest walk node and drive node by planar distance, with distances."""
    p, links = tables(spark, root, "parcels", "road_links")
    pts = p.select("parcel_id", "centroid_x", "centroid_y")
    out = pts.select("parcel_id")
    for net, name in (("walk", "walk"), ("drive", "drive")):
        nodes = network.network_nodes(links, net)
        near = network.nearest_node(pts, nodes, "parcel_id", "centroid_x", "centroid_y", _cell_size(nodes))
        out = out.join(near.select("parcel_id", F.col("node_id").alias(f"{name}_node"), F.col("dist").alias(f"{name}_dist")), "parcel_id", "left")
    return out.select("parcel_id", "walk_node", "walk_dist", "drive_node", "drive_dist")


def walk_network_reach(spark: SparkSession, root: str, horizon: float = WALK_HORIZON) -> DataFrame:
    """Least walking cost between all walk-node pairs within the horizon (each node to itself at 0)."""
    (links,) = tables(spark, root, "road_links")
    edges = network.network_edges(links, "walk")
    nodes = network.network_nodes(links, "walk").select(F.col("node_id").alias("node"))
    reach = network.reachable(edges, nodes, horizon)
    return reach.select(F.col("source").alias("from_node"), F.col("node").alias("to_node"), "cost")


def _node_values(parcels: DataFrame, buildings: DataFrame, households: DataFrame, jobs: DataFrame, node_col: str) -> DataFrame:
    """Per road node: placed households, their income sum, and distinct placed jobs."""
    places = building_places(buildings, parcels.where(F.col(node_col).isNotNull()), [node_col])
    hh = households.where(F.col("building_id").isNotNull() & (F.col("building_id") != -1)).groupBy("building_id").agg(
        F.count(F.lit(1)).alias("households"), F.sum("income").alias("income")
    )
    both = roll_up_all([hh, job_figures(jobs)], places, node_col)
    return both.fillna(0, subset=["households", "income", "jobs"]).withColumnRenamed(node_col, "node")


def walk_accessibility(spark: SparkSession, root: str, radius: float = WALK_RADIUS) -> DataFrame:
    """Per parcel: jobs, households and mean household income within a walking radius."""
    p, b, h, j, links = tables(spark, root, "parcels", "buildings", "households", "jobs", "road_links")
    edges = network.network_edges(links, "walk")
    sources = p.where(F.col("nodeid_walk").isNotNull()).select(F.col("nodeid_walk").alias("node")).distinct()
    vals = _node_values(p, b, h, j, "nodeid_walk")
    agg = network.sums_within(edges, sources, vals, ["households", "income", "jobs"], radius)
    out = p.select("parcel_id", F.col("nodeid_walk").alias("source")).join(agg, "source", "left")
    return out.select(
        "parcel_id",
        F.coalesce(F.col("jobs"), F.lit(0)).cast("long").alias("walk_jobs_2640"),
        F.coalesce(F.col("households"), F.lit(0)).cast("long").alias("walk_households_2640"),
        F.when(F.col("households") > 0, F.col("income") / F.col("households")).alias("walk_ave_income_2640"),
    )


def drive_accessibility(spark: SparkSession, root: str, radius: float = DRIVE_RADIUS) -> DataFrame:
    """Per parcel: jobs reachable by car within a travel time, and its log."""
    p, b, h, j, links = tables(spark, root, "parcels", "buildings", "households", "jobs", "road_links")
    edges = network.network_edges(links, "drive")
    sources = p.where(F.col("nodeid_drv").isNotNull()).select(F.col("nodeid_drv").alias("node")).distinct()
    vals = _node_values(p, b, h, j, "nodeid_drv")
    agg = network.sums_within(edges, sources, vals, ["jobs"], radius)
    out = p.select("parcel_id", F.col("nodeid_drv").alias("source")).join(agg, "source", "left")
    jobs = F.coalesce(F.col("jobs"), F.lit(0)).cast("long")
    return out.select("parcel_id", jobs.alias("drv_jobs_30min"), F.log(F.lit(1.0) + jobs).alias("drv_log_sum_30min_jobs"))


AMENITIES = {61: "grocery", 71: "civic"}


def nearest_amenities(spark: SparkSession, root: str, k: int = 5, horizon: float = WALK_HORIZON) -> DataFrame:
    """Per walk node and category: the k nearest amenities by walking cost, rank 1 nearest."""
    b, p, links = tables(spark, root, "buildings", "parcels", "road_links")
    kind = F.create_map(*[F.lit(x) for pair in AMENITIES.items() for x in pair])
    built = b.where(F.col("building_type_id").isin(*AMENITIES)).join(p.select("parcel_id", "nodeid_walk"), "parcel_id")
    pois = built.where("nodeid_walk IS NOT NULL").select(
        F.col("building_id").alias("poi_id"), kind[F.col("building_type_id")].alias("category"), F.col("nodeid_walk").alias("node")
    )
    near = network.nearest_k(network.network_edges(links, "walk"), pois, k, horizon)
    return near.select(F.col("node").alias("node_id"), "category", "rank", F.col("poi_id").alias("building_id"), "cost")


def _zone_values(spark: SparkSession, root: str) -> DataFrame:
    p, b, h, j = tables(spark, root, "parcels", "buildings", "households", "jobs")
    places = building_places(b, p, ["zone_id"])
    both = roll_up_all([job_figures(j), household_figures(h).select("building_id", "population")], places, "zone_id")
    return both.fillna(0, subset=["jobs", "population"])


def jobs_within_travel_time(spark: SparkSession, root: str) -> DataFrame:
    """Per origin zone: jobs within 30 minutes by car and within 50 minutes by transit."""
    (od,) = tables(spark, root, "zone_skims")
    vals = _zone_values(spark, root)
    od2 = od.withColumn("transit_time", F.when(F.col("transit_time") != -9999, F.col("transit_time")))
    car = network.opportunities_within(od2, vals, "am_travel_time", 30.0, "jobs", "jobs_within_30_min")
    transit = network.opportunities_within(od2, vals, "transit_time", 50.0, "jobs", "transit_jobs_50min")
    origins = od.select("from_zone_id").distinct()
    out = origins.join(car, "from_zone_id", "left").join(transit, "from_zone_id", "left")
    return out.select(
        F.col("from_zone_id").alias("zone_id"),
        F.coalesce(F.col("jobs_within_30_min"), F.lit(0)).cast("long").alias("jobs_within_30_min"),
        F.coalesce(F.col("transit_jobs_50min"), F.lit(0)).cast("long").alias("transit_jobs_50min"),
    )


def job_logsum_access(spark: SparkSession, root: str, beta: float = -0.2) -> DataFrame:
    """Per origin zone: log-sum access to jobs and to population over generalized cost."""
    (od,) = tables(spark, root, "zone_skims")
    vals = _zone_values(spark, root)
    a = network.weighted_access(od, vals, "jobs", beta, "generalized_cost", "zones_logsum_jobs")
    b = network.weighted_access(od, vals, "population", beta, "generalized_cost", "zones_logsum_pop")
    return a.join(b, "from_zone_id").select(F.col("from_zone_id").alias("zone_id"), "zones_logsum_jobs", "zones_logsum_pop")


def clip_network_to_city(spark: SparkSession, root: str, city_id: int = 1) -> DataFrame:
    """Road nodes of each network inside the bounding box of one city's parcel centroids."""
    p, links = tables(spark, root, "parcels", "road_links")
    box = p.where(F.col("city_id") == city_id).agg(
        F.min("centroid_x").alias("xmin"), F.max("centroid_x").alias("xmax"), F.min("centroid_y").alias("ymin"), F.max("centroid_y").alias("ymax")
    )
    parts = []
    for net in ("walk", "drive"):
        nodes = network.network_nodes(links, net).withColumn("network", F.lit(net))
        parts.append(network.clip_nodes(nodes, box))
    return parts[0].unionByName(parts[1]).select("network", "node_id", "x", "y")


def road_junctions(spark: SparkSession, root: str) -> DataFrame:
    """Per network: points where more than one pair of road segments cross or meet."""
    (links,) = tables(spark, root, "road_links")
    nodes = network.network_nodes(links, "walk").unionByName(network.network_nodes(links, "drive"))
    return network.junctions(links, _cell_size(nodes))


FEATURES = (
    "mean_zonal_hhsize", "mode_income_quartile", "ln_empden", "far", "jobs_within_30_min", "transit_jobs_50min", "zones_logsum_jobs",
    "zones_logsum_pop", "walk_jobs_2640", "walk_ave_income_2640", "drv_log_sum_30min_jobs", "walk_nearest_grocery",
)


def building_features(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Neighbourhood, travel and access figures of every building, from its parcel and zone.

    Figures are joined parcel by parcel, so buildings on one parcel differ only in their age. What
    has no match is null.
    """
    b, p = tables(spark, root, "buildings", "parcels")
    grocery = nearest_amenities(spark, root, 1).where("category = 'grocery'").select(
        F.col("node_id").alias("nodeid_walk"), F.col("cost").alias("walk_nearest_grocery")
    )
    land = p.select("parcel_id", "zone_id", "city_id", "large_area_id", "nodeid_walk")
    for figures, key in (
        (zone_composition_features(spark, root), "zone_id"), (jobs_within_travel_time(spark, root), "zone_id"),
        (job_logsum_access(spark, root), "zone_id"), (walk_accessibility(spark, root), "parcel_id"),
        (drive_accessibility(spark, root), "parcel_id"), (grocery, "nodeid_walk"),
    ):
        land = land.join(figures, key, "left")
    age = F.when((F.col("year_built") > 0) & (F.col("year_built") <= year), F.lit(year) - F.col("year_built"))
    return b.select("building_id", "parcel_id", age.cast("int").alias("building_age")).join(land, "parcel_id", "left").select(
        "building_id", "zone_id", "city_id", "large_area_id", "building_age", *FEATURES
    )


def building_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the features of all buildings and a report on them; return the features as written.

    The report has, for each column, its share of nulls and whether it is constant or mostly null.
    """
    out = new_output(spark, "building_feature_table")
    building_features(spark, root).write.parquet(f"{out}/features.parquet")
    features = spark.read.parquet(f"{out}/features.parquet")
    columns = [c for c in features.columns if c != "building_id"]
    told = features.agg(F.count("*").alias("n"), *[F.struct(F.count(c).alias("known"), (F.min(c) < F.max(c)).alias("varies")).alias(c) for c in columns])
    report = told.select(F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("feature"), F.try_divide(F.col("n") - F.col(f"{c}.known"), F.col("n")).alias("null_share"),
            (~F.coalesce(F.col(f"{c}.varies"), F.lit(False))).alias("constant"), (2 * F.col(f"{c}.known") < F.col("n")).alias("mostly_null"),
        ) for c in columns
    ])).alias("x")).select("x.*")
    report.write.parquet(f"{out}/report.parquet")
    return features
