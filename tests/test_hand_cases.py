"""Small hand-worked cases for the operators, on rows the tests build themselves."""

from pyspark.sql import functions as F

from landframe.operators import clean, joins, network, windows


def test_quantile_bins_are_right_closed(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, 2, 2, 3, 4, 5, 9])], "id int, income int")
    out = windows.quantile_bins(df, "income", None, out="q").orderBy("id").collect()
    assert [r.q for r in out] == [1, 1, 1, 1, 3, 3, 4, 4]
    cuts = windows.quantile_cuts(df, "income").first().cuts
    assert cuts == [2.0, 2.5, 4.25]


def test_take_within_budget_does_not_skip_ahead(spark):
    # sizes 3, 4, 1 in that order with budget 5: only the first is taken
    df = spark.createDataFrame([(1, 0.1, 3), (2, 0.2, 4), (3, 0.3, 1)], "id int, u double, size int")
    out = windows.take_within_budget(df, None, "u", "id", "size", F.lit(5)).orderBy("id").collect()
    assert [r.taken for r in out] == [True, False, False]


def test_rank_by_uniform_matches_plain_rank(spark):
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 3).alias("g"))
    df = df.withColumn("u", F.rand(7))
    a = windows.rank_by_uniform(df, "g", "u", "id", "r", buckets=16).toPandas().sort_values(["g", "u"])
    for _, grp in a.groupby("g"):
        assert list(grp.r) == list(range(1, len(grp) + 1))


def test_unit_prices_cases(spark):
    rows = [(1, 70000.0, 1000, 0.0, 0), (2, 70000.0, 10, 0.0, 0), (3, 70000.0, 0, 0.0, 0), (4, float("nan"), 1000, 0.0, 0)]
    df = spark.createDataFrame(rows, "building_id long, market_value double, non_residential_sqft int, sqft_per_unit double, residential_units int")
    out = {r.building_id: r.price_nonres for r in clean.unit_prices(df).collect()}
    assert abs(out[1] - 100.0) < 1e-9 and out[2] == 0.0 and out[3] == 0.0 and out[4] == 0.0


def test_undevelopable_share_cases(spark):
    df = spark.createDataFrame([(1, 0, 20), (2, 1, 20), (3, 2, 95), (4, None, 50)], "parcel_id long, is_developable int, pct_undev int")
    out = {r.parcel_id: r.pct_undev_out for r in clean.undevelopable_share(df).collect()}
    assert out == {1: 100, 2: 20, 3: 100, 4: 0}


def test_band_join_inclusive_and_open(spark):
    rows = spark.createDataFrame([(1, 2), (2, 3), (3, 4)], "id int, persons int")
    rules = spark.createDataFrame([(1, 3, 3), (2, 3, -1)], "rule int, persons_min int, persons_max int")
    got = joins.band_join(rows, rules, [], ["persons"], "rule").select("id", "__r_rule").collect()
    pairs = sorted((r.id, r["__r_rule"]) for r in got)
    assert pairs == [(2, 1), (2, 2), (3, 2)]


def test_filter_by_bounds_half_open(spark):
    df = spark.createDataFrame([(a,) for a in (17, 18, 24, 25)], "age int")
    out = sorted(r.age for r in clean.filter_by_bounds(df, {"age_min": 18, "age_max": 25}).collect())
    assert out == [18, 24]


def test_head_age_bins(spark):
    df = spark.createDataFrame([(a,) for a in (0, 4, 5, 17, 18, 64, 65, 200, 201)], "age_of_head int")
    out = [r.b for r in df.select(clean.head_age_bin().alias("b")).collect()]
    assert out == [1, 1, 2, 2, 3, 5, 6, 6, None]


def test_scheduled_steps_match_sql_in_a_busy_year(spark):
    from landframe import plans
    from landframe.plans import yearly
    from tests.conftest import SF, assert_same, duck

    for name, fn in (("scheduled_building_additions", yearly.scheduled_building_additions), ("scheduled_demolitions", yearly.scheduled_demolitions)):
        sql = plans.sql_text(name).replace("2030", "2026")
        got = fn(spark, SF, year=2026)
        assert got.count() > 0
        assert_same(got, duck(SF, sql))


def test_publication_views(spark):
    from landframe.operators.reports import publication_views

    df = spark.createDataFrame([("hh_pop", 2019, 1), ("hh_pop", 2020, 2), ("jobs_total", 2019, 3), ("jobs_total", 2020, 4), ("hh_pop", 2025, 5)],
                               "indicator string, year int, value int")
    a, b = publication_views(df)
    assert sorted(map(tuple, a.collect())) == [("hh_pop", 2020, 1), ("hh_pop", 2025, 5), ("jobs_total", 2020, 3)]
    assert sorted(map(tuple, b.collect())) == [("hh_pop", 2020, 2), ("hh_pop", 2025, 5), ("jobs_total", 2019, 3), ("jobs_total", 2020, 4)]


def test_snapshot_overwrite_replaces_only_its_year(spark, tmp_path):
    from landframe.sources import snapshots

    store = str(tmp_path / "store")
    df = spark.createDataFrame([(1,), (2,)], "id int")
    snapshots.write_snapshot(df, store, "t", 2020)
    snapshots.write_snapshot(df.where("id = 1"), store, "t", 2021)
    snapshots.write_snapshot(df.where("id = 2"), store, "t", 2021)
    got = sorted((r.year, r.id) for r in snapshots.read_snapshot(spark, store, "t").collect())
    assert got == [(2020, 1), (2020, 2), (2021, 2)]


def test_lookup_spreads_a_frequent_key(spark):
    """Half of the rows stand under key 7 and some under null; no task gets many of either."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 5 == 0, None).otherwise(F.col("id") % 4000).cast("long")
        child = spark.range(20000).select("id", key.alias("k"))
        parent = spark.range(3000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"), F.lit("x").alias("w"))
        got = joins.lookup(child, parent, "k").withColumn("task", F.spark_partition_id()).persist()
        assert got.groupBy("task").count().agg(F.max("count")).first()[0] < 5000
        want = child.join(parent, "k", "left").select("id", "k", "v", "w")
        assert got.drop("task").exceptAll(want).count() == want.exceptAll(got.drop("task")).count() == 0
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_points_without_a_finite_position_have_no_node(spark):
    nodes = spark.createDataFrame([(1, 0.0, 0.0), (2, float("nan"), 1.0)], "node_id long, x double, y double")
    points = spark.createDataFrame([(1, 3.0, 4.0), (2, float("nan"), 0.0), (3, float("inf"), 0.0), (4, None, 0.0)], "id long, px double, py double")
    assert [tuple(r) for r in network.nearest_node(points, nodes, "id", "px", "py", 1.0).collect()] == [(1, 1, 5.0)]
