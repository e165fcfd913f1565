"""Work that must not grow with the number of years, alternatives or shuffle partitions."""

from pyspark.sql import functions as F

from landframe.functions.keyed import deal_by
from landframe.operators import checks, controls, fitting, sampling
from landframe.plans import yearly
from landframe.sources import snapshots
from landframe.sources.tables import SCHEMAS


def table(spark, name, *rows):
    """Rows with the given columns, the others null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def saved(spark, store):
    """Two buildings in zones 1 and 2, of which the second is only there in 2020."""
    areas = {"city_id": 1, "school_id": 1, "large_area_id": 3}
    both = table(spark, "buildings", *[{"building_id": i, "parcel_id": i, "residential_units": 4} for i in (1, 2)])
    homes = [{"household_id": 7, "building_id": 1, "persons": 2}, {"household_id": 8, "building_id": 2, "persons": 1, "large_area_id": 3}]
    people = [{"person_id": i, "household_id": h, "age": a} for i, h, a in ((1, 7, 20), (2, 7, 40), (2, 7, 40), (3, 8, 60))]
    tables = {
        "parcels": table(spark, "parcels", *[{"parcel_id": i, "zone_id": i, **areas} for i in (1, 2)]), "buildings": both,
        "households": table(spark, "households", *homes), "persons": table(spark, "persons", *people),
        "jobs": table(spark, "jobs", *[{"job_id": 5, "building_id": 2}] * 2), "group_quarters": table(spark, "group_quarters", {"person_id": 9, "building_id": -1}),
    }
    for name, df in tables.items():
        snapshots.write_snapshot(df, store, name, 2020)
    for year in (2025, 2030, 2035):
        snapshots.write_snapshot(both.where("building_id = 1"), store, "buildings", year)


def test_unchanged_agents_are_counted_once_for_all_years(spark, tmp_path):
    store = str(tmp_path / "store")
    saved(spark, store)
    jobs = {}
    for years in ([2020], [2020, 2025, 2030, 2035]):
        spark.sparkContext.setJobGroup(f"years-{len(years)}", "indicators")
        found = yearly.indicators_over_years(spark, store, years, str(tmp_path / f"out{len(years)}")).collect()
        jobs[len(years)] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"years-{len(years)}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[4] < 2 * jobs[1]
    value = {(r.year, r.level, r.geo_id, r.indicator): r.value for r in found}
    assert len(value) == len(found) == 4 * 6 * 8
    assert [value[y, "region", 1, "household_population"] for y in (2020, 2025, 2035)] == [3, 2, 2]
    assert [value[y, "zone", 2, "jobs"] for y in (2020, 2025)] == [1, 0]
    assert [value[y, "city", 1, "median_person_age"] for y in (2020, 2030)] == [40, 30]
    assert [value[y, "large_area", 3, "residential_units"] for y in (2020, 2030)] == [8, 4]


def test_saved_years_are_packed_tightly(spark, tmp_path):
    saved(spark, str(tmp_path / "store"))
    files = list((tmp_path / "store").rglob("*.parquet"))
    assert files and all(f.name.endswith(".zstd.parquet") for f in files)


def test_missing_areas_come_from_the_building(spark, tmp_path):
    store = str(tmp_path / "store")
    saved(spark, store)
    t = yearly.saved_tables(spark, store, [2020, 2025, 2030])
    assert sorted((r.household_id, r.large_area_id, tuple(r.years)) for r in t["households"].collect()) == [(k, 3, (2020, 2025, 2030)) for k in (7, 8)]
    assert {r.large_area_id for r in t["jobs"].collect()} == {3}


def test_tasks_follow_the_rows(spark):
    df = spark.range(100)
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert deal_by(df, "id", 100, 4).rdd.getNumPartitions() == 25
    assert deal_by(df, "id", 100).rdd.getNumPartitions() == usual


def test_key_findings(spark):
    found = checks.check_keys(
        table(spark, "parcels", {"parcel_id": 1}),
        table(spark, "buildings", {"building_id": 1, "parcel_id": 1}, {"building_id": 2, "parcel_id": 9}),
        table(spark, "households", {"household_id": 1, "building_id": 1}, {"household_id": 2, "building_id": 5}, {"household_id": 3, "building_id": -1}),
        table(spark, "persons", *[{"person_id": i, "household_id": h} for i, h in ((1, 1), (1, 1), (2, 3), (3, 8), (3, 8))]),
        table(spark, "jobs", *[{"job_id": i, "building_id": b} for i, b in ((1, 1), (2, 7), (2, 7), (3, None))]),
    )
    assert sorted(map(tuple, found.collect())) == [
        ("dangling_household", 2, 1), ("dangling_job", 2, 1), ("duplicate_job", 2, 2), ("duplicate_person", 1, 2), ("duplicate_person", 3, 2),
        ("empty_household", 2, 1), ("orphan_building", 2, 1), ("orphan_person", 3, 1),
    ]


def test_neighbours_bring_their_columns(spark):
    b = spark.range(1, 7).select(F.col("id").alias("building_id"), (F.col("id") * 10).alias("stories"))
    h = spark.createDataFrame([(1, 5, 100), (2, None, 50)], "household_id long, building_id long, income int")
    pairs = sorted((r.slot, r.building_id, r.stories, r.chosen) for r in fitting.neighbour_pairs(h, b, 3).collect())
    assert pairs == [(0, 5, 50, True), (1, 6, 60, False), (2, 1, 10, False)]


def test_small_samples_leave_most_rows_where_they_are(spark, capsys):
    rows = spark.range(5000).select("id", (F.col("id") % 3).alias("area"))
    for by, sign in (("area", "WindowGroupLimit"), (None, "TakeOrderedAndProject")):
        few = sampling.sample_n(rows, by, 40, 1, "id", "t")
        few.explain()
        assert sign in capsys.readouterr().out
        assert sorted(few.collect()) == sorted(sampling.sample_n(rows, by, F.lit(40), 1, "id", "t").collect())


def test_few_draws_are_those_of_the_full_order(spark):
    donors = spark.range(3000).withColumn("size", F.col("id") * 2)
    asked = spark.createDataFrame([(200,)], "n long")
    full = sampling.resample(donors, asked, None, "n", 1, "id", "t").select("draw", "id", "size")
    few = sampling.resample_few(donors, 200, 1, "id", "t")
    assert sorted(few.collect()) == sorted(full.collect()) and few.count() == 200
    assert sampling.resample_few(donors.limit(0), 5, 1, "id", "t").count() == 0


def test_only_groups_that_shrink_are_put_in_order(spark, monkeypatch):
    """Group 1 loses a row, group 2 stays and group 3 grows; group 4 and the null group have no total."""
    ordered, rank = [], controls.rank_by_uniform

    def counted(df, *args):
        ordered.append(df.count())
        return rank(df, *args)

    monkeypatch.setattr(controls, "rank_by_uniform", counted)
    groups = [1] * 3 + [2] * 4 + [3] + [4] * 2 + [None]
    rows = spark.createDataFrame([(i, g, 5) for i, g in enumerate(groups)], "id long, area int, building_id long")
    totals = spark.createDataFrame([(1, 2), (2, 4), (3, 3)], "area int, total int")
    table, report = controls.match_totals(rows, totals, ["area"], "total", 1, "id")
    assert {r.area: r["count"] for r in table.groupBy("area").count().collect()} == {1: 2, 2: 4, 3: 3, 4: 2, None: 1}
    assert sorted(map(tuple, report.collect())) == [(1, 2, 3, 2, 0), (2, 4, 4, 4, 0), (3, 3, 1, 3, 0)]
    copies = controls.draw_copies(rows, totals, ["area"], "total", 1, "id", "t")
    told = copies.groupBy("area").agg(F.sum("copies"), F.count("*")).collect()
    assert sorted(map(tuple, told)) == [(1, 2, 3), (2, 4, 4), (3, 3, 1)]
    assert ordered == [3, 3]
