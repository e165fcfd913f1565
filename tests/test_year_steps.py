"""Yearly household steps, stored location models, published tables, and a whole year in one run."""

import random

import pytest
from pyspark.sql import functions as F

from landframe.operators import controls
from landframe.plans import estimation, households, locations, update, yearly
from landframe.sources.published import publish, published
from tests.conftest import SF, SMALL, duck

MODEL = "segment long, term string, coef double, scale double"


@pytest.fixture
def output(spark, tmp_path):
    spark.conf.set("spark.landframe.output.dir", str(tmp_path))
    yield str(tmp_path)
    spark.conf.unset("spark.landframe.output.dir")


@pytest.fixture
def made_up_models(spark, output):
    """Models made up for the tests, stored for the small tables: area 161 and its sector 3 want many storeys."""
    for kind, segment in (("households", 161), ("jobs", 300161)):
        publish(spark.createDataFrame([(segment, "stories", 60.0, 2.0), (segment, "age", 0.0, 1.0)], MODEL), estimation._store(spark, SMALL, kind))


def test_publishing_again_replaces_the_table(spark, tmp_path):
    path = str(tmp_path / "t")
    assert published(spark, path) is None
    old = publish(spark.range(3), path)
    publish(spark.range(5).select((F.col("id") + 10).alias("id")), path)
    publish(spark.range(7), path, "other")
    assert sorted(r.id for r in published(spark, path).collect()) == [10, 11, 12, 13, 14]
    assert old.count() == 3 and published(spark, path, "other").count() == 7


def test_saving_a_year_leaves_other_years(spark, output):
    yearly.save_year(spark, SF, 2020)
    yearly.save_year(spark, SMALL, 2021)
    counts = {r.table_name: r.rows_written for r in yearly.save_year(spark, SMALL, 2020).collect()}
    for name, n in counts.items():
        assert n == duck(SMALL, f"SELECT count(*) n FROM {name}").n[0] == yearly.saved_year(spark, name, 2020).count() == yearly.saved_year(spark, name, 2021).count()


def test_household_transition_meets_totals_and_comes_near_the_population(spark):
    h, pe, segments, areas = households.transition_households(spark, SF)
    s = segments.toPandas()
    assert ((s.before == 0) & (s.achieved == 0) | (s.achieved == s.wanted)).all() and (s.before > 0).any()
    hh, people = h.toPandas(), pe.toPandas()
    assert hh.household_id.is_unique and set(people.household_id) - set(hh.household_id) <= set(duck(SF, "SELECT DISTINCT household_id h FROM persons").h)
    old = duck(SF, "SELECT household_id, large_area_id FROM households")
    new = hh[~hh.household_id.isin(old.household_id)]
    assert len(new) and (new.building_id == -1).all()
    sizes = people.drop_duplicates().groupby("household_id").size()
    lived = hh.assign(n=hh.household_id.map(sizes).fillna(0)).groupby("large_area_id").n.sum()
    before = duck(SF, "SELECT h.large_area_id a, count(*) n FROM households h JOIN (SELECT DISTINCT * FROM persons) p USING (household_id) GROUP BY 1").set_index("a").n
    for r in areas.toPandas().itertuples():
        assert r.households == (hh.large_area_id == r.large_area_id).sum()
        assert r.population_target == before[r.large_area_id] * r.households // (old.large_area_id == r.large_area_id).sum()
        off = [abs(p - r.population_target) for p in r.trial_populations]
        assert len(set(r.trial_populations)) > 1 and r.population == r.trial_populations[off.index(min(off))] == lived[r.large_area_id]


def test_swaps_fill_gaps_and_never_overshoot(spark):
    """Of ten rows that each move group a by one, four are needed; a swap that also moves b the wrong way isn't made."""
    effects = [(i, 100 + i, "a", 1) for i in range(10)] + [(20, 120, "a", 1), (20, 120, "b", 1), (21, 121, "b", -1), (21, 122, "b", -2)]
    gaps = spark.createDataFrame([("a", 4), ("b", -1), ("c", 3)], "band string, gap long")
    swaps, left = controls.choose_swaps(spark.createDataFrame(effects, "row long, donor long, band string, change long"), gaps, "row", "donor", ["band"], 1, "t")
    made = [tuple(r) for r in swaps.collect()]
    assert len(made) == 5 and (21, 121) in made and all(r < 10 or r == 21 for r, _ in made)
    assert {r.band: r.gap for r in left.collect()} == {"a": 0, "b": 0, "c": 3}


def test_no_wanted_swap_is_left(spark):
    draw = random.Random(8)
    effects = {(row, donor): {band: draw.choice([-2, -1, 1, 2]) for band in draw.sample("abcd", draw.randrange(1, 3))} for row in range(150) for donor in (1, 2)}
    gaps = {"a": 20, "b": -15, "c": 7, "d": -40}
    lines = spark.createDataFrame([(*k, band, n) for k, v in effects.items() for band, n in v.items()], "row long, donor long, band string, change long")
    swaps, left = controls.choose_swaps(lines, spark.createDataFrame(list(gaps.items()), "band string, gap long"), "row", "donor", ["band"], 1, "t")
    made, left = [tuple(r) for r in swaps.collect()], {r.band: r.gap for r in left.collect()}
    assert len({row for row, _ in made}) == len(made)
    assert left == {band: gap - sum(effects[k].get(band, 0) for k in made) for band, gap in gaps.items()}
    used = {row for row, _ in made}
    assert not any(all(n * left[band] > 0 and abs(n) <= abs(left[band]) for band, n in v.items()) for (row, _), v in effects.items() if row not in used)


def test_participation_takes_over_donors_attributes(spark):
    h, pe, report = households.match_participation(spark, SF)
    r = report.toPandas()
    assert ((r.workers_after - r.target).abs() <= (r.workers_before - r.target).abs()).all()
    assert (r.workers_after - r.target).abs().sum() < 0.2 * (r.workers_before - r.target).abs().sum()
    rates = duck(SF, "SELECT * FROM worker_rates WHERE year = 2021")
    hh, people = h.toPandas(), pe.toPandas()
    area = people.household_id.map(hh.set_index("household_id").large_area_id)
    for x in r.itertuples():
        band = (area == x.large_area_id) & people.age.between(x.age_min, x.age_max)
        assert people[band].worker.sum() == x.workers_after
    assert len(r) <= len(rates)
    old = duck(SF, "SELECT * FROM households").set_index("household_id")
    new = hh.set_index("household_id").loc[old.index]
    assert (new.building_id.fillna(-2) == old.building_id.fillna(-2)).all() and (new.large_area_id.fillna(0) == old.large_area_id.fillna(0)).all()
    changed = new[new.seed_id != old.seed_id]
    first = old.reset_index().groupby("seed_id").household_id.min()
    donors = old.loc[first.loc[changed.seed_id]]
    assert len(changed) > 20 and (donors.income.fillna(-1).to_numpy() == changed.income.fillna(-1).to_numpy()).all()
    given = duck(SF, "SELECT DISTINCT * FROM persons").groupby("household_id").age.apply(lambda x: sorted(x.dropna()))
    taken = people.groupby("household_id").age.apply(lambda x: sorted(x.dropna()))
    assert all(taken[i] == given[d] for i, d in zip(changed.index, donors.index))


def test_agents_follow_their_segments_stored_model(spark, made_up_models):
    """Where the stored model wants storeys, agents end up higher than the free places lie on average."""
    got = locations.annual_location_assignment(spark, SMALL).toPandas()
    b = duck(SMALL, "SELECT building_id, coalesce(stories, 0) s, non_residential_sqft f, residential_units u FROM buildings").set_index("building_id")
    placed = got[got.building_id_out != -1]
    assert placed.groupby("agent").size().min() > 5
    homes = placed[(placed.agent == "households") & (placed.large_area_id == 161)].building_id_out
    free = duck(SMALL, """SELECT b.stories s, b.residential_units - count(h.household_id) v FROM buildings b JOIN parcels p USING (parcel_id)
        LEFT JOIN households h USING (building_id) WHERE p.large_area_id = 161 AND sp_filter = 0 AND hu_filter = 0 GROUP BY b.building_id, 1, b.residential_units HAVING v > 0""")
    assert b.s[homes].mean() > (free.s.fillna(0) * free.v).sum() / free.v.sum()
    assert {(r.term, r.models) for r in estimation.model_term_usage(spark, SMALL).collect()} == {("stories", 2), ("age", 2)}
