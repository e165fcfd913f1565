"""Jobs with random draws: exact counts, capacity, eligibility and partition independence."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from landframe.operators import controls
from landframe.plans import transitions as tr
from tests.conftest import ODD, SF, duck

ROOTS = [SF, ODD]
IDS = ["sf0.01", "odd"]


@pytest.mark.parametrize("root", ROOTS, ids=IDS)
def test_employment_transition_meets_totals(spark, root):
    rep = tr.employment_transition(spark, root).toPandas()
    ctl = duck(root, "SELECT large_area_id, sector_id, sum(total_number_of_jobs) t FROM employment_controls WHERE year = 2021 GROUP BY 1, 2")
    assert len(rep) == len(ctl)
    for r in rep.itertuples():
        if r.before == 0:
            assert r.achieved == 0 and r.short == r.wanted
        else:
            assert r.achieved == r.wanted and r.short == 0


@pytest.mark.parametrize("root", ROOTS, ids=IDS)
def test_transitioned_jobs_table(spark, root):
    table, _ = tr.transition_jobs(spark, root)
    t = table.toPandas()
    assert t.job_id.is_unique
    orig = duck(root, "SELECT DISTINCT job_id FROM jobs")
    new = t[~t.job_id.isin(orig.job_id)]
    assert (new.building_id == -1).all()
    assert new.job_id.min() > orig.job_id.max()


@pytest.mark.parametrize("root", ROOTS, ids=IDS)
def test_grow_households_exact_size(spark, root):
    out = tr.grow_households_by_rate(spark, root).toPandas()
    n = duck(root, "SELECT count(*) n FROM households").n[0]
    assert len(out) == math.floor(n * 1.015)
    assert out.household_id.is_unique
    assert (out[out.is_clone].building_id == -1).all()
    assert out.is_clone.sum() == len(out) - n


def test_group_quarters_spare_institutions(spark):
    """City 1 has 3 institutional and 2 other residents, city 2 only institutional ones, city 3 nobody."""
    codes = [(1, 1, 101), (2, 1, 599), (3, 1, 701), (4, 1, 801), (5, 1, 500), *[(i, 2, 150) for i in range(6, 10)], (10, None, 801)]
    rows = spark.createDataFrame([(i, 7, code, city) for i, city, code in codes], "person_id long, building_id long, gq_code int, city_id int")
    for target, after, other in ((1, 3, 0), (4, 4, 1), (5, 5, 2), (9, 9, 6)):
        targets = spark.createDataFrame([(1, target), (2, 2), (3, 5)], "city_id int, target long")
        out, report = controls.scale_with_spared(rows, targets, "city_id", tr.institutional(), 1, "person_id")
        assert {tuple(r) for r in report.collect()} == {(1, target, 5, after), (2, 2, 4, 2), (3, 5, 0, 0)}
        t = out.toPandas()
        assert t.person_id.is_unique and t.city_id.isna().sum() == 1 and (t.building_id == 7).all()
        city = t[t.city_id == 1].gq_code
        assert len(city) == after and city.isin([801, 500]).sum() == other


@pytest.mark.parametrize("root", ROOTS, ids=IDS)
def test_hot_deck_pairs_come_from_cell_donors(spark, root):
    out = tr.income_cars_hot_deck(spark, root).toPandas().set_index("household_id")
    h = duck(root, "SELECT * FROM households").set_index("household_id")
    changed = out[out.donor_id.notna()]
    assert len(changed) > 0
    cell = ["persons", "race_id", "workers", "children", "large_area_id"]
    for hid, r in changed.head(300).iterrows():
        d = h.loc[int(r.donor_id)]
        me = h.loc[hid]
        assert int(r.donor_id) != hid and d.income > 0
        for c in cell:
            assert (pd.isna(d[c]) and pd.isna(me[c])) or (not pd.isna(d[c]) and not pd.isna(me[c]) and d[c] == me[c])
        assert (r.income_out, r.cars_out) == (d.income, d.cars)
    untouched = out[out.donor_id.isna()]
    assert (untouched.income_out == h.loc[untouched.index].income).all()


@pytest.mark.parametrize("root", ROOTS, ids=IDS)
def test_release_placeholders_exact(spark, root):
    rep = tr.release_placeholder_households(spark, root).toPandas()
    n = rep.households_before.sum()
    assert (rep.households_before - rep.households_after).sum() == min(90, n)
    assert (rep.units_after == rep.households_after).all()


@pytest.mark.parametrize("root", ROOTS, ids=IDS)
def test_top_up_adds_margin_of_gap(spark, root):
    raised, rep = tr.top_up_units(spark, root)
    r = rep.toPandas()
    for x in r.itertuples():
        assert x.added == (math.floor(x.gap * 1.1) if x.eligible_units > 0 else 0)
    before = duck(root, "SELECT sum(residential_units) u FROM buildings").u[0]
    after = raised.agg(F.sum("residential_units")).first()[0]
    assert after - before == r.added.sum()


@pytest.mark.parametrize("root", ROOTS, ids=IDS)
def test_repair_points_at_candidates_of_area(spark, root):
    out = tr.repair_unplaced_locations(spark, root).toPandas()
    cand = duck(root, """SELECT b.building_id, p.large_area_id FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id
                         WHERE b.residential_units > 0 AND b.sp_filter = 0 AND p.large_area_id IS NOT NULL""")
    area = dict(zip(cand.building_id, cand.large_area_id))
    h = duck(root, "SELECT household_id, large_area_id FROM households").set_index("household_id")
    fixed = out[out.building_id_out != -1]
    assert len(fixed) > 0
    for r in fixed.itertuples():
        assert area[r.building_id_out] == h.loc[r.household_id].large_area_id == r.large_area_id_out


@pytest.mark.parametrize("root", ROOTS, ids=IDS)
def test_home_based_jobs_take_donor_buildings(spark, root):
    out = tr.place_home_based_jobs(spark, root).toPandas()
    donors = duck(root, """SELECT DISTINCT h.large_area_id, h.building_id FROM households h
                           JOIN buildings b ON h.building_id = b.building_id WHERE b.sp_filter = 0""")
    ok = set(zip(donors.large_area_id, donors.building_id))
    placed = out[out.donor_building_id != -1]
    assert len(placed) > 0
    assert all((r.large_area_id, r.donor_building_id) in ok for r in placed.itertuples())


@pytest.mark.parametrize("root", ROOTS, ids=IDS)
def test_proportional_jobs_land_where_segment_works(spark, root):
    out = tr.place_jobs_proportionally(spark, root).toPandas()
    j = duck(root, "SELECT DISTINCT * FROM jobs")
    seg = j.set_index("job_id")[["large_area_id", "sector_id"]]
    placed = j[j.building_id != -1]
    ok = set(zip(placed.large_area_id, placed.sector_id, placed.building_id))
    for r in out[out.building_id_out != -1].itertuples():
        la, sec = seg.loc[r.job_id]
        assert (la, sec, r.building_id_out) in ok


def test_sample_households_exact_and_partition_free(spark):
    a = tr.sample_households_per_area(spark, SF).toPandas()
    sizes = duck(SF, "SELECT large_area_id, count(*) n FROM households GROUP BY 1")
    got = a.groupby(a.large_area_id.fillna(-999)).size()
    for r in sizes.itertuples():
        key = -999 if pd.isna(r.large_area_id) else r.large_area_id
        assert got.get(key, 0) == min(100, r.n)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = tr.sample_households_per_area(spark, SF).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a.household_id) == sorted(b.household_id)


@pytest.mark.parametrize("root", ROOTS, ids=IDS)
def test_hold_off_exact_share(spark, root):
    out = tr.hold_off_vacant_units(spark, root).toPandas()
    empty = duck(root, """SELECT p.city_id, count(*) m FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id
                          WHERE b.residential_units > 0 AND p.city_id BETWEEN 1 AND 6
                          AND NOT EXISTS (SELECT 1 FROM households h WHERE h.building_id = b.building_id) GROUP BY 1""")
    held = out[out.hu_filter_out == 1]
    assert len(held) == sum(round(0.8 * m) for m in empty.m)
    assert len(out) == duck(root, "SELECT count(*) n FROM buildings").n[0]


@pytest.mark.parametrize("root", ROOTS, ids=IDS)
def test_weighted_building_draws(spark, root):
    out = tr.sample_buildings_weighted(spark, root).toPandas()
    cand = duck(root, """SELECT p.city_id, count(*) n FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id
                         WHERE b.residential_units > 0 GROUP BY 1""")
    got = out.groupby("city_id").size()
    for r in cand.itertuples():
        assert got.get(r.city_id, 0) == min(20, r.n)
    for _, g in out.groupby("city_id"):
        assert sorted(g.draw_order) == list(range(1, len(g) + 1))
        assert g.building_id.is_unique


@pytest.mark.parametrize("root", ROOTS, ids=IDS)
def test_residential_type_draws_from_area_mix(spark, root):
    out = tr.draw_residential_type(spark, root).toPandas()
    mix = duck(root, """SELECT p.large_area_id, b.building_type_id, count(*) n FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id
                        WHERE b.building_type_id IN (81, 82, 83, 84) AND p.large_area_id IS NOT NULL GROUP BY 1, 2""")
    ok = set(zip(mix.large_area_id, mix.building_type_id))
    drawn = out[out.building_type_id.notna()]
    assert all((r.large_area_id, r.building_type_id) in ok for r in drawn.itertuples())
    assert out[out.large_area_id.isna()].building_type_id.isna().all()


def _within(k, n, p):
    return abs(k - n * p) <= 4 * math.sqrt(max(n * p * (1 - p), 1e-9)) + 1


@pytest.mark.parametrize("root", ROOTS, ids=IDS)
def test_household_relocation_rates(spark, root):
    out = tr.household_relocation(spark, root).toPandas().set_index("household_id")
    h = duck(root, """SELECT h.household_id, h.age_of_head, h.building_id, b.sp_filter FROM households h
                      LEFT JOIN buildings b ON h.building_id = b.building_id""").set_index("household_id")
    j = h.join(out)
    exempt = j.sp_filter.isin([-1, -2]) | j.building_id.isna() | (j.building_id == -1)
    assert not j[exempt].moved.any()
    for lo, hi, rate in ((0, 34, 0.2), (35, 64, 0.08), (65, 10**6, 0.05)):
        band = j[~exempt & j.age_of_head.between(lo, hi)]
        assert _within(band.moved.sum(), len(band), rate * 0.2)
    assert (j[j.moved].building_id_out == -1).all()


@pytest.mark.parametrize("root", ROOTS, ids=IDS)
def test_job_relocation_rates(spark, root):
    out = tr.job_relocation(spark, root).toPandas().set_index("job_id")
    j = duck(root, "SELECT DISTINCT * FROM jobs").set_index("job_id").join(out)
    exempt = (j.home_based_status == 1) | (j.building_id == -1)
    assert not j[exempt].moved.any()
    for lo, hi, rate in ((1, 9, 0.05), (10, 18, 0.03)):
        s = j[~exempt & j.sector_id.between(lo, hi)]
        assert _within(s.moved.sum(), len(s), rate)


def test_choice_alternatives(spark):
    out = tr.sample_choice_alternatives(spark, SF).toPandas()
    chosen = out[out.slot == 0].set_index("household_id").building_id
    assert out[out.slot == 0].chosen.all() and not out[out.slot > 0].chosen.any()
    others = out[out.slot > 0]
    assert (others.building_id.values != chosen.loc[others.household_id].values).all()
    assert others.groupby("household_id").slot.max().max() <= 49
    pool = duck(SF, """SELECT b.building_id, p.large_area_id FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id
                       WHERE b.residential_units > 0 AND b.sp_filter = 0""")
    area = dict(zip(pool.building_id, pool.large_area_id))
    h = duck(SF, "SELECT household_id, large_area_id FROM households").set_index("household_id").large_area_id
    sample = others.head(2000)
    assert all(not pd.isna(h.loc[hid]) and area[b] == h.loc[hid] for hid, b in zip(sample.household_id, sample.building_id))


@pytest.mark.parametrize("root", ROOTS, ids=IDS)
def test_assign_with_capacity_respects_units(spark, root):
    out = tr.assign_with_capacity(spark, root).toPandas()
    vac = duck(root, """WITH occ AS (SELECT building_id, count(*) n FROM households GROUP BY 1)
        SELECT b.building_id, p.large_area_id, b.residential_units - coalesce(occ.n, 0) AS vacant
        FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id LEFT JOIN occ ON b.building_id = occ.building_id
        WHERE b.sp_filter = 0 AND b.hu_filter = 0 AND b.residential_units - coalesce(occ.n, 0) > 0""")
    cap = dict(zip(vac.building_id, vac.vacant))
    area = dict(zip(vac.building_id, vac.large_area_id))
    placed = out[out.building_id_out != -1]
    for b, n in placed.groupby("building_id_out").size().items():
        assert n <= cap[b]
    assert all(area[r.building_id_out] == r.large_area_id for r in placed.itertuples())
    per_area_cap = vac.groupby("large_area_id").vacant.sum()
    for la, g in out.groupby("large_area_id"):
        assert (g.building_id_out != -1).sum() == min(len(g), per_area_cap.get(la, 0))
