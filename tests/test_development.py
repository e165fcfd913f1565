"""Transitions with persons, demolitions under budget, feasibility, projects, assignment, donor pairs."""

import numpy as np
import pytest

from landframe.plans import development, locations, transitions
from tests.conftest import SF, SMALL, duck


@pytest.fixture()
def written(spark, tmp_path):
    """Reads a table as the last run of a job wrote it."""
    spark.conf.set("spark.landframe.output.dir", str(tmp_path))
    yield lambda job, name: spark.read.parquet(f"{sorted((tmp_path / job).iterdir())[-1]}/{name}.parquet").toPandas()
    spark.conf.unset("spark.landframe.output.dir")


def test_demolitions_stay_within_budget_and_are_carried_out(spark, written):
    out = development.random_demolitions(spark, SF).toPandas()
    assert len(out) > 0
    factor = 0.1 + 0.9 * (2050 - 2021) / 30
    budget = duck(SF, "SELECT * FROM demolition_rates").set_index("city_id")
    for (city, cls), g in out.groupby(["city_id", "class"]):
        assert g["size"].sum() <= budget.loc[city, cls] * factor + 1e-9
    gone = set(out.building_id)
    before = duck(SF, "SELECT building_id, parcel_id FROM buildings")
    left = written("random_demolitions", "buildings")
    assert len(left) == len(before) - len(gone) and not gone & set(left.building_id)
    for name in ("households", "jobs", "group_quarters"):
        agents = written("random_demolitions", name)
        unplaced = duck(SF, f"SELECT count(*) n FROM {name} WHERE building_id = -1 OR building_id IN ({','.join(map(str, gone))})").n[0]
        assert (agents.building_id == -1).sum() == unplaced
    emptied = set(out.parcel_id) - set(left.parcel_id)
    parcels = written("random_demolitions", "parcels").set_index("parcel_id")
    assert emptied and (parcels.loc[sorted(emptied)].pct_undev == 0).all()


def test_feasible_sites_are_profitable_and_allowed(spark):
    f = development.site_feasibility(spark, SF).toPandas()
    p = duck(SF, "SELECT parcel_id, max_far, max_height, max_dua, parcel_sqft FROM parcels").set_index("parcel_id").loc[f.parcel_id]
    assert len(f) > 0 and (f.profit > 0).all()
    for value, limit in ((f.far, p.max_far), (f.height, p.max_height), (f.units, p.max_dua * p.parcel_sqft / 43560)):
        limit = limit.astype(float).to_numpy()
        assert np.all(np.isnan(limit) | (value.to_numpy() <= limit + 1e-9))
    assert not f.duplicated(["parcel_id", "form"]).any()


def test_projects_stop_once_gap_is_covered(spark, written):
    out = development.developer_projects(spark, SF).toPandas()
    from landframe.plans.buildings import housing_supply_gap

    gaps = housing_supply_gap(spark, SF).toPandas().set_index("city_id").gap
    for city, g in out.groupby("city_id"):
        assert g.net_units.sum() - g.net_units.max() < gaps[city]
    assert out.building_id.is_unique and set(out.building_type_id) <= {81, 82, 83, 84}
    b = written("developer_projects", "buildings")
    assert b.building_id.is_unique and set(b[b.parcel_id.isin(out.parcel_id)].building_id) == set(out.building_id)
    assert (written("developer_projects", "parcels").set_index("parcel_id").loc[out.parcel_id].pct_undev == 100).all()
    homes = set(b.building_id)
    before = duck(SF, "SELECT building_id FROM buildings")
    moved = set(before.building_id) - homes
    assert not moved & set(written("developer_projects", "households").building_id)


def test_annual_assignment_respects_capacity(spark):
    out = locations.annual_location_assignment(spark, SF).toPandas()
    hh = out[(out.agent == "households") & (out.building_id_out != -1)]
    vac = duck(SF, """WITH occ AS (SELECT building_id, count(*) n FROM households GROUP BY 1)
        SELECT b.building_id, b.residential_units - coalesce(occ.n, 0) v FROM buildings b LEFT JOIN occ ON b.building_id = occ.building_id
        WHERE b.sp_filter = 0 AND b.hu_filter = 0""").set_index("building_id").v
    for b, n in hh.groupby("building_id_out").size().items():
        assert n <= vac[b]
    at_home = duck(SF, "SELECT DISTINCT job_id FROM jobs WHERE home_based_status = 1").job_id
    jb = out[(out.agent == "jobs") & (out.building_id_out != -1) & ~out.agent_id.isin(at_home)]
    space = duck(SF, """WITH u AS (SELECT building_id, count(DISTINCT job_id) n FROM jobs WHERE building_id <> -1 GROUP BY 1)
        SELECT b.building_id, floor(b.non_residential_sqft / 400) - coalesce(u.n, 0) v FROM buildings b LEFT JOIN u ON b.building_id = u.building_id
        WHERE b.sp_filter <> -1""").set_index("building_id").v
    for b, n in jb.groupby("building_id_out").size().items():
        assert n <= space[b]


def test_worker_donor_pairs_brute_force(spark):
    got = transitions.worker_donor_pairs(spark, SMALL).toPandas()
    sig = transitions.seed_signatures(spark.read.parquet(f"{SMALL}/households.parquet"), spark.read.parquet(f"{SMALL}/persons.parquet")).toPandas()
    rows = list(sig.itertuples())
    want = {}
    for a in rows:
        for step in (1, -1):
            best = None
            for d in rows:
                if d.seed_id == a.seed_id or (d.persons, d.race_id, d.hbin, d.children) != (a.persons, a.race_id, a.hbin, a.children):
                    continue
                if d.workers != a.workers + step or (step == 1 and d.income_quartile < a.income_quartile):
                    continue
                x, y = sorted(a.bins), sorted(d.bins)
                if len(x) != len(y):
                    continue
                ok = False
                for i in range(len(x)):
                    for dv in (1, -1):
                        z = list(x)
                        z[i] += dv
                        if sorted(z) == y:
                            ok = True
                if ok and (best is None or d.seed_id < best):
                    best = d.seed_id
            if best is not None:
                want[(a.seed_id, step)] = best
    assert {(r.seed_id, r.direction): r.donor_seed_id for r in got.itertuples()} == want
