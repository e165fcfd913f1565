"""Nearest amenities against a brute-force Dijkstra over reversed walk links, and the feature table built on them."""

import heapq
import math

from landframe.plans import access, zones
from tests.conftest import SMALL, duck


def test_nearest_amenities_match_dijkstra(spark):
    links = duck(SMALL, "SELECT to_node_id a, from_node_id b, min(cost) c FROM road_links WHERE network = 'walk' GROUP BY 1, 2")
    g = {}
    for a, b, c in links.itertuples(index=False):
        g.setdefault(int(a), []).append((int(b), float(c)))
    pois = duck(SMALL, """SELECT b.building_id, CASE WHEN b.building_type_id = 61 THEN 'grocery' ELSE 'civic' END cat, p.nodeid_walk node
                          FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id
                          WHERE b.building_type_id IN (61, 71) AND p.nodeid_walk IS NOT NULL""")
    best = {}
    for bid, cat, node in pois.itertuples(index=False):
        dist = {int(node): 0.0}
        heap = [(0.0, int(node))]
        while heap:
            d, u = heapq.heappop(heap)
            if d > dist.get(u, math.inf):
                continue
            for v, c in g.get(u, ()):
                if d + c <= 26_500 and d + c < dist.get(v, math.inf):
                    dist[v] = d + c
                    heapq.heappush(heap, (d + c, v))
        for v, d in dist.items():
            best.setdefault((v, cat), []).append((d, int(bid)))
    want = {}
    for (v, cat), lst in best.items():
        for rank, (d, bid) in enumerate(sorted(lst)[:5], start=1):
            want[(v, cat, rank)] = (bid, d)
    got = access.nearest_amenities(spark, SMALL).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        bid, d = want[(r.node_id, r.category, r.rank)]
        assert math.isclose(r.cost, d, rel_tol=1e-9)
        assert r.building_id == bid or math.isclose(r.cost, d, rel_tol=1e-12)


def test_features_follow_parcel_and_zone(spark):
    got = access.building_feature_table(spark, SMALL).toPandas().set_index("building_id").sort_index()
    b = duck(SMALL, "SELECT building_id, parcel_id, year_built FROM buildings").merge(duck(SMALL, "SELECT parcel_id, zone_id, nodeid_walk FROM parcels"), how="left")
    b = b.set_index("building_id").sort_index()
    assert (got.index == b.index).all()
    near = access.nearest_amenities(spark, SMALL, 1).where("category = 'grocery'").toPandas().set_index("node_id").cost
    parts = [(zones.zone_composition_features(spark, SMALL), "zone_id"), (access.jobs_within_travel_time(spark, SMALL), "zone_id"), (access.walk_accessibility(spark, SMALL), "parcel_id")]
    want = {"walk_nearest_grocery": b.nodeid_walk.map(near)}
    for figures, key in parts:
        table = figures.toPandas().set_index(key)
        want |= {c: b[key].map(table[c]) for c in table.columns if c in got.columns}
    assert len(want) == 9
    for name, values in want.items():
        assert ((got[name] - values).abs().fillna(0) < 1e-9).all() and (got[name].isna() == values.isna()).all(), name
    known = b.year_built.between(1, 2020)
    assert got.building_age.isna().eq(~known).all() and (got.building_age[known] == 2020 - b.year_built[known]).all()
