"""Network reach and accessibility against a brute-force Dijkstra on the smallest tables."""

import heapq
import math

import pytest

from landframe.operators import network
from landframe.plans import access
from tests.conftest import SMALL, duck


def _graph(root, net):
    links = duck(root, f"SELECT from_node_id, to_node_id, min(cost) c FROM road_links WHERE network = '{net}' GROUP BY 1, 2")
    g = {}
    for a, b, c in links.itertuples(index=False):
        g.setdefault(int(a), []).append((int(b), float(c)))
    nodes = set(g) | {b for v in g.values() for b, _ in v}
    return g, nodes


def _dijkstra(g, src, limit):
    best = {src: 0.0}
    heap = [(0.0, src)]
    while heap:
        d, u = heapq.heappop(heap)
        if d > best.get(u, math.inf):
            continue
        for v, c in g.get(u, ()):
            nd = d + c
            if nd <= limit and nd < best.get(v, math.inf):
                best[v] = nd
                heapq.heappush(heap, (nd, v))
    return best


def test_walk_reach_matches_dijkstra(spark):
    g, nodes = _graph(SMALL, "walk")
    got = access.walk_network_reach(spark, SMALL).toPandas()
    want = {(s, t): d for s in nodes for t, d in _dijkstra(g, s, 26_500.0).items()}
    assert len(got) == len(want)
    for r in got.itertuples():
        assert math.isclose(r.cost, want[(r.from_node, r.to_node)], rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("radius", [0.0, 600.0, 2_640.0])
def test_reachable_radius(spark, radius):
    g, nodes = _graph(SMALL, "walk")
    links = spark.read.parquet(f"{SMALL}/road_links.parquet")
    src = sorted(nodes)[:5]
    got = network.reachable(
        network.network_edges(links, "walk"), spark.createDataFrame([(s,) for s in src], "node long"), radius
    ).toPandas()
    want = {(s, t): d for s in src for t, d in _dijkstra(g, s, radius).items()}
    assert {(r.source, r.node) for r in got.itertuples()} == set(want)


def _node_values(root, node_col):
    v = duck(root, f"""
        WITH pl AS (SELECT b.building_id, p.{node_col} AS node FROM buildings b JOIN parcels p ON b.parcel_id = p.parcel_id
                    WHERE p.{node_col} IS NOT NULL)
        SELECT node, count(*) AS n, sum(income) AS inc, 'h' AS kind FROM households h JOIN pl USING (building_id) GROUP BY 1
        UNION ALL
        SELECT node, count(DISTINCT job_id), 0, 'j' FROM jobs j JOIN pl USING (building_id) GROUP BY 1""")
    hh, inc, jobs = {}, {}, {}
    for r in v.itertuples():
        if r.kind == "h":
            hh[int(r.node)], inc[int(r.node)] = int(r.n), float(r.inc)
        else:
            jobs[int(r.node)] = int(r.n)
    return hh, inc, jobs


def test_walk_accessibility_matches_dijkstra(spark):
    g, _ = _graph(SMALL, "walk")
    hh, inc, jobs = _node_values(SMALL, "nodeid_walk")
    got = access.walk_accessibility(spark, SMALL).toPandas().set_index("parcel_id")
    parcels = duck(SMALL, "SELECT parcel_id, nodeid_walk FROM parcels")
    cache = {}
    for pid, node in parcels.itertuples(index=False):
        r = got.loc[pid]
        if node is None or (isinstance(node, float) and math.isnan(node)) or str(node) == "<NA>":
            assert r.walk_jobs_2640 == 0 and r.walk_households_2640 == 0
            continue
        node = int(node)
        if node not in cache:
            cache[node] = _dijkstra(g, node, 2_640.0)
        reach = cache[node]
        n = sum(hh.get(v, 0) for v in reach)
        assert r.walk_jobs_2640 == sum(jobs.get(v, 0) for v in reach)
        assert r.walk_households_2640 == n
        if n:
            assert math.isclose(r.walk_ave_income_2640, sum(inc.get(v, 0) for v in reach) / n, rel_tol=1e-9)


def test_drive_accessibility_matches_dijkstra(spark):
    g, _ = _graph(SMALL, "drive")
    _, _, jobs = _node_values(SMALL, "nodeid_drv")
    got = access.drive_accessibility(spark, SMALL).toPandas().set_index("parcel_id")
    parcels = duck(SMALL, "SELECT parcel_id, nodeid_drv FROM parcels WHERE nodeid_drv IS NOT NULL")
    cache = {}
    for pid, node in parcels.itertuples(index=False):
        node = int(node)
        if node not in cache:
            cache[node] = sum(jobs.get(v, 0) for v in _dijkstra(g, node, 30.0))
        assert got.loc[pid].drv_jobs_30min == cache[node]
        assert math.isclose(got.loc[pid].drv_log_sum_30min_jobs, math.log1p(cache[node]), rel_tol=1e-9)


def test_junctions_match_brute_force(spark):
    links = duck(SMALL, "SELECT * FROM road_links")
    segs = {}
    for r in links.itertuples():
        a, b = sorted((int(r.from_node_id), int(r.to_node_id)))
        p1, p2 = ((r.from_x, r.from_y), (r.to_x, r.to_y)) if int(r.from_node_id) <= int(r.to_node_id) else ((r.to_x, r.to_y), (r.from_x, r.from_y))
        segs.setdefault((r.network, a, b), (p1, p2))
    items = list(segs.items())
    count = {}
    for i in range(len(items)):
        (net, *_), (p, p2) = items[i]
        for j in range(i + 1, len(items)):
            (net2, *_), (q, q2) = items[j]
            if net2 != net:
                continue
            rx, ry, sx, sy = p2[0] - p[0], p2[1] - p[1], q2[0] - q[0], q2[1] - q[1]
            den = rx * sy - ry * sx
            if abs(den) <= 1e-12:
                continue
            t = ((q[0] - p[0]) * sy - (q[1] - p[1]) * sx) / den
            u = ((q[0] - p[0]) * ry - (q[1] - p[1]) * rx) / den
            if -1e-9 <= t <= 1 + 1e-9 and -1e-9 <= u <= 1 + 1e-9:
                key = (net, round(p[0] + t * rx, 6), round(p[1] + t * ry, 6))
                count[key] = count.get(key, 0) + 1
    want = {k: v for k, v in count.items() if v >= 2}
    got = access.road_junctions(spark, SMALL).toPandas()
    assert {(r.network, r.x, r.y): r.pairs for r in got.itertuples()} == want


def test_sums_within_radius(spark):
    g, nodes = _graph(SMALL, "walk")
    links = spark.read.parquet(f"{SMALL}/road_links.parquet")
    edges = network.network_edges(links, "walk")
    ordered = sorted(nodes)
    # Made-up node id that is on no link: it reaches only itself.
    off_graph = max(ordered) + 1_000_003
    src = ordered[:4] + [off_graph]
    values = {n: float(i % 7) for i, n in enumerate(ordered)}
    values[off_graph] = 5.0
    vals = spark.createDataFrame([(n, v) for n, v in values.items()], "node long, w double")
    sources = spark.createDataFrame([(s,) for s in src], "node long")
    want = {s: sum(values.get(t, 0.0) for t in _dijkstra(g, s, 2_640.0)) for s in src}
    got = network.sums_within(edges, sources, vals, ["w"], 2_640.0).toPandas()
    assert {int(r.source): r.w for r in got.itertuples()} == pytest.approx(want)


def test_a_remote_point_finds_its_nearest_node(spark):
    nodes = spark.createDataFrame([(1, 0.0, 0.0), (2, 30.0, 0.0)], "node_id long, x double, y double")
    points = spark.createDataFrame([(1, 1.0, 1.0), (2, 90_000.0, 5.0), (3, None, 1.0)], "parcel_id long, x double, y double")
    got = network.nearest_node(points, nodes, "parcel_id", "x", "y", 10.0).toPandas()
    assert dict(zip(got.parcel_id, got.node_id)) == {1: 1, 2: 2}
