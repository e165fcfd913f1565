"""Road networks and zone skims: snapping, least-cost reach, accessibility aggregates.

Accessibility follows Hansen (1959): opportunities reachable from a place, optionally
weighted by travel cost; network aggregation follows Foti, Waddell and Luxen (2012).

Least-cost reach works by map tiles. No path of cost c leads further than c times the
network's highest speed, so a tile of sources needs only the links within that distance:
Spark deals sources and links to tiles, and each tile is searched by itself. Neither the
driver nor a task ever holds the whole network, unless the horizon spans it.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landframe.functions.columns import finite_or_null
from landframe.functions.keyed import cut_lineage


def network_nodes(links: DataFrame, network: str) -> DataFrame:
    """Distinct (node_id, x, y) of one network's link endpoints."""
    l = links.where(F.col("network") == network)
    a = l.select(F.col("from_node_id").alias("node_id"), F.col("from_x").alias("x"), F.col("from_y").alias("y"))
    b = l.select(F.col("to_node_id").alias("node_id"), F.col("to_x").alias("x"), F.col("to_y").alias("y"))
    return a.unionByName(b).groupBy("node_id").agg(F.min("x").alias("x"), F.min("y").alias("y"))


def network_edges(links: DataFrame, network: str) -> DataFrame:
    """Directed edges (src, dst, cost) with their end points; parallel links count by their lowest cost."""
    l = links.where(F.col("network") == network)
    ends = [F.min(c).alias(c) for c in ("from_x", "from_y", "to_x", "to_y")]
    return l.groupBy(F.col("from_node_id").alias("src"), F.col("to_node_id").alias("dst")).agg(F.min("cost").alias("cost"), *ends)


def reversed_edges(edges: DataFrame) -> DataFrame:
    """The edges the other way round, to search towards the sources."""
    turned = {"src": "dst", "dst": "src", "from_x": "to_x", "from_y": "to_y", "to_x": "from_x", "to_y": "from_y"}
    return edges.select(*[F.col(turned.get(c, c)).alias(c) for c in edges.columns])


def nearest_node(points: DataFrame, nodes: DataFrame, key: str, x: str, y: str, cell: float) -> DataFrame:
    """Nearest node by planar distance per point, lowest node id on a tie.

    Nodes are bucketed into square cells and each point looks at the nine cells around it. A
    distance below the cell size is exact, as every other node is at least that far. Points
    not yet resolved retry with cells of twice the size. Points and nodes without a finite position are left out.
    """
    nodes = nodes.select("node_id", finite_or_null("x").alias("nx"), finite_or_null("y").alias("ny"))
    places = nodes.dropna(subset=["nx", "ny"]).persist()
    todo = points.select(key, finite_or_null(x).alias("px"), finite_or_null(y).alias("py")).dropna(subset=["px", "py"])
    done = points.sparkSession.createDataFrame([], f"{key} long, node_id long, dist double")
    near = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    empty = places.isEmpty()
    while not empty:
        n = places.withColumn("cx", F.floor(F.col("nx") / cell)).withColumn("cy", F.floor(F.col("ny") / cell))
        around = todo.select("*", F.explode(near).alias("dx")).select("*", F.explode(near).alias("dy"))
        around = around.withColumn("cx", F.floor(F.col("px") / cell) + F.col("dx")).withColumn("cy", F.floor(F.col("py") / cell) + F.col("dy"))
        dist = F.sqrt((F.col("px") - F.col("nx")) ** 2 + (F.col("py") - F.col("ny")) ** 2)
        best = around.join(n, ["cx", "cy"]).groupBy(key).agg(F.min(F.struct(dist.alias("d"), F.col("node_id").alias("n"))).alias("b"))
        found = cut_lineage(best.select(key, F.col("b.n").alias("node_id"), F.col("b.d").alias("dist")).where(F.col("dist") < F.lit(cell)))
        done = done.unionByName(found)
        todo = cut_lineage(todo.join(found.select(key), key, "left_anti"))
        empty = todo.isEmpty()
        cell *= 2
    places.unpersist()
    return done


def _tiled(edges: DataFrame, sources: DataFrame, max_cost: float) -> tuple[DataFrame, DataFrame]:
    """Sources with their map tile (cx, cy), and for each tile the edges that its sources may use."""
    length = F.sqrt((F.col("to_x") - F.col("from_x")) ** 2 + (F.col("to_y") - F.col("from_y")) ** 2)
    speed = F.when(length == 0, F.lit(0.0)).when(F.col("cost") > 0, length / F.col("cost")).otherwise(F.lit(float("inf")))
    span = edges.agg(
        F.max(speed).alias("speed"), F.min(F.least("from_x", "to_x")).alias("x"), F.min(F.least("from_y", "to_y")).alias("y"),
        F.greatest(F.max("from_x") - F.min("from_x"), F.max("from_y") - F.min("from_y")).alias("width"),
    ).first()
    reach = (span["speed"] or 0.0) * max_cost * (1 + 1e-9) if max_cost > 0 else 0.0
    width = (span["width"] or 0.0) / 8
    size = max(min(reach, width) if reach > 0 else width, 1.0)
    x0, y0 = span["x"] or 0.0, span["y"] or 0.0
    last = int(width * 8 // size) + 1

    def tile(c, start: float):
        return F.least(F.greatest(F.floor((c - F.lit(start)) / F.lit(size)), F.lit(0)), F.lit(last)).cast("int")

    ends = edges.select(F.col("src").alias("node"), F.col("from_x").alias("x"), F.col("from_y").alias("y")).unionByName(
        edges.select(F.col("dst").alias("node"), F.col("to_x").alias("x"), F.col("to_y").alias("y"))
    ).groupBy("node").agg(F.min("x").alias("x"), F.min("y").alias("y"))
    at = sources.join(ends, "node").withColumn("cx", tile(F.col("x"), x0)).withColumn("cy", tile(F.col("y"), y0)).drop("x", "y")
    reach = min(reach, (last + 1) * size)
    near = edges.where(F.col("cost") <= F.lit(max_cost))
    for c, start, out in (("from_x", x0, "cx"), ("from_y", y0, "cy")):
        span_of = F.sequence(tile(F.col(c) - F.lit(reach), start), tile(F.col(c) + F.lit(reach), start))
        near = near.select("*", F.explode(span_of).alias(out))
    near = near.drop("from_x", "from_y", "to_x", "to_y").join(at.select("cx", "cy").distinct(), ["cx", "cy"], "left_semi")
    return at, near


def _least_costs(links: dict, source: int, limit: float) -> dict:
    """Least cost from ``source`` to every node within ``limit`` (itself at 0)."""
    best = {source: 0.0}
    heap = [(0.0, source)]
    while heap:
        cost, node = heapq.heappop(heap)
        if cost > best[node]:
            continue
        for other, step in links.get(node, ()):
            total = cost + step
            if total <= limit and total < best.get(other, math.inf):
                best[other] = total
                heapq.heappush(heap, (total, other))
    return best


def _search_tiles(edges: DataFrame, sources: DataFrame, max_cost: float, found, schema: str) -> DataFrame:
    """``found(sources, edges, links)`` for every tile: its sources, the edges in their reach, and (node, cost) by start node.

    Tiles keep a fixed number of partitions, because their cost is search work and not bytes.
    """
    at, near = _tiled(edges, sources, max_cost)
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def search(here: pd.DataFrame, roads: pd.DataFrame) -> pd.DataFrame:
        links: dict = {}
        for a, b, cost in zip(roads["src"].tolist(), roads["dst"].tolist(), roads["cost"].tolist()):
            links.setdefault(a, []).append((b, cost))
        return found(here, roads, links)

    tiles = ["cx", "cy"]
    left, right = at.repartition(parts, *tiles).groupBy(*tiles), near.repartition(parts, *tiles).groupBy(*tiles)
    return left.cogroup(right).applyInPandas(search, schema)


def _off_network(edges: DataFrame, sources: DataFrame) -> DataFrame:
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    return sources.join(nodes, "node", "left_anti")


def reachable(edges: DataFrame, sources: DataFrame, max_cost: float) -> DataFrame:
    """Least cost from each source node to every node within ``max_cost`` (itself at 0).

    ``edges`` is as ``network_edges`` returns it, with non-negative costs; ``sources`` has ``node``.
    """
    starts = sources.select(F.col("node").cast("long").alias("node")).distinct()

    def pairs(here: pd.DataFrame, roads: pd.DataFrame, links: dict) -> pd.DataFrame:
        source, node, cost = [], [], []
        for s in here["node"].tolist():
            best = _least_costs(links, s, max_cost)
            source.append(np.full(len(best), s, dtype="int64"))
            node.append(np.fromiter(best.keys(), dtype="int64", count=len(best)))
            cost.append(np.fromiter(best.values(), dtype="float64", count=len(best)))
        none = [np.empty(0, dtype="int64")]
        return pd.DataFrame({"source": np.concatenate(source or none), "node": np.concatenate(node or none), "cost": np.concatenate(cost or none)})

    found = _search_tiles(edges, starts, max_cost, pairs, "source long, node long, cost double")
    return found.unionByName(_off_network(edges, starts).select(F.col("node").alias("source"), "node", F.lit(0.0).alias("cost")))


def sums_within(edges: DataFrame, sources: DataFrame, values: DataFrame, value_cols: list[str], max_cost: float) -> DataFrame:
    """Per source node: sums of node values over nodes within ``max_cost`` (itself included).

    ``values`` has one row per ``node``. They travel with the edges that lead to the node and are
    added up in the search, so one row leaves it for each source, and no pairs.
    """
    worth = values.select("node", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in value_cols])
    starts = sources.select(F.col("node").cast("long").alias("node")).distinct().join(worth, "node", "left").fillna(0.0, subset=value_cols)
    valued = edges.join(worth.withColumnRenamed("node", "dst"), "dst", "left").fillna(0.0, subset=value_cols)

    def totals(here: pd.DataFrame, roads: pd.DataFrame, links: dict) -> pd.DataFrame:
        known = {n: v for part, key in ((roads, "dst"), (here, "node")) for n, *v in part[[key, *value_cols]].itertuples(index=False)}
        rows = [[sum(column) for column in zip(*(known[n] for n in _least_costs(links, s, max_cost)))] for s in here["node"].tolist()]
        out = pd.DataFrame(rows, columns=value_cols, dtype="float64")
        out.insert(0, "source", here["node"].to_numpy())
        return out

    found = _search_tiles(valued, starts, max_cost, totals, "source long, " + ", ".join(f"{c} double" for c in value_cols))
    return found.unionByName(_off_network(edges, starts).withColumnRenamed("node", "source"))


def opportunities_within(od: DataFrame, values: DataFrame, cost_col: str, limit: float, value: str, out: str) -> DataFrame:
    """Per origin zone: sum of destination values over pairs with cost at most ``limit``."""
    pairs = od.where(F.col(cost_col).isNotNull() & (F.col(cost_col) <= F.lit(limit))).select("from_zone_id", F.col("to_zone_id").alias("zone_id"))
    return pairs.join(values.select("zone_id", value), "zone_id", "inner").groupBy("from_zone_id").agg(F.sum(value).alias(out))


def weighted_access(od: DataFrame, values: DataFrame, value: str, beta: float, cost_col: str, out: str) -> DataFrame:
    """Per origin: ln(sum over pairs of value(to) * exp(beta * cost)); null if the sum is 0."""
    pairs = od.select("from_zone_id", F.col("to_zone_id").alias("zone_id"), cost_col)
    j = pairs.join(values.select("zone_id", value), "zone_id", "left")
    term = F.coalesce(F.col(value), F.lit(0)) * F.exp(F.lit(beta) * F.col(cost_col))
    s = j.groupBy("from_zone_id").agg(F.sum(term).alias("__s"))
    return s.select("from_zone_id", F.when(F.col("__s") > 0, F.log(F.col("__s"))).alias(out))


def nearest_k(edges: DataFrame, pois: DataFrame, k: int, max_cost: float) -> DataFrame:
    """Per (node, category): the k points of interest with the least cost to get there, then the lowest id; rank 1 nearest.

    ``pois`` has ``poi_id``, ``category`` and ``node``. All of them spread out together over the
    reversed edges, and a node passes on only the k nearest of each category, so no pairs beyond
    k arise. Points on nodes without edges are near to those nodes alone.
    """
    back = reversed_edges(edges)
    ends = back.select(F.col("dst").alias("node"), F.col("to_x").alias("x"), F.col("to_y").alias("y")).unionByName(
        back.select(F.col("src").alias("node"), F.col("from_x").alias("x"), F.col("from_y").alias("y"))
    ).groupBy("node").agg(F.min("x").alias("x"), F.min("y").alias("y"))
    here = ends.join(pois, "node").select(
        F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("cost"), F.col("x").alias("from_x"), F.col("y").alias("from_y"),
        F.col("x").alias("to_x"), F.col("y").alias("to_y"), "category", "poi_id",
    )
    roads = back.unionByName(here, allowMissingColumns=True)

    def spread(nodes: pd.DataFrame, edges_here: pd.DataFrame, links: dict) -> pd.DataFrame:
        starts = edges_here[edges_here["category"].notna()]
        heap = [(0.0, int(p), c, n) for p, c, n in zip(starts["poi_id"], starts["category"], starts["src"].tolist())]
        heapq.heapify(heap)
        near: dict = {}
        while heap:
            cost, poi, category, node = heapq.heappop(heap)
            known = near.setdefault((node, category), {})
            if len(known) < k and poi not in known:
                known[poi] = cost
                for other, step in links.get(node, ()):
                    if cost + step <= max_cost:
                        heapq.heappush(heap, (cost + step, poi, category, other))
        wanted = set(nodes["node"].tolist())
        rows = [(n, c, i, p, cost) for (n, c), known in near.items() if n in wanted for i, (p, cost) in enumerate(known.items(), 1)]
        return pd.DataFrame(rows, columns=["node", "category", "rank", "poi_id", "cost"])

    found = _search_tiles(roads, ends.select("node"), max_cost, spread, "node long, category string, rank int, poi_id long, cost double")
    alone = pois.join(ends, "node", "left_anti")
    ranked = alone.withColumn("rank", F.row_number().over(Window.partitionBy("node", "category").orderBy("poi_id"))).where(F.col("rank") <= k)
    return found.unionByName(ranked.withColumn("cost", F.lit(0.0)).select("node", "category", "rank", "poi_id", "cost"))


def clip_nodes(nodes: DataFrame, box: DataFrame) -> DataFrame:
    """Nodes inside an inclusive bounding box given as a one-row (xmin, xmax, ymin, ymax) frame."""
    j = nodes.join(F.broadcast(box), F.lit(True), "inner")
    return j.where(F.col("x").between(F.col("xmin"), F.col("xmax")) & F.col("y").between(F.col("ymin"), F.col("ymax"))).drop(
        "xmin", "xmax", "ymin", "ymax"
    )


def junctions(links: DataFrame, cell: float, min_pairs: int = 2) -> DataFrame:
    """Points where more than one pair of road segments cross or touch, per network.

    Links are made undirected segments; each segment is listed in every grid cell its
    bounding box touches, candidate pairs meet only inside a cell, and the exact
    segment intersection is computed with cross products. A point counts the distinct
    segment pairs meeting there; points with at least ``min_pairs`` are returned.
    """
    seg = links.select(
        "network",
        F.least("from_node_id", "to_node_id").alias("a"), F.greatest("from_node_id", "to_node_id").alias("b"),
        F.when(F.col("from_node_id") <= F.col("to_node_id"), F.col("from_x")).otherwise(F.col("to_x")).alias("x1"),
        F.when(F.col("from_node_id") <= F.col("to_node_id"), F.col("from_y")).otherwise(F.col("to_y")).alias("y1"),
        F.when(F.col("from_node_id") <= F.col("to_node_id"), F.col("to_x")).otherwise(F.col("from_x")).alias("x2"),
        F.when(F.col("from_node_id") <= F.col("to_node_id"), F.col("to_y")).otherwise(F.col("from_y")).alias("y2"),
    ).dropDuplicates(["network", "a", "b"]).withColumn("seg", F.concat_ws(":", "a", "b"))
    cx = F.sequence(F.floor(F.least("x1", "x2") / cell).cast("long"), F.floor(F.greatest("x1", "x2") / cell).cast("long"))
    cy = F.sequence(F.floor(F.least("y1", "y2") / cell).cast("long"), F.floor(F.greatest("y1", "y2") / cell).cast("long"))
    cells = seg.select("*", F.explode(cx).alias("cx")).select("*", F.explode(cy).alias("cy"))
    l = cells.select(*[F.col(c).alias(f"l_{c}") for c in ("seg", "x1", "y1", "x2", "y2")], "network", "cx", "cy")
    r = cells.select(*[F.col(c).alias(f"r_{c}") for c in ("seg", "x1", "y1", "x2", "y2")], "network", "cx", "cy")
    pairs = l.join(r, ["network", "cx", "cy"]).where(F.col("l_seg") < F.col("r_seg")).drop("cx", "cy").dropDuplicates(["network", "l_seg", "r_seg"])
    rx, ry = F.col("l_x2") - F.col("l_x1"), F.col("l_y2") - F.col("l_y1")
    sx, sy = F.col("r_x2") - F.col("r_x1"), F.col("r_y2") - F.col("r_y1")
    qx, qy = F.col("r_x1") - F.col("l_x1"), F.col("r_y1") - F.col("l_y1")
    den = rx * sy - ry * sx
    t = (qx * sy - qy * sx) / den
    u = (qx * ry - qy * rx) / den
    eps = F.lit(1e-9)
    hit = pairs.where(F.abs(den) > 1e-12).withColumn("__t", t).withColumn("__u", u)
    hit = hit.where((F.col("__t") >= -eps) & (F.col("__t") <= 1 + eps) & (F.col("__u") >= -eps) & (F.col("__u") <= 1 + eps))
    pts = hit.select("network", F.round(F.col("l_x1") + F.col("__t") * rx, 6).alias("x"), F.round(F.col("l_y1") + F.col("__t") * ry, 6).alias("y"),
                     "l_seg", "r_seg")
    return pts.groupBy("network", "x", "y").agg(F.count(F.lit(1)).alias("pairs")).where(F.col("pairs") >= min_pairs)
