"""Iterative graph jobs against plain Python brute force on the same rows, and a small
hand-built graph with known answers."""

from __future__ import annotations

import heapq
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airmesh.compare import diff
from airmesh.operators import components as cc
from airmesh.operators import paths
from airmesh.operators import rank
from airmesh.operators.approx import heavy_pairs
from airmesh.plans import approx as approx_jobs
from airmesh.plans import ranking, routing
from airmesh.plans.distance import load_weighted
from airmesh.plans.network import load_graph
from airmesh.sources.tables import AIRPORT_SCHEMA, ROUTE_SCHEMA
from conftest import data_folder


def graph_rows(spark, folder):
    g = load_graph(spark, folder)
    vertices = [(r.id, r.name, r.country) for r in g.vertices.collect()]
    edges = [(r.src, r.dst) for r in g.edges.collect()]
    return vertices, edges


def union_find_labels(ids, edges):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: min(members) for members in groups.values() for i in members}


def test_long_chain_settles(spark):
    n = 300
    ids = list(range(1, n + 1))
    random.Random(5).shuffle(ids)
    edges = [(ids[i], ids[i + 1]) for i in range(n - 1)] + [(1000, 1001)]
    v = spark.createDataFrame([(i,) for i in ids + [1000, 1001, 2000]], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.id: r.component for r in cc.connected_components(v, e).collect()}
    assert all(got[i] == 1 for i in ids) and got[1001] == 1000 and got[2000] == 2000


def weighted_rows(spark, folder):
    g = load_weighted(spark, folder)
    pairs = {}
    for r in g.edges.collect():
        if r.src != r.dst:
            pairs[(r.src, r.dst)] = r.distance_m
    names = {}
    for r in g.vertices.collect():
        names.setdefault(r.name, []).append(r.id)
    return pairs, {k: min(v) for k, v in names.items()}


def dijkstra(pairs, source):
    adj = {}
    for (a, b), w in pairs.items():
        adj.setdefault(a, []).append((b, w))
    best = {}
    heap = [(0, 0, [source])]
    while heap:
        d, legs, path = heapq.heappop(heap)
        v = path[-1]
        if v in best:
            continue
        best[v] = (d, legs, path)
        for b, w in adj.get(v, []):
            if b not in best:
                heapq.heappush(heap, (d + w, legs + 1, path + [b]))
    return best


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_shortest_routes_match_dijkstra(spark, folder):
    path = data_folder(folder)
    pairs, by_name = weighted_rows(spark, path)
    src, dst = by_name["Churchill Airport"], by_name["London Heathrow Airport"]
    best = dijkstra(pairs, src)
    want = [(v, d, legs) for v, (d, legs, _) in best.items() if v != src]
    assert not diff(routing.distances_from_airport(spark, path).collect(), want)
    d, legs, p = best[dst]
    assert [tuple(r) for r in routing.shortest_route(spark, path).collect()] == [(p, legs, d)]


def longest_brute(pairs, s, t, max_legs):
    """Every simple route of at most ``max_legs`` legs, skipping branches from which the target
    is more hops away than the legs left."""
    adj, radj = {}, {}
    for (a, b), w in pairs.items():
        adj.setdefault(a, []).append((b, w))
        radj.setdefault(b, []).append(a)
    hops, frontier = {t: 0}, [t]
    for h in range(1, max_legs + 1):
        nxt = []
        for v in frontier:
            for u in radj.get(v, []):
                if u not in hops:
                    hops[u] = h
                    nxt.append(u)
        frontier = nxt
    best = None

    def walk(path, d):
        nonlocal best
        v = path[-1]
        if v == t and len(path) > 1:
            key = (-d, len(path) - 1, path)
            if best is None or key < best:
                best = key
            return
        left = max_legs - (len(path) - 1)
        for b, w in adj.get(v, []):
            if b not in path and hops.get(b, max_legs + 1) <= left - 1:
                walk(path + [b], d + w)

    walk([s], 0)
    return None if best is None else (best[2], best[1], -best[0])


def random_pairs(seed, n=30, m=140):
    rnd = random.Random(seed)
    pairs = {}
    while len(pairs) < m:
        a, b = rnd.randint(1, n), rnd.randint(1, n)
        if a != b:
            pairs[(a, b)] = rnd.choice([100, 200, 300, 450, 700])
    return pairs


@pytest.mark.parametrize("seed, max_legs", [(seed, legs) for seed in (1, 2, 3) for legs in (1, 2, 3, 4)] + [(1, 5), (2, 6)])
def test_longest_route_matches_enumeration(spark, seed, max_legs):
    pairs = random_pairs(seed)
    df = spark.createDataFrame([(a, b, w) for (a, b), w in pairs.items()], "src bigint, dst bigint, w bigint")

    def ids(i):
        return spark.createDataFrame([(i,)], "id bigint")

    for s, t in [(1, 2), (3, 7), (5, 5)]:
        got = [tuple(r) for r in paths.longest_route(df, ids(s), ids(t), max_legs).collect()]
        want = longest_brute(pairs, s, t, max_legs) if s != t else None
        assert got == ([want] if want else []), (s, t, max_legs)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_longest_route_on_tables(spark, folder):
    path = data_folder(folder)
    pairs, by_name = weighted_rows(spark, path)
    want = longest_brute(pairs, by_name["Churchill Airport"], by_name["London Heathrow Airport"], 4)
    assert [tuple(r) for r in routing.longest_route(spark, path).collect()] == [want]


def power_iteration(ids, edges, reset=0.15, tol=1e-5, relative=False):
    index = {v: i for i, v in enumerate(ids)}
    outdeg = np.zeros(len(ids))
    for a, _ in edges:
        outdeg[index[a]] += 1
    r = np.full(len(ids), reset)
    while True:
        s = np.zeros(len(ids))
        for a, b in edges:
            s[index[b]] += r[index[a]] / outdeg[index[a]]
        new = reset + (1 - reset) * s
        change = np.abs(new - r) / (r if relative else 1)
        r = new
        if change.max() <= tol:
            break
    r = r * len(ids) / r.sum()
    return {v: r[index[v]] for v in ids}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_pagerank_matches_power_iteration(spark, folder):
    path = data_folder(folder)
    vertices, edges = graph_rows(spark, path)
    want = power_iteration([v[0] for v in vertices], edges)
    got = {r.id: r.rank for r in ranking.airport_pagerank(spark, path).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)
    approx = {r.id: r.rank for r in ranking.approx_pagerank(spark, path).collect()}
    assert all(abs(approx[k] - want[k]) <= 0.01 * want[k] for k in want)
    assert abs(sum(approx.values()) - len(want)) <= 0.01 * len(want)
    names = {v[0]: v[1] for v in vertices}
    order = sorted(want, key=lambda k: (-want[k], k))
    low = sorted(want, key=lambda k: (want[k], k))
    expect = [("top", i + 1, k, names[k], want[k]) for i, k in enumerate(order[:3])]
    expect += [("bottom", i + 1, k, names[k], want[k]) for i, k in enumerate(low[:3])]
    assert not diff(ranking.pagerank_top_bottom(spark, path).collect(), expect)


def test_pagerank_weights_parallel_edges_and_sinks(spark):
    v = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    e = spark.createDataFrame([(1, 2), (1, 2), (1, 3), (2, 2)], "src bigint, dst bigint")
    got = {r.id: r.rank for r in rank.pagerank(v, e).collect()}
    want = power_iteration([1, 2, 3], [(1, 2), (1, 2), (1, 3), (2, 2)])
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approximate_summaries_within_bounds(spark, folder):
    path = data_folder(folder)
    routes = spark.read.parquet(os.path.join(path, "routes.parquet"))
    ends = {r.id for r in routes.select(F.explode(F.array("src_airport_id", "dst_airport_id")).alias("id"))
            .collect() if r.id is not None}
    est = approx_jobs.approx_distinct_endpoints(spark, path).first().n_estimate
    assert abs(est - len(ends)) <= 0.02 * len(ends)
    vertices, edges = graph_rows(spark, path)
    deg = {}
    for a, b in edges:
        deg[a] = deg.get(a, 0) + 1
        deg[b] = deg.get(b, 0) + 1
    ordered = sorted(deg.values())
    n = len(ordered)
    got = approx_jobs.approx_degree_quantiles(spark, path).collect()
    assert [r.quantile for r in got] == [0.5, 0.9, 0.99]
    for r in got:
        target = math.ceil(r.quantile * n)
        positions = [i + 1 for i, d in enumerate(ordered) if d == r.degree]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
    trips = {}
    for r in routes.collect():
        if r.src_airport_id is not None and r.dst_airport_id is not None:
            key = (r.src_airport_id, r.dst_airport_id)
            trips[key] = trips.get(key, 0) + 1
    total = sum(trips.values())
    got = {(r.src, r.dst): r.trips_est for r in approx_jobs.approx_top_routes(spark, path).collect()}
    for key, k in trips.items():
        if k >= 0.002 * total:
            assert key in got
        if k < 0.001 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - trips[key]) <= 0.0005 * total


# A ten-airport graph on the equator with ties, parallel edges, a self-loop, a dangling id and
# nulls; names and countries are invented for the test.
HAND_AIRPORTS = [(1, "Alder", "Aland", 0, 0), (2, "Birch", "Aland", 0, 1), (3, "Cedar", "Hubland", 0, 2),
                 (4, "Dogwood", "Zland", 0, 4), (5, "Elm", "Zland", 0, 5), (6, "Fir", "Farland", 0, 10),
                 (7, "Gum", "Isle", 0, 20), (8, "Hazel", "Isle", 0, 21), (9, "unknown", "Isle", 0, 30),
                 (10, "Juniper", "Isle", 0, 40)]
HAND_ROUTES = [(1, 1, 4, 0), (2, 1, 4, 0), (1, 1, 3, 0), (1, 2, 3, 0), (1, 3, 5, 1), (2, 6, 4, 0), (1, 5, 4, 0),
               (1, 1, 2, 0), (2, 7, 8, 0), (2, 10, 10, 0), (1, 1, 99, 0), (1, None, 4, 0), (None, 4, 1, 0)]


@pytest.fixture(scope="module")
def hand_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("hand")
    airports = [(i, n, None, c, None, None, float(lat), float(lon), None, None, None, None, None, None)
                for i, n, c, lat, lon in HAND_AIRPORTS]
    spark.createDataFrame(airports, AIRPORT_SCHEMA).write.parquet(str(folder / "airports.parquet"))
    routes = [("XX", a, "AAA", s, "BBB", d, None, st, None) for a, s, d, st in HAND_ROUTES]
    spark.createDataFrame(routes, ROUTE_SCHEMA).write.parquet(str(folder / "routes.parquet"))
    return str(folder)


def test_heavy_pairs_among_many_edges(spark):
    edges = spark.range(300_000).select((F.col("id") % 1000).alias("src"), F.lit(1).cast("bigint").alias("dst")).unionByName(
        spark.range(900).select(F.lit(7).cast("bigint").alias("src"), F.lit(8).cast("bigint").alias("dst")))
    assert [tuple(r) for r in heavy_pairs(edges).collect()] == [(7, 8, 900)]
