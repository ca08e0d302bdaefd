"""What holds the network together: dependency on hubs, there-and-back groups, cores, triangles,
legs between countries, alternative routes and leading airports, against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict, deque

import pytest

from airmesh.compare import diff
from airmesh.operators import graph as gr
from airmesh.operators.paths import shortest_routes
from airmesh.operators.strong import strong_groups
from airmesh.plans import changes, network, routing
from airmesh.sources import tables
from conftest import data_folder


def random_network(seed):
    """Two dense parts, a tree, a ring, a one-way line and isolated vertices, with repeats and loops."""
    draw = random.Random(seed)
    edges = [(draw.randrange(25), draw.randrange(25)) for _ in range(60)] + [(draw.randrange(30, 45), draw.randrange(30, 45)) for _ in range(30)]
    edges += [(draw.randrange(50, i), i) for i in range(51, 75)] + [(80 + i, 80 + (i + 1) % 7) for i in range(7)]
    edges += [(i, i + 1) for i in range(100, 130)] + [(24, 30), (44, 50), (83, 100), (5, 5)]
    return list(range(45)) + list(range(50, 75)) + list(range(80, 87)) + list(range(100, 131)) + [200, 201], edges + edges[:9]


def frames(spark, ids, edges):
    return spark.createDataFrame([(i,) for i in ids], "id bigint"), spark.createDataFrame(edges, "src bigint, dst bigint")


def neighbours(ids, edges):
    near = {i: set() for i in ids}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return near


def part_sizes(near, without=None):
    sizes = {}
    for start in near:
        if start not in sizes and start != without:
            seen, queue = {start}, [start]
            while queue:
                new = near[queue.pop()] - seen - {without}
                seen |= new
                queue += new
            sizes.update(dict.fromkeys(seen, len(seen)))
    return sizes


def peeled(near):
    left, core, level = {v: set(n) for v, n in near.items()}, {}, 0
    while left:
        v = min(left, key=lambda x: len(left[x]))
        level = max(level, len(left[v]))
        core[v] = level
        for w in left.pop(v):
            left[w].discard(v)
    return core


def reached(starts, onward):
    legs, queue = dict.fromkeys(starts, 0), deque(starts)
    while queue:
        v = queue.popleft()
        for w in onward[v]:
            if w not in legs:
                legs[w] = legs[v] + 1
                queue.append(w)
    return legs


@pytest.mark.parametrize("seed", [5, 6])
def test_strong_groups(spark, seed):
    ids, edges = random_network(seed)
    onward = defaultdict(set)
    for a, b in edges:
        onward[a].add(b)
    reach = {v: set(reached([v], onward)) for v in ids}
    groups = {v: [w for w in reach[v] if v in reach[w]] for v in ids}
    assert not diff(strong_groups(*frames(spark, ids, edges)).collect(), [(v, min(g), len(g)) for v, g in groups.items()])


def legs_between(labels, edges):
    onward, members = defaultdict(set), defaultdict(list)
    for a, b in edges:
        onward[a].add(b)
    for v, label in labels.items():
        members[label].append(v)
    out = []
    for label, starts in members.items():
        best = {}
        for v, n in reached(starts, onward).items():
            best[labels[v]] = min(n, best.get(labels[v], n))
        out += [(label, other, n) for other, n in best.items() if other != label]
    return out


def test_country_legs_on_tables(spark):
    g = network.load_graph(spark, data_folder("odd"))
    want = legs_between({r.id: r.country for r in g.vertices.collect()}, [(r.src, r.dst) for r in g.edges.collect()])
    assert not diff(network.country_pair_fewest_legs(spark, data_folder("odd")).collect(), want)


def all_simple_routes(pairs, source, target):
    onward = defaultdict(list)
    for (a, b), w in pairs.items():
        onward[a].append((b, w))
    waiting, found = [(0, [source])], []
    while waiting:
        d, path = waiting.pop()
        if path[-1] == target:
            found.append((d, len(path) - 1, path))
        else:
            waiting += [(d + w, [*path, b]) for b, w in onward[path[-1]] if b not in path]
    return sorted(found)


@pytest.mark.parametrize("seed, n_pairs", [(1, 30), (2, 12)])
def test_alternative_routes_match_enumeration(spark, seed, n_pairs):
    draw = random.Random(seed)
    pairs = {(a, b): draw.choice([100, 200, 300]) for a, b in (draw.sample(range(10), 2) for _ in range(n_pairs))}
    df = spark.createDataFrame([(a, b, w) for (a, b), w in pairs.items()], "src bigint, dst bigint, w bigint")
    ends = [spark.createDataFrame([(i,)], "id bigint") for i in (0, 1)]
    want = [(i, path, legs, d) for i, (d, legs, path) in enumerate(all_simple_routes(pairs, 0, 1)[:7], 1)]
    assert not diff(shortest_routes(df, *ends, 7).collect(), want)
    assert shortest_routes(df, ends[0], ends[1].limit(0), 7).collect() == []


def test_first_alternative_is_the_shortest_route(spark):
    folder = data_folder("sf0.001")
    rows = routing.alternative_routes(spark, folder).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 11))
    assert [r.distance_m for r in rows] == sorted(r.distance_m for r in rows)
    assert [tuple(rows[0])[1:]] == [tuple(r) for r in routing.shortest_route(spark, folder).collect()]


def leaders(airports, routes, feed):
    """Replays the feed moment by moment."""
    served = {key for key in routes if key[1] in airports and key[2] in airports}
    counted = {}
    for moment, key, change_id, op in feed:
        if None not in key and key[1] in airports and key[2] in airports and change_id > counted.get((moment, key), (-1,))[0]:
            counted[moment, key] = (change_id, op)
    load, members, moments = Counter(end for key in served for end in key[1:]), defaultdict(list), defaultdict(list)
    for i, (country, _) in airports.items():
        members[country].append(i)
    for (moment, key), (_, op) in counted.items():
        moments[moment].append((key, op != "drop"))

    def leader(country):
        best = max(members[country], key=lambda i: (load[i], -i))
        return best if load[best] else None

    now, out = {c: [None, leader(c), 0] for c in members}, []
    for c in now:
        now[c][2] = load[now[c][1]]
    for moment in sorted(moments):
        touched = set()
        for key, serve in moments[moment]:
            if serve != (key in served):
                (served.add if serve else served.discard)(key)
                for end in key[1:]:
                    load[end] += 1 if serve else -1
                    touched.add(airports[end][0])
        for c in touched:
            first = leader(c)
            if first == now[c][1]:
                now[c][2] = max(now[c][2], load[first])
            else:
                out.append((c, now[c][0], moment, now[c][1], now[c][2]))
                now[c] = [moment, first, load[first]]
    out += [(c, begun, None, i, peak) for c, (begun, i, peak) in now.items()]
    return [(c, begun, end, i, airports[i][1], peak) for c, begun, end, i, peak in out if i is not None]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_busiest_airport_over_time(spark, folder):
    path = data_folder(folder)
    airports = {r.id: (r.country, r.name) for r in gr.valid_airports(tables.airports(spark, path)).collect()}
    routes = {tuple(r) for r in tables.routes(spark, path).select("airline_id", "src_airport_id", "dst_airport_id").collect()}
    feed = [(r.changed_at, (r.airline_id, r.src_airport_id, r.dst_airport_id), r.change_id, r.op) for r in tables.route_changes(spark, path).collect()]
    assert not diff(changes.busiest_airport_over_time(spark, path).collect(), leaders(airports, routes, feed))
