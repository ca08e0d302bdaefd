"""How jobs divide their work: in blocks that give the same rows, and without steps that put a hub's rows
or all rows without a key into one task."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import isclose

from airmesh.compare import diff
from airmesh.operators import changes, connections, distance, graph, leaders, paths, quality, rank, repair
from airmesh.plans import network, ranking
from airmesh.sources.tables import AIRPORT_SCHEMA, ROUTE_SCHEMA


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rank_rounds_need_no_sorting(spark):
    links = spark.createDataFrame([(1, 2, 1.0, 0.0), (1, 1, 0.0, 1.0), (2, 2, 0.0, 1.0)], "src bigint, dst bigint, w double, own double")
    state = spark.createDataFrame([(1, 0.15, 0.15), (2, 0.15, 0.15)], "id bigint, change double, rank double")
    step = rank._advance(links, state, 0.15)
    assert "SortAggregate" not in step._jdf.queryExecution().executedPlan().toString()
    assert {r.id: round(r.rank, 6) for r in step.collect()} == {1: 0.15, 2: 0.2775}


def test_listed_routes_stay_out_of_the_code_lookup(spark):
    airports = spark.createDataFrame([{"id": 1, "iata": "AAA"}, {"id": 2, "icao": "BBBB"}], AIRPORT_SCHEMA)
    ends = [("AAA", 1, "BBBB", 2), ("AAA", None, "BBBB", 2), ("AAA", 1, "CCC", 9)]
    routes = spark.createDataFrame([dict(zip(("src_airport", "src_airport_id", "dst_airport", "dst_airport_id"), e)) for e in ends], ROUTE_SCHEMA)
    out = repair.repaired_routes(routes, airports)
    assert "_code" not in plan(out.filter("status = 'known'"))
    assert sorted((r.src_airport_id, r.dst_airport_id, r.status) for r in out.collect()) == [(1, 2, "known"), (1, 2, "recovered"), (1, 9, "unresolved")]


def test_pairs_are_merged_before_they_are_weighed(spark):
    place = {"name": "n", "country": "c", "latitude": 0.0}
    airports = spark.createDataFrame([{"id": 1, "longitude": 0.0, **place}, {"id": 2, "longitude": 1.0, **place}], AIRPORT_SCHEMA)
    routes = spark.createDataFrame([{"src_airport_id": a, "dst_airport_id": b, "stops": 0} for a, b in ((1, 2), (1, 2), (1, 1), (1, 3))], ROUTE_SCHEMA)
    pairs = distance.merged_weighted_pairs(airports, routes).edges
    assert plan(pairs).index("Join") < plan(pairs).index("Aggregate")
    assert [(r.src, r.dst, r.trips) for r in pairs.collect()] == [(1, 2, 2)]


def test_rank_rounds_are_foreseen(spark, monkeypatch):
    draw = random.Random(4)
    ends = [(int(300 * draw.random() ** 3), int(300 * draw.random() ** 3)) for _ in range(3000)]
    out, ranks, rounds, change = Counter(a for a, _ in ends), [0.15] * 300, 0, 1.0
    while change > 1e-5:
        new = [0.15] * 300
        for a, b in ends:
            new[b] += 0.85 * ranks[a] / out[a]
        change, ranks, rounds = max(abs(x - y) for x, y in zip(new, ranks)), new, rounds + 1
    run, advance = [], rank._advance
    monkeypatch.setattr(rank, "_advance", lambda *args: run.append(1) or advance(*args))
    got = rank.pagerank(spark.range(300), spark.createDataFrame(ends, "src bigint, dst bigint")).collect()
    assert all(isclose(r.rank, ranks[r.id] * 300 / sum(ranks), rel_tol=1e-9) for r in got) and len(got) == 300
    assert len(run) < rounds / 2


def test_approximate_ranks_take_fewer_rounds(spark, monkeypatch):
    draw = random.Random(6)
    ends = [(int(200 * draw.random() ** 3), int(200 * draw.random() ** 3)) for _ in range(2000)]
    vertices, edges = spark.range(200), spark.createDataFrame(ends, "src bigint, dst bigint")
    run, advance = [], rank._advance
    monkeypatch.setattr(rank, "_advance", lambda *args: run.append(1) or advance(*args))
    exact = {r.id: r.rank for r in rank.pagerank(vertices, edges).collect()}
    needed = len(run)
    near = {r.id: r.rank for r in rank.pagerank(vertices, edges, accuracy=ranking.APPROX_ACCURACY).collect()}
    assert len(run) - needed < needed
    assert near.keys() == exact.keys() and all(isclose(near[i], exact[i], rel_tol=0.01) for i in exact)


def joins(df) -> set[str]:
    return set(re.findall(r"\w+Join", df._jdf.queryExecution().sparkPlan().toString()))


def test_routes_are_weighed_without_sorting_them(spark):
    places = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 1.0)], "id bigint, latitude double, longitude double")
    weighed = distance.weigh_edges(spark.createDataFrame([(1, 2), (1, 2), (1, 3)], "src bigint, dst bigint"), places)
    assert joins(weighed) == {"ShuffledHashJoin"}
    assert [(r.src, r.dst, r.distance_m) for r in weighed.collect()] == [(1, 2, 111195)] * 2


def test_placeholders_are_found_without_sorting_route_ends(spark):
    vertices = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    g = graph.build_graph(vertices, spark.createDataFrame([(1, 2), (1, 3), (3, 1)], "src bigint, dst bigint"), {"name": "unknown"})
    assert joins(g.vertices) == {"ShuffledHashJoin"}
    assert not diff(g.vertices.collect(), [(1, "a", False), (2, "b", False), (3, "unknown", True)])


def written(monkeypatch) -> list[str]:
    """The columns of every table that path searches write from now on."""
    columns, write = [], paths.materialize
    monkeypatch.setattr(paths, "materialize", lambda df, tag: columns.extend(df.columns) or write(df, tag))
    return columns


def test_distances_are_found_without_listing_ways(spark, monkeypatch):
    columns = written(monkeypatch)
    pairs = spark.createDataFrame([(1, 2, 5), (2, 3, 5), (1, 3, 10), (3, 1, 1)], "src bigint, dst bigint, w bigint")
    assert not diff(paths.single_source(pairs, spark.createDataFrame([(1,)], "id bigint")).collect(), [(1, 0, 0), (2, 5, 1), (3, 10, 1)])
    assert "path" not in columns


def test_only_the_shortest_route_is_listed(spark, monkeypatch):
    columns = written(monkeypatch)
    ends = [(1, 3, 1), (1, 4, 2), (1, 2, 1), (3, 5, 2), (4, 5, 1), (2, 6, 9), (5, 9, 1)]
    pairs = spark.createDataFrame(ends, "src bigint, dst bigint, w bigint")
    source, target = (spark.createDataFrame([(i,)], "id bigint") for i in (1, 9))
    assert [tuple(r) for r in paths.shortest_route(pairs, source, target).collect()] == [([1, 3, 5, 9], 3, 4)]
    assert "path" not in columns


def test_rows_are_dealt_out_before_repeats_are_counted(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "a")], "a bigint, b string")
    counted = quality.repeats(rows)
    assert plan(counted).rindex("Aggregate") < plan(counted).index("Repartition")
    assert not diff(counted.collect(), [(3, 2)])


def test_countries_are_paired_without_repeating_routes(spark, tmp_path):
    airports = [{"id": i, "name": "n", "country": c} for i, c in ((1, "A"), (2, "B"), (3, "B"))]
    ends = [(1, 2, 7), (1, 2, 7), (1, 3, 8), (1, 3, None), (2, 3, None), (1, 9, 7)]
    routes = [{"src_airport_id": a, "dst_airport_id": b, "airline_id": c, "stops": 0} for a, b, c in ends]
    spark.createDataFrame(airports, AIRPORT_SCHEMA).write.parquet(str(tmp_path / "airports.parquet"))
    spark.createDataFrame(routes, ROUTE_SCHEMA).write.parquet(str(tmp_path / "routes.parquet"))
    counts = network.country_pair_route_counts(spark, str(tmp_path))
    assert "Expand" not in plan(counts)
    assert not diff(counts.select("src_country", "dst_country", "n_routes", "n_airport_pairs", "n_airlines").collect(), [("A", "B", 4, 2, 2), ("B", "B", 1, 1, 0)])


def test_only_changes_without_a_key_are_compared_for_quarantine(spark):
    feed = spark.createDataFrame([(1, None, 2, 3), (1, None, 2, 3), (2, 1, 2, 3)], "change_id bigint, airline_id bigint, src_airport_id bigint, dst_airport_id bigint")
    kept = changes.quarantined(feed)
    assert plan(kept).index("Aggregate") < plan(kept).index("Filter")
    assert not diff(kept.collect(), [(1, None, 2, 3, "null_key")])


def test_only_possible_leaders_are_followed(spark):
    vertices = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A"), (4, "B")], "id bigint, grp string")
    changed = spark.createDataFrame([(1, None, 10), (1, 5, -4), (2, None, 2), (2, 6, 5), (3, None, 3), (3, 7, 2), (3, 8, -1), (4, 9, 1)],
                                    "id bigint, at bigint, change bigint")
    assert sorted(r.id for r in leaders._contenders(vertices, changed).collect()) == [1, 2, 4]


def test_routes_of_pairs_without_a_decision_are_left_out(spark):
    routes = spark.createDataFrame([(1, 5, 6), (1, 6, 7), (None, 6, 7), (1, 8, 9)], "airline_id bigint, src_airport_id bigint, dst_airport_id bigint")
    decided = spark.createDataFrame([(1, 5, 6, False), (1, 6, 7, False), (2, 7, 5, True)],
                                    "airline_id bigint, src_airport_id bigint, dst_airport_id bigint, present boolean")
    out = changes.changed_connections(routes, decided)
    assert "Join LeftSemi" in plan(out)
    assert not diff(out.collect(), [(5, 6, "closed"), (7, 5, "opened")])


def test_first_bar_needs_few_pairs(spark, monkeypatch):
    draw = random.Random(4)
    edges = [(draw.randrange(30), draw.randrange(30)) for _ in range(200)]
    flown = Counter((a, b) for a, b in edges if a != b)
    options = Counter()
    for (a, via), n in flown.items():
        for (start, b), m in flown.items():
            if start == via and a != b and (a, b) not in flown:
                options[a, b] += n * m
    want = sorted((-n, a, b) for (a, b), n in options.items())[:5]
    for sources, destinations in ((20, 20_000), (2, 3)):
        monkeypatch.setattr(connections, "_FIRST_SOURCES", sources)
        monkeypatch.setattr(connections, "_FIRST_DESTINATIONS", destinations)
        got = connections.most_wanted_links(spark.createDataFrame(edges, "src bigint, dst bigint"), 5).collect()
        assert sorted((-r.n_options, r.src, r.dst) for r in got) == want


def test_routes_meet_decisions_in_one_shuffle(spark):
    routes = spark.createDataFrame([dict(zip(("airline", "airline_id", "src_airport", "src_airport_id", "dst_airport", "dst_airport_id", "stops"), r)) for r in (
        ("XA", 1, "AAA", 5, "BBB", 6, 0), ("XA", 1, "AAA", 5, "BBB", 6, 1), ("XA", 1, "BBB", 6, "CCC", 7, 0),
        ("XB", 2, "AAA", 5, "BBB", 6, 3), ("XB", 2, "AAA", 5, "BBB", 6, 3), ("XC", None, "AAA", 5, "BBB", 6, 0))], ROUTE_SCHEMA)
    decided = spark.createDataFrame([(1, 5, 6, True, None, 2, "738"), (1, 6, 7, False, None, None, None), (3, 6, 5, True, None, 0, "320")],
                                    "airline_id bigint, src_airport_id bigint, dst_airport_id bigint, present boolean, codeshare string, stops int, equipment string")
    out = changes.current_routes(routes, decided)
    assert "Join" not in plan(out)
    got = sorted((r.airline, r.airline_id or 0, r.src_airport, r.dst_airport, r.stops) for r in out.collect())
    assert got == sorted([("XA", 1, "AAA", "BBB", 2), ("XB", 2, "AAA", "BBB", 3), ("XB", 2, "AAA", "BBB", 3), ("XC", 0, "AAA", "BBB", 0), ("\\N", 3, "\\N", "\\N", 0)])


def test_search_after_the_dive_leaves_out_long_detours(spark, monkeypatch):
    kept, materialize = [], paths.materialize

    def counted(df, tag):
        out = materialize(df, tag)
        if "detour" in df.columns and "path" not in df.columns:
            kept.append(out.count())
        return out

    monkeypatch.setattr(paths, "materialize", counted)
    legs = [(1, 2, 1), (2, 9, 1), (1, 3, 2), (3, 9, 2)] + [leg for i in range(10, 20) for leg in ((1, i, 50), (i, 9, 50))]
    ends = [spark.createDataFrame([(i,)], "id bigint") for i in (1, 9)]
    got = paths.shortest_routes(spark.createDataFrame(legs, "src bigint, dst bigint, w bigint"), *ends, 2).collect()
    assert [(r.position, r.path, r.distance_m) for r in got] == [(1, [1, 2, 9], 2), (2, [1, 3, 9], 4)]
    assert kept[0] == 24 and kept[1] < 24 and len(kept) == 2
