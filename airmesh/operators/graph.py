"""The route network as a property graph held in two DataFrames.

Vertices are one row per ``id`` with attribute columns; edges are one row per route record with
``src``, ``dst`` and attribute columns, so parallel and repeated edges stay. Every operator is a
lazy DataFrame plan: filters are ``Column`` predicates that Catalyst pushes below the joins, and
the scans read only the columns a job uses.

Joins between edges and vertices keep a task's vertices in memory and stream the edges past them
(``looked_up``). Vertices are few and unique, while a hub airport brings a large share of all edges
to one task, which would have to sort them all for a merge.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Graph(NamedTuple):
    """An immutable pair of DataFrames: ``vertices(id, ...)`` unique on id, ``edges(src, dst, ...)``."""

    vertices: DataFrame
    edges: DataFrame


AIRPORT_ATTRS = ("name", "country")
COORD_ATTRS = ("name", "country", "latitude", "longitude")


def looked_up(vertices: DataFrame) -> DataFrame:
    """``vertices`` as the side of a join that is kept in memory, so that the other side isn't sorted."""
    return vertices.hint("shuffle_hash")


def airport_vertices(airports: DataFrame, attrs: Sequence[str] = AIRPORT_ATTRS) -> DataFrame:
    """Distinct complete airport rows: ``id`` and ``attrs`` all present (and not NaN).

    An id with two different attribute rows keeps both here; ``one_per_id`` settles that.
    """
    cols = ["id", *attrs]
    keep = F.lit(True)
    for c in cols:
        keep = keep & F.col(c).isNotNull()
        if c in ("latitude", "longitude"):
            keep = keep & ~F.isnan(F.col(c))
    return airports.select(*cols).filter(keep).distinct()


def one_per_id(rows: DataFrame, attrs: Sequence[str], key: str = "id") -> DataFrame:
    """One row per key, keeping the smallest attribute tuple in column order.

    Strings compare by code point. This is a partial-then-final aggregate, so a key repeated in a
    third of the rows is combined map-side before it is shuffled.
    """
    best = F.min(F.struct(*[F.col(a) for a in attrs])).alias("_best")
    return rows.groupBy(key).agg(best).select(key, *[F.col(f"_best.{a}").alias(a) for a in attrs])


def valid_airports(airports: DataFrame, attrs: Sequence[str] = AIRPORT_ATTRS) -> DataFrame:
    """Airports with ``id`` and ``attrs`` present, one row per id with the smallest attributes."""
    return one_per_id(airport_vertices(airports, attrs), attrs)


def airline_vertices(airlines: DataFrame) -> DataFrame:
    """Distinct complete airline rows as ``id, name``."""
    return (airlines.select(F.col("airline_id").alias("id"), "name")
            .filter(F.col("id").isNotNull() & F.col("name").isNotNull())
            .distinct())


def listed_airlines(airlines: DataFrame) -> DataFrame:
    """Airlines with id and name, one row per id with the smallest name, as ``airline_id, name``."""
    rows = airlines.select("airline_id", "name").filter(
        F.col("airline_id").isNotNull() & F.col("name").isNotNull())
    return rows.groupBy("airline_id").agg(F.min("name").alias("name"))


def route_edges(routes: DataFrame, attrs: Sequence[str] = ("stops",), extra: Sequence[str] = ()) -> DataFrame:
    """One edge per route record with both ends and every attribute present; repeats stay.

    ``extra`` columns ride along without being required."""
    cols = [F.col("src_airport_id").alias("src"), F.col("dst_airport_id").alias("dst"),
            *[F.col(a) for a in attrs], *[F.col(a) for a in extra]]
    keep = F.col("src_airport_id").isNotNull() & F.col("dst_airport_id").isNotNull()
    for a in attrs:
        keep = keep & F.col(a).isNotNull()
    return routes.filter(keep).select(*cols)


def unit_edges(routes: DataFrame) -> DataFrame:
    """One edge per route record with both ends present, each weighing one trip."""
    return route_edges(routes, attrs=())


def build_graph(vertices: DataFrame, edges: DataFrame, defaults: dict[str, object]) -> Graph:
    """Adds a placeholder vertex for every edge end that no vertex describes.

    ``vertices`` must already be unique on ``id``. Placeholders carry ``defaults`` and
    ``is_placeholder = true``, so a real vertex that happens to share a default name survives.
    """
    attrs = [c for c in vertices.columns if c != "id"]
    listed = vertices.withColumn("is_placeholder", F.lit(False))
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    unlisted = ends.join(looked_up(vertices.select("id")), "id", "left_anti")
    placeholders = unlisted.select(
        "id",
        *[F.lit(defaults.get(a)).cast(vertices.schema[a].dataType).alias(a) for a in attrs],
        F.lit(True).alias("is_placeholder"))
    return Graph(listed.unionByName(placeholders), edges)


def subgraph(g: Graph, vertex_pred: Column) -> Graph:
    """Keeps the vertices matching ``vertex_pred`` and the edges whose two ends are both kept."""
    kept = g.vertices.filter(vertex_pred)
    return Graph(kept, edges_within(g.edges, kept))


def edges_within(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges whose two ends are ids of ``vertices``: two semi-joins, nothing else read."""
    ids = looked_up(vertices.select("id"))
    by_src = edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    return by_src.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi").select(*edges.columns)


def valid_graph(airports: DataFrame, routes: DataFrame, vertex_attrs: Sequence[str] = AIRPORT_ATTRS,
                edge_attrs: Sequence[str] = ("stops",), edge_extra: Sequence[str] = ()) -> Graph:
    """The valid route graph: complete airports one per id, and the route edges with both ends
    among them. Placeholders and their edges are removed."""
    full = build_graph(valid_airports(airports, vertex_attrs), route_edges(routes, edge_attrs, edge_extra),
                       {a: "unknown" for a in vertex_attrs})
    g = subgraph(full, ~F.col("is_placeholder"))
    return Graph(g.vertices.drop("is_placeholder"), g.edges)


def triplets(g: Graph, attrs: Iterable[str] | None = None) -> DataFrame:
    """Each edge with both endpoints' attributes as flat ``src_*`` and ``dst_*`` columns."""
    names = [c for c in g.vertices.columns if c != "id"] if attrs is None else list(attrs)
    src_side = g.vertices.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in names])
    dst_side = g.vertices.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in names])
    out = g.edges.join(looked_up(src_side), "src").join(looked_up(dst_side), "dst")
    edge_cols = list(g.edges.columns)
    return out.select(*edge_cols, *[f"src_{a}" for a in names], *[f"dst_{a}" for a in names])


def join_vertices(g: Graph, table: DataFrame) -> Graph:
    """Attaches per-vertex values from ``table(id, ...)``; unmatched vertices keep their values,
    and columns new to the vertices are null for them."""
    new_cols = [c for c in table.columns if c != "id"]
    joined = g.vertices.join(table.select("id", *[F.col(c).alias(f"_new_{c}") for c in new_cols]), "id", "left")
    cols = []
    for c in g.vertices.columns:
        cols.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in new_cols else F.col(c))
    cols += [F.col(f"_new_{c}").alias(c) for c in new_cols if c not in g.vertices.columns]
    return Graph(joined.select(*cols), g.edges)


def exclude_vertices(g: Graph, ids: DataFrame) -> Graph:
    """Removes a set of vertices, given as ``ids(id)``, and every edge touching one of them."""
    drop = ids.select("id")
    vertices = g.vertices.join(drop, "id", "left_anti")
    edges = (g.edges.join(drop.withColumnRenamed("id", "src"), "src", "left_anti")
             .join(drop.withColumnRenamed("id", "dst"), "dst", "left_anti").select(*g.edges.columns))
    return Graph(vertices, edges)


def vertex_by_id(g: Graph, vertex_id: int) -> DataFrame:
    return g.vertices.filter(F.col("id") == F.lit(vertex_id))


def vertex_by_name(vertices: DataFrame, name: str) -> DataFrame:
    """The vertex with exactly this name and the lowest id; empty when none matches."""
    return vertices.filter(F.col("name") == F.lit(name)).orderBy("id").limit(1)


def country_airport_ids(vertices: DataFrame, country: str) -> DataFrame:
    return vertices.filter(F.col("country") == F.lit(country)).select("id")


def edges_between(g: Graph, src: Column | int, dst: Column | int) -> DataFrame:
    return g.edges.filter((F.col("src") == src) & (F.col("dst") == dst))


def edges_to_country(g: Graph, src: int, country: str) -> DataFrame:
    """Edges from one airport into the airports of a country."""
    into = country_airport_ids(g.vertices, country).withColumnRenamed("id", "dst")
    return g.edges.filter(F.col("src") == F.lit(src)).join(into, "dst", "left_semi").select(*g.edges.columns)


def triplets_from_country(g: Graph, country: str) -> DataFrame:
    """Triplets whose source lies in a country. The country filter runs on the vertices before
    the edge join, so only that country's edges are joined to their destinations."""
    src_side = g.vertices.filter(F.col("country") == F.lit(country))
    names = [c for c in g.vertices.columns if c != "id"]
    left = g.edges.join(src_side.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in names]), "src")
    dst_side = g.vertices.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in names])
    out = left.join(dst_side, "dst")
    return out.select(*g.edges.columns, *[f"src_{a}" for a in names], *[f"dst_{a}" for a in names])


def vertices_by_id_or_country(vertices: DataFrame, vertex_id: int, country: str) -> DataFrame:
    """Vertices with this id, or whose country equals ``country`` ignoring letter case."""
    return vertices.filter((F.col("id") == F.lit(vertex_id)) | (F.lower(F.col("country")) == F.lower(F.lit(country))))
