"""Edges weighted by great-circle distance between their airports' stored coordinates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmesh.functions.geo import haversine_km, metres
from airmesh.operators import graph as gr
from airmesh.operators.aggregates import group_edges


def coordinate_vertices(airports: DataFrame) -> DataFrame:
    """Airports with name, country and both coordinates present and not NaN, one row per id,
    keeping the smallest (name, country, latitude, longitude)."""
    return gr.valid_airports(airports, gr.COORD_ATTRS)


def weigh_edges(edges: DataFrame, vertices: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Adds ``distance_km`` and ``distance_m`` to every edge whose two ends are ``vertices``.

    The two inner joins with the coordinates both filter the edges and attach what the distance
    needs, so no separate membership test is made.
    """
    cols = list(edges.columns) if keep is None else list(keep)
    src = vertices.select(F.col("id").alias("src"), F.col("latitude").alias("_lat1"), F.col("longitude").alias("_lon1"))
    dst = vertices.select(F.col("id").alias("dst"), F.col("latitude").alias("_lat2"), F.col("longitude").alias("_lon2"))
    joined = edges.join(gr.looked_up(src), "src").join(gr.looked_up(dst), "dst")
    km = haversine_km("_lat1", "_lon1", "_lat2", "_lon2")
    return joined.select(*cols, km.alias("distance_km")).withColumn("distance_m", metres(F.col("distance_km")))


def weighted_graph(airports: DataFrame, routes: DataFrame) -> gr.Graph:
    """Coordinate vertices, and the route edges with stops between them weighted by distance."""
    vertices = coordinate_vertices(airports)
    return gr.Graph(vertices, weigh_edges(gr.route_edges(routes), vertices))


def merged_weighted_pairs(airports: DataFrame, routes: DataFrame) -> gr.Graph:
    """Coordinate vertices, and the distinct directed pairs without self-loops that routes with stops
    join, with their number of routes as ``trips`` and their distance.

    Edges are merged before they are weighed: the grouping is by both ends, so it spreads the routes
    of a hub, and nothing after the joins depends on how they are dealt out."""
    vertices = coordinate_vertices(airports)
    pairs = group_edges(gr.route_edges(routes).filter(F.col("src") != F.col("dst")))
    return gr.Graph(vertices, weigh_edges(pairs, vertices))
