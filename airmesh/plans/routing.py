"""Route searches between named airports over the distance-weighted graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmesh.operators import graph as gr
from airmesh.operators import paths
from airmesh.plans import params
from airmesh.plans.distance import load_weighted_pairs


def _resolve(g: gr.Graph, name: str) -> DataFrame:
    return gr.vertex_by_name(g.vertices, name).select("id")


def _legs(g: gr.Graph) -> DataFrame:
    return g.edges.select("src", "dst", F.col("distance_m").alias("w"))


def shortest_route(spark: SparkSession, folder: str, src_name: str = params.SOURCE_AIRPORT,
                   dst_name: str = params.TARGET_AIRPORT) -> DataFrame:
    """The directed route of least total distance between two named airports."""
    g = load_weighted_pairs(spark, folder)
    source, target = _resolve(g, src_name), _resolve(g, dst_name)
    return paths.shortest_route(_legs(g), source, target)


def alternative_routes(spark: SparkSession, folder: str, src_name: str = params.SOURCE_AIRPORT,
                       dst_name: str = params.TARGET_AIRPORT, k: int = params.ALTERNATIVE_ROUTES) -> DataFrame:
    """The ``k`` shortest different routes between two named airports."""
    g = load_weighted_pairs(spark, folder)
    return paths.shortest_routes(_legs(g), _resolve(g, src_name), _resolve(g, dst_name), k)


def distances_from_airport(spark: SparkSession, folder: str, name: str = params.SOURCE_AIRPORT) -> DataFrame:
    """Least travel distance from a named airport to every airport it reaches."""
    g = load_weighted_pairs(spark, folder)
    source = _resolve(g, name)
    best = paths.single_source(_legs(g), source)
    return best.filter(F.col("legs") > 0).select("id", "distance_m", "legs")


def longest_route(spark: SparkSession, folder: str, src_name: str = params.SOURCE_AIRPORT,
                  dst_name: str = params.TARGET_AIRPORT, max_legs: int = params.LONGEST_ROUTE_MAX_LEGS) -> DataFrame:
    """The longest route between two named airports that repeats no airport, within ``max_legs``."""
    g = load_weighted_pairs(spark, folder)
    source, target = _resolve(g, src_name), _resolve(g, dst_name)
    return paths.longest_route(_legs(g), source, target, max_legs)
