"""Jobs over the distance-weighted route graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airmesh.operators import aggregates as agg
from airmesh.operators import distance as dist
from airmesh.operators import graph as gr
from airmesh.plans import params
from airmesh.sources import tables


def load_weighted(spark: SparkSession, folder: str) -> gr.Graph:
    return dist.weighted_graph(tables.airports(spark, folder), tables.routes(spark, folder))


def load_weighted_pairs(spark: SparkSession, folder: str) -> gr.Graph:
    return dist.merged_weighted_pairs(tables.airports(spark, folder), tables.routes(spark, folder))


def weighted_route_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid edge with the great-circle distance between its airports."""
    return load_weighted(spark, folder).edges.select("src", "dst", "stops", "distance_km", "distance_m")


def airport_distance_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Airports with the largest and smallest total length of routes in and out."""
    g = load_weighted(spark, folder)
    ends = g.edges.select(F.explode(F.array("src", "dst")).alias("id"), "distance_m")
    totals = ends.groupBy("id").agg(F.sum("distance_m").alias("total_m"))
    ext = agg.extremes(totals, "id", "total_m")
    return (F.broadcast(ext).join(g.vertices.select("id", "name"), "id")
            .select("kind", "id", "name", F.col("total_m").cast("bigint").alias("total_m")))


def airline_distance_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Listed airlines with the largest and smallest total length of their routes."""
    airports, routes = tables.airports(spark, folder), tables.routes(spark, folder)
    vertices = dist.coordinate_vertices(airports)
    edges = gr.route_edges(routes, attrs=("airline_id",))
    weighted = dist.weigh_edges(edges, vertices, keep=["airline_id"])
    totals = weighted.groupBy("airline_id").agg(F.sum("distance_m").alias("total_m"))
    listed = gr.listed_airlines(tables.airlines(spark, folder))
    ext = agg.extremes(totals.join(listed, "airline_id"), "airline_id", "total_m", extra=["name"])
    return ext.select("kind", "airline_id", "name", F.col("total_m").cast("bigint").alias("total_m"))


def longest_direct_routes(spark: SparkSession, folder: str, k: int = params.TOP_ROUTES) -> DataFrame:
    """The ``k`` longest directed airport pairs served by a route."""
    g = load_weighted_pairs(spark, folder)
    pairs = g.edges.select("src", "dst", "distance_m", F.col("trips").alias("n_routes"))
    order = [F.col("distance_m").desc(), F.col("src"), F.col("dst")]
    top = pairs.orderBy(*order).limit(k)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    names = g.vertices.select("id", "name")
    out = (ranked.join(names.select(F.col("id").alias("src"), F.col("name").alias("src_name")), "src")
           .join(names.select(F.col("id").alias("dst"), F.col("name").alias("dst_name")), "dst"))
    return out.select("position", "src", "dst", "src_name", "dst_name", "distance_m", "n_routes")
