"""Approximate jobs: cheaper answers with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmesh.operators import aggregates as agg
from airmesh.operators import approx
from airmesh.operators import graph as gr
from airmesh.plans.network import load_graph
from airmesh.sources import tables

DEGREE_QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct airport ids the routes mention (relative error well under 2%)."""
    routes = tables.routes(spark, folder)
    ends = routes.select(F.explode(F.array("src_airport_id", "dst_airport_id")).alias("id"))
    return approx.distinct_estimate(ends, "id")


def approx_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of airport degree."""
    degrees = agg.degrees(load_graph(spark, folder).edges)
    return approx.quantiles(degrees, "degree", DEGREE_QUANTILES).select("quantile", F.col("degree").cast("bigint"))


def approx_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Directed airport pairs holding at least 0.2% of all route records, with their counts."""
    return approx.heavy_pairs(gr.unit_edges(tables.routes(spark, folder)))

