"""PageRank of the airports of the valid route graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airmesh.operators import rank
from airmesh.plans import params
from airmesh.plans.network import load_graph
from airmesh.session import materialize

APPROX_ACCURACY = 1e-3


def airport_pagerank(spark: SparkSession, folder: str, reset: float = params.PAGERANK_RESET,
                     tol: float = params.PAGERANK_TOL) -> DataFrame:
    """PageRank of every valid airport, iterated until no rank moves by more than ``tol``."""
    g = load_graph(spark, folder)
    return rank.pagerank(g.vertices, g.edges, reset=reset, tol=tol)


def approx_pagerank(spark: SparkSession, folder: str, reset: float = params.PAGERANK_RESET) -> DataFrame:
    """PageRank that foresees its last rounds less precisely: fewer rounds, ranks within a percent."""
    g = load_graph(spark, folder)
    return rank.pagerank(g.vertices, g.edges, reset=reset, tol=params.PAGERANK_TOL, accuracy=APPROX_ACCURACY)


def pagerank_top_bottom(spark: SparkSession, folder: str, k: int = params.PAGERANK_K) -> DataFrame:
    """The ``k`` airports of highest and of lowest PageRank, ties to the lowest id."""
    g = load_graph(spark, folder)
    ranks = rank.pagerank(g.vertices, g.edges, reset=params.PAGERANK_RESET, tol=params.PAGERANK_TOL)
    ranks = materialize(ranks, "pagerank")
    top_order = [F.col("rank").desc(), F.col("id")]
    low_order = [F.col("rank").asc(), F.col("id")]
    top = (ranks.orderBy(*top_order).limit(k)
           .withColumn("position", F.row_number().over(Window.orderBy(*top_order)))
           .withColumn("kind", F.lit("top")))
    low = (ranks.orderBy(*low_order).limit(k)
           .withColumn("position", F.row_number().over(Window.orderBy(*low_order)))
           .withColumn("kind", F.lit("bottom")))
    both = top.unionByName(low)
    return (both.join(g.vertices.select("id", "name"), "id")
            .select("kind", F.col("position").cast("int").alias("position"), "id", "name", "rank"))
