"""Pairs of vertices that many ways with one stop join, but no direct edge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmesh.operators.graph import looked_up
from airmesh.session import materialize

# Pairs of so many sources and destinations are searched to find a first bar for the others.
_FIRST_SOURCES, _FIRST_DESTINATIONS = 20, 20_000


def most_wanted_links(edges: DataFrame, k: int) -> DataFrame:
    """``src, dst, n_vias, n_options`` of the ``k`` ordered pairs without an edge from src to dst that
    have most one-stop options, ties to the smaller src, then dst. An option is an edge to the stop
    followed by one from there, so parallel edges count.

    Options are the product of two rows of numbers, the edges from src to every stop and from every
    stop to dst, so the root sums of squares of both bound them. A few sources and destinations with
    the highest sums are searched first; the ``k`` th best pair there is a bar that keeps all pairs
    out whose bound lies below it, before anything is grouped.
    """
    legs = materialize(edges.filter(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m")), "links")
    size = F.sqrt(F.sum(F.col("m") * F.col("m")))
    out_size = materialize(legs.groupBy("src").agg(size.alias("out_size")), "links")
    in_size = materialize(legs.groupBy("dst").agg(size.alias("in_size")), "links")
    first = legs.join(looked_up(out_size), "src").select("src", F.col("dst").alias("via"), F.col("m").alias("m1"), "out_size")
    second = legs.join(looked_up(in_size), "dst").select(F.col("src").alias("via"), "dst", F.col("m").alias("m2"), "in_size")

    def best(first: DataFrame, second: DataFrame, bar: int) -> DataFrame:
        # Slack for rounding in the bounds.
        able = F.col("out_size") * F.col("in_size") * 1.000001 >= bar
        options = (first.join(second, "via").filter((F.col("src") != F.col("dst")) & able)
                   .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_vias"), F.sum(F.col("m1") * F.col("m2")).alias("n_options")))
        return options.filter(F.col("n_options") >= bar).join(legs, ["src", "dst"], "left_anti").orderBy(F.col("n_options").desc(), "src", "dst").limit(k)

    top = out_size.orderBy(F.col("out_size").desc(), "src").limit(_FIRST_SOURCES).select("src")
    near = in_size.orderBy(F.col("in_size").desc(), "dst").limit(_FIRST_DESTINATIONS).select("dst")
    known = [r["n_options"] for r in best(looked_up(first.join(F.broadcast(top), "src", "left_semi")),
                                          second.join(F.broadcast(near), "dst", "left_semi"), 1).collect()]
    bar = min(known) if len(known) == k else 1
    most_out, most_in = out_size.agg(F.max("out_size")).first()[0] or 0.0, in_size.agg(F.max("in_size")).first()[0] or 0.0
    return best(first.filter(F.col("out_size") * most_in * 1.000001 >= bar), second.filter(F.col("in_size") * most_out * 1.000001 >= bar), bar)
