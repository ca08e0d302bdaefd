"""Weakly connected components, labelled by the lowest vertex id of each component.

The alternating large-star / small-star algorithm (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) rewrites the edge set until every component is a star around
its lowest vertex:

* large-star: every vertex ``u`` links each larger neighbour to the lowest vertex of its own
  neighbourhood (itself included);
* small-star: every vertex ``u`` links itself and each smaller neighbour to the lowest of them.

Both steps keep components intact and only shrink labels, and the number of rounds grows with
the logarithm of the graph size, not with its diameter, so a long chain settles quickly. Each
step is one grouping and one join over edge pairs; minima are partial aggregates, and the join
partitions of a star's centre are split by adaptive skew handling. Every round is written as a
table in the checkpoint folder, which cuts the lineage; only a count of changed edges reaches
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmesh.session import checkpoint_dir, materialize


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """Each undirected edge once as ``(hi, lo)`` with ``hi > lo``; self-loops left out."""
    e = edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
    return e.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct()


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m"))
    low = low.select("u", F.least(F.col("u"), F.col("m")).alias("m"))
    linked = both.filter(F.col("v") > F.col("u")).join(low, "u")
    return linked.select(F.col("v").alias("hi"), F.col("m").alias("lo")).filter(F.col("hi") != F.col("lo")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    low = pairs.groupBy("hi").agg(F.min("lo").alias("m"))
    members = pairs.join(low, "hi")
    around = members.select(F.col("lo").alias("hi"), F.col("m").alias("lo")).filter(F.col("hi") != F.col("lo"))
    centre = low.select("hi", F.col("m").alias("lo"))
    return around.unionByName(centre).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component`` for every vertex; edges must join vertices of ``vertices``. Labels only
    ever shrink, so the loop ends by itself."""
    checkpoint_dir(vertices.sparkSession)
    pairs = materialize(undirected_pairs(edges), "components")
    while True:
        step = materialize(_small_star(_large_star(pairs)), "components")
        added = step.join(pairs, ["hi", "lo"], "left_anti").count()
        removed = pairs.join(step, ["hi", "lo"], "left_anti").count()
        pairs = step
        if added == 0 and removed == 0:
            labels = pairs.groupBy(F.col("hi").alias("id")).agg(F.min("lo").alias("component"))
            out = vertices.select("id").distinct().join(labels, "id", "left")
            return out.select("id", F.coalesce(F.col("component"), F.col("id")).alias("component"))


def component_sizes(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Per component: its vertices and the edges inside it (loops, parallel and repeated edges
    all counted)."""
    n_vertices = components.groupBy("component").agg(F.count(F.lit(1)).alias("n_airports"))
    by_src = edges.select(F.col("src").alias("id")).join(components, "id")
    n_edges = by_src.groupBy("component").agg(F.count(F.lit(1)).alias("n_edges"))
    return (n_vertices.join(n_edges, "component", "left")
            .select("component", "n_airports", F.coalesce("n_edges", F.lit(0)).cast("bigint").alias("n_edges")))


def isolated_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices that no edge other than a self-loop touches: components of size one, found
    with one anti-join and no iteration."""
    touched = (edges.filter(F.col("src") != F.col("dst"))
               .select(F.explode(F.array("src", "dst")).alias("id")).distinct())
    return vertices.join(touched, "id", "left_anti")


def main_component(components: DataFrame) -> DataFrame:
    """One row: the component with the most vertices, a tie going to the lowest label."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    best = sizes.agg(F.max(F.struct(F.col("n"), (-F.col("component")).alias("neg"), F.col("component"))).alias("b"))
    return best.filter(F.col("b").isNotNull()).select(F.col("b.component").alias("component"))
