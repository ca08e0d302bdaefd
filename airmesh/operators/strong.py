"""Groups of vertices between which one can travel there and back (strongly connected components).

Most links of a route network run both ways, so whole regions are joined by pairs of opposite edges;
these are merged first, and merging makes new opposite pairs until none are left. What remains is
small: vertices that lead nowhere or that nothing leads to are set aside, along a one-way line all
at once, and the rest is settled by spreading labels forward and tracing them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmesh.operators.components import connected_components
from airmesh.operators.reach import distinct_pairs
from airmesh.session import materialize


def _turned(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _relabelled(rows: DataFrame, column: str, groups: DataFrame) -> DataFrame:
    """``column`` replaced by its group, where ``groups`` (``id, component``) has one."""
    return (rows.join(groups.withColumnRenamed("id", column), column, "left")
            .withColumn(column, F.coalesce("component", column)).drop("component"))


def _dead_ends(pairs: DataFrame) -> DataFrame:
    """``id`` of vertices without a way on, and of those whose only way on ends in one. Every round
    looks twice as far; ways that have not ended after that run in a circle."""
    onward = materialize(pairs.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("to"), F.count(F.lit(1)).alias("n")), "strong")
    ends = pairs.select(F.col("dst").alias("id")).distinct().join(onward, "id", "left_anti")
    way = materialize(onward.filter(F.col("n") == 1).select("id", "to"), "strong")
    for _ in range(way.count().bit_length()):
        further = way.select(F.col("id").alias("to"), F.col("to").alias("next"))
        way = materialize(way.join(further, "to", "left").select("id", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved")), "strong")
        if way.filter("moved").isEmpty():
            break
        way = way.drop("moved")
    return ends.unionByName(way.join(ends.withColumnRenamed("id", "to"), "to", "left_semi").select("id")).distinct()


def _without(pairs: DataFrame, ids: DataFrame) -> DataFrame:
    return (pairs.join(ids.withColumnRenamed("id", "src"), "src", "left_anti")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_anti").select("src", "dst"))


def _spread_and_trace(pairs: DataFrame) -> DataFrame:
    """``id, component`` of whole groups. The greatest id that reaches a vertex is its label; those
    that reach back to the vertex their label comes from, under this label, are its group."""
    ids = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    labels = materialize(ids.withColumn("label", F.col("id")), "strong")
    while True:
        arriving = pairs.join(labels.toDF("src", "new"), "src").groupBy(F.col("dst").alias("id")).agg(F.max("new").alias("new"))
        step = materialize(labels.join(arriving, "id", "left").select(
            "id", F.greatest("label", "new").alias("label"), (F.col("new") > F.col("label")).alias("changed")), "strong")
        labels = step.select("id", "label")
        if step.filter("changed").isEmpty():
            break
    within = materialize(pairs.join(labels.toDF("src", "a"), "src").join(labels.toDF("dst", "b"), "dst")
                         .filter(F.col("a") == F.col("b")).select("src", "dst", F.col("a").alias("component")), "strong")
    found = new = materialize(labels.filter(F.col("id") == F.col("label")).select("id", F.col("label").alias("component")), "strong")
    while not new.isEmpty():
        before = within.join(new.select(F.col("id").alias("dst")), "dst", "left_semi").select(F.col("src").alias("id"), "component").distinct()
        new = materialize(before.join(found, "id", "left_anti"), "strong")
        found = materialize(found.unionByName(new), "strong")
    return found


def strong_groups(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, group_id, group_size`` for every vertex, groups named after their lowest id."""
    members = materialize(vertices.select("id", F.col("id").alias("part")), "strong")
    pairs = materialize(distinct_pairs(edges), "strong")
    while not pairs.isEmpty():
        opposite = materialize(pairs.filter(F.col("src") > F.col("dst")).join(_turned(pairs), ["src", "dst"], "left_semi"), "strong")
        if not opposite.isEmpty():
            ends = opposite.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
            merged = materialize(connected_components(ends, opposite), "strong")
            members = materialize(_relabelled(members, "part", merged), "strong")
            pairs = materialize(distinct_pairs(_relabelled(_relabelled(pairs, "src", merged), "dst", merged)), "strong")
            continue
        size = pairs.count()
        for turned in (False, True):
            pairs = materialize(_without(pairs, _dead_ends(_turned(pairs) if turned else pairs)), "strong")
        if 0 < pairs.count() == size:
            groups = _spread_and_trace(pairs)
            members = materialize(_relabelled(members, "part", groups), "strong")
            pairs = materialize(_without(pairs, groups.select("id")), "strong")
    groups = members.groupBy("part").agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return members.join(groups, "part").select("id", "group_id", "group_size")
