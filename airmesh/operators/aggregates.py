"""Aggregations over the route graph: degrees, extremes, merged edges and adjacency lists.

Every grouping here is a declarative aggregate, so Spark combines rows map-side before the
shuffle; a hub airport that ends a third of all routes costs one partial row per task.
Extremes are found by one global ``max``/``min`` over structs rather than by sorting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airmesh.operators.graph import Graph
from airmesh.session import checkpoint_dir


def degrees(edges: DataFrame) -> DataFrame:
    """In-degree plus out-degree per vertex; parallel edges all count and a self-loop counts twice.
    Vertices without edges have no row."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def extremes(values: DataFrame, key: str, value: str, extra: Sequence[str] = ()) -> DataFrame:
    """Two rows, ``kind`` 'max' and 'min', for the highest and lowest ``value``; ties go to the
    lowest ``key``. Rows with a null value are ignored; no rows give no output.

    One global aggregate computes both ends, then a two-row result is exploded: no sort, one pass.
    """
    payload = [F.col(c) for c in extra]
    hi = F.max(F.struct(F.col(value).alias("v"), (-F.col(key)).alias("neg_k"), F.col(key).alias("k"), *payload))
    lo = F.min(F.struct(F.col(value).alias("v"), F.col(key).alias("k"), *payload))
    agg = values.filter(F.col(value).isNotNull()).agg(hi.alias("hi"), lo.alias("lo"), F.count(F.lit(1)).alias("n"))
    both = agg.filter(F.col("n") > 0).select(F.explode(F.array(
        F.struct(F.lit("max").alias("kind"), F.col("hi.k").alias(key), F.col("hi.v").alias(value),
                 *[F.col(f"hi.{c}").alias(c) for c in extra]),
        F.struct(F.lit("min").alias("kind"), F.col("lo.k").alias(key), F.col("lo.v").alias(value),
                 *[F.col(f"lo.{c}").alias(c) for c in extra]),
    )).alias("r"))
    return both.select("r.*")


def top_by(values: DataFrame, key: str, value: str, descending: bool = True) -> DataFrame:
    """The single row with the highest (or lowest) ``value``, ties to the lowest ``key``."""
    order = [F.col(value).desc() if descending else F.col(value).asc(), F.col(key).asc()]
    return values.filter(F.col(value).isNotNull()).orderBy(*order).limit(1)


def group_edges(edges: DataFrame) -> DataFrame:
    """Merges parallel edges into one directed pair with its number of records as ``trips``."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("trips"))


def collect_edges(g: Graph, attrs: Sequence[str] = ("stops",)) -> DataFrame:
    """Each vertex's outgoing edges as one list of ``(dst, attrs...)``, sorted; vertices without
    outgoing edges have no row. A hub's whole list sits in one row, so no other job builds on it."""
    entry = F.struct(F.col("dst"), *[F.col(a) for a in attrs])
    return (g.edges.groupBy(F.col("src").alias("id"))
            .agg(F.sort_array(F.collect_list(entry)).alias("edges")))


def collect_neighbors(g: Graph, attrs: Sequence[str] = ("name", "country")) -> DataFrame:
    """Each vertex's incoming neighbours with their attributes, one entry per incoming edge,
    sorted; a vertex with no incoming edge gets an empty list."""
    src_attrs = g.vertices.select(F.col("id").alias("src"), *[F.col(a) for a in attrs])
    entries = g.edges.select("src", "dst").join(src_attrs, "src")
    entry = F.struct(F.col("src").alias("id"), *[F.col(a) for a in attrs])
    lists = entries.groupBy(F.col("dst").alias("id")).agg(F.sort_array(F.collect_list(entry)).alias("neighbors"))
    empty = F.array().cast(lists.schema["neighbors"].dataType)
    return (g.vertices.select("id").join(lists, "id", "left")
            .select("id", F.coalesce(F.col("neighbors"), empty).alias("neighbors")))


def timezone_sum_by_name(airports: DataFrame) -> DataFrame:
    """Sum of absolute timezone offsets per airport name (null is one group), labelled ``max_dist``
    as the timezone report names it; null when a name has no offset."""
    return airports.groupBy(F.col("name").alias("airport_name")).agg(F.sum(F.abs("timezone")).alias("max_dist"))


def timezone_ranking(airports: DataFrame) -> DataFrame:
    """All names ranked by their summed offsets, largest first, nulls last, then by name.

    The position comes from a range-partitioned global sort; ``row_number`` over an unpartitioned
    window is avoided because it moves every row into one task.
    """
    sums = timezone_sum_by_name(airports)
    ordered = sums.orderBy(F.col("max_dist").desc_nulls_last(), F.col("airport_name").asc_nulls_last())
    return number_sorted(ordered, "position").select("position", "airport_name", "max_dist")


def number_sorted(ordered: DataFrame, name: str) -> DataFrame:
    """Adds a 1-based position to a globally sorted DataFrame without moving rows into one task.

    The sorted rows are checkpointed once, so both passes below see the same partitions; each
    partition then counts its rows, and running offsets over those few counts number the rows.
    """
    spark = ordered.sparkSession
    checkpoint_dir(spark)
    staged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = staged.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    pos = (F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1).cast("bigint")
    return joined.withColumn(name, pos).drop("_pid", "_mid", "_offset", "_first")


def graph_counts(g: Graph, endpoints: DataFrame) -> DataFrame:
    """One row: ``n_vertices``, ``n_edges`` and ``n_endpoints`` (distinct route ends)."""
    nv = g.vertices.agg(F.count(F.lit(1)).alias("n_vertices"))
    ne = g.edges.agg(F.count(F.lit(1)).alias("n_edges"))
    nd = endpoints.agg(F.count(F.lit(1)).alias("n_endpoints"))
    return nv.crossJoin(ne).crossJoin(nd)


def count_by_name(vertices: DataFrame, name: str) -> DataFrame:
    """One row: how many vertices bear exactly this name (0 when none)."""
    return vertices.filter(F.col("name") == F.lit(name)).agg(F.count(F.lit(1)).alias("n"))
