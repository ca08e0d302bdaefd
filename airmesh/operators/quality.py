"""Validation reports and the canonical airport table.

Each report is one pass of conditional counts over the table plus one grouping for repeats,
unpivoted into one row per check so every check appears even when nothing fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airmesh.operators.graph import looked_up


def _report(counts: DataFrame, checks: Sequence[str]) -> DataFrame:
    """Unpivots a one-row DataFrame of counts into ``check, n`` rows, in the given order."""
    pairs = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("n")) for c in checks])
    return counts.select(F.explode(pairs).alias("r")).select("r.check", "r.n")


def _missing(col: str) -> Column:
    return F.col(col).isNull() | F.isnan(F.col(col))


def repeats(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and ``n_distinct`` (NaN equals NaN and nulls equal nulls).

    Few rows are repeated, so they are dealt out before they are grouped: a task then holds one share
    of moderate size instead of all rows it reads."""
    distinct = df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return distinct.agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))


AIRPORT_CHECKS = ["null_name", "null_country", "padded_name", "missing_coordinates",
                  "coordinates_out_of_range", "repeated_row", "conflicting_id"]


def airport_quality(airports: DataFrame) -> DataFrame:
    """How many airport rows fail each check; ``conflicting_id`` counts ids with two or more
    distinct rows."""
    coords_present = ~_missing("latitude") & ~_missing("longitude")
    out_of_range = coords_present & ((F.col("latitude") < -90) | (F.col("latitude") > 90)
                                     | (F.col("longitude") < -180) | (F.col("longitude") > 180))
    rowwise = airports.agg(
        F.count(F.when(F.col("name").isNull(), 1)).alias("null_name"),
        F.count(F.when(F.col("country").isNull(), 1)).alias("null_country"),
        F.count(F.when(F.col("name") != F.trim(F.col("name")), 1)).alias("padded_name"),
        F.count(F.when(_missing("latitude") | _missing("longitude"), 1)).alias("missing_coordinates"),
        F.count(F.when(out_of_range, 1)).alias("coordinates_out_of_range"))
    distinct = airports.groupBy(*airports.columns).agg(F.count(F.lit(1)).alias("_n"))
    rep = distinct.agg((F.sum("_n") - F.count(F.lit(1))).alias("repeated_row"))
    conflicts = (distinct.groupBy("id").agg(F.count(F.lit(1)).alias("_v")).filter(F.col("_v") >= 2)
                 .agg(F.count(F.lit(1)).alias("conflicting_id")))
    counts = rowwise.crossJoin(rep).crossJoin(conflicts).na.fill(0)
    return _report(counts, AIRPORT_CHECKS)


ROUTE_CHECKS = ["null_airline_id", "null_src", "null_dst", "null_stops", "self_loop", "unknown_airport", "repeated_row"]


def route_quality(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """How many route rows fail each check."""
    ids = airports.select("id").distinct()
    flagged = (routes
               .join(looked_up(ids.select(F.col("id").alias("src_airport_id"), F.lit(True).alias("_src_known"))),
                     "src_airport_id", "left")
               .join(looked_up(ids.select(F.col("id").alias("dst_airport_id"), F.lit(True).alias("_dst_known"))),
                     "dst_airport_id", "left"))
    unknown = ((F.col("src_airport_id").isNotNull() & F.col("_src_known").isNull())
               | (F.col("dst_airport_id").isNotNull() & F.col("_dst_known").isNull()))
    rowwise = flagged.agg(
        F.count(F.when(F.col("airline_id").isNull(), 1)).alias("null_airline_id"),
        F.count(F.when(F.col("src_airport_id").isNull(), 1)).alias("null_src"),
        F.count(F.when(F.col("dst_airport_id").isNull(), 1)).alias("null_dst"),
        F.count(F.when(F.col("stops").isNull(), 1)).alias("null_stops"),
        F.count(F.when(F.col("src_airport_id") == F.col("dst_airport_id"), 1)).alias("self_loop"),
        F.count(F.when(unknown, 1)).alias("unknown_airport"))
    rep = repeats(routes).select((F.col("n_rows") - F.col("n_distinct")).alias("repeated_row"))
    counts = rowwise.crossJoin(rep).na.fill(0)
    return _report(counts, ROUTE_CHECKS)


def canonical_rows(airports: DataFrame, order: Sequence[str]) -> DataFrame:
    """One row per id: the row that sorts first by ``order``, nulls last, NaN after numbers,
    strings by code point. A partial-then-final ``min`` over structs, so no per-id sort."""
    fields = []
    for c in order:
        fields += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(c)]
    best = airports.groupBy("id").agg(F.min(F.struct(*fields)).alias("b"))
    return best.select("id", *[F.col(f"b.{c}").alias(c) for c in order])


def column_profile(table: DataFrame) -> DataFrame:
    """One row per column: ``column_name, n_rows, n_null, n_distinct`` (different values that are
    not null). Text is compared exactly, NaN equals itself, and 0.0 equals -0.0.

    Rows become (column, value) pairs that are counted before they are shuffled, so frequent values
    cost one row per task, and all columns share one pass.
    """
    def text(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        return (F.when(value == 0, F.lit(0.0)).otherwise(value) if isinstance(field.dataType, T.DoubleType) else value).cast("string")

    pairs = F.explode(F.array(*(F.struct(F.lit(f.name).alias("column_name"), text(f).alias("value")) for f in table.schema.fields)))
    values = table.select(pairs.alias("p")).groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("n"))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_null"), F.count("value").alias("n_distinct"))
    names = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")
    return F.broadcast(names).join(found, "column_name", "left").na.fill(0)
