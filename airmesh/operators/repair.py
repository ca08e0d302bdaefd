"""Recovering routes whose airport ids are missing or unlisted from the airport codes they also give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmesh.session import materialize

NO_CODES = ("\\N", "")


def airport_codes(airports: DataFrame) -> DataFrame:
    """``code, found_id`` for every code that exactly one airport id has, as either of its codes."""
    codes = airports.select("id", F.explode(F.array("iata", "icao")).alias("code")).filter(~F.col("code").isin(*NO_CODES))
    one = codes.groupBy("code").agg(F.min("id").alias("found_id"), F.max("id").alias("other"))
    return one.filter(F.col("found_id") == F.col("other")).select("code", "found_id")


def repaired_routes(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """All routes with the ids found put in, and ``status``: ``known`` if both ends were listed at
    first, ``recovered`` if they are now, else ``unresolved``.

    Only the few routes with an end that is not listed are looked up by code; they are written as a
    table first, so that all others stay out of those joins."""
    listed = airports.select("id").distinct()
    codes = airport_codes(airports)
    checked = routes
    for end in ("src", "dst"):
        own = listed.select(F.col("id").alias(f"{end}_airport_id"), F.lit(True).alias(f"{end}_listed"))
        checked = checked.join(own, f"{end}_airport_id", "left")
    first = F.col("src_listed").isNotNull() & F.col("dst_listed").isNotNull()
    out = materialize(checked.filter(~first), "repair")
    for end in ("src", "dst"):
        lookup = codes.select(F.col("code").alias(f"{end}_code"), F.col("found_id").alias(f"{end}_found"))
        wanted = F.when(F.col(f"{end}_listed").isNull(), F.col(f"{end}_airport"))
        out = out.join(lookup, wanted == F.col(f"{end}_code"), "left")
    now = (F.coalesce("src_listed", F.col("src_found").isNotNull()) & F.coalesce("dst_listed", F.col("dst_found").isNotNull()))
    ids = {f"{end}_airport_id": F.coalesce(f"{end}_found", f"{end}_airport_id") for end in ("src", "dst")}
    looked_up = out.withColumn("status", F.when(now, "recovered").otherwise("unresolved")).withColumns(ids)
    known = checked.filter(first).withColumn("status", F.lit("known"))
    return known.select(*routes.columns, "status").unionByName(looked_up.select(*routes.columns, "status"))
