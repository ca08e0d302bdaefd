"""Batch jobs over the route change feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmesh.operators import changes
from airmesh.operators import graph as gr
from airmesh.operators.leaders import leaders_over_time, load_changes
from airmesh.session import work_dir
from airmesh.sources import tables

# The moment of the as-of state: the middle of 2026, in UTC.
AS_OF = "2026-07-01T00:00:00Z"


def apply_route_changes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merges the change feed into the routes and returns the deciding change per changed key.

    Writes three tables under ``out_dir``: ``decisions``, ``current_routes`` (the routes table
    with the feed applied) and ``quarantine`` (changes with a missing key part). Each is
    rewritten whole from the full feed, so a rerun or a resumed run gives the same tables.
    """
    target = out_dir or work_dir(spark, "route_changes")
    feed = tables.route_changes(spark, folder)
    decisions = changes.deciding_changes(feed)
    decisions.write.mode("overwrite").parquet(os.path.join(target, "decisions"))
    written = spark.read.parquet(os.path.join(target, "decisions"))
    current = changes.current_routes(tables.routes(spark, folder), written)
    current.write.mode("overwrite").parquet(os.path.join(target, "current_routes"))
    changes.quarantined(feed).write.mode("overwrite").parquet(os.path.join(target, "quarantine"))
    return written


def route_state_as_of(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """The deciding change per route key counting only changes in effect at ``as_of``."""
    moment = F.lit(as_of).cast("timestamp")
    decided = changes.deciding_changes(tables.route_changes(spark, folder), as_of=moment)
    return decided.select(*changes.KEY, "present", "last_change_id", "changed_at")


def route_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which each route was served, with its attributes in each."""
    return changes.service_periods(tables.route_changes(spark, folder))


def opened_and_closed_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of valid airports that the change feed connects for the first time or cuts off, by name."""
    changed = changes.changed_connections(tables.routes(spark, folder),
                                          changes.deciding_changes(tables.route_changes(spark, folder)))
    airports = gr.valid_airports(tables.airports(spark, folder))
    return gr.triplets(gr.Graph(airports, changed), attrs=["name"]).select("src", "dst", "src_name", "dst_name", "change")


def busiest_airport_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """For each country, which airport had most routes and from when to when, as changes took effect."""
    airports = gr.valid_airports(tables.airports(spark, folder))
    changed = load_changes(tables.routes(spark, folder), tables.route_changes(spark, folder), airports)
    periods = leaders_over_time(airports, changed, "country")
    return periods.join(airports.select("id", "name"), "id").select("country", "valid_from", "valid_to", "id", "name", "peak_load")
