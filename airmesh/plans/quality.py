"""Data-quality reports, the cleaned airport table, and filling in missing countries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmesh.operators import nearest, quality
from airmesh.operators.repair import repaired_routes
from airmesh.session import work_dir
from airmesh.sources import csv, tables
from airmesh.sources.tables import AIRPORT_SCHEMA

# Column order that decides which row of an id is kept: name, country, then the table order.
CANONICAL_ORDER = ["name", "country"] + [f.name for f in AIRPORT_SCHEMA.fields if f.name not in ("id", "name", "country")]


def airport_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How many airport rows fail each quality check."""
    return quality.airport_quality(tables.airports(spark, folder))


def route_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How many route rows fail each quality check."""
    return quality.route_quality(tables.routes(spark, folder), tables.airports(spark, folder))


def canonical_airports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One airport row per id, written as a table range-partitioned and sorted by id, so that a
    lookup by id reads one file; returns the written table."""
    target = out_dir or work_dir(spark, "canonical_airports")
    rows = quality.canonical_rows(tables.airports(spark, folder), CANONICAL_ORDER)
    ordered = rows.select(*[f.name for f in AIRPORT_SCHEMA.fields])
    ordered.repartitionByRange("id").sortWithinPartitions("id").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _usable(df: DataFrame) -> F.Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    return (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
            & lat.between(-90, 90) & lon.between(-180, 180))


def airport_country_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """For airports without a country, the country of the nearest airport that has one."""
    airports = tables.airports(spark, folder)
    labelled = airports.filter(F.col("country").isNotNull() & _usable(airports)).select(
        "id", F.col("country").alias("label"), "latitude", "longitude")
    targets = (airports.filter(F.col("country").isNull() & _usable(airports))
               .select("id", "latitude", "longitude").distinct())
    found = nearest.nearest_labelled(targets, labelled)
    return found.select("id", "latitude", "longitude", F.col("label").alias("country"), "neighbor_id", "distance_m")




def csv_network_profile(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Exports airports, airlines and routes as CSV files, reads them back and profiles every
    column, so that values lost or shifted on the way show against a profile of the tables."""
    target = out_dir or work_dir(spark, "csv_network")
    profiles = []
    for name in ("airports", "airlines", "routes"):
        path = os.path.join(target, f"{name}.csv")
        csv.export_table(tables.read_table(spark, folder, name).select(*tables.SCHEMAS[name].names), path)
        profile = quality.column_profile(csv.read_exported(spark, path, tables.SCHEMAS[name]))
        profiles.append(profile.select(F.lit(name).alias("table_name"), "column_name", "n_rows", "n_null", "n_distinct"))
    return profiles[0].unionByName(profiles[1]).unionByName(profiles[2])


def repair_route_airports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Resolves missing and unlisted airport ids of routes by airport code, writes the routes whose
    ends are then both known as a table, and returns every route that needed repair."""
    target = os.path.join(out_dir or work_dir(spark, "repaired_routes"), "routes")
    repaired = repaired_routes(tables.routes(spark, folder), tables.airports(spark, folder))
    (repaired.filter(F.col("status") != "unresolved").drop("status").write.mode("overwrite").parquet(target))
    return repaired.filter(F.col("status") != "known")
