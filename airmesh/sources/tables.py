"""The stored route-network tables, read by name from one folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NETWORK_TABLES = ("airports", "airlines", "routes", "route_changes", "feed_lines", "feeder_airports", "feeder_routes")

AIRPORT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("iata", T.StringType()),
    T.StructField("icao", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("altitude", T.IntegerType()),
    T.StructField("timezone", T.DoubleType()),
    T.StructField("dst", T.StringType()),
    T.StructField("tz", T.StringType()),
    T.StructField("ztype", T.StringType()),
    T.StructField("source", T.StringType()),
])

AIRLINE_SCHEMA = T.StructType([
    T.StructField("airline_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("alias", T.StringType()),
    T.StructField("iata", T.StringType()),
    T.StructField("icao", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("active", T.StringType()),
])

ROUTE_SCHEMA = T.StructType([
    T.StructField("airline", T.StringType()),
    T.StructField("airline_id", T.LongType()),
    T.StructField("src_airport", T.StringType()),
    T.StructField("src_airport_id", T.LongType()),
    T.StructField("dst_airport", T.StringType()),
    T.StructField("dst_airport_id", T.LongType()),
    T.StructField("codeshare", T.StringType()),
    T.StructField("stops", T.IntegerType()),
    T.StructField("equipment", T.StringType()),
])

ROUTE_CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("airline_id", T.LongType()),
    T.StructField("src_airport_id", T.LongType()),
    T.StructField("dst_airport_id", T.LongType()),
    T.StructField("codeshare", T.StringType()),
    T.StructField("stops", T.IntegerType()),
    T.StructField("equipment", T.StringType()),
])

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "airports": AIRPORT_SCHEMA,
    "airlines": AIRLINE_SCHEMA,
    "routes": ROUTE_SCHEMA,
    "route_changes": ROUTE_CHANGE_SCHEMA,
    "feed_lines": FEED_LINE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table. Column selection and filters applied later reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def airports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airports")


def airlines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airlines")


def routes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "routes")


def route_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "route_changes")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def feeder_airports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feeder_airports")


def feeder_routes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feeder_routes")
