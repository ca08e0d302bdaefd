"""Jobs that load delivered CSV files from their raw lines."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmesh.operators import feeds, quality
from airmesh.plans.quality import CANONICAL_ORDER
from airmesh.session import materialize, work_dir
from airmesh.sources import tables


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.classify(tables.feed_lines(spark, folder))


def load_route_network(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parses and validates every delivered line, writes typed airports, airlines and routes
    tables and a quarantine table of rejected lines, and returns a summary per file.

    Tables are partitioned by file and written with dynamic partition overwrite, so loading the
    same files again replaces their partitions and adds no rows.
    """
    target = out_dir or work_dir(spark, "route_network")
    classified = _classified(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    outputs = {layout: feeds.typed_rows(classified, layout) for layout in feeds.LAYOUTS}
    outputs["quarantine"] = feeds.rejected(classified)
    for name, df in outputs.items():
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_name").parquet(os.path.join(target, name)))
    summary = feeds.file_summary(classified)
    summary.write.mode("overwrite").parquet(os.path.join(target, "files"))
    classified.unpersist()
    return spark.read.parquet(os.path.join(target, "files")).select(
        "file_name", "layout", "n_lines", "n_skipped", "n_accepted", "n_rejected")


def merge_delivered_airports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merges the delivered airports files into the airport table: new airports are added, those
    delivered with other values are replaced, all others are kept.

    The merged table, sorted by id, is kept in ``out_dir``; running again over the same files leaves
    it with the same rows. Returns the written table.
    """
    columns = [f.name for f in tables.AIRPORT_SCHEMA.fields]
    current = quality.canonical_rows(tables.airports(spark, folder), CANONICAL_ORDER).select(*columns)
    merged = feeds.merge_delivered(current, parse_airport_lines(spark, folder))
    target = os.path.join(out_dir or work_dir(spark, "merged_airports"), "airports")
    merged.repartitionByRange("id").sortWithinPartitions("id").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def parse_airport_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed airport rows from the accepted lines of airports files."""
    return feeds.typed_rows(_classified(spark, folder), "airports")


def parse_airline_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed airline rows from the accepted lines of airlines files."""
    return feeds.typed_rows(_classified(spark, folder), "airlines")


def parse_route_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed route rows from the accepted lines of routes files."""
    return feeds.typed_rows(_classified(spark, folder), "routes")


def rejected_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines with the first check they fail."""
    return feeds.rejected(_classified(spark, folder))


def lenient_numeric_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric fields of airport lines cast leniently: invalid text becomes null."""
    return feeds.lenient_numbers(_classified(spark, folder))


def raw_dialect_airport_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Airport lines read in the quoting-off dialect: no quote handling, no trimming."""
    return feeds.raw_dialect_lines(tables.feed_lines(spark, folder))


def headerless_airport_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines of airports files without a header, first four columns named by position.

    The files are found first, and their lines set apart, so that no other line is split into fields."""
    lines = tables.feed_lines(spark, folder)
    files = materialize(feeds.headerless_files(lines), "headerless")
    own = materialize(lines.filter(feeds.layout_of(F.col("file_name")) == "airports").join(files, "file_name", "left_semi"), "headerless")
    return feeds.typed_rows(feeds.classify(own), "airports").select("file_name", "line_no", "id", "name", "city", "country")


def split_trim_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered line split at every comma, each piece trimmed."""
    return feeds.split_trim(tables.feed_lines(spark, folder))
