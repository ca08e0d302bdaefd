"""Readers for the delivered comma-separated files.

The files have a header, double-quoted text with ``""`` for a quote mark, and ``\\N`` for a
missing value. Route and airline files may carry more columns, in any order, so the readers
select columns by header name and cast them leniently: text that is not a number becomes null.

Exported tables use the same format with every field in quotes, so that whatever a value holds,
blanks, line breaks and empty text included, comes back as it was.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airmesh.operators.clean import lenient_cast
from airmesh.sources.tables import AIRLINE_SCHEMA, AIRPORT_SCHEMA, ROUTE_SCHEMA, table_path

MISSING = "\\N"
EXACT = {"header": True, "nullValue": MISSING, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
         "ignoreTrailingWhiteSpace": False}
# A quoted line break keeps Spark from splitting a file, so exported files stay small enough for one task.
ROWS_PER_FILE = 1_000_000


def _read_quoted(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    return (spark.read
            .option("header", header)
            .option("nullValue", MISSING)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", True)
            .option("ignoreTrailingWhiteSpace", True)
            .option("mode", "PERMISSIVE")
            .csv(path))


def _typed_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Selects the schema's columns by header name, casting leniently; absent columns are null."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(f"`{field.name}`"))
        else:
            cols.append(F.lit(None).cast(T.StringType()).alias(field.name))
    picked = df.select(*cols)
    return lenient_cast(picked, {f.name: f.dataType for f in schema.fields})


def read_routes(spark: SparkSession, path: str) -> DataFrame:
    """Routes from comma-separated files with a header, typed as the routes table."""
    return _typed_by_name(_read_quoted(spark, path), ROUTE_SCHEMA)


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """Airports from comma-separated files with a header, typed as the airports table."""
    return _typed_by_name(_read_quoted(spark, path), AIRPORT_SCHEMA)


def read_airlines(spark: SparkSession, path: str) -> DataFrame:
    """Airlines from comma-separated files with a header, typed as the airlines table."""
    return _typed_by_name(_read_quoted(spark, path), AIRLINE_SCHEMA)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """The quoting-off dialect: header, inferred types and no quote handling, so quote marks stay in
    values and a comma inside a quoted name shifts every later column."""
    return (spark.read
            .option("header", True)
            .option("quote", "")
            .option("inferSchema", True)
            .csv(path))


def read_headerless(spark: SparkSession, path: str, columns: Iterable[str],
                    types: dict[str, T.DataType] | None = None) -> DataFrame:
    """A file without a header line; columns are named by position and optionally cast."""
    names = list(columns)
    raw = _read_quoted(spark, path, header=False)
    width = len(raw.columns)
    picked = raw.select(*[
        (F.col(raw.columns[i]) if i < width else F.lit(None).cast(T.StringType())).alias(name)
        for i, name in enumerate(names)
    ])
    return lenient_cast(picked, types or {})


def import_tables(spark: SparkSession, csv_folder: str, folder: str) -> None:
    """Reads ``airports``, ``airlines`` and ``routes`` from files or folders of delivered files named
    ``<name>.csv`` and stores them as tables in ``folder``, where every job finds them."""
    for name, read in (("airports", read_airports), ("airlines", read_airlines), ("routes", read_routes)):
        read(spark, os.path.join(csv_folder, f"{name}.csv")).write.parquet(table_path(folder, name))


def export_table(table: DataFrame, path: str) -> None:
    """Writes a table as CSV files with header lines to the new folder ``path``. All values can be
    read back but the text ``\\N``, which the format takes for a missing one."""
    (table.write.options(**EXACT, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE).csv(path))


def read_exported(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written by :func:`export_table`, with the types of ``schema``. Fails when the header
    names other columns."""
    return spark.read.options(**EXACT, emptyValue="", multiLine=True, enforceSchema=False).schema(schema).csv(path)
