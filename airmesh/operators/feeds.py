"""Validating delivered CSV lines and turning the accepted ones into typed tables.

A file's layout is the prefix of its name (``airports-``, ``airlines-``, ``routes-``), and its
fields follow the column order of the table so named. Each line is classified once:

* skipped: blank after trimming, starting with ``#``, or a header (first field names the
  layout's first column);
* rejected, with the first failing check: ``unbalanced_quote`` (a quoted field never closes),
  ``field_count`` (not the layout's number of fields) or ``bad_number`` (an integer or decimal
  field that is neither null nor a valid number);
* accepted otherwise.

Everything is column expressions on the line table, so lines are processed where they are read
and files of any number and size spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airmesh.functions import csvline
from airmesh.sources.tables import AIRLINE_SCHEMA, AIRPORT_SCHEMA, ROUTE_SCHEMA

LAYOUTS: dict[str, T.StructType] = {
    "airports": AIRPORT_SCHEMA,
    "airlines": AIRLINE_SCHEMA,
    "routes": ROUTE_SCHEMA,
}

# First column of each layout, which a header line names as its first field.
HEADER_FIRST = {"airports": "id", "airlines": "airline_id", "routes": "airline"}

_SQL_TYPES = {T.LongType: "bigint", T.IntegerType: "int", T.DoubleType: "double"}


def _numeric_type(dtype: T.DataType) -> str | None:
    for cls, name in _SQL_TYPES.items():
        if isinstance(dtype, cls):
            return name
    return None


def _by_layout(mapping: dict[str, Column], default: Column | None = None) -> Column:
    expr = None
    for layout, value in mapping.items():
        cond = F.col("layout") == F.lit(layout)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if default is None else expr.otherwise(default)


def layout_of(file_name: Column) -> Column:
    """The layout named by a file's prefix, or null for an unknown prefix."""
    name = F.regexp_extract(file_name, r"^(airports|airlines|routes)-", 1)
    return F.when(name != F.lit(""), name)


def first_field(clean: Column) -> Column:
    """The first comma piece, trimmed and without surrounding quote marks."""
    piece = csvline.trim_controls(F.split(clean, ",", 2).getItem(0))
    return F.regexp_replace(piece, r'^"(.*)"$', "$1")


def _any_bad_number(vals: Column, schema: T.StructType) -> Column:
    """Whether any of the fields that should be numbers isn't one. ``vals`` is named once: a filter on
    the status splits the line anew wherever it is named."""
    places: dict[str, list[int]] = {}
    for i, f in enumerate(schema.fields):
        if num := _numeric_type(f.dataType):
            places.setdefault(num, []).append(i)

    def bad(text: Column, i: Column) -> Column:
        found = F.lit(False)
        for num, at in places.items():
            found = found | (i.isin(at) & csvline.is_bad_number(text, num))
        return found
    return F.size(F.filter(vals, bad)) > 0


def classify(lines: DataFrame) -> DataFrame:
    """Adds ``layout``, ``status`` ('skipped', 'accepted', 'rejected'), ``reason`` and the field
    ``vals`` (array of strings) to each line of ``lines(file_name, line_no, line)``."""
    df = lines.select("file_name", "line_no", "line", layout_of(F.col("file_name")).alias("layout"))
    df = df.withColumn("_clean", csvline.strip_line(F.col("line")))
    header = _by_layout({k: F.lit(v) for k, v in HEADER_FIRST.items()})
    skipped = ((csvline.trim_controls(F.col("_clean")) == F.lit(""))
               | F.col("_clean").startswith("#")
               | (first_field(F.col("_clean")) == header))
    df = df.withColumn("_skip", F.coalesce(skipped, F.lit(False)))
    df = df.withColumn("_wf", csvline.well_formed(F.col("_clean")))
    df = df.withColumn("vals", F.when(F.col("_wf"), csvline.values(csvline.raw_fields(F.col("_clean")))))
    width = _by_layout({k: F.lit(len(v.fields)) for k, v in LAYOUTS.items()})
    bad = {layout: _any_bad_number(F.col("vals"), schema) for layout, schema in LAYOUTS.items()}
    reason = (F.when(F.col("layout").isNull(), F.lit("unknown_layout"))
              .when(~F.col("_wf"), F.lit("unbalanced_quote"))
              .when(F.size("vals") != width, F.lit("field_count"))
              .when(_by_layout(bad), F.lit("bad_number")))
    df = df.withColumn("reason", F.when(~F.col("_skip"), reason))
    status = (F.when(F.col("_skip"), F.lit("skipped"))
              .when(F.col("reason").isNotNull(), F.lit("rejected"))
              .otherwise(F.lit("accepted")))
    return df.withColumn("status", status).drop("_skip")


def typed_rows(classified: DataFrame, layout: str) -> DataFrame:
    """The accepted lines of one layout as typed rows, keyed by ``file_name, line_no``."""
    schema = LAYOUTS[layout]
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(F.col("vals"), i)
        num = _numeric_type(f.dataType)
        cols.append((csvline.as_number(raw, num) if num else raw).alias(f.name))
    accepted = classified.filter((F.col("layout") == F.lit(layout)) & (F.col("status") == F.lit("accepted")))
    return accepted.select("file_name", "line_no", *cols)


def rejected(classified: DataFrame) -> DataFrame:
    """Quarantine rows: every rejected line as stored, with its layout and reason."""
    return classified.filter(F.col("status") == F.lit("rejected")).select("file_name", "line_no", "layout", "line", "reason")


def file_summary(classified: DataFrame) -> DataFrame:
    """Per file: its layout and how many lines were skipped, accepted and rejected."""
    return classified.groupBy("file_name").agg(
        F.first("layout", ignorenulls=True).alias("layout"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("status") == "skipped", 1)).alias("n_skipped"),
        F.count(F.when(F.col("status") == "accepted", 1)).alias("n_accepted"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("n_rejected"))


def lenient_numbers(classified: DataFrame) -> DataFrame:
    """Numeric airport fields of every airport line that is neither skipped nor unbalanced,
    whatever its field count; text that is not a valid number becomes null."""
    lines = classified.filter((F.col("layout") == F.lit("airports")) & (F.col("status") != F.lit("skipped"))
                              & F.col("_wf"))
    v = F.col("vals")
    return lines.select("file_name", "line_no",
                        csvline.as_number(F.get(v, 0), "bigint").alias("id"),
                        csvline.as_number(F.get(v, 6), "double").alias("latitude"),
                        csvline.as_number(F.get(v, 7), "double").alias("longitude"),
                        csvline.as_number(F.get(v, 8), "int").alias("altitude"))


def raw_dialect_lines(lines: DataFrame, layout: str = "airports") -> DataFrame:
    """Lines of one layout's files split at every comma with no quote handling and no trimming,
    as a reader with quoting off does; blank lines and a header first line are left out."""
    df = lines.filter(layout_of(F.col("file_name")) == F.lit(layout))
    body = F.regexp_replace(F.col("line"), "\r$", "")
    pieces = F.split(body, ",", -1)
    first = F.regexp_replace(pieces.getItem(0), f"^{csvline.BOM}", "")
    header = (F.col("line_no") == 1) & (first == F.lit(HEADER_FIRST[layout]))
    kept = df.filter((body != F.lit("")) & ~header)
    return kept.select("file_name", "line_no", F.size(pieces).cast("int").alias("n_fields"),
                       F.get(pieces, 1).alias("name_raw"), F.get(pieces, 3).alias("country_raw"))


def headerless_files(lines: DataFrame, layout: str = "airports") -> DataFrame:
    """Files of a layout whose first line does not name the first column: one row per file."""
    firsts = lines.filter((layout_of(F.col("file_name")) == F.lit(layout)))
    first_line = firsts.groupBy("file_name").agg(F.min_by("line", "line_no").alias("first"))
    named = first_field(csvline.strip_line(F.col("first"))) == F.lit(HEADER_FIRST[layout])
    return first_line.filter(~F.coalesce(named, F.lit(False))).select("file_name")


def split_trim(lines: DataFrame) -> DataFrame:
    """Every line split at every comma, quote marks ordinary, each piece trimmed of characters
    up to U+0020."""
    pieces = F.split(F.col("line"), ",", -1)
    return lines.select("file_name", "line_no", F.transform(pieces, csvline.trim_controls).alias("fields"))


def merge_delivered(current: DataFrame, delivered: DataFrame, key: str = "id") -> DataFrame:
    """``current`` (one row per key) with delivered rows merged in, and ``change``: ``new``,
    ``changed``, ``same`` or ``kept``.

    Of several deliveries of a key the last line of the last file counts, and it replaces the
    current row whole, nulls included. Nulls equal nulls, and NaN equals NaN. Rows with a null key
    are not merged.
    """
    values = [c for c in current.columns if c != key]
    last = (delivered.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max_by(F.struct(*values), F.struct("file_name", "line_no")).alias("delivered")))
    both = current.select(key, F.struct(*values).alias("current")).join(last, key, "full_outer")
    equal = F.lit(True)
    for c in values:
        equal = equal & F.col(f"current.{c}").eqNullSafe(F.col(f"delivered.{c}"))
    change = (F.when(F.col("delivered").isNull(), "kept").when(F.col("current").isNull(), "new")
              .when(equal, "same").otherwise("changed"))
    merged = F.coalesce("delivered", "current")
    return both.select(key, *[merged[c].alias(c) for c in values], change.alias("change"))
