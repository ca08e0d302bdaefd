"""Row-level cleaning: projection, lenient casts, dropping incomplete rows and repeats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Picks columns and renames them, in the mapping's order (old name -> new name)."""
    return df.select(*[F.col(f"`{old}`").alias(new) for old, new in mapping.items()])


def lenient_cast(df: DataFrame, types: Mapping[str, T.DataType]) -> DataFrame:
    """Casts the named columns; text that is not a valid value of the type becomes null.

    ``try_cast`` keeps ANSI semantics, so ``'1.5'`` as an integer is null rather than truncated,
    and an integer out of range is null.
    """
    cols = []
    for name in df.columns:
        target = types.get(name)
        if target is None:
            cols.append(F.col(f"`{name}`"))
        elif isinstance(target, T.StringType):
            cols.append(F.col(f"`{name}`").cast(T.StringType()).alias(name))
        else:
            cols.append(F.col(f"`{name}`").try_cast(target).alias(name))
    return df.select(*cols)


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for a floating-point column."""
    col = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drops rows holding a null, or a NaN in a floating-point column, in the chosen columns
    or in any column. Empty strings are values, not gaps."""
    names = list(subset) if subset is not None else list(df.columns)
    keep = F.lit(True)
    for name in names:
        keep = keep & ~is_missing(df, name)
    return df.filter(keep)


def distinct_rows(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Distinct rows of a projection; a null is a value of its own."""
    return df.select(*[F.col(f"`{c}`") for c in cols]).distinct()


def known_endpoint_routes(routes: DataFrame) -> DataFrame:
    """Route rows whose source and destination airport ids are both present."""
    return routes.filter(F.col("src_airport_id").isNotNull() & F.col("dst_airport_id").isNotNull())


def route_endpoints(routes: DataFrame) -> DataFrame:
    """Distinct non-null airport ids at either end of any route, in one scan of the routes.

    A route with one missing end still contributes the other. The distinct runs as a partial
    aggregate before the shuffle, so hub airports do not concentrate rows in one task.
    """
    ends = routes.select(F.explode(F.array("src_airport_id", "dst_airport_id")).alias("id"))
    return ends.filter(F.col("id").isNotNull()).distinct()


def abs_timezone(airports: DataFrame) -> DataFrame:
    """Each airport record's absolute offset from UTC, repeats included."""
    return airports.select(F.col("name").alias("airport_name"), F.abs("timezone").alias("abs_timezone"))


def first_rows(df: DataFrame, n: int, order_by: Iterable[str | Column]) -> DataFrame:
    """The first ``n`` rows in a stated order, so the result is repeatable."""
    return df.orderBy(*order_by).limit(n)
