"""Applying the route change feed: which change decides each route, and the routes after it.

A route is keyed by ``(airline_id, src_airport_id, dst_airport_id)``. Copies of a change carry
the same ``change_id`` and count once. The deciding change of a key is the one with the latest
``changed_at``, ties to the highest ``change_id``, whatever order the feed delivered them in, so
applying the feed is a single aggregate per key rather than a replay in arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airmesh.operators.graph import looked_up

KEY = ["airline_id", "src_airport_id", "dst_airport_id"]
ATTRS = ["codeshare", "stops", "equipment"]
UNKNOWN_CODE = "\\N"


def unique_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``; copies are identical, so any copy serves."""
    return changes.dropDuplicates(["change_id"])


def has_key(changes: DataFrame) -> Column:
    cond = F.lit(True)
    for k in KEY:
        cond = cond & F.col(k).isNotNull()
    return cond


def quarantined(changes: DataFrame) -> DataFrame:
    """Changes that cannot be applied because a key part is missing."""
    return unique_changes(changes.filter(~has_key(changes))).withColumn("reason", F.lit("null_key"))


def deciding_changes(changes: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Per key named by an applicable change: ``present`` (false after a drop),
    ``last_change_id``, ``changed_at`` and the deciding change's attributes (null when absent).

    With ``as_of``, only changes that took effect at or before it count. Copies of a change are
    equal, so the latest change is the same with and without them.
    """
    rows = changes.filter(has_key(changes))
    if as_of is not None:
        rows = rows.filter(F.col("changed_at") <= as_of)
    best = F.max(F.struct("changed_at", "change_id", "op", *ATTRS)).alias("d")
    decided = rows.groupBy(*KEY).agg(best)
    present = F.col("d.op") != F.lit("drop")
    return decided.select(
        *KEY, present.alias("present"), F.col("d.change_id").alias("last_change_id"),
        F.col("d.changed_at").alias("changed_at"),
        *[F.when(present, F.col(f"d.{a}")).alias(a) for a in ATTRS])


def current_routes(routes: DataFrame, decisions: DataFrame) -> DataFrame:
    """The routes table after the decisions: unchanged keys keep all their rows; a dropped key
    loses all its rows; an added or updated key has one row with the deciding attributes and
    the airline and airport codes of its existing rows, or ``\\N``, the table's mark for an unknown
    code.

    Routes and decisions meet in one shuffle by key; routes without a whole key take no part in it."""
    codes = ["airline", "src_airport", "dst_airport"]
    columns = ["airline", "airline_id", "src_airport", "src_airport_id", "dst_airport", "dst_airport_id", *ATTRS]
    keyed = routes.filter(has_key(routes)).select(*columns, F.lit(None).cast("boolean").alias("present"))
    decided = decisions.select(*KEY, *ATTRS, "present", *[F.lit(None).cast("string").alias(code) for code in codes])
    of_key = Window.partitionBy(*KEY)
    known = [F.min(code).over(of_key).alias(f"known_{code}") for code in codes]
    met = keyed.unionByName(decided).select("*", F.count("present").over(of_key).alias("n_decisions"), *known)
    is_route = F.col("present").isNull()
    rows = met.filter(F.col("present") | (is_route & (F.col("n_decisions") == 0))).withColumns(
        {code: F.when(is_route, F.col(code)).otherwise(F.coalesce(f"known_{code}", F.lit(UNKNOWN_CODE))) for code in codes})
    return routes.filter(~has_key(routes)).select(*columns).unionByName(rows.select(*columns))


def service_periods(changes: DataFrame) -> DataFrame:
    """One row per add or update: the key, its attributes, and the period from its moment of effect
    to that of the key's next change (null if there is none).

    Of several changes of a key at one moment the one with the highest ``change_id`` counts. The
    feed is shuffled once, by key, for both settling such ties and finding the next change.
    """
    by_key = changes.filter(has_key(changes)).repartition(*KEY)
    counted = by_key.groupBy(*KEY, "changed_at").agg(F.max(F.struct("change_id", "op", *ATTRS)).alias("d"))
    following = F.lead("changed_at").over(Window.partitionBy(*KEY).orderBy("changed_at"))
    return (counted.withColumn("valid_to", following).filter(F.col("d.op") != "drop")
            .select(*KEY, F.col("changed_at").alias("valid_from"), "valid_to", "d.change_id", *[f"d.{a}" for a in ATTRS]))


def changed_connections(routes: DataFrame, decisions: DataFrame) -> DataFrame:
    """``src, dst, change`` of the directed pairs of different airports that gain their first route
    (``opened``) or lose their last one (``closed``) through ``decisions``.

    Routes without an airline are never decided on and stay. Only pairs that a decision names can change,
    so the routes of all others are left out before routes and decisions meet in one aggregate per key
    and one per pair.
    """
    named = looked_up(decisions.select(*KEY[1:]))
    before = routes.join(named, KEY[1:], "left_semi").select(*KEY, F.lit(True).alias("before"), F.lit(None).cast("boolean").alias("present"))
    decided = decisions.select(*KEY, F.lit(False).alias("before"), "present")
    per_key = (before.unionByName(decided).filter(F.col("src_airport_id") != F.col("dst_airport_id"))
               .groupBy(*KEY).agg(F.bool_or("before").alias("before"), F.bool_or("present").alias("present")))
    per_pair = per_key.groupBy(F.col("src_airport_id").alias("src"), F.col("dst_airport_id").alias("dst")).agg(
        F.bool_or("before").alias("before"), F.bool_or(F.coalesce("present", "before")).alias("after"))
    return per_pair.filter(F.col("before") != F.col("after")).select(
        "src", "dst", F.when(F.col("after"), "opened").otherwise("closed").alias("change"))
