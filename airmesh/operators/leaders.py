"""Who leads over time: the vertex with the highest load of its group at every moment.

Time is cut into slices that are settled apart from each other. The load of every vertex at the
start of a slice is the sum of its changes before, and inside a slice only vertices can lead whose
highest load there reaches what some vertex of the group never falls below. Most vertices are too
small for that at any time, and are left out before time is cut.
"""

from __future__ import annotations

from heapq import heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airmesh.operators.changes import KEY, has_key
from airmesh.operators.graph import edges_within, looked_up
from airmesh.session import materialize

SLICE_MICROS = 7 * 24 * 3600 * 1_000_000
_RUNS = "grp string, slice bigint, at bigint, id bigint, peak bigint"


def load_changes(routes: DataFrame, changes: DataFrame, vertices: DataFrame) -> DataFrame:
    """``id, at, change``: by how much the served routes from and to a vertex change at a moment, in
    microseconds; a null ``at`` is what it has from the first. Only routes between ``vertices`` count.

    A route is served from the first if ``routes`` has it, and from or until each of its changes
    after that; of several at one moment the one with the highest ``change_id`` counts.
    """
    begun = routes.select(*KEY).distinct().select(*KEY, F.lit(None).cast("bigint").alias("at"), F.lit(1).alias("served"))
    decided = (changes.filter(has_key(changes)).groupBy(*KEY, "changed_at").agg(F.max(F.struct("change_id", "op")).alias("d"))
               .select(*KEY, F.unix_micros("changed_at").alias("at"), F.when(F.col("d.op") == "drop", 0).otherwise(1).alias("served")))
    before = F.coalesce(F.lag("served").over(Window.partitionBy(*KEY).orderBy("at")), F.lit(0))
    steps = begun.unionByName(decided).withColumn("change", F.col("served") - before).filter(F.col("change") != 0)
    steps = edges_within(steps.select(F.col("src_airport_id").alias("src"), F.col("dst_airport_id").alias("dst"), "at", "change"), vertices)
    return steps.select(F.explode(F.array("src", "dst")).alias("id"), "at", "change").groupBy("id", "at").agg(F.sum("change").alias("change")).filter(F.col("change") != 0)


def _loads(changed: DataFrame) -> DataFrame:
    """``id, slice, at, load``: the load at the start of every slice (null ``at``) and after each change."""
    changed = materialize(changed.withColumn("slice", F.floor(F.col("at") / SLICE_MICROS)), "loads")
    first, last = changed.agg(F.coalesce(F.min("slice"), F.lit(0)), F.coalesce(F.max("slice"), F.lit(0))).first()
    nets = changed.groupBy("id", F.coalesce("slice", F.lit(first - 1)).alias("slice")).agg(F.sum("change").alias("net"))
    slices = F.explode(F.sequence(F.lit(first - 1), F.lit(last))).alias("slice")
    earlier = Window.partitionBy("id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(changed.select("id").distinct().select("id", slices).join(nets, ["id", "slice"], "left")
                         .select("id", "slice", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("load"))
                         .filter(F.col("slice") >= first), "loads")
    so_far = F.sum("change").over(Window.partitionBy("id", "slice").orderBy("at"))
    after = changed.filter(F.col("at").isNotNull()).withColumn("moved", so_far).join(starts, ["id", "slice"])
    return (starts.select("id", "slice", F.lit(None).cast("bigint").alias("at"), "load")
            .unionByName(after.select("id", "slice", "at", (F.col("load") + F.col("moved")).alias("load"))))


def _contenders(vertices: DataFrame, changed: DataFrame) -> DataFrame:
    """``id, grp`` of the vertices that can ever lead their group: with all their rises and none of their
    falls they reach what some vertex of the group keeps with all its falls and none of its rises."""
    def total(counts: Column) -> Column:
        return F.sum(F.when(F.col("at").isNull() | counts, F.col("change")).otherwise(0))

    spans = (changed.groupBy("id").agg(total(F.col("change") < 0).alias("least"), total(F.col("change") > 0).alias("most"))
             .join(vertices, "id"))
    floors = spans.groupBy("grp").agg(F.max("least").alias("floor"))
    return spans.join(floors, "grp").filter((F.col("most") >= F.col("floor")) & (F.col("most") > 0)).select("id", "grp")


def leaders_over_time(vertices: DataFrame, changed: DataFrame, group: str) -> DataFrame:
    """``group, valid_from, valid_to, id, peak_load``: for every group of ``vertices`` the longest
    unbroken periods in which one vertex has the highest load above zero, ties to the lowest id.
    ``valid_from`` is null from the first, ``valid_to`` (exclusive) while it lasts."""
    changed = materialize(changed, "loads")
    able = materialize(_contenders(vertices.select("id", F.col(group).alias("grp")), changed), "loads")
    loads = materialize(_loads(changed.join(looked_up(able.select("id")), "id", "left_semi")).join(able, "id"), "loads")
    spans = loads.groupBy("grp", "slice", "id").agg(F.min("load").alias("least"), F.max("load").alias("most"))
    floors = spans.groupBy("grp", "slice").agg(F.max("least").alias("floor"))
    able = spans.join(floors, ["grp", "slice"]).filter((F.col("most") >= F.col("floor")) & (F.col("most") > 0)).select("grp", "slice", "id")

    def settle(steps: pa.Table) -> pa.Table:
        """One row for every unbroken run of one leader, null while nothing has a load."""
        begun = pc.is_null(steps.column("at"))
        ordered = pa.concat_tables([steps.filter(begun), steps.filter(pc.invert(begun)).sort_by("at")]).select(["at", "id", "load"])
        at, ids, now = (column.to_pylist() for column in ordered.columns)
        loads, heap, runs = {}, [], []
        for i, (moment, vertex, load) in enumerate(zip(at, ids, now)):
            loads[vertex] = load
            heappush(heap, (-load, vertex))
            if i + 1 < len(at) and at[i + 1] == moment:
                continue
            while loads[heap[0][1]] != -heap[0][0]:
                heappop(heap)
            highest, leader = -heap[0][0], heap[0][1] if heap[0][0] else None
            if runs and runs[-1][1] == leader:
                runs[-1][2] = max(runs[-1][2], highest)
            else:
                runs.append([moment, leader, highest])
        same = steps.select(["grp", "slice"]).take([0] * len(runs))
        for place, name in enumerate(("at", "id", "peak")):
            same = same.append_column(name, pa.array([run[place] for run in runs], pa.int64()))
        return same

    runs = loads.join(able, ["grp", "slice", "id"], "left_semi").groupBy("grp", "slice").applyInArrow(settle, _RUNS)
    in_time = Window.partitionBy("grp").orderBy("slice", "at")
    fresh = F.row_number().over(in_time).eqNullSafe(1) | ~F.col("id").eqNullSafe(F.lag("id").over(in_time))
    numbered = runs.withColumn("fresh", fresh.cast("int")).withColumn("period", F.sum("fresh").over(in_time))
    periods = numbered.groupBy("grp", "period").agg(F.min(F.struct("slice", "at", "id")).alias("b"), F.max("peak").alias("peak_load"))
    until = F.lead("b.at").over(Window.partitionBy("grp").orderBy("period"))
    return (periods.withColumn("until", until).filter(F.col("b.id").isNotNull())
            .select(F.col("grp").alias(group), F.timestamp_micros("b.at").alias("valid_from"), F.timestamp_micros("until").alias("valid_to"),
                    F.col("b.id").alias("id"), "peak_load"))
