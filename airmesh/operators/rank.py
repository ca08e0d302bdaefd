"""PageRank by repeated joins and sums.

Each round: ``r(v) = reset + (1 - reset) * sum(r(u) / outdeg(u))`` over edges ``u -> v``, counting
parallel edges and self-loops in the sum and in the out-degree; sinks pass nothing on. Ranks
start at ``reset``. When the round's largest change is within the tolerance the loop stops, and
the ranks are scaled to add up to the number of vertices.

What a round changes is the round before's change passed on in the same shares, and never negative.
So only changes travel, and a rank is the sum of its own. Parallel edges are merged into weights once
and kept partitioned by source. Every vertex also has an edge to itself that carries its rank so far,
so a round is one join and one grouping with two sums: the grouping leaves the vertices partitioned
for the next join, and only partial sums are shuffled. Each round is written as a table, which cuts the
lineage; only its largest change reaches the driver.

After some rounds the changes of all vertices follow one short recurrence: each is the same
combination of the few before it. Once that holds as precisely as asked, the rounds still to come are
summed by the recurrence instead of being run (minimal polynomial extrapolation; Sidi, "Extrapolation
methods for vector sequences", 1987). Until it does, rounds go on as before.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from airmesh.session import fixed_plans, materialize

# A change is a combination of so many before it, and that is tried every few rounds.
TERMS = 5
ROUNDS_PER_TRIAL = 4
# Links that one task handles per round: all cores share the links unless that leaves fewer than
# the first number to a task, and no task gets more than about the second.
LINKS_PER_TASK = (50_000, 500_000)


def edge_weights(edges: DataFrame) -> DataFrame:
    """``src, dst, w`` with ``w`` = parallel edges from src to dst over the out-degree of src."""
    mult = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    return mult.join(outdeg, "src").select("src", "dst", (F.col("mult") / F.col("outdeg")).alias("w"))


def _advance(links: DataFrame, state: DataFrame, reset: float) -> DataFrame:
    """``id, change, rank`` after one more round."""
    sent = links.join(state.withColumnRenamed("id", "src").hint("shuffle_hash"), "src")
    sums = sent.groupBy(F.col("dst").alias("id")).agg(
        (F.lit(1.0 - reset) * F.sum(F.col("w") * F.col("change"))).alias("change"), F.sum(F.col("own") * F.col("rank")).alias("old"))
    return sums.select("id", "change", (F.col("old") + F.col("change")).alias("rank"))


def _recent(states: list[DataFrame]) -> DataFrame:
    """``id, rank`` after the last of some rounds, and the change of each as ``c0, c1, ...``."""
    last = len(states) - 1
    rows = reduce(DataFrame.unionByName, [state.withColumn("k", F.lit(k)) for k, state in enumerate(states)])
    changes = [F.sum(F.when(F.col("k") == k, F.col("change")).otherwise(0.0)).alias(f"c{k}") for k in range(last + 1)]
    return materialize(rows.groupBy("id").agg(F.sum(F.when(F.col("k") == last, F.col("rank"))).alias("rank"), *changes), "pagerank")


def _recurrence(recent: DataFrame) -> np.ndarray:
    """The factors that best make the last change of every vertex from those before, relative to its
    rank. Tasks reduce their rows to one small triangle each, which loses no precision."""
    def triangle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in batches:
            rank, *changes = (column.to_numpy() for column in batch.columns)
            rows = np.stack(changes, axis=1) / rank[:, None]
            left = np.linalg.qr(rows if left is None else np.vstack([left, rows]), mode="r")
        if left is not None:
            yield pa.RecordBatch.from_arrays([pa.array(left.tolist(), pa.list_(pa.float64()))], ["r"])

    rows = np.array([row.r for row in recent.drop("id").mapInArrow(triangle, "r array<double>").collect()])
    return np.linalg.lstsq(rows[:, :-1], rows[:, -1], rcond=None)[0]


def _continued(recent: DataFrame, reset: float, tol: float, accuracy: float, ahead: int) -> DataFrame | None:
    """``id, rank`` after the round that would end the loop, at most ``ahead`` rounds on; None while the
    recurrence is not yet as precise as ``accuracy``, relative to each rank."""
    factors = _recurrence(recent)
    window, later = np.eye(len(factors)), []
    for _ in range(ahead):
        later.append(factors @ window)
        window = np.vstack([window[1:], later[-1]])
    later = np.array(later).T

    def largest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rank, *changes = (column.to_numpy() for column in batch.columns)
                changes = np.stack(changes, axis=1)
                missed = np.abs(changes[:, :-1] @ factors - changes[:, -1]) / rank
                most = [missed.max(), *np.abs(changes[:, 1:] @ later).max(axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array([most], pa.list_(pa.float64()))], ["m"])

    each = recent.drop("id").mapInArrow(largest, "m array<double>").select(F.posexplode("m").alias("k", "m"))
    missed, *changes = (row.m for row in each.groupBy("k").agg(F.max("m").alias("m")).orderBy("k").collect())
    if not missed <= accuracy * reset * abs(1 - factors.sum()):
        return None
    rounds = next((k for k, change in enumerate(changes, 1) if change <= tol), ahead)
    rest = sum(F.lit(float(part)) * F.col(f"c{k}") for k, part in enumerate(later[:, :rounds].sum(axis=1), 1))
    return recent.select("id", (F.col("rank") + rest).alias("rank"))


def pagerank(vertices: DataFrame, edges: DataFrame, reset: float = 0.15, tol: float = 1e-5,
             max_iter: int | None = None, accuracy: float = 1e-10) -> DataFrame:
    """``id, rank`` for every vertex.

    The ranks are those after the first round whose largest change is at most ``tol``, or after
    ``max_iter`` rounds when that is given, to within ``accuracy`` relative to each. Every round
    shrinks the sum of all changes by the factor ``1 - reset`` at least, so the loop always ends.
    """
    ids = vertices.select("id").distinct()
    weights = edge_weights(edges).withColumn("own", F.lit(0.0))
    carry = ids.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("w"), F.lit(1.0).alias("own"))
    links = materialize(weights.unionByName(carry), "pagerank")
    fewest, most = LINKS_PER_TASK
    n_links = links.count()
    tasks = max(1, -(-n_links // most), min(ids.sparkSession.sparkContext.defaultParallelism, -(-n_links // fewest)))
    links = links.repartition(tasks, "src").persist(StorageLevel.MEMORY_AND_DISK)
    state = ids.select("id", F.lit(float(reset)).alias("change"), F.lit(float(reset)).alias("rank"))
    longest = math.ceil(math.log(min(1.0, tol / (reset * max(1, n_links)))) / math.log(1 - reset)) + 1
    longest = longest if max_iter is None else min(longest, max_iter)
    states, ranks = [], None
    with fixed_plans(ids.sparkSession, tasks):
        for done in range(1, longest + 1):
            seen = Observation()
            state = materialize(_advance(links, state, reset).observe(seen, F.max("change").alias("change")), "pagerank")
            change = seen.get["change"]
            if change is None or change <= tol:
                break
            states = [*states[-TERMS:], state]
            if len(states) > TERMS and done % ROUNDS_PER_TRIAL == 0 and done < longest:
                ranks = _continued(_recent(states), reset, tol, accuracy, longest - done)
                if ranks is not None:
                    break
    links.unpersist()
    return _normalised((state.select("id", "rank") if ranks is None else ranks).withColumnRenamed("rank", "r0"))


def _normalised(ranks: DataFrame) -> DataFrame:
    """Ranks scaled by one factor so that they add up to the number of vertices."""
    total = ranks.agg(F.sum("r0").alias("t"), F.count(F.lit(1)).alias("n"))
    return (ranks.crossJoin(F.broadcast(total))
            .select("id", (F.col("r0") * F.col("n") / F.col("t")).alias("rank")))
