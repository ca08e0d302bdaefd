"""Approximate summaries that stay cheap on the full network.

* distinct endpoints: HyperLogLog++ (``approx_count_distinct``) keeps a fixed-size sketch per
  task and merges sketches, so no id is shuffled;
* degree quantiles: ``percentile_approx`` keeps a bounded quantile summary per task;
* heavy-hitter pairs: partial counts per task, merged per pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def distinct_estimate(values: DataFrame, col: str, rsd: float = 0.005) -> DataFrame:
    """One row ``n_estimate``: the approximate number of distinct non-null values of ``col``."""
    return values.agg(F.approx_count_distinct(col, rsd).cast("double").alias("n_estimate"))


def quantiles(values: DataFrame, col: str, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """One row per quantile ``q``: a value of ``col`` whose rank is within ``1/accuracy`` of
    ``q``, as ``quantile, <col>``; no rows when there are no values."""
    probs = F.array(*[F.lit(float(q)) for q in qs])
    summary = values.agg(F.percentile_approx(col, probs, accuracy).alias("v"), F.count(F.lit(1)).alias("n"))
    pairs = F.arrays_zip(probs.alias("quantile"), F.col("v").alias("value"))
    return (summary.filter(F.col("n") > 0).select(F.explode(pairs).alias("p"))
            .select(F.col("p.quantile").alias("quantile"), F.col("p.value").alias(col)))


def heavy_pairs(edges: DataFrame, share: float = 0.002) -> DataFrame:
    """Directed ``(src, dst)`` pairs holding at least ``share`` of all edges, with their counts as
    ``trips_est``. Tasks count their own pairs first, so only one row per pair and task is
    shuffled, and the counts are exact."""
    n = edges.count()
    return (edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("trips_est"))
            .filter(F.col("trips_est") >= F.lit(share * n)))
