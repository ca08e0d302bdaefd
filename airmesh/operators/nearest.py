"""Exact nearest labelled airport for each target airport, without comparing all pairs.

Points are placed on the unit sphere in three dimensions, where straight-line (chord) distance
grows with great-circle distance. A target is compared only with the labelled points of the
27 grid cells around it. Every point outside those cells is more than one cell width away, so
when the best candidate is closer than that (with metres to spare for rounding) it is exact.
Targets that stay open move to a grid of twice the cell width; the coarsest grid holds the
whole sphere in its 27 cells, so every target is settled.

The first cell width comes from the number of labelled points, so cells hold a few points
each; ranking uses the haversine distance in whole metres, ties to the lower labelled id and
then the smaller label.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmesh.functions.geo import EARTH_RADIUS_KM, haversine_km, metres
from airmesh.session import checkpoint_dir, materialize

POINTS_PER_CELL = 4.0


def _xyz(df: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return (df.withColumn("_x", F.cos(lat) * F.cos(lon))
            .withColumn("_y", F.cos(lat) * F.sin(lon))
            .withColumn("_z", F.sin(lat)))


def _cells(df: DataFrame, width: float) -> DataFrame:
    return df.select("*", *[F.floor(F.col(f"_{a}") / F.lit(width)).alias(f"_c{a}") for a in "xyz"])


def _neighbourhood(df: DataFrame) -> DataFrame:
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    return (df.withColumn("_dx", F.explode(offsets)).withColumn("_dy", F.explode(offsets))
            .withColumn("_dz", F.explode(offsets))
            .withColumn("_cx", F.col("_cx") + F.col("_dx"))
            .withColumn("_cy", F.col("_cy") + F.col("_dy"))
            .withColumn("_cz", F.col("_cz") + F.col("_dz"))
            .drop("_dx", "_dy", "_dz"))


def _safe_metres(width: float) -> float:
    """Great-circle metres that a chord of ``width`` spans on the Earth."""
    return 2 * EARTH_RADIUS_KM * 1000 * math.asin(min(1.0, width / 2))


def nearest_labelled(targets: DataFrame, labelled: DataFrame) -> DataFrame:
    """For each row of ``targets(id, latitude, longitude)``, the nearest row of
    ``labelled(id, label, latitude, longitude)`` with a different id: ``neighbor_id``, ``label``
    and ``distance_m``."""
    spark = targets.sparkSession
    checkpoint_dir(spark)
    n_labelled = labelled.count()
    if n_labelled == 0:
        return targets.limit(0).select("id", "latitude", "longitude", F.lit(None).cast("string").alias("label"),
                                       F.lit(None).cast("bigint").alias("neighbor_id"),
                                       F.lit(None).cast("bigint").alias("distance_m"))
    width = min(2.0, math.sqrt(4 * math.pi * POINTS_PER_CELL / n_labelled))
    pts = _xyz(labelled.select(F.col("id").alias("neighbor_id"), "label",
                               F.col("latitude").alias("latitude"), F.col("longitude").alias("longitude")))
    open_targets = materialize(_xyz(targets.select("id", "latitude", "longitude")), "nearest")
    found = None
    while True:
        last = width >= 2.0
        cells = _cells(pts, width).select("neighbor_id", "label", F.col("latitude").alias("_lat2"),
                                          F.col("longitude").alias("_lon2"), "_cx", "_cy", "_cz")
        probes = _neighbourhood(_cells(open_targets, width))
        cand = (probes.join(cells, ["_cx", "_cy", "_cz"])
                .filter(F.col("neighbor_id") != F.col("id"))
                .withColumn("distance_m", metres(haversine_km("latitude", "longitude", "_lat2", "_lon2"))))
        best = (cand.groupBy("id", "latitude", "longitude")
                .agg(F.min(F.struct("distance_m", "neighbor_id", "label")).alias("b"))
                .select("id", "latitude", "longitude", "b.distance_m", "b.neighbor_id", "b.label"))
        settled = best if last else best.filter(F.col("distance_m") + 2 < F.lit(_safe_metres(width)))
        settled = materialize(settled, "nearest")
        found = settled if found is None else found.unionByName(settled)
        if last:
            break
        open_targets = materialize(open_targets.join(settled.select("id", "latitude", "longitude"),
                                                     ["id", "latitude", "longitude"], "left_anti"), "nearest")
        if open_targets.isEmpty():
            break
        width = min(2.0, width * 2)
    return found.select("id", "latitude", "longitude", "label", "neighbor_id", "distance_m")
