"""Streaming jobs over the stored change feed, each run until the feed is consumed.

``out_dir`` holds a job's results (``output``) and its checkpoint: a job started again with the same
folder resumes where it stopped. Without it, a run gets a fresh folder under the session's shared
work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from airmesh.session import work_dir
from airmesh.sources.tables import table_path
from airmesh.streaming import changes as streams


def _paths(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    root = out_dir or work_dir(spark, job)
    return os.path.join(root, "output"), os.path.join(root, "checkpoint")


def route_change_dedup_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The change feed streamed into a table holding each change once."""
    out, ckpt = _paths(spark, "change_dedup", out_dir)
    return streams.dedup_changes(spark, table_path(folder, "route_changes"), out, ckpt)


def route_change_daily_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Streaming counts of changes per UTC day of effect and operation, with late counts."""
    out, ckpt = _paths(spark, "change_daily_counts", out_dir)
    return streams.daily_counts(spark, table_path(folder, "route_changes"), out, ckpt)


def airline_change_totals_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Streaming totals of added, updated and dropped routes per airline."""
    out, ckpt = _paths(spark, "airline_change_totals", out_dir)
    return streams.airline_totals(spark, table_path(folder, "route_changes"), out, ckpt)


def hourly_change_counts_watermarked(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Streaming hourly counts closed by a one-day watermark on the time of effect."""
    out, ckpt = _paths(spark, "hourly_change_counts", out_dir)
    return streams.hourly_counts(spark, table_path(folder, "route_changes"), out, ckpt)
