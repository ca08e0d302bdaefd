"""Session helpers: building a session and locating the shared folders jobs write to.

Iterative jobs cut their lineage by writing each round as a table, and streaming or
table-writing jobs need a folder every executor can reach. Both come from the
session's ``spark.checkpoint.dir``. Only a local-mode session without that setting
gets a private temporary folder; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORK_DIR_CONF = "airmesh.work.dir"


def build_session(app_name: str = "airmesh", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are designed for: AQE with skew-join splitting and
    partition coalescing, UTC session time, and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set on the SparkContext if it is not yet.

    Reads ``spark.checkpoint.dir``; a local-mode session without it gets a fresh temporary folder.
    A cluster session without it is an error, because a machine-local folder does not survive
    losing an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="airmesh-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``: under ``airmesh.work.dir`` when set, else under the
    checkpoint folder, so that written tables live on shared storage."""
    root = spark.conf.get(WORK_DIR_CONF, None) or os.path.join(checkpoint_dir(spark), "tables")
    return os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df, tag: str = "step"):
    """Writes ``df`` as a Parquet table in a fresh folder under the checkpoint folder and reads
    it back: the lineage is cut, and the next step plans from a plain file scan whose size Spark
    measures anew. Iterative jobs use this once per round."""
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "rounds", f"{tag}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def fixed_plans(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Runs what is written inside without adaptive re-planning, in ``partitions`` partitions. For
    loops of many short rounds over data of known size, where planning each round anew costs more
    than it saves."""
    own = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": str(partitions)}
    before = {key: spark.conf.get(key) for key in own}
    try:
        for key, value in own.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
