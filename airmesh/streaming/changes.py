"""Structured Streaming jobs over the route change feed.

The feed is read as a file stream, oldest files first; a deployment points the stream at the
folder its deliveries land in. Every job keeps a checkpoint, so a stopped job restarts from
its last committed micro-batch. Results go to tables through ``foreachBatch``: each micro-batch
writes its rows into a partition named by its batch id with overwrite, so a batch replayed after
a failure replaces its own output instead of adding to it.

Copies of a change share a ``change_id`` and are removed with streaming de-duplication. Copies
may arrive arbitrarily late, so that state is kept for every id; the RocksDB state store keeps
it on local disk rather than in executor memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airmesh.sources.tables import ROUTE_CHANGE_SCHEMA

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DAY_MICROS = 86_400_000_000


def use_rocksdb_state(spark: SparkSession) -> None:
    """Selects the RocksDB state store unless the session already names a provider."""
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed at ``path`` as a stream: a folder of delivered files, or one file, in
    which case its folder is watched for files of that name only."""
    reader = spark.readStream.schema(ROUTE_CHANGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _write_batches(df: DataFrame, out_dir: str, checkpoint: str, mode: str) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}")))

    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


def run_to_end(query: StreamingQuery) -> None:
    """Processes everything the source holds now, then stops."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _exists(spark: SparkSession, path: str) -> bool:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def _batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Every batch written so far; empty when no batch has been written."""
    if _exists(spark, out_dir):
        return spark.read.schema(schema + ", batch_id int").parquet(out_dir)
    return spark.createDataFrame([], schema + ", batch_id int")


def _version(out_dir: str, batch_id: int) -> str:
    return os.path.join(out_dir, f"version-{batch_id % 2}")


def _upsert_batches(df: DataFrame, out_dir: str, checkpoint: str, key: list[str]) -> StreamingQuery:
    """Keeps a results table with one row per key. Each micro-batch writes the table anew from
    the version before it, and two versions take turns: a batch replayed after a failure finds
    the version it started from untouched."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table = batch = batch.persist()
        if batch_id:
            before = batch.sparkSession.read.schema(batch.schema).parquet(_version(out_dir, batch_id - 1))
            table = before.join(batch.select(*key), key, "left_anti").unionByName(batch)
        table.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(_version(out_dir, batch_id))
        batch.unpersist()

    return (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


def results_table(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The newest version of a results table; empty when no batch has been written."""
    versions = [v for v in (_version(out_dir, 0), _version(out_dir, 1)) if _exists(spark, v)]
    tables = [spark.read.schema(schema + ", batch_id int").parquet(v) for v in versions]
    newest = max(tables, key=lambda t: t.agg(F.max("batch_id")).first()[0] or 0, default=spark.createDataFrame([], schema + ", batch_id int"))
    return newest.drop("batch_id")


# --- route_change_dedup_stream ---------------------------------------------------------------

DEDUP_SCHEMA = ("change_id bigint, changed_at timestamp, received_at timestamp, op string, airline_id bigint, "
                "src_airport_id bigint, dst_airport_id bigint, codeshare string, stops int, equipment string")


def dedup_changes(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the feed into a table holding each change once, late ones included."""
    use_rocksdb_state(spark)
    stream = change_stream(spark, source, max_files_per_trigger).dropDuplicates(["change_id"])
    run_to_end(_write_batches(stream, out_dir, checkpoint, "append"))
    cols = [c.split(" ")[0] for c in DEDUP_SCHEMA.split(", ")]
    return _batches(spark, out_dir, DEDUP_SCHEMA).select(*cols)


# --- route_change_daily_counts ---------------------------------------------------------------

DAILY_SCHEMA = "day date, op string, n_changes bigint, n_late bigint"


def utc_day(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def daily_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams changes per UTC day of effect and operation, late ones included, into a table
    with one row per (day, op)."""
    use_rocksdb_state(spark)
    late = (F.unix_micros("received_at") - F.unix_micros("changed_at")) > F.lit(DAY_MICROS)
    counts = (change_stream(spark, source, max_files_per_trigger).dropDuplicates(["change_id"])
              .groupBy(utc_day(F.col("changed_at")).alias("day"), "op")
              .agg(F.count(F.lit(1)).alias("n_changes"), F.count(F.when(late, 1)).alias("n_late")))
    run_to_end(_upsert_batches(counts, out_dir, checkpoint, ["day", "op"]))
    return results_table(spark, out_dir, DAILY_SCHEMA)


# --- airline_change_totals_stream ------------------------------------------------------------

TOTALS_SCHEMA = "airline_id bigint, n_add bigint, n_update bigint, n_drop bigint, last_changed_at timestamp"


def airline_totals(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams added, updated and dropped routes per airline into a table with one row per
    airline."""
    use_rocksdb_state(spark)
    totals = (change_stream(spark, source, max_files_per_trigger).dropDuplicates(["change_id"])
              .filter(F.col("airline_id").isNotNull())
              .groupBy("airline_id")
              .agg(F.count(F.when(F.col("op") == "add", 1)).alias("n_add"),
                   F.count(F.when(F.col("op") == "update", 1)).alias("n_update"),
                   F.count(F.when(F.col("op") == "drop", 1)).alias("n_drop"),
                   F.max("changed_at").alias("last_changed_at")))
    run_to_end(_upsert_batches(totals, out_dir, checkpoint, ["airline_id"]))
    return results_table(spark, out_dir, TOTALS_SCHEMA)


# --- hourly_change_counts_watermarked --------------------------------------------------------

HOURLY_SCHEMA = "window_start timestamp, window_end timestamp, n_changes bigint"


def hourly_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, watermark: str = "1 day") -> DataFrame:
    """Streams counts of changes per hour of ``changed_at``. An hour is emitted once the
    watermark (latest ``changed_at`` seen minus ``watermark``) passes its end, and changes that
    arrive after their hour was closed are dropped. Copies are removed within the watermark."""
    use_rocksdb_state(spark)
    counts = (change_stream(spark, source, max_files_per_trigger)
              .withWatermark("changed_at", watermark)
              .dropDuplicatesWithinWatermark(["change_id"])
              .groupBy(F.window("changed_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_changes"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_changes"))
    run_to_end(_write_batches(counts, out_dir, checkpoint, "append"))
    return _batches(spark, out_dir, HOURLY_SCHEMA).select("window_start", "window_end", "n_changes")

