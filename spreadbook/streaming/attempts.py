"""Structured Streaming jobs over the payment-attempt stream.

Attempts arrive in file order, with re-delivered copies and rows up to
months late.  Every job here de-duplicates on ``payment_id`` in the state
store, keeps no watermark (a late row of any age still counts) and writes
through a checkpointed sink, so a restart neither skips nor doubles a batch:

* the de-duplicated attempts go to an append-only Parquet sink, whose
  commit log makes each file visible exactly once;
* running aggregates are written with ``foreachBatch`` as versioned
  snapshots, each marked complete after it is written, and readers take the
  newest complete one, so a re-run batch just writes its version again.

State grows with the number of distinct payments; on a cluster run these
jobs with the RocksDB state store (:func:`use_rocksdb_state_store`), which
keeps state on local disk per partition and checkpoints it incrementally.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spreadbook.functions.joins import bounded_broadcast
from spreadbook.functions.measures import is_valid, month_of
from spreadbook.sources.files import _hadoop_fs, latest_version, mark_complete
from spreadbook.sources.schemas import MONEY, PAYMENT_ATTEMPTS, TOTAL
from spreadbook.sources.tables import table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (must be set before a query's first run)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def attempt_stream(spark: SparkSession, base: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``payment_attempts`` table under ``base`` read as a stream, in file order.

    The table may be a folder of part files or a single file; a single file
    is read through its folder with a name filter.  A micro-batch takes at most
    ``max_files_per_trigger`` files, by default spreadbook.maxFilesPerTrigger or 100.
    """
    max_files_per_trigger = max_files_per_trigger or int(spark.conf.get("spreadbook.maxFilesPerTrigger", "100"))
    path = table_path(base, "payment_attempts")
    reader = spark.readStream.schema(PAYMENT_ATTEMPTS).option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs, p = _hadoop_fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


def distinct_attempts(stream: DataFrame) -> DataFrame:
    """Each ``payment_id`` once, whenever its copies arrive."""
    return stream.dropDuplicates(["payment_id"])


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _snapshot_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch as a new version of ``root``, named by the batch."""

    def write(df: DataFrame, batch_id: int) -> None:
        version_dir = f"{root}/v={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(version_dir)
        mark_complete(df.sparkSession, version_dir)

    return write


def read_snapshot(spark: SparkSession, root: str, empty_schema: str) -> DataFrame:
    version = latest_version(spark, root)
    if version is None:
        return spark.createDataFrame([], empty_schema)
    return spark.read.parquet(version)


# De-duplicated forwarding ---------------------------------------------------------------------


def run_stream_dedupe(stream: DataFrame, out: str) -> DataFrame:
    """Forward each attempt once to an append-only Parquet table at ``out/attempts``."""
    spark = stream.sparkSession
    _run(distinct_attempts(stream).writeStream.format("parquet").option("path", f"{out}/attempts")
         .outputMode("append"), f"{out}/_checkpoint")
    return spark.read.schema(PAYMENT_ATTEMPTS).parquet(f"{out}/attempts")


# Running provider-month volume and tier alerts ----------------------------------------------------


def provider_month_volume(stream: DataFrame) -> DataFrame:
    """Running valid payments and volume per provider and month, each payment counted once."""
    valid = is_valid()
    return distinct_attempts(stream).groupBy(
        "payment_system_id", month_of("created_at").alias("pricing_month")
    ).agg(
        F.count_if(valid).cast(LongType()).alias("valid_payments"),
        F.coalesce(F.sum(F.when(valid, F.col("amount"))), F.lit(0)).cast(TOTAL).alias("monthly_volume"),
    )


VOLUME_SCHEMA = "payment_system_id bigint, pricing_month date, valid_payments bigint, monthly_volume decimal(22,2)"
ALERT_SCHEMA = "payment_system_id bigint, pricing_month date, volume_tier_id bigint, tier_floor decimal(18,2)"


def tier_crossings(volumes: DataFrame, tiers: DataFrame) -> DataFrame:
    """Tiers with a floor above 0 that a provider-month's running volume has reached."""
    floors = bounded_broadcast(
        tiers.filter(F.col("min_monthly_volume") > 0).select(
            F.col("payment_system_id").alias("_ps"), "volume_tier_id",
            F.col("min_monthly_volume").cast(MONEY).alias("tier_floor"),
        )
    )
    return volumes.join(
        floors,
        (F.col("payment_system_id") == F.col("_ps")) & (F.col("tier_floor") <= F.col("monthly_volume")),
        "inner",
    ).select("payment_system_id", "pricing_month", "volume_tier_id", "tier_floor")


def run_provider_month_volume(stream: DataFrame, out: str, tiers: DataFrame | None = None) -> None:
    """Keep the running volume snapshot at ``out/volume``; with ``tiers``, append new alerts to ``out/alerts``.

    An alert is appended only if it is not already in ``out/alerts``, so a
    batch re-run after a stop emits nothing twice.
    """
    spark = stream.sparkSession
    write_snapshot = _snapshot_writer(f"{out}/volume")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        write_snapshot(df, batch_id)
        if tiers is None:
            return
        crossed = tier_crossings(df, tiers)
        fs, p = _hadoop_fs(spark, f"{out}/alerts")
        if fs.exists(p):
            emitted = spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts")
            crossed = crossed.join(emitted, ["payment_system_id", "pricing_month", "volume_tier_id"], "left_anti")
        crossed.write.mode("append").parquet(f"{out}/alerts")

    _run(provider_month_volume(stream).writeStream.outputMode("complete").foreachBatch(on_batch),
         f"{out}/_checkpoint")


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    fs, p = _hadoop_fs(spark, f"{out}/alerts")
    if not fs.exists(p):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts")


# Hourly counts ---------------------------------------------------------------------------------

HOURLY_SCHEMA = "window_start timestamp_ntz, status string, payment_count bigint, amount_total decimal(22,2)"


def hourly_payment_counts(stream: DataFrame) -> DataFrame:
    """Distinct attempts and their amounts per hour of ``created_at`` and status, deleted ones included."""
    return distinct_attempts(stream).groupBy(F.window("created_at", "1 hour"), "status").agg(
        F.count(F.lit(1)).cast(LongType()).alias("payment_count"),
        F.sum("amount").cast(TOTAL).alias("amount_total"),
    ).select(F.col("window.start").alias("window_start"), "status", "payment_count", "amount_total")


def run_hourly_payment_counts(stream: DataFrame, out: str) -> DataFrame:
    """Keep hourly counts at ``out/hourly``; no watermark, so windows stay open for late rows."""
    spark = stream.sparkSession
    _run(hourly_payment_counts(stream).writeStream.outputMode("complete")
         .foreachBatch(_snapshot_writer(f"{out}/hourly")), f"{out}/_checkpoint")
    return read_snapshot(spark, f"{out}/hourly", HOURLY_SCHEMA)
