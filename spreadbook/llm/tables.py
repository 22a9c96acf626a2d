"""Helpers shared by the text operators: reading, bounded samples and distributed numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spreadbook.sources.storage import shared_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One of the tables in `folder`. Sees to it that the session can checkpoint, which most operators do."""
    shared_folder(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sample_rows(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About `rows` rows (all, if there are fewer), picked by a hash of `key`, so the same on every run.

    The size is binomial: its mean is at most `rows`, so the sample stays bounded however large `df` is.
    """
    share = rows / max(df.count(), 1)
    if share >= 1:
        return df
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 40)) < int(share * (1 << 40)))


def number_rows(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Add `name`: gapless numbers from 0 within each group, in no particular order.

    A group may hold most rows, so it is cut into hash buckets: rows are numbered within their bucket, and
    each bucket starts after the rows of the buckets before it. `df` is read twice; checkpoint a costly one.
    """
    buckets = 8 * tasks(df.sparkSession)
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
        .select(*group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order))
    return (
        df.join(starts, [*group, "_bucket"])
        .withColumn(name, F.col("_start") + within - 1)
        .drop("_bucket", "_start")
    )
