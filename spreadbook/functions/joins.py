"""Join helpers that keep plans safe at scale.

* :func:`bounded_broadcast` broadcasts a side only after its row count has
  been checked against a limit; beyond the limit the join stays a shuffle
  join, which is balanced because such a side has many keys.
* :func:`hot_keys`, :func:`salt_rows` and :func:`replicate_for_salts` split
  hot join keys.  One merchant may carry a third of all payments; its rows
  are spread over several salt buckets, and only the dimension rows of hot
  keys are copied once per bucket.  Cold keys keep salt 0 and one copy.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

# Broadcast limit for a checked side, in rows.
DEFAULT_BROADCAST_ROWS = 1_000_000

HOT_MIN_ROWS_CONF = "spreadbook.hotKeyMinRows"
DEFAULT_HOT_MIN_ROWS = 50_000
ROWS_PER_TASK = 500_000
# Salt buckets of a hot key that one task should hold at most, so that a few more by chance don't matter.
BUCKETS_PER_TASK = 10
SALT = "_salt"
SALTS = "_salts"


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    ``df`` should be cheap to count: a small stored table or a checkpointed
    aggregate.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def shuffle_partitions(spark: SparkSession) -> int:
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return max(1, spark.sparkContext.defaultParallelism)


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Partitions that give each task at most about ``ROWS_PER_TASK`` of ``rows``, and each core at least one."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def hot_min_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_MIN_ROWS_CONF, str(DEFAULT_HOT_MIN_ROWS)))


def hot_keys(df: DataFrame, key: str, total: int, *, min_rows: int | None = None) -> DataFrame | None:
    """Keys holding a large part of the rows that one task should take of ``total``, with their salt count.

    A key is hot when it has more than ``max(min_rows, total / (10 * P))``
    rows, where ``P`` is the number of shuffle partitions, or that of
    partitions for so many rows if it is higher, and each of its salt buckets
    holds about so many.  That is a tenth of a task's rows: buckets fall into
    tasks by chance, and large ones would double what some tasks hold.  At most
    ``10 * P`` keys can pass that bar, so the result is small by construction; it is
    checkpointed so later joins do not recompute it.  Returns None when no
    key can be hot.
    """
    spark = df.sparkSession
    min_rows = hot_min_rows(spark) if min_rows is None else min_rows
    partitions = max(shuffle_partitions(spark), partitions_for(spark, total))
    threshold = max(min_rows, math.ceil(total / (BUCKETS_PER_TASK * partitions)))
    if total <= threshold:
        return None
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > threshold)
    hot = counts.select(
        key, F.ceil(F.col("_rows") / F.lit(threshold)).cast(IntegerType()).alias(SALTS)
    ).checkpoint(eager=True)
    if hot.isEmpty():
        return None
    return hot


def salt_rows(fact: DataFrame, key: str, hot: DataFrame | None, spread_by: str) -> DataFrame:
    """Add ``_salt``: a bucket from ``spread_by`` for hot keys, 0 for the rest."""
    if hot is None:
        return fact.withColumn(SALT, F.lit(0))
    joined = fact.join(bounded_broadcast(hot), key, "left")
    salt = F.when(
        F.col(SALTS).isNull(), F.lit(0)
    ).otherwise(F.pmod(F.xxhash64(F.col(spread_by)), F.col(SALTS).cast("long")).cast(IntegerType()))
    return joined.withColumn(SALT, salt).drop(SALTS)


def replicate_for_salts(dim: DataFrame, key: str, hot: DataFrame | None) -> DataFrame:
    """Copy each dimension row of a hot key once per salt bucket; cold rows get salt 0."""
    if hot is None:
        return dim.withColumn(SALT, F.lit(0))
    joined = dim.join(bounded_broadcast(hot), key, "left")
    salts = F.sequence(F.lit(0), F.coalesce(F.col(SALTS), F.lit(1)) - F.lit(1))
    return joined.withColumn(SALT, F.explode(salts)).drop(SALTS)
