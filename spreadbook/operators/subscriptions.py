"""Subscription periods: building them, reading the latest one and tariff moves.

Per-merchant windows here run over subscription rows, a dimension with a
handful of rows per merchant (one per tariff change); the fact never passes
through them.  Latest-row lookups use an aggregate of a struct instead of a
window so they combine map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from spreadbook.functions.joins import bounded_broadcast
from spreadbook.sources.schemas import ID

DEFAULT_AS_OF = dt.datetime(2026, 7, 1)


def build_subscription_periods(
    subscriptions: DataFrame, accounts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Contiguous tariff periods per merchant from its tariff change points.

    Each distinct subscription row with ``valid_from < paid_till`` of a known
    account is a change point at ``valid_from``; of points at the same
    instant the highest ``subscription_id`` wins.  Periods run from one point
    to the next, the last one to ``closed_at`` or ``as_of``; points at or
    after that end are dropped.  ``purchased_at`` is never before the
    account's creation.  The last period of an active account is
    ``'active'``, every other one ``'expired'``.
    """
    acc = accounts.select(
        "account_id",
        F.col("created_at").alias("_created"),
        F.col("account_status").alias("_account_status"),
        F.coalesce(F.col("closed_at"), F.lit(as_of.isoformat(" ")).cast("timestamp_ntz")).alias("_end"),
    )
    points = (
        subscriptions.distinct()
        .filter(F.col("valid_from") < F.col("paid_till"))
        .groupBy("account_id", F.col("valid_from").alias("changed_at"))
        .agg(F.max(F.struct("subscription_id", "tariff_id", "purchased_at")).alias("_p"))
        .join(acc, "account_id", "inner")
        .filter(F.col("changed_at") < F.col("_end"))
    )
    by_time = Window.partitionBy("account_id").orderBy("changed_at")
    nxt = F.lead("changed_at").over(by_time)
    return points.select(
        F.col("account_id").cast(ID).alias("account_id"),
        F.row_number().over(by_time).cast(IntegerType()).alias("period_number"),
        F.col("_p.tariff_id").cast(ID).alias("tariff_id"),
        F.greatest(F.col("_p.purchased_at"), F.col("_created")).alias("purchased_at"),
        F.col("changed_at").alias("valid_from"),
        F.coalesce(nxt, F.col("_end")).alias("paid_till"),
        F.when(nxt.isNull() & (F.col("_account_status") == "active"), F.lit("active"))
        .otherwise(F.lit("expired"))
        .alias("status"),
    )


def latest_subscription(subscriptions: DataFrame) -> DataFrame:
    """Each account's latest subscription row: greatest ``valid_from``, then ``subscription_id``."""
    latest = subscriptions.groupBy("account_id").agg(
        F.max(F.struct("valid_from", "subscription_id", "tariff_id", "status")).alias("_s")
    )
    return latest.select(
        "account_id",
        F.col("_s.subscription_id").alias("subscription_id"),
        F.col("_s.tariff_id").alias("tariff_id"),
        F.col("_s.status").alias("status"),
        F.col("_s.valid_from").alias("valid_from"),
    )


def latest_tariff_distribution(subscriptions: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Accounts by tariff and status of their latest subscription row."""
    latest = latest_subscription(subscriptions)
    names = bounded_broadcast(tariffs.select("tariff_id", "tariff_name", "monthly_price"))
    return (
        latest.join(names, "tariff_id", "inner")
        .groupBy("tariff_name", "monthly_price", F.col("status").alias("subscription_status"))
        .agg(F.count(F.lit(1)).cast(LongType()).alias("accounts"))
    )


def tariff_migration_matrix(subscriptions: DataFrame) -> DataFrame:
    """Moves between tariffs from one subscription period to the next, per account."""
    rows = subscriptions.distinct().filter(F.col("valid_from") < F.col("paid_till"))
    order = Window.partitionBy("account_id").orderBy("valid_from", "subscription_id")
    moves = rows.select(
        "account_id",
        F.lag("tariff_id").over(order).alias("from_tariff_id"),
        F.col("tariff_id").alias("to_tariff_id"),
        F.row_number().over(order).alias("_position"),
    ).filter(F.col("_position") > 1)
    return moves.groupBy("from_tariff_id", "to_tariff_id").agg(
        F.count(F.lit(1)).cast(LongType()).alias("moves"),
        F.count_distinct("account_id").cast(LongType()).alias("accounts"),
    )


def tariff_in_force_at(subscriptions: DataFrame, instants: DataFrame) -> DataFrame:
    """Tariff in force for each (account_id, at) row of ``instants``.

    Chosen as for payments: any status, latest ``valid_from``, then highest
    ``subscription_id``.  Rows with no covering period are dropped.
    """
    periods = (
        subscriptions.select("subscription_id", "account_id", "tariff_id", "valid_from", "paid_till")
        .distinct()
        .filter(F.col("valid_from") < F.col("paid_till"))
        .withColumnRenamed("account_id", "_s_account")
    )
    joined = instants.join(
        periods,
        (F.col("account_id") == F.col("_s_account"))
        & (F.col("valid_from") <= F.col("at"))
        & (F.col("at") < F.col("paid_till")),
        "inner",
    )
    keys = [c for c in instants.columns]
    best = joined.groupBy(*keys).agg(F.max(F.struct("valid_from", "subscription_id", "tariff_id")).alias("_s"))
    return best.select(*keys, F.col("_s.tariff_id").alias("tariff_id"))
