"""Merchants' main providers, provider eligibility and checkout requests.

A merchant's main provider carries its largest valid volume (ties to the
lowest provider id).  It is found with two map-side-combining aggregates, so
a merchant with a third of all payments costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spreadbook.functions.joins import bounded_broadcast
from spreadbook.functions.quantiles import grouped_quantiles
from spreadbook.operators.attempts import valid_payments
from spreadbook.sources.schemas import TOTAL

HOUR = 3_600_000_000  # in microseconds
REQUEST_STATUSES = ["new", "in_progress", "approved", "rejected"]


def primary_provider(attempts: DataFrame) -> DataFrame:
    """``account_id``, its main ``payment_system_id`` and that provider's valid volume."""
    per_provider = valid_payments(attempts, ["account_id", "payment_system_id", "amount"]).groupBy("account_id", "payment_system_id").agg(
        F.sum("amount").alias("provider_volume")
    )
    best = per_provider.groupBy("account_id").agg(
        F.max(F.struct(F.col("provider_volume"), (-F.col("payment_system_id")).alias("_neg_id"))).alias("_b")
    )
    return best.select(
        "account_id",
        (-F.col("_b._neg_id")).cast(LongType()).alias("payment_system_id"),
        F.col("_b.provider_volume").cast(TOTAL).alias("provider_volume"),
    )


def eligible_providers(accounts: DataFrame, systems: DataFrame, attempts: DataFrame) -> DataFrame:
    """Pairs of account and provider it may request: all providers but its main one.

    The providers come as one array from a scalar subquery and are expanded
    per account, so no account is joined to every provider.
    """
    providers = systems.agg(F.collect_set("payment_system_id")).scalar()
    main = primary_provider(attempts).select("account_id", F.col("payment_system_id").alias("_main"))
    with_main = accounts.select("account_id").join(main, "account_id", "left")
    expanded = with_main.withColumn("_providers", providers).select(
        "account_id", "_main", F.explode("_providers").alias("payment_system_id")
    )
    return expanded.filter(F.col("_main").isNull() | (F.col("payment_system_id") != F.col("_main"))).select(
        "account_id", "payment_system_id"
    )


def ineligible_checkout_requests(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Requests that ask to enable the merchant's main provider."""
    main = primary_provider(attempts)
    joined = requests.join(
        main,
        (requests["account_id"] == main["account_id"])
        & (requests["requested_payment_system_id"] == main["payment_system_id"]),
        "inner",
    )
    return joined.select(
        requests["request_id"],
        requests["account_id"],
        requests["requested_payment_system_id"],
        requests["created_at"],
        requests["status"],
        main["provider_volume"].alias("main_provider_volume"),
    )


def checkout_request_summary(requests: DataFrame, systems: DataFrame) -> DataFrame:
    """Requests and requesting accounts per provider and status, zero pairs included."""
    counts = (
        requests.filter(F.col("status").isin(REQUEST_STATUSES))
        .groupBy(F.col("requested_payment_system_id").alias("payment_system_id"), "status")
        .agg(
            F.count(F.lit(1)).alias("_requests"),
            F.count_distinct("account_id").alias("_accounts"),
        )
    )
    grid = systems.select(
        "payment_system_id",
        "payment_system_name",
        F.explode(F.array(*[F.lit(s) for s in REQUEST_STATUSES])).alias("status"),
    )
    return grid.join(counts, ["payment_system_id", "status"], "left").select(
        "payment_system_id",
        "payment_system_name",
        "status",
        F.coalesce(F.col("_requests"), F.lit(0)).cast(LongType()).alias("request_count"),
        F.coalesce(F.col("_accounts"), F.lit(0)).cast(LongType()).alias("requesting_accounts"),
    )


def provider_enablement_time(systems: DataFrame, requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Requests to enable each provider, how many were approved and the hours that those waited.

    A request that is approved now was enabled by its first approval.
    """
    approvals = changes.filter(F.col("status") == "approved").groupBy("request_id").agg(F.min("changed_at").alias("_enabled_at"))
    seconds = (F.col("_enabled_at") - F.col("created_at")).cast("interval second").cast("decimal(18,6)")
    waits = requests.join(approvals, "request_id", "left").select(
        F.col("requested_payment_system_id").alias("payment_system_id"),
        F.when(F.col("status") == "approved", seconds * 1_000_000).cast("long").alias("_wait"),
    )
    totals = waits.groupBy("payment_system_id").agg(
        F.count(F.lit(1)).alias("_requests"), F.count("_wait").alias("_enabled"), F.max("_wait").alias("_longest"))
    quantiles = grouped_quantiles(waits, "payment_system_id", "_wait", [50, 90], width=HOUR)
    joined = systems.select("payment_system_id", "payment_system_name").join(totals, "payment_system_id", "left").join(
        quantiles, "payment_system_id", "left")
    return joined.select(
        "payment_system_id",
        "payment_system_name",
        F.coalesce("_requests", F.lit(0)).cast(LongType()).alias("request_count"),
        F.coalesce("_enabled", F.lit(0)).cast(LongType()).alias("enabled_count"),
        (F.col("p50") / HOUR).alias("median_hours"),
        (F.col("p90") / HOUR).alias("p90_hours"),
        (F.col("_longest") / HOUR).alias("longest_hours"),
    )


def build_tariff_conditions(conditions: DataFrame, systems: DataFrame) -> DataFrame:
    """Rate card with each cell's discount from its provider's public market rate."""
    market = bounded_broadcast(systems.select("payment_system_id", "base_market_fee_rate"))
    return conditions.join(market, "payment_system_id", "left").select(
        "condition_id",
        "tariff_id",
        "payment_system_id",
        "client_fee_rate",
        (F.col("base_market_fee_rate") - F.col("client_fee_rate")).cast("decimal(7,6)").alias(
            "discount_from_market_rate"
        ),
    )
