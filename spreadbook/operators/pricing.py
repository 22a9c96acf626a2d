"""Pricing of payment attempts.

Each attempt gets the tariff in force when it was made, its provider's
monthly tier cost, its merchant's risk surcharge and the four-way fee split:

* client fee = amount x (rate-card rate + risk surcharge)
* provider fee = amount x tier cost rate
* platform fee = amount x (client rate - cost rate)
* merchant net = amount x (1 - client rate)

each rounded half-up to cents from the exact product.  Invalid attempts
keep their rates and get zero money.

Plan shape: the attempts are shuffled once, by ``account_id``, into as many
partitions as their number asks for, so a task's memory doesn't grow with
the table.  Re-delivered copies are dropped there, and a hash join brings
each merchant's subscription periods as one array, latest first, of which
the first that covers the payment counts.  Hot merchants are split over
several salt buckets and only their periods are copied per bucket.  The rate
card and the monthly pricing are small, size-checked and broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadbook.functions.exact import WHOLE
from spreadbook.functions.joins import (
    SALT,
    bounded_broadcast,
    hot_keys,
    partitions_for,
    replicate_for_salts,
    salt_rows,
)
from spreadbook.functions.measures import is_valid
from spreadbook.operators.attempts import conform_payment_attempts, guard
from spreadbook.operators.tiers import monthly_provider_pricing
from spreadbook.sources.schemas import ID, MONEY, RATE

PRICED_COLUMNS = [
    "payment_id",
    "account_id",
    "payment_system_id",
    "tariff_id",
    "volume_tier_id",
    "pricing_month",
    "created_at",
    "amount",
    "status",
    "is_deleted",
    "client_fee_rate",
    "provider_cost_rate",
    "risk_surcharge_rate",
    "platform_margin_rate",
    "client_fee_amount",
    "payment_system_fee_amount",
    "platform_fee_amount",
    "merchant_net_amount",
]

_FACT_VALUES = ["payment_system_id", "created_at", "amount", "status", "is_deleted", "payment_month"]


def period_order(valid_from: Column, subscription_id: Column) -> Column:
    """One exact number that orders periods: latest ``valid_from``, then highest ``subscription_id``.

    It is built from the date and the time of day, so the session's time zone has no part in it.
    """
    seconds = F.unix_date(valid_from.cast("date")).cast(WHOLE) * 86400 + F.hour(valid_from) * 3600 + F.minute(valid_from) * 60
    micros = (seconds * 1_000_000 + F.extract(F.lit("SECOND"), valid_from) * 1_000_000).cast(WHOLE)
    return (micros * F.lit(Decimal(10**20)).cast(WHOLE) + subscription_id.cast(WHOLE)).cast(WHOLE)


def subscription_periods(subscriptions: DataFrame) -> DataFrame:
    """Distinct subscription rows that cover time: ``valid_from < paid_till``.

    Repeated rows share a ``subscription_id`` and are identical, so one is kept.
    """
    return (
        subscriptions.select("subscription_id", "account_id", "tariff_id", "valid_from", "paid_till")
        .distinct()
        .filter(F.col("valid_from") < F.col("paid_till"))
    )


def _period_lookup(
    attempts: DataFrame,
    periods: DataFrame,
    period_fields: list[str],
    *,
    hot_min_rows: int | None,
) -> DataFrame:
    """Distinct attempts with the winning covering period packed in ``_period``.

    ``attempts`` are conformed rows (copies allowed).  ``periods`` carries
    ``account_id``, ``valid_from``, ``paid_till``, ``subscription_id`` and
    ``period_fields``.  The winner is the latest ``valid_from``, then the
    highest ``subscription_id``; ``_period`` is NULL when nothing covers the
    attempt.
    """
    total = attempts.count()
    hot = hot_keys(attempts.select("account_id"), "account_id", total, min_rows=hot_min_rows)
    keys = ["account_id"] if hot is None else ["account_id", SALT]
    n = partitions_for(attempts.sparkSession, total)
    fact = salt_rows(attempts, "account_id", hot, "payment_id").select(*keys, "payment_id", *_FACT_VALUES)
    latest_first = F.sort_array(F.collect_list(F.struct("valid_from", "subscription_id", "paid_till", *period_fields)), asc=False)
    timelines = replicate_for_salts(periods, "account_id", hot).repartition(n, *keys).groupBy(*keys).agg(latest_first.alias("_periods"))
    joined = fact.repartition(n, *keys).distinct().join(timelines.hint("shuffle_hash"), keys, "left")
    covering = F.filter("_periods", lambda p: (p["valid_from"] <= F.col("created_at")) & (F.col("created_at") < p["paid_till"]))
    return joined.withColumn("_period", F.get(covering, F.lit(0))).drop("_periods")


def attach_tariff(attempts: DataFrame, subscriptions: DataFrame, *, hot_min_rows: int | None = None) -> DataFrame:
    """Tariff in force for each distinct payment; fails when a payment has no covering period."""
    conformed = conform_payment_attempts(attempts)
    looked_up = _period_lookup(conformed, subscription_periods(subscriptions), ["tariff_id"], hot_min_rows=hot_min_rows)
    looked_up = guard(looked_up, [(F.col("_period").isNull(), "a payment has no covering subscription period")])
    return looked_up.select(
        "payment_id",
        "account_id",
        "created_at",
        F.col("_period.subscription_id").alias("subscription_id"),
        F.col("_period.tariff_id").alias("tariff_id"),
    )


@dataclass
class PricingResult:
    """Priced payments and the monthly provider pricing they were priced with."""

    payments: DataFrame
    monthly_pricing: DataFrame


def price_payments(
    attempts: DataFrame,
    subscriptions: DataFrame,
    risk_profiles: DataFrame,
    conditions: DataFrame,
    tiers: DataFrame,
    *,
    hot_min_rows: int | None = None,
    gather: Callable[[DataFrame], DataFrame] | None = None,
) -> PricingResult:
    """Price every distinct payment attempt.

    Fails when a payment has no covering subscription period, no risk
    profile or no rate-card cell, or when a client rate is below its
    provider's cost rate.  The monthly pricing is checkpointed (it is small)
    so its size can be checked before it is broadcast.  ``gather`` is as in
    :func:`price_conformed`.
    """
    conformed = conform_payment_attempts(attempts)
    pricing = monthly_provider_pricing(conformed, tiers).checkpoint(eager=True)
    payments = price_conformed(
        conformed, subscriptions, risk_profiles, conditions, pricing, hot_min_rows=hot_min_rows, gather=gather
    )
    return PricingResult(payments=payments, monthly_pricing=pricing)


def price_conformed(
    conformed: DataFrame,
    subscriptions: DataFrame,
    risk_profiles: DataFrame,
    conditions: DataFrame,
    pricing: DataFrame,
    *,
    hot_min_rows: int | None = None,
    gather: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Price conformed attempts (copies allowed) against a given monthly provider pricing.

    ``pricing`` must be small and cheap to count (stored or checkpointed);
    it must hold a row for every provider-month of the attempts.  ``gather``
    may shuffle the payments, with their ``payment_month``, for a later write;
    that comes before rates and money are added, while the rows are short.
    """
    risk = risk_profiles.select(
        "account_id", F.col("risk_surcharge_rate").alias("_risk_rate"), F.lit(True).alias("_has_risk")
    )
    periods = subscription_periods(subscriptions).join(risk, "account_id", "left")
    looked_up = _period_lookup(conformed, periods, ["tariff_id", "_risk_rate", "_has_risk"], hot_min_rows=hot_min_rows)
    if gather is not None:
        period = F.when(F.col("_period").isNotNull(), F.struct("_period.tariff_id", "_period._risk_rate", "_period._has_risk"))
        looked_up = gather(looked_up.withColumn("_period", period))

    card = bounded_broadcast(
        conditions.select(
            F.col("tariff_id").alias("_c_tariff"),
            F.col("payment_system_id").alias("_c_provider"),
            F.col("client_fee_rate").alias("_base_rate"),
        )
    )
    month_cost = bounded_broadcast(
        pricing.select(
            F.col("payment_system_id").alias("_m_provider"),
            F.col("pricing_month").alias("_m_month"),
            "volume_tier_id",
            "provider_cost_rate",
        )
    )
    tariff = F.col("_period.tariff_id")
    joined = looked_up.join(
        card, (tariff == F.col("_c_tariff")) & (F.col("payment_system_id") == F.col("_c_provider")), "left"
    ).join(
        month_cost,
        (F.col("payment_system_id") == F.col("_m_provider")) & (F.col("payment_month") == F.col("_m_month")),
        "left",
    )

    client_rate = (F.col("_base_rate") + F.col("_period._risk_rate")).cast(RATE)
    joined = joined.withColumn("client_fee_rate", client_rate)
    joined = guard(
        joined,
        [
            (F.col("_period").isNull(), "a payment has no covering subscription period"),
            (F.col("_period._has_risk").isNull(), "a payment's merchant has no risk profile"),
            (F.col("_base_rate").isNull(), "a payment has no rate-card cell for its tariff and provider"),
            (F.col("provider_cost_rate").isNull(), "a payment has no monthly provider pricing"),
            (F.col("client_fee_rate") < F.col("provider_cost_rate"), "a client rate is below its provider cost rate"),
        ],
    )

    amount = F.col("amount")
    valid = is_valid()
    cost = F.col("provider_cost_rate")
    client = F.col("client_fee_rate")
    margin = (client - cost).cast(RATE)
    zero = F.lit(0).cast(MONEY)

    def money(x):
        return F.when(valid, F.round(x, 2)).otherwise(zero).cast(MONEY)

    payments = joined.select(
        F.col("payment_id").cast(ID),
        F.col("account_id").cast(ID),
        F.col("payment_system_id").cast(ID),
        tariff.cast(ID).alias("tariff_id"),
        F.col("volume_tier_id").cast(ID),
        F.col("payment_month").alias("pricing_month"),
        "created_at",
        "amount",
        "status",
        "is_deleted",
        client.alias("client_fee_rate"),
        cost.alias("provider_cost_rate"),
        F.col("_period._risk_rate").cast(RATE).alias("risk_surcharge_rate"),
        margin.alias("platform_margin_rate"),
        money(amount * client).alias("client_fee_amount"),
        money(amount * cost).alias("payment_system_fee_amount"),
        money(amount * (client - cost)).alias("platform_fee_amount"),
        money(amount * (F.lit(1) - client)).alias("merchant_net_amount"),
    )
    return payments
