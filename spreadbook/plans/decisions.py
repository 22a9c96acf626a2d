"""Reports that prepare a decision: closing a month, moving volume between providers, changing tariffs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spreadbook.functions.joins import bounded_broadcast
from spreadbook.functions.measures import is_valid, month_of
from spreadbook.operators.attempts import valid_payments
from spreadbook.operators.pricing import period_order, subscription_periods
from spreadbook.operators.tiers import assign_volume_tier
from spreadbook.plans.analysis import tier_floors
from spreadbook.sources.schemas import TOTAL


def month_close_cost_true_up(attempts: DataFrame, arrivals: DataFrame, tiers: DataFrame) -> DataFrame:
    """Each provider-month's volume, tier and cost as known when the month closed, against the final ones.

    A payment arrives with its earliest delivery, or when it was made if no
    delivery was logged.  The month closes at the first instant of the next
    one.  Attempts and arrivals are each reduced to one row per payment, the
    key on which they meet.
    """
    payments = attempts.groupBy("payment_id").agg(
        F.max("payment_system_id").alias("payment_system_id"),
        F.max("created_at").alias("created_at"),
        F.max(F.when(is_valid(), F.col("amount"))).alias("_valid_amount"),
    )
    first = arrivals.groupBy("payment_id").agg(F.min("arrived_at").alias("arrived_at"))
    known = payments.join(first, "payment_id", "left").select(
        "payment_system_id", "created_at", "_valid_amount",
        month_of("created_at").alias("pricing_month"),
        F.coalesce("arrived_at", "created_at").alias("_arrived"),
    )
    late = F.col("_arrived") >= F.add_months("pricing_month", 1).cast("timestamp_ntz")
    amount = F.col("_valid_amount")
    months = known.groupBy("payment_system_id", "pricing_month").agg(
        F.coalesce(F.sum(F.when(~late, amount)), F.lit(0)).cast(TOTAL).alias("volume_at_close"),
        F.count(F.when(late, amount)).cast(LongType()).alias("late_payments"),
        F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL).alias("final_volume"),
        F.greatest(F.max(F.extract(F.lit("DAY"), F.col("_arrived") - F.col("created_at"))), F.lit(0)).cast(LongType())
        .alias("longest_delay_days"),
    )
    final = assign_volume_tier(months, tiers, "final_volume").withColumnsRenamed(
        {"volume_tier_id": "final_tier_id", "provider_cost_rate": "final_cost_rate"})
    both = assign_volume_tier(final, tiers, "volume_at_close").withColumnsRenamed(
        {"volume_tier_id": "tier_at_close_id", "provider_cost_rate": "cost_rate_at_close"})
    at_close = F.round(F.col("volume_at_close") * F.col("cost_rate_at_close"), 2).cast(TOTAL)
    at_last = F.round(F.col("final_volume") * F.col("final_cost_rate"), 2).cast(TOTAL)
    return both.select(
        "payment_system_id", "pricing_month", "volume_at_close", "tier_at_close_id", "cost_rate_at_close",
        at_close.alias("cost_at_close"), "late_payments", "final_volume", "final_tier_id", "final_cost_rate",
        at_last.alias("final_cost"), (at_last - at_close).cast(TOTAL).alias("cost_true_up"), "longest_delay_days",
    )


def plan_tier_moves(pricing: DataFrame, tiers: DataFrame) -> DataFrame:
    """The move of volume that lifts a provider-month into its next tier at the greatest net gain.

    The receiver lacks some volume to its next tier; a donor of the same
    month gives exactly that much.  The gain is what the receiver's own volume
    saves at the next tier's rate, the loss what the donor's remaining volume
    costs more if its tier falls.  Only moves that pay off are kept, the best
    one for each receiver.  The next tier is the one with the next higher floor,
    also where bands overlap.  ``pricing`` has a row per provider and month.
    """
    rates = tiers.groupBy("payment_system_id", F.col("min_monthly_volume").alias("next_tier_floor")).agg(
        F.min_by("provider_cost_rate", "volume_tier_id").alias("_next_rate"))
    months = pricing.select("payment_system_id", "pricing_month", "monthly_volume", "provider_cost_rate")
    receivers = (
        pricing.join(bounded_broadcast(tier_floors(tiers)), "volume_tier_id")
        .join(bounded_broadcast(rates), ["payment_system_id", "next_tier_floor"])
        .select(
            "pricing_month",
            F.col("payment_system_id").alias("_receiver"),
            (F.col("next_tier_floor") - F.col("monthly_volume")).cast(TOTAL).alias("missing_volume"),
            F.round(F.col("monthly_volume") * (F.col("provider_cost_rate") - F.col("_next_rate")), 2).cast(TOTAL)
            .alias("receiver_gain"),
        )
    )
    moves = months.withColumnRenamed("provider_cost_rate", "_rate").join(receivers, "pricing_month").filter(
        (F.col("payment_system_id") != F.col("_receiver")) & (F.col("monthly_volume") >= F.col("missing_volume"))
    ).withColumn("_remaining", (F.col("monthly_volume") - F.col("missing_volume")).cast(TOTAL))
    loss = F.round(F.col("_remaining") * (F.col("provider_cost_rate") - F.col("_rate")), 2).cast(TOTAL)
    rated = assign_volume_tier(moves, tiers, "_remaining").withColumn("donor_loss", loss)
    rated = rated.withColumn("net_gain", (F.col("receiver_gain") - F.col("donor_loss")).cast(TOTAL)).filter("net_gain > 0")
    best = rated.groupBy("pricing_month", "_receiver", "missing_volume", "receiver_gain").agg(
        F.min(F.struct((-F.col("net_gain")).alias("order"), "payment_system_id", "donor_loss", "net_gain")).alias("_best")
    )
    return best.select(
        "pricing_month",
        F.col("_receiver").alias("payment_system_id"),
        F.col("_best.payment_system_id").alias("donor_payment_system_id"),
        "missing_volume", "receiver_gain", "_best.donor_loss", "_best.net_gain",
    )


def recommend_tariffs(attempts: DataFrame, subscriptions: DataFrame, conditions: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Each merchant's cheapest tariff for the payments it made, and the saving against its current one.

    A tariff costs its rates on the merchant's valid payments plus its price
    for each month with one.  Only active tariffs with a rate for every
    provider used are recommended.  The payments are first summed by merchant
    and provider, so the tariffs, a few rows, meet a few rows of each merchant.
    """
    volumes = (
        valid_payments(attempts, ["account_id", "payment_system_id", "created_at", "amount"])
        .groupBy("account_id", "payment_system_id")
        .agg(F.sum("amount").alias("_volume"), F.collect_set(month_of("created_at")).alias("_months"), F.max("created_at").alias("_latest"))
        .groupBy("account_id")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("_months")))).cast(LongType()).alias("_n_months"),
            F.max("_latest").alias("_latest"),
            F.collect_list(F.struct("payment_system_id", "_volume")).alias("_volumes"),
        )
        .select("account_id", "_n_months", "_latest", F.inline("_volumes"))
    )
    rates = conditions.groupBy("payment_system_id").agg(
        F.map_from_entries(F.collect_list(F.struct("tariff_id", "client_fee_rate"))).alias("_rates")
    )
    offers = tariffs.agg(F.collect_list(F.struct(
        "tariff_id", "monthly_price", F.coalesce("is_active", F.lit(True)).alias("is_active")))).scalar()
    offered = volumes.join(bounded_broadcast(rates), "payment_system_id", "left").withColumn("_offers", offers).select(
        "account_id", "_n_months", "_volume", "_latest", "_rates", F.inline("_offers")
    )
    fee = F.col("_volume") * F.try_element_at("_rates", F.col("tariff_id"))
    price = F.col("monthly_price") * F.col("_n_months")
    costs = (
        offered.withColumn("_fee", fee)
        .groupBy("account_id", "tariff_id", "monthly_price", "is_active", "_n_months", "_latest")
        .agg(F.when(F.count_if(F.col("_fee").isNull()) == 0, F.round(F.sum("_fee") + price, 2)).cast(TOTAL).alias("cost"))
    )
    merchants = costs.groupBy("account_id").agg(
        F.max("_latest").alias("_latest"), F.collect_list(F.struct("tariff_id", "cost", "is_active")).alias("_costs")
    )
    periods = subscription_periods(subscriptions)
    in_force = (merchants["account_id"] == periods["account_id"]) & (F.col("valid_from") <= F.col("_latest")) & (
        F.col("_latest") < F.col("paid_till"))
    current = merchants.join(periods, in_force, "left").groupBy(merchants["account_id"]).agg(
        F.max_by("tariff_id", period_order(F.col("valid_from"), F.col("subscription_id"))).alias("current_tariff_id"),
        F.any_value("_costs").alias("_costs"),
    )
    own = F.filter("_costs", lambda t: t["tariff_id"] == F.col("current_tariff_id"))
    eligible = F.filter("_costs", lambda t: t["is_active"] & t["cost"].isNotNull())
    best = F.array_min(F.transform(eligible, lambda t: F.struct(
        t["cost"].alias("cost"),
        (~t["tariff_id"].eqNullSafe(F.col("current_tariff_id"))).alias("changes"),
        t["tariff_id"].alias("tariff_id"),
    )))
    return current.select(
        "account_id", "current_tariff_id", F.get(own, F.lit(0))["cost"].alias("current_cost"), best.alias("_best")
    ).select(
        "account_id", "current_tariff_id", "current_cost",
        F.col("_best.tariff_id").alias("recommended_tariff_id"),
        F.col("_best.cost").alias("recommended_cost"),
        (F.col("current_cost") - F.col("_best.cost")).cast(TOTAL).alias("saving"),
    )
