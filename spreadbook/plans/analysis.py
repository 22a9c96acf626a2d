"""Analyses of revenue change, tier moves and tariff economics.

Month-on-month analyses compare a month only with the calendar month before
it, and only when both have valid payments.  Their windows run over small
monthly aggregates.  Every change and effect is computed as an exact ratio
of sums and rounded once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spreadbook.functions.exact import WHOLE, half_up_ratio, pct, whole_div
from spreadbook.functions.joins import bounded_broadcast
from spreadbook.functions.measures import (
    ACC,
    CHANGE2,
    COST,
    FEES,
    GMV,
    N,
    PCT2,
    PCT3,
    REV,
    finish,
    flag_valid,
    valid_aggs,
)
from spreadbook.operators.pricing import subscription_periods
from spreadbook.sources.schemas import MONEY, TOTAL


def provider_month_economics(pricing: DataFrame, priced: DataFrame) -> DataFrame:
    """Provider by month: tier, cost rate and the valid payments' economics."""
    sums = flag_valid(priced).groupBy("payment_system_id", "pricing_month").agg(
        *valid_aggs(N, ACC, GMV, FEES, COST, REV)
    )
    joined = pricing.select("payment_system_id", "pricing_month", "volume_tier_id", "provider_cost_rate").join(
        sums, ["payment_system_id", "pricing_month"], "left"
    )
    joined = joined.select(
        "payment_system_id", "pricing_month", "volume_tier_id", "provider_cost_rate",
        F.coalesce(F.col(N), F.lit(0)).cast(LongType()).alias(N),
        F.coalesce(F.col(ACC), F.lit(0)).cast(LongType()).alias(ACC),
        GMV, FEES, COST, REV,
    )
    columns = [N, ACC, "gross_payment_volume", "total_client_fees", "total_provider_cost",
               "platform_transaction_revenue", "weighted_platform_margin_rate_pct"]
    return finish(joined, ["payment_system_id", "pricing_month", "volume_tier_id", "provider_cost_rate"], columns)


def account_month_economics(priced: DataFrame) -> DataFrame:
    """Merchant by month: valid payments, volume, client fees, revenue and tariffs used."""
    valid = flag_valid(priced).filter(F.col("_valid"))
    return valid.groupBy("account_id", F.col("pricing_month").alias("payment_month")).agg(
        F.count(F.lit(1)).cast(LongType()).alias("successful_payments"),
        F.sum("amount").cast(TOTAL).alias("gross_payment_volume"),
        F.sum("client_fee_amount").cast(TOTAL).alias("total_client_fees"),
        F.sum("platform_fee_amount").cast(TOTAL).alias("platform_transaction_revenue"),
        F.size(F.collect_set("tariff_id")).cast(LongType()).alias("tariffs_used"),
    )


def _valid_months(priced: DataFrame) -> DataFrame:
    """Unrounded monthly sums of months with at least one valid payment, with the previous month's."""
    sums = (
        flag_valid(priced)
        .filter(F.col("_valid"))
        .groupBy(F.col("pricing_month").alias("payment_month"))
        .agg(*valid_aggs(N, ACC, GMV, FEES, COST, REV))
    )
    order = Window.orderBy("payment_month")
    prev = {c: F.lag(c).over(order).alias(f"p{c}") for c in (N, ACC, GMV, FEES, COST, REV, "payment_month")}
    framed = sums.select("*", *prev.values())
    return framed.filter(F.col("ppayment_month") == F.add_months(F.col("payment_month"), -1))


def _whole(x: Column, scale: int) -> Column:
    return (x * F.lit(10**scale)).cast(WHOLE)


def _change_pct(now: Column, before: Column, scale: int) -> Column:
    """100 x (now / before - 1), half-up to 2 decimals; NULL when ``before`` is 0."""
    return pct(_whole(now, scale) - _whole(before, scale), _whole(before, scale), 2, num_scale=0, den_scale=0,
               result=CHANGE2)


def _ratio_change_pct(a1: Column, b1: Column, a0: Column, b0: Column) -> Column:
    """100 x ((a1 / b1) / (a0 / b0) - 1) from whole-number inputs."""
    num = (a1 * b0).cast(WHOLE) - (a0 * b1).cast(WHOLE)
    den = (b1 * a0).cast(WHOLE)
    return F.when((b1 != 0) & (b0 != 0), pct(num, den, 2, num_scale=0, den_scale=0, result=CHANGE2))


def _rate_change_pp(x1: Column, g1: Column, x0: Column, g0: Column) -> Column:
    """100 x (x1 / g1 - x0 / g0), half-up to 3 decimals, from money sums."""
    a1, b1, a0, b0 = (_whole(c, 2) for c in (x1, g1, x0, g0))
    num = (a1 * b0).cast(WHOLE) - (a0 * b1).cast(WHOLE)
    den = (b1 * b0).cast(WHOLE)
    return pct(num, den, 3, num_scale=0, den_scale=0, result=PCT3)


def monthly_driver_tree(priced: DataFrame) -> DataFrame:
    """Month-on-month change of revenue and its drivers, from unrounded monthly sums."""
    m = _valid_months(priced)
    c = F.col
    gmv1, gmv0 = _whole(c(GMV), 2), _whole(c(f"p{GMV}"), 2)
    n1, n0 = c(N).cast(WHOLE), c(f"p{N}").cast(WHOLE)
    acc1, acc0 = c(ACC).cast(WHOLE), c(f"p{ACC}").cast(WHOLE)
    return m.select(
        "payment_month",
        _change_pct(c(REV), c(f"p{REV}"), 2).alias("revenue_change_pct"),
        _change_pct(c(GMV), c(f"p{GMV}"), 2).alias("gmv_change_pct"),
        _change_pct(c(ACC), c(f"p{ACC}"), 0).alias("active_accounts_change_pct"),
        _ratio_change_pct(n1, acc1, n0, acc0).alias("payments_per_account_change_pct"),
        _ratio_change_pct(gmv1, n1, gmv0, n0).alias("average_payment_change_pct"),
        _rate_change_pp(c(REV), c(GMV), c(f"p{REV}"), c(f"p{GMV}")).alias("margin_change_pp"),
        _rate_change_pp(c(FEES), c(GMV), c(f"p{FEES}"), c(f"p{GMV}")).alias("client_rate_change_pp"),
        _rate_change_pp(c(COST), c(GMV), c(f"p{COST}"), c(f"p{GMV}")).alias("provider_rate_change_pp"),
    )


def revenue_bridge(priced: DataFrame) -> DataFrame:
    """Each month's revenue change split into a volume effect and a margin effect.

    With margin m = REV / GMV: volume effect = (GMV1 - GMV0) x m0 and margin
    effect = GMV1 x (m1 - m0); before rounding they sum to the change.
    """
    m = _valid_months(priced)
    c = F.col
    r1, r0, g1, g0 = (_whole(c(x), 2) for x in (REV, f"p{REV}", GMV, f"p{GMV}"))
    change = r1 - r0
    volume_num = ((g1 - g0) * r0).cast(WHOLE)
    margin_num = (r1 * g0).cast(WHOLE) - (g1 * r0).cast(WHOLE)
    share_den = (g0 * change).cast(WHOLE)
    return m.select(
        "payment_month",
        c(f"p{REV}").cast(TOTAL).alias("revenue_before"),
        c(REV).cast(TOTAL).alias("revenue_after"),
        (c(REV) - c(f"p{REV}")).cast(TOTAL).alias("revenue_change"),
        pct(change, r0, 2, num_scale=0, den_scale=0, result=CHANGE2).alias("revenue_change_pct"),
        half_up_ratio(volume_num, g0 * F.lit(100), 2, num_scale=0, den_scale=0, result=TOTAL).alias("volume_effect"),
        half_up_ratio(margin_num, g0 * F.lit(100), 2, num_scale=0, den_scale=0, result=TOTAL).alias("margin_effect"),
        pct(volume_num, share_den, 2, num_scale=0, den_scale=0, result=CHANGE2).alias("volume_effect_share_pct"),
        pct(margin_num, share_den, 2, num_scale=0, den_scale=0, result=CHANGE2).alias("margin_effect_share_pct"),
    )


def tier_transitions(pricing: DataFrame, tiers: DataFrame, systems: DataFrame) -> DataFrame:
    """Provider-months whose tier changed from the previous calendar month."""
    bands = bounded_broadcast(tiers.select("volume_tier_id", "tier_name", "min_monthly_volume"))
    names = bounded_broadcast(systems.select("payment_system_id", "payment_system_name"))
    rows = pricing.join(bands, "volume_tier_id", "inner")
    order = Window.partitionBy("payment_system_id").orderBy("pricing_month")
    prev = rows.select(
        "*",
        *[F.lag(x).over(order).alias(f"_prev_{x}") for x in
          ("pricing_month", "volume_tier_id", "tier_name", "provider_cost_rate", "monthly_volume", "min_monthly_volume")],
    )
    moved = prev.filter(
        (F.col("_prev_pricing_month") == F.add_months(F.col("pricing_month"), -1))
        & (F.col("_prev_volume_tier_id") != F.col("volume_tier_id"))
    )
    return moved.join(names, "payment_system_id", "inner").select(
        "payment_system_name",
        "pricing_month",
        F.col("_prev_tier_name").alias("previous_tier_name"),
        "tier_name",
        F.col("_prev_provider_cost_rate").alias("previous_cost_rate"),
        "provider_cost_rate",
        F.col("_prev_monthly_volume").alias("previous_volume"),
        "monthly_volume",
        F.when(F.col("min_monthly_volume") > F.col("_prev_min_monthly_volume"), F.lit("up"))
        .otherwise(F.lit("down"))
        .alias("direction"),
    )


def tier_floors(tiers: DataFrame) -> DataFrame:
    """Per tier: its floor (``_floor``) and the next higher floor of its provider (NULL in the top tier)."""
    floors = tiers.select("payment_system_id", "min_monthly_volume").distinct()
    next_floor = floors.select(
        "payment_system_id",
        "min_monthly_volume",
        F.lead("min_monthly_volume").over(Window.partitionBy("payment_system_id").orderBy("min_monthly_volume")).alias(
            "next_tier_floor"
        ),
    )
    return tiers.select("volume_tier_id", F.col("min_monthly_volume").alias("_floor"), "payment_system_id").join(
        next_floor.withColumnRenamed("min_monthly_volume", "_floor"), ["payment_system_id", "_floor"], "inner"
    ).drop("payment_system_id")


def tier_threshold_proximity(pricing: DataFrame, tiers: DataFrame, within: str = "0.05") -> DataFrame:
    """Volume missing to the next tier and cushion above the current floor, per provider-month."""
    joined = pricing.join(bounded_broadcast(tier_floors(tiers)), "volume_tier_id", "inner")
    share = F.lit(within).cast("decimal(9,6)")
    to_next = (F.col("next_tier_floor") - F.col("monthly_volume")).cast(TOTAL)
    cushion = (F.col("monthly_volume") - F.col("_floor")).cast(TOTAL)
    return joined.select(
        "payment_system_id",
        "pricing_month",
        "monthly_volume",
        "volume_tier_id",
        F.col("next_tier_floor").cast(MONEY).alias("next_tier_floor"),
        to_next.alias("volume_to_next_tier"),
        cushion.alias("cushion_above_floor"),
        F.coalesce(to_next <= share * F.col("next_tier_floor"), F.lit(False)).alias("near_next_tier"),
        F.coalesce((F.col("_floor") > 0) & (cushion < share * F.col("_floor")), F.lit(False)).alias("near_lower_tier"),
    )


def tariff_break_even(conditions: DataFrame, tariffs: DataFrame, systems: DataFrame) -> DataFrame:
    """Monthly volume at which a tariff's rate saving with a provider pays for its price."""
    card = conditions.join(bounded_broadcast(tariffs.select("tariff_id", "tariff_name", "monthly_price")), "tariff_id").join(
        bounded_broadcast(systems.select("payment_system_id", "payment_system_name", "base_market_fee_rate")),
        "payment_system_id",
    )
    saving = (F.col("base_market_fee_rate") - F.col("client_fee_rate")).cast("decimal(7,6)")
    return card.select(
        "tariff_name",
        "payment_system_name",
        "monthly_price",
        saving.alias("rate_saving"),
        F.when(
            saving > 0,
            half_up_ratio(F.col("monthly_price"), saving, 2, num_scale=2, den_scale=6, result=TOTAL),
        ).alias("break_even_monthly_gmv"),
    )


def paid_tariff_payback(priced: DataFrame, tariffs: DataFrame, conditions: DataFrame, systems: DataFrame) -> DataFrame:
    """Merchant-months on a paid tariff and whether the fee saving covered the price."""
    paid = bounded_broadcast(tariffs.filter(F.col("monthly_price") > 0).select("tariff_id", "monthly_price"))
    card = bounded_broadcast(
        conditions.join(bounded_broadcast(systems.select("payment_system_id", "base_market_fee_rate")), "payment_system_id")
        .select("tariff_id", "payment_system_id",
                (F.col("base_market_fee_rate") - F.col("client_fee_rate")).alias("_saving_rate"))
    )
    valid = flag_valid(priced).filter(F.col("_valid")).join(paid, "tariff_id", "inner").join(
        card, ["tariff_id", "payment_system_id"], "left"
    )
    sums = valid.groupBy("account_id", F.col("pricing_month").alias("payment_month"), "tariff_id", "monthly_price").agg(
        F.sum("amount").alias("_gmv"), F.sum(F.col("amount") * F.col("_saving_rate")).alias("_saving")
    )
    fee_saving = F.round(F.col("_saving"), 2).cast(TOTAL)
    return sums.select(
        "account_id",
        "payment_month",
        "tariff_id",
        F.col("_gmv").cast(TOTAL).alias("gross_payment_volume"),
        fee_saving.alias("fee_saving"),
        "monthly_price",
        (fee_saving >= F.col("monthly_price")).alias("covers_price"),
    )


def graduated_provider_pricing(pricing: DataFrame, tiers: DataFrame) -> DataFrame:
    """Whole-volume tier cost against a graduated cost that rates each band's share of volume."""
    bands = bounded_broadcast(
        tiers.select(
            F.col("payment_system_id").alias("_ps"),
            F.col("min_monthly_volume").alias("_min"),
            F.col("max_monthly_volume").alias("_max"),
            F.col("provider_cost_rate").alias("_rate"),
        )
    )
    v = F.col("monthly_volume")
    in_band = F.greatest(F.least(v, F.coalesce(F.col("_max"), v)) - F.col("_min"), F.lit(0))
    joined = pricing.join(bands, pricing["payment_system_id"] == F.col("_ps"), "left")
    sums = joined.groupBy("payment_system_id", "pricing_month", "monthly_volume", "provider_cost_rate").agg(
        F.sum(F.col("_rate") * in_band).alias("_graduated")
    )
    whole_cost = F.round(v * F.col("provider_cost_rate"), 2).cast(TOTAL)
    graduated = F.round(F.col("_graduated"), 2).cast(TOTAL)
    return sums.select(
        "payment_system_id",
        "pricing_month",
        "monthly_volume",
        whole_cost.alias("whole_volume_cost"),
        graduated.alias("graduated_cost"),
        (graduated - whole_cost).cast(TOTAL).alias("cost_difference"),
    )


SPAN_START = dt.date(2022, 1, 1)
SPAN_END = dt.date(2026, 6, 1)


def billed_subscriptions(
    subscriptions: DataFrame, tariffs: DataFrame, accounts: DataFrame, first_month: dt.date, last_month: dt.date
) -> DataFrame:
    """The ``monthly_price`` that each account is billed for each month of the span.

    An account pays the full price of the tariff in force at the first
    instant of the month, chosen as for payments (any status, latest
    ``valid_from``, then highest ``subscription_id``).  Each account's periods
    come as one array, latest first, in which each month start finds the first
    that covers it, so a task holds a row for each account and not for each
    of its months.
    """
    periods = subscription_periods(subscriptions).join(accounts.select("account_id").distinct(), "account_id", "left_semi")
    latest_first = F.sort_array(F.collect_list(F.struct("valid_from", "subscription_id", "paid_till", "tariff_id")), asc=False)
    months = F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))
    monthly = periods.groupBy("account_id").agg(latest_first.alias("_periods")).select(
        "account_id", "_periods", F.explode(months).alias("payment_month"))
    start = F.col("payment_month").cast("timestamp_ntz")
    covering = F.filter("_periods", lambda p: (p["valid_from"] <= start) & (start < p["paid_till"]))
    in_force = monthly.select("account_id", "payment_month", F.get(covering, F.lit(0))["tariff_id"].alias("tariff_id"))
    return in_force.join(bounded_broadcast(tariffs.select("tariff_id", "monthly_price")), "tariff_id", "inner")


def total_platform_revenue(
    priced: DataFrame,
    subscriptions: DataFrame,
    tariffs: DataFrame,
    accounts: DataFrame,
    first_month: dt.date = SPAN_START,
    last_month: dt.date = SPAN_END,
) -> DataFrame:
    """Monthly transaction revenue plus subscription fees of the tariffs in force."""
    billed = billed_subscriptions(subscriptions, tariffs, accounts, first_month, last_month)
    subscription = billed.groupBy("payment_month").agg(
        F.sum("monthly_price").alias("_subs"),
        F.count_if(F.col("monthly_price") > 0).cast(LongType()).alias("billed_accounts"),
    )
    transaction = (
        flag_valid(priced)
        .filter(F.col("_valid"))
        .groupBy(F.col("pricing_month").alias("payment_month"))
        .agg(F.sum("platform_fee_amount").alias("_rev"))
    )
    months = F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))
    calendar = accounts.sparkSession.range(1).select(F.explode(months).alias("payment_month"))
    joined = calendar.join(transaction, "payment_month", "left").join(subscription, "payment_month", "left")
    rev = F.coalesce(F.col("_rev"), F.lit(0)).cast(TOTAL)
    subs = F.coalesce(F.col("_subs"), F.lit(0)).cast(TOTAL)
    return joined.select(
        "payment_month",
        rev.alias("transaction_revenue"),
        subs.alias("subscription_revenue"),
        F.coalesce(F.col("billed_accounts"), F.lit(0)).cast(LongType()).alias("billed_accounts"),
        (rev + subs).cast(TOTAL).alias("total_revenue"),
    )


def merchant_profitability(
    priced: DataFrame,
    subscriptions: DataFrame,
    tariffs: DataFrame,
    accounts: DataFrame,
    risk_profiles: DataFrame,
    first_month: dt.date = SPAN_START,
    last_month: dt.date = SPAN_END,
) -> DataFrame:
    """What each merchant leaves the platform: fees earned, less the chargebacks its risk profile predicts.

    Every account has a row, with 0.00 for what it lacks.  Payments and
    subscription fees are reduced to one row per account before they meet.
    """
    earned = flag_valid(priced).filter("_valid").groupBy("account_id").agg(
        F.sum("amount").alias("_gmv"), F.sum("platform_fee_amount").alias("_rev")
    )
    billed = billed_subscriptions(subscriptions, tariffs, accounts, first_month, last_month).groupBy("account_id").agg(
        F.sum("monthly_price").alias("_subs")
    )
    risk = risk_profiles.select("account_id", "chargeback_rate")
    joined = accounts.select("account_id")
    for part in (earned, billed, risk):
        joined = joined.join(part, "account_id", "left")
    zero = F.lit(0)
    sums = joined.select(
        "account_id",
        F.coalesce("_gmv", zero).cast(TOTAL).alias("gross_payment_volume"),
        F.coalesce("_rev", zero).cast(TOTAL).alias("transaction_revenue"),
        F.coalesce("_subs", zero).cast(TOTAL).alias("subscription_revenue"),
        F.coalesce(F.round(F.col("_gmv") * F.col("chargeback_rate"), 2), zero).cast(TOTAL).alias("expected_chargeback_loss"),
    )
    left = F.col("transaction_revenue") + F.col("subscription_revenue") - F.col("expected_chargeback_loss")
    return sums.withColumn("contribution", left.cast(TOTAL))


def approx_payment_amount_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid amounts per provider and month.

    ``percentile_approx`` keeps a mergeable sketch per group; with the given
    accuracy its rank error is at most n / accuracy, and it returns amounts
    that occur in the group.
    """
    sums = valid.groupBy(
        "payment_system_id", F.trunc(F.col("created_at").cast("date"), "month").alias("payment_month")
    ).agg(
        F.count(F.lit(1)).cast(LongType()).alias("valid_payments"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return sums.select(
        "payment_system_id",
        "payment_month",
        "valid_payments",
        F.col("_q")[0].cast(MONEY).alias("p50_amount"),
        F.col("_q")[1].cast(MONEY).alias("p90_amount"),
        F.col("_q")[2].cast(MONEY).alias("p99_amount"),
    )


def approx_transacting_accounts_by_month(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact valid payments and an approximate distinct merchant count per month (HyperLogLog++)."""
    sums = valid.groupBy(F.trunc(F.col("created_at").cast("date"), "month").alias("payment_month")).agg(
        F.count(F.lit(1)).cast(LongType()).alias("successful_payments"),
        F.approx_count_distinct("account_id", rsd).alias("_approx"),
    )
    return sums.select(
        "payment_month",
        "successful_payments",
        F.greatest(F.col("_approx"), F.lit(1)).cast(LongType()).alias("approx_transacting_accounts"),
    )


def merchant_cohort_retention(valid: DataFrame, accounts: DataFrame) -> DataFrame:
    """Merchants of each creation-month cohort with a valid payment ``months_since_creation`` months later.

    ``valid`` holds one row per valid payment.  The fact is first reduced to
    distinct (merchant, month) pairs with a map-side-combining aggregate, so
    the join to the merchant dimension moves one row per active merchant-month.
    Payments before a merchant's creation month are not counted.  Every month up
    to the last one with a payment has a row, also when no merchant paid.
    """
    active = valid.select(
        "account_id", F.trunc(F.col("created_at").cast("date"), "month").alias("payment_month")
    ).distinct()
    cohorts = accounts.select("account_id", F.trunc(F.col("created_at").cast("date"), "month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("_size"))
    since = (
        (F.year("payment_month") - F.year("cohort_month")) * 12 + F.month("payment_month") - F.month("cohort_month")
    )
    counts = (
        active.join(cohorts, "account_id", "inner")
        .select("cohort_month", since.alias("months_since_creation"))
        .filter(F.col("months_since_creation") >= 0)
        .groupBy("cohort_month", "months_since_creation")
        .agg(F.count(F.lit(1)).cast(LongType()).alias("active_accounts"))
    )
    last = active.agg(F.max("payment_month")).scalar()
    ages = sizes.withColumn("_last", last).filter(F.col("cohort_month") <= F.col("_last")).select(
        "cohort_month", "_size",
        F.explode(F.sequence(F.lit(0), F.months_between("_last", "cohort_month").cast("int"))).alias("months_since_creation"),
    )
    paying = F.coalesce("active_accounts", F.lit(0)).cast(LongType())
    return ages.join(counts, ["cohort_month", "months_since_creation"], "left").select(
        "cohort_month",
        "months_since_creation",
        F.col("_size").cast(LongType()).alias("cohort_accounts"),
        paying.alias("active_accounts"),
        pct(paying, F.col("_size"), 2, num_scale=0, den_scale=0, result=PCT2).alias("retention_pct"),
    )


def provider_routing_savings(priced: DataFrame, pricing: DataFrame) -> DataFrame:
    """Each month's provider cost against routing all valid volume at that month's cheapest cost rate.

    The cheapest rate is the lowest tier cost any provider reached that
    month; moving volume would also move tiers, so this is a first-order
    estimate of the value of routing, not a repricing.
    """
    sums = (
        flag_valid(priced)
        .filter(F.col("_valid"))
        .groupBy(F.col("pricing_month").alias("payment_month"))
        .agg(F.sum("amount").alias("_gmv"), F.sum("payment_system_fee_amount").alias("_cost"))
    )
    cheapest = pricing.groupBy(F.col("pricing_month").alias("payment_month")).agg(
        F.min("provider_cost_rate").alias("cheapest_cost_rate")
    )
    joined = sums.join(cheapest, "payment_month", "inner")
    routed = F.round(F.col("_gmv") * F.col("cheapest_cost_rate"), 2).cast(TOTAL)
    return joined.select(
        "payment_month",
        F.col("_gmv").cast(TOTAL).alias("gross_payment_volume"),
        F.col("_cost").cast(TOTAL).alias("actual_provider_cost"),
        "cheapest_cost_rate",
        routed.alias("routed_provider_cost"),
        (F.col("_cost").cast(TOTAL) - routed).cast(TOTAL).alias("potential_saving"),
    )


def churned_merchant_revenue_loss(priced: DataFrame, accounts: DataFrame, trailing_months: int = 3) -> DataFrame:
    """Per month: merchants that closed that month and the valid volume and revenue they brought before.

    The trailing window is the ``trailing_months`` calendar months before the
    closing month.  ``monthly_revenue_at_risk`` is the window's platform
    revenue per month, half-up to cents.  The fact is reduced to one row per
    merchant and month before it meets the (closed) merchants.
    """
    per_month = (
        flag_valid(priced)
        .filter(F.col("_valid"))
        .groupBy("account_id", F.col("pricing_month").alias("payment_month"))
        .agg(F.sum("amount").alias("_gmv"), F.sum("platform_fee_amount").alias("_rev"))
    )
    closed = accounts.filter(F.col("closed_at").isNotNull()).select(
        "account_id", F.trunc(F.col("closed_at").cast("date"), "month").alias("churn_month")
    )
    in_window = (F.col("payment_month") >= F.add_months(F.col("churn_month"), -trailing_months)) & (
        F.col("payment_month") < F.col("churn_month")
    )
    trailing = closed.join(per_month, "account_id", "left").withColumn(
        "_gmv", F.when(in_window, F.col("_gmv"))
    ).withColumn("_rev", F.when(in_window, F.col("_rev")))
    sums = trailing.groupBy("churn_month").agg(
        F.count_distinct("account_id").cast(LongType()).alias("churned_accounts"),
        F.coalesce(F.sum("_gmv"), F.lit(0)).alias("_gmv"),
        F.coalesce(F.sum("_rev"), F.lit(0)).alias("_rev"),
    )
    return sums.select(
        "churn_month",
        "churned_accounts",
        F.col("_gmv").cast(TOTAL).alias("trailing_gross_payment_volume"),
        F.col("_rev").cast(TOTAL).alias("trailing_platform_revenue"),
        half_up_ratio(F.col("_rev"), F.lit(trailing_months), 2, den_scale=0, result=TOTAL).alias(
            "monthly_revenue_at_risk"
        ),
    )


def tier_headroom_forecast(pricing: DataFrame, tiers: DataFrame, trailing_months: int = 3) -> DataFrame:
    """Months a provider needs, at its recent average monthly volume change, to reach its next tier floor.

    For each provider-month that also has a row ``trailing_months`` calendar
    months earlier, the change is (volume now - volume then) / trailing
    months.  With a positive change and a next tier, ``months_to_next_tier``
    is the whole number of months, rounded up, until the floor is reached at
    that pace (0 when it is already reached); otherwise NULL.  All on exact
    integer cents.
    """
    earlier = pricing.select(
        "payment_system_id",
        F.add_months(F.col("pricing_month"), trailing_months).alias("pricing_month"),
        F.col("monthly_volume").alias("_before"),
    )
    joined = pricing.join(earlier, ["payment_system_id", "pricing_month"], "inner").join(
        bounded_broadcast(tier_floors(tiers)), "volume_tier_id", "inner"
    )
    delta = ((F.col("monthly_volume") - F.col("_before")) * F.lit(100)).cast(WHOLE)
    need = ((F.col("next_tier_floor") - F.col("monthly_volume")) * F.lit(100)).cast(WHOLE)
    scaled_need = (need * F.lit(trailing_months)).cast(WHOLE)
    months = F.when(
        F.col("next_tier_floor").isNotNull() & (delta > 0),
        F.when(need <= 0, F.lit(0).cast(WHOLE)).otherwise(whole_div((scaled_need + delta - 1).cast(WHOLE), delta)),
    )
    return joined.select(
        "payment_system_id",
        "pricing_month",
        "monthly_volume",
        F.col("_before").alias("volume_before"),
        half_up_ratio(F.col("monthly_volume") - F.col("_before"), F.lit(trailing_months), 2, den_scale=0,
                      result=TOTAL).alias("average_monthly_change"),
        F.col("next_tier_floor").cast(MONEY).alias("next_tier_floor"),
        months.cast(LongType()).alias("months_to_next_tier"),
    )
