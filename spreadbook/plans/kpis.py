"""Platform KPI reports over the priced payment fact.

Every report aggregates first and joins dimensions afterwards, so the fact
is grouped once with map-side partial sums.  Windows run only over small
aggregates (months, providers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spreadbook.functions.exact import pct
from spreadbook.functions.measures import (
    ACC,
    COST,
    FEES,
    GMV,
    NET,
    N,
    PCT2,
    REV,
    RISK,
    finish,
    flag_valid,
    valid_aggs,
)
from spreadbook.operators.attempts import distinct_attempts
from spreadbook.functions.quantiles import exact_median, round_half_up
from spreadbook.sources.schemas import MONEY, TOTAL

MONTHLY_KPI_COLUMNS = [
    "all_attempts",
    "successful_payments",
    "transacting_accounts",
    "success_rate_pct",
    "gross_payment_volume",
    "average_payment_amount",
    "total_client_fees",
    "total_provider_cost",
    "platform_transaction_revenue",
    "merchant_net_volume",
    "risk_surcharge_revenue",
    "weighted_client_fee_rate_pct",
    "weighted_provider_cost_rate_pct",
    "weighted_platform_margin_rate_pct",
]


def monthly_sums(priced: DataFrame) -> DataFrame:
    """Unrounded monthly sums: one row per month with any attempt."""
    return (
        flag_valid(priced)
        .groupBy(F.col("pricing_month").alias("payment_month"))
        .agg(
            F.count(F.lit(1)).cast(LongType()).alias("all_attempts"),
            *valid_aggs(N, ACC, GMV, FEES, COST, REV, NET, RISK),
        )
    )


def finish_monthly_kpis(sums: DataFrame) -> DataFrame:
    """Rounded monthly KPIs with running totals, from :func:`monthly_sums`."""
    running = Window.orderBy("payment_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    extra = {
        "success_rate_pct": pct(F.col(N), F.col("all_attempts"), 2, num_scale=0, den_scale=0, result=PCT2),
        "cumulative_gross_payment_volume": F.sum(F.coalesce(F.col(GMV), F.lit(0))).over(running).cast(TOTAL),
        "cumulative_platform_revenue": F.sum(F.coalesce(F.col(REV), F.lit(0))).over(running).cast(TOTAL),
    }
    columns = MONTHLY_KPI_COLUMNS + ["cumulative_gross_payment_volume", "cumulative_platform_revenue"]
    return finish(sums, ["payment_month"], columns, extra)


def monthly_payment_kpis(priced: DataFrame) -> DataFrame:
    """Flagship monthly report: attempts, success rate, money, weighted rates and running totals.

    Months without attempts are absent; a month without a valid payment has
    counts of 0 and NULL sums, means and rates.
    """
    return finish_monthly_kpis(monthly_sums(priced))


def payment_status_distribution(attempts: DataFrame) -> DataFrame:
    """Distinct payments by status and deletion flag, with their share of all payments."""
    distinct = distinct_attempts(attempts, ["payment_id", "status", "is_deleted"]).select(
        "status", F.coalesce(F.col("is_deleted"), F.lit(False)).alias("is_deleted")
    )
    counts = distinct.groupBy("status", "is_deleted").agg(F.count(F.lit(1)).cast(LongType()).alias("payment_count"))
    total = F.sum("payment_count").over(Window.partitionBy())
    return counts.select(
        "status",
        "is_deleted",
        "payment_count",
        pct(F.col("payment_count"), total, 2, num_scale=0, den_scale=0, result=PCT2).alias(
            "share_of_all_payments_pct"
        ),
    )


def monthly_status_mix(attempts: DataFrame) -> DataFrame:
    """Monthly share of each status among distinct, non-deleted attempts."""
    kept = (
        distinct_attempts(attempts, ["payment_id", "created_at", "status", "is_deleted"])
        .filter(~F.coalesce(F.col("is_deleted"), F.lit(False)))
        .select(F.trunc(F.col("created_at").cast("date"), "month").alias("payment_month"), "status")
    )
    counts = kept.groupBy("payment_month", "status").agg(F.count(F.lit(1)).cast(LongType()).alias("payment_count"))
    month_total = F.sum("payment_count").over(Window.partitionBy("payment_month"))
    return counts.select(
        "payment_month",
        "status",
        "payment_count",
        pct(F.col("payment_count"), month_total, 2, num_scale=0, den_scale=0, result=PCT2).alias(
            "monthly_status_share_pct"
        ),
    )


HEADLINE_COLUMNS = [
    "successful_payments",
    "transacting_accounts",
    "payment_systems_used",
    "gross_payment_volume",
    "average_payment_amount",
    "median_payment_amount",
    "total_client_fees",
    "total_provider_cost",
    "platform_transaction_revenue",
    "merchant_net_volume",
    "weighted_client_fee_rate_pct",
    "weighted_provider_cost_rate_pct",
    "weighted_platform_margin_rate_pct",
]


def headline_economics(priced: DataFrame, valid_amounts: DataFrame | None = None) -> DataFrame:
    """One-row platform overview, with the exact interpolated median payment.

    The median is found by histogram passes over the valid amounts (see
    :func:`spreadbook.functions.quantiles.exact_median`), so no task ever
    holds all amounts.  ``valid_amounts`` (an ``amount`` column, one row per
    valid payment) may be given to take the median from a cheaper source
    than the priced fact.
    """
    flagged = flag_valid(priced)
    sums = flagged.agg(
        *valid_aggs(N, ACC, GMV, FEES, COST, REV, NET),
        F.size(F.collect_set(F.when(F.col("_valid"), F.col("payment_system_id")))).cast(LongType()).alias(
            "payment_systems_used"
        ),
    )
    if valid_amounts is None:
        valid_amounts = flagged.filter(F.col("_valid")).select("amount")
    median = round_half_up(exact_median(valid_amounts, "amount"), 2)
    extra = {"median_payment_amount": F.lit(median).cast(MONEY)}
    return finish(sums, [], HEADLINE_COLUMNS, extra)


def fee_allocation_totals(priced: DataFrame) -> DataFrame:
    """Client fees against provider cost plus platform revenue, over valid payments."""
    sums = flag_valid(priced).agg(*valid_aggs(FEES, COST, REV))
    split = (F.col(COST) + F.col(REV))
    return sums.select(
        F.col(FEES).cast(TOTAL).alias("total_client_fees"),
        split.cast(TOTAL).alias("provider_cost_plus_platform_revenue"),
        (F.col(FEES) - split).cast(TOTAL).alias("rounding_difference"),
    )
