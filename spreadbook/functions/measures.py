"""Shared measures of payment economics.

A payment counts for money KPIs when it is *valid*: its status is exactly
``'succeeded'`` and it is not deleted (a NULL flag means not deleted).
Money measures sum only valid rows, so a group without a valid payment has
counts of 0 and NULL sums.  Weighted rates are ratios of sums, never means
of rates, and every ratio is rounded half-up from exact values.

Reports build their aggregates from :func:`valid_aggs` and finish them
with :func:`finish`, so every report defines a measure the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from spreadbook.functions.exact import half_up, half_up_ratio, pct
from spreadbook.sources.schemas import MONEY, TOTAL

PCT2 = DecimalType(9, 2)
PCT3 = DecimalType(9, 3)
CHANGE2 = DecimalType(12, 2)


def is_valid(status: str = "status", is_deleted: str = "is_deleted") -> Column:
    """Succeeded exactly (case and spaces matter) and not deleted; NULL deletion means false."""
    return (F.col(status) == F.lit("succeeded")) & ~F.coalesce(F.col(is_deleted), F.lit(False))


def month_of(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(c.cast("date"), "month")


def _when_valid(x: Column) -> Column:
    return F.when(F.col("_valid"), x)


# Internal names of the unrounded sums; ``finish`` turns them into report columns.
N = "successful_payments"
ACC = "transacting_accounts"
GMV = "_gmv"
FEES = "_fees"
COST = "_cost"
REV = "_rev"
NET = "_net"
RISK = "_risk"
BASE_FEES = "_base_fees"


def valid_aggs(*names: str) -> list[Column]:
    """Aggregate columns over valid rows of a priced frame flagged with ``_valid``."""
    amount = F.col("amount")
    exprs = {
        N: F.count_if(F.col("_valid")).cast(LongType()),
        ACC: F.count_distinct(_when_valid(F.col("account_id"))).cast(LongType()),
        GMV: F.sum(_when_valid(amount)),
        FEES: F.sum(_when_valid(F.col("client_fee_amount"))),
        COST: F.sum(_when_valid(F.col("payment_system_fee_amount"))),
        REV: F.sum(_when_valid(F.col("platform_fee_amount"))),
        NET: F.sum(_when_valid(F.col("merchant_net_amount"))),
        RISK: F.sum(_when_valid(amount * F.col("risk_surcharge_rate"))),
        BASE_FEES: F.sum(_when_valid(amount * (F.col("client_fee_rate") - F.col("risk_surcharge_rate")))),
    }
    return [exprs[n].alias(n) for n in names]


def flag_valid(priced: DataFrame) -> DataFrame:
    return priced.withColumn("_valid", is_valid())


# Finished report columns, as functions of the unrounded sums.
FINISHERS = {
    "gross_payment_volume": lambda: F.col(GMV).cast(TOTAL),
    "average_payment_amount": lambda: half_up_ratio(F.col(GMV), F.col(N), 2, den_scale=0, result=MONEY),
    "total_client_fees": lambda: F.col(FEES).cast(TOTAL),
    "total_provider_cost": lambda: F.col(COST).cast(TOTAL),
    "platform_transaction_revenue": lambda: F.col(REV).cast(TOTAL),
    "merchant_net_volume": lambda: F.col(NET).cast(TOTAL),
    "risk_surcharge_revenue": lambda: half_up(F.col(RISK), 2, TOTAL),
    "weighted_client_fee_rate_pct": lambda: pct(F.col(FEES), F.col(GMV), 3, result=PCT3),
    "weighted_effective_client_fee_rate_pct": lambda: pct(F.col(FEES), F.col(GMV), 3, result=PCT3),
    "weighted_base_client_fee_rate_pct": lambda: pct(
        F.col(BASE_FEES), F.col(GMV), 3, num_scale=8, result=PCT3
    ),
    "weighted_provider_cost_rate_pct": lambda: pct(F.col(COST), F.col(GMV), 3, result=PCT3),
    "weighted_platform_margin_rate_pct": lambda: pct(F.col(REV), F.col(GMV), 3, result=PCT3),
    "weighted_risk_surcharge_rate_pct": lambda: pct(F.col(RISK), F.col(GMV), 3, num_scale=8, result=PCT3),
}

# Which unrounded sums each finished column needs.
NEEDS = {
    "successful_payments": [N],
    "transacting_accounts": [ACC],
    "gross_payment_volume": [GMV],
    "average_payment_amount": [GMV, N],
    "total_client_fees": [FEES],
    "total_provider_cost": [COST],
    "platform_transaction_revenue": [REV],
    "merchant_net_volume": [NET],
    "risk_surcharge_revenue": [RISK],
    "weighted_client_fee_rate_pct": [FEES, GMV],
    "weighted_effective_client_fee_rate_pct": [FEES, GMV],
    "weighted_base_client_fee_rate_pct": [BASE_FEES, GMV],
    "weighted_provider_cost_rate_pct": [COST, GMV],
    "weighted_platform_margin_rate_pct": [REV, GMV],
    "weighted_risk_surcharge_rate_pct": [RISK, GMV],
}


def sums_for(columns: list[str]) -> list[str]:
    """Unrounded sums needed for the given finished columns, without repeats."""
    out: list[str] = []
    for c in columns:
        for need in NEEDS.get(c, []):
            if need not in out:
                out.append(need)
    return out


def finish(df: DataFrame, keys: list[str], columns: list[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """Select ``keys`` and the finished ``columns`` from a frame of unrounded sums."""
    extra = extra or {}
    out = [F.col(k) for k in keys]
    for c in columns:
        if c in extra:
            out.append(extra[c].alias(c))
        elif c in FINISHERS:
            out.append(FINISHERS[c]().alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def measure_report(priced: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Group valid-row measures by ``keys`` and finish them as ``columns``."""
    aggs = valid_aggs(*sums_for(columns))
    grouped = flag_valid(priced).groupBy(*keys).agg(*aggs)
    return finish(grouped, keys, columns)
