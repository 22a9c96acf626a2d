"""Provider, tariff, risk and merchant reports over the priced fact.

Each report aggregates the fact first and joins dimensions afterwards.
Reports keyed by merchant attributes (risk level, segment) first reduce the
fact to one row per merchant with map-side partial sums, so the join to the
merchant dimension moves one row per merchant and a merchant holding a
third of all payments causes no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spreadbook.functions.exact import half_up_ratio, pct
from spreadbook.functions.joins import bounded_broadcast
from spreadbook.functions.measures import (
    ACC,
    BASE_FEES,
    COST,
    FEES,
    GMV,
    NET,
    N,
    PCT2,
    PCT3,
    REV,
    RISK,
    finish,
    flag_valid,
    valid_aggs,
)
from spreadbook.sources.schemas import SCORE, TOTAL


def _rate_pct(rate: Column) -> Column:
    """A stored rate as a percentage, half-up to 3 decimals."""
    return F.round(rate * F.lit(100), 3).cast(PCT3)


def _count0(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast(LongType()).alias(name)


PROVIDER_COLUMNS = [
    "successful_payments",
    "transacting_accounts",
    "success_rate_pct",
    "gross_payment_volume",
    "average_payment_amount",
    "total_client_fees",
    "total_provider_cost",
    "platform_transaction_revenue",
    "weighted_client_fee_rate_pct",
    "weighted_provider_cost_rate_pct",
    "weighted_platform_margin_rate_pct",
]


def provider_performance(systems: DataFrame, priced: DataFrame) -> DataFrame:
    """Every provider, idle ones included, with traffic, conversion, money and weighted rates."""
    sums = flag_valid(priced).groupBy("payment_system_id").agg(
        F.count(F.lit(1)).alias("all_attempts"), *valid_aggs(N, ACC, GMV, FEES, COST, REV)
    )
    joined = systems.select(
        "payment_system_id",
        "payment_system_name",
        "provider_type",
        _rate_pct(F.col("base_market_fee_rate")).alias("base_market_fee_rate_pct"),
    ).join(sums, "payment_system_id", "left")
    joined = joined.select(
        "payment_system_id", "payment_system_name", "provider_type", "base_market_fee_rate_pct",
        _count0("all_attempts"), _count0(N), _count0(ACC), GMV, FEES, COST, REV,
    )
    extra = {"success_rate_pct": pct(F.col(N), F.col("all_attempts"), 2, num_scale=0, den_scale=0, result=PCT2)}
    keys = ["payment_system_id", "payment_system_name", "provider_type", "base_market_fee_rate_pct", "all_attempts"]
    return finish(joined, keys, PROVIDER_COLUMNS, extra)


def provider_tier_history(pricing: DataFrame, systems: DataFrame, tiers: DataFrame) -> DataFrame:
    """Month by month: each provider's volume, tier reached, its band, cost and wholesale discount."""
    names = bounded_broadcast(systems.select("payment_system_id", "payment_system_name", "base_market_fee_rate"))
    bands = bounded_broadcast(
        tiers.select("volume_tier_id", "tier_name", "min_monthly_volume", "max_monthly_volume")
    )
    joined = pricing.join(names, "payment_system_id", "inner").join(bands, "volume_tier_id", "inner")
    return joined.select(
        "pricing_month",
        "payment_system_name",
        "monthly_volume",
        "tier_name",
        F.col("min_monthly_volume").alias("tier_min_volume"),
        F.col("max_monthly_volume").alias("tier_max_volume"),
        _rate_pct(F.col("base_market_fee_rate")).alias("market_fee_rate_pct"),
        _rate_pct(F.col("provider_cost_rate")).alias("provider_cost_rate_pct"),
        _rate_pct(F.col("base_market_fee_rate") - F.col("provider_cost_rate")).alias(
            "wholesale_discount_vs_market_pct_points"
        ),
    )


def provider_volume_share(valid: DataFrame, systems: DataFrame) -> DataFrame:
    """Each listed provider's share of valid payment volume.

    ``valid`` holds one row per valid payment.  The per-provider volumes are
    checkpointed (one row per provider) and their total is read back as a
    single value.
    """
    names = bounded_broadcast(systems.select("payment_system_id", "payment_system_name"))
    volumes = (
        valid.groupBy("payment_system_id")
        .agg(F.sum("amount").alias("_gmv"))
        .join(names, "payment_system_id", "inner")
        .checkpoint(eager=True)
    )
    total = volumes.agg(F.sum("_gmv")).first()[0]
    return volumes.select(
        "payment_system_name",
        F.col("_gmv").cast(TOTAL).alias("gross_payment_volume"),
        pct(F.col("_gmv"), F.lit(total).cast(TOTAL), 2, result=PCT2).alias("payment_volume_share_pct"),
    )


def tier_distribution(pricing: DataFrame, systems: DataFrame, tiers: DataFrame) -> DataFrame:
    """Months each provider spent in each tier, with the observed range of monthly volumes."""
    names = bounded_broadcast(systems.select("payment_system_id", "payment_system_name"))
    bands = bounded_broadcast(tiers.select("volume_tier_id", "tier_name"))
    joined = pricing.join(names, "payment_system_id", "inner").join(bands, "volume_tier_id", "inner")
    return joined.groupBy("payment_system_name", "tier_name").agg(
        F.count(F.lit(1)).cast(LongType()).alias("months_in_tier"),
        F.min("monthly_volume").cast(TOTAL).alias("min_monthly_volume"),
        F.max("monthly_volume").cast(TOTAL).alias("max_monthly_volume"),
    )


def _distinct_small(name: str, col: str) -> Column:
    """Distinct count of a low-cardinality id (providers, tariffs) among valid rows.

    The set per group is bounded by the size of that dimension, which keeps
    the aggregate free of the row expansion several exact distinct counts need.
    """
    return F.size(F.collect_set(F.when(F.col("_valid"), F.col(col)))).cast(LongType()).alias(name)


TARIFF_COLUMNS = [
    "successful_payments",
    "transacting_accounts",
    "payment_systems_used",
    "gross_payment_volume",
    "average_payment_amount",
    "total_client_fees",
    "total_provider_cost",
    "platform_transaction_revenue",
    "risk_surcharge_revenue",
    "weighted_base_client_fee_rate_pct",
    "weighted_effective_client_fee_rate_pct",
    "weighted_provider_cost_rate_pct",
    "weighted_platform_margin_rate_pct",
]


def tariff_economics(tariffs: DataFrame, priced: DataFrame) -> DataFrame:
    """Every tariff, idle ones included, with merchants, volume, fees, cost, revenue and rates."""
    sums = flag_valid(priced).groupBy("tariff_id").agg(
        *valid_aggs(N, ACC, GMV, FEES, COST, REV, RISK, BASE_FEES),
        _distinct_small("payment_systems_used", "payment_system_id"),
    )
    joined = tariffs.select("tariff_id", "tariff_name", "monthly_price").join(sums, "tariff_id", "left")
    joined = joined.select(
        "tariff_id", "tariff_name", "monthly_price", _count0(N), _count0(ACC), _count0("payment_systems_used"),
        GMV, FEES, COST, REV, RISK, BASE_FEES,
    )
    return finish(joined, ["tariff_id", "tariff_name", "monthly_price"], TARIFF_COLUMNS)


MATRIX_COLUMNS = [
    "successful_payments",
    "transacting_accounts",
    "gross_payment_volume",
    "weighted_risk_surcharge_rate_pct",
    "weighted_provider_cost_rate_pct",
    "weighted_platform_margin_rate_pct",
    "platform_transaction_revenue",
]


def tariff_provider_matrix(
    conditions: DataFrame, tariffs: DataFrame, systems: DataFrame, priced: DataFrame
) -> DataFrame:
    """Every rate-card cell with its rates, discount from market and payment economics."""
    sums = flag_valid(priced).groupBy("tariff_id", "payment_system_id").agg(*valid_aggs(N, ACC, GMV, COST, REV, RISK))
    card = (
        conditions.select("tariff_id", "payment_system_id", "client_fee_rate")
        .join(bounded_broadcast(tariffs.select("tariff_id", "tariff_name")), "tariff_id", "inner")
        .join(
            bounded_broadcast(systems.select("payment_system_id", "payment_system_name", "base_market_fee_rate")),
            "payment_system_id",
            "inner",
        )
    )
    joined = card.join(sums, ["tariff_id", "payment_system_id"], "left").select(
        "tariff_name",
        "payment_system_name",
        _rate_pct(F.col("client_fee_rate")).alias("base_client_fee_rate_pct"),
        _rate_pct(F.col("base_market_fee_rate") - F.col("client_fee_rate")).alias("discount_from_market_pct_points"),
        _count0(N), _count0(ACC), GMV, COST, REV, RISK,
    )
    keys = ["tariff_name", "payment_system_name", "base_client_fee_rate_pct", "discount_from_market_pct_points"]
    return finish(joined, keys, MATRIX_COLUMNS)


def account_sums(priced: DataFrame, *names: str) -> DataFrame:
    """Per-merchant unrounded sums over valid rows; merchants without a valid payment are absent."""
    flagged = flag_valid(priced).filter(F.col("_valid"))
    return flagged.groupBy("account_id").agg(*valid_aggs(*names))


RISK_PAYMENT_COLUMNS = [
    "gross_payment_volume",
    "average_payment_amount",
    "total_client_fees",
    "total_provider_cost",
    "platform_transaction_revenue",
    "risk_surcharge_revenue",
    "base_margin_revenue",
    "weighted_effective_client_fee_rate_pct",
    "weighted_provider_cost_rate_pct",
    "weighted_platform_margin_rate_pct",
]

LEVEL_ORDER = ["low", "medium", "high"]


def risk_level_economics(risk: DataFrame, priced: DataFrame) -> DataFrame:
    """Per risk level: profile averages and the payment economics of its merchants.

    Payments are summed per merchant before meeting the profiles, then per
    level.  Rows come out ordered low, medium, high.
    """
    profiles = risk.groupBy("risk_level").agg(
        F.count(F.lit(1)).cast(LongType()).alias("accounts_in_profile"),
        F.sum("risk_score").alias("_score"),
        F.sum("chargeback_rate").alias("_chargeback"),
        F.sum("refund_rate").alias("_refund"),
        F.sum("risk_surcharge_rate").alias("_surcharge"),
        F.count("risk_score").alias("_n_score"),
        F.count("chargeback_rate").alias("_n_chargeback"),
        F.count("refund_rate").alias("_n_refund"),
        F.count("risk_surcharge_rate").alias("_n_surcharge"),
    )
    per_account = account_sums(priced, N, GMV, FEES, COST, REV, RISK)
    levels = risk.select("account_id", "risk_level").join(per_account, "account_id", "inner")
    payments = levels.groupBy("risk_level").agg(
        F.count(F.lit(1)).cast(LongType()).alias(ACC),
        F.sum(N).cast(LongType()).alias(N),
        *[F.sum(c).alias(c) for c in (GMV, FEES, COST, REV, RISK)],
    )
    joined = profiles.join(payments, "risk_level", "left")
    extra = {
        "average_risk_score": half_up_ratio(F.col("_score"), F.col("_n_score"), 4, num_scale=4, den_scale=0, result=SCORE),
        "average_chargeback_rate_pct": pct(F.col("_chargeback"), F.col("_n_chargeback"), 3, num_scale=6, den_scale=0, result=PCT3),
        "average_refund_rate_pct": pct(F.col("_refund"), F.col("_n_refund"), 3, num_scale=6, den_scale=0, result=PCT3),
        "configured_risk_surcharge_pct": pct(F.col("_surcharge"), F.col("_n_surcharge"), 3, num_scale=6, den_scale=0, result=PCT3),
        "base_margin_revenue": F.round(F.col(REV) - F.col(RISK), 2).cast(TOTAL),
    }
    columns = [
        "accounts_in_profile", ACC, N, "average_risk_score", "average_chargeback_rate_pct",
        "average_refund_rate_pct", "configured_risk_surcharge_pct", *RISK_PAYMENT_COLUMNS,
    ]
    order = F.when(F.col("risk_level") == "low", 0).when(F.col("risk_level") == "medium", 1).when(
        F.col("risk_level") == "high", 2
    ).otherwise(3)
    return finish(joined.orderBy(order, "risk_level"), ["risk_level"], columns, extra)


CUSTOMER_COLUMNS = [
    "successful_payments",
    "payment_systems_used",
    "tariffs_used",
    "first_payment_at",
    "last_payment_at",
    "gross_payment_volume",
    "average_payment_amount",
    "total_client_fees",
    "total_provider_cost",
    "platform_transaction_revenue",
    "risk_surcharge_revenue",
    "merchant_net_volume",
    "weighted_platform_margin_rate_pct",
]


def customer_payment_summary(priced: DataFrame, accounts: DataFrame, risk: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` merchants by platform revenue (ties to the lowest id) with profile, risk and economics.

    The limit is the feature: a distributed top-k over one row per merchant.
    """
    flagged = flag_valid(priced).filter(F.col("_valid"))
    sums = flagged.groupBy("account_id").agg(
        *valid_aggs(N, GMV, FEES, COST, REV, RISK, NET),
        _distinct_small("payment_systems_used", "payment_system_id"),
        _distinct_small("tariffs_used", "tariff_id"),
        F.min("created_at").alias("first_payment_at"),
        F.max("created_at").alias("last_payment_at"),
    )
    profile = accounts.select(
        "account_id", "email", "region", "business_segment", "company_size", "account_status"
    )
    level = risk.select(
        "account_id",
        "risk_level",
        "risk_score",
        _rate_pct(F.col("chargeback_rate")).alias("chargeback_rate_pct"),
        _rate_pct(F.col("refund_rate")).alias("refund_rate_pct"),
    )
    joined = sums.join(profile, "account_id", "inner").join(level, "account_id", "inner")
    ranked = joined.orderBy(F.col(REV).desc_nulls_last(), F.col("account_id").asc()).limit(top)
    keys = [
        "account_id", "email", "region", "business_segment", "company_size", "account_status",
        "risk_level", "risk_score", "chargeback_rate_pct", "refund_rate_pct",
    ]
    return finish(ranked, keys, CUSTOMER_COLUMNS)


def segment_size_mix(priced: DataFrame, accounts: DataFrame) -> DataFrame:
    """Valid volume, revenue and margin by business segment and company size."""
    per_account = account_sums(priced, N, GMV, REV)
    joined = accounts.select("account_id", "business_segment", "company_size").join(per_account, "account_id", "inner")
    sums = joined.groupBy("business_segment", "company_size").agg(
        F.count(F.lit(1)).cast(LongType()).alias(ACC),
        F.sum(N).cast(LongType()).alias(N),
        F.sum(GMV).alias(GMV),
        F.sum(REV).alias(REV),
    )
    columns = [ACC, N, "gross_payment_volume", "platform_transaction_revenue",
               "weighted_platform_margin_rate_pct", "average_payment_amount"]
    return finish(sums, ["business_segment", "company_size"], columns)


def provider_revenue_ranking(priced: DataFrame) -> DataFrame:
    """Providers by platform revenue with attempted volume (no validity filter)."""
    return (
        priced.groupBy("payment_system_id")
        .agg(
            F.sum("amount").cast(TOTAL).alias("gmv"),
            F.sum("platform_fee_amount").cast(TOTAL).alias("revenue"),
        )
        .orderBy(F.col("revenue").desc(), F.col("payment_system_id"))
    )

