"""Provider volume tiers and monthly provider pricing.

A provider's cost rate for a month is set by the tier its *total* valid
volume across all merchants reaches that month, and that rate prices the
whole month's volume.  The monthly volume is a small aggregate (providers
by months), computed with map-side partial sums, checked for size and then
broadcast back to the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spreadbook.functions.joins import bounded_broadcast, partitions_for
from spreadbook.functions.measures import is_valid, month_of
from spreadbook.operators.attempts import guard
from spreadbook.sources.schemas import ID, MONEY, RATE, TOTAL


def monthly_volumes(attempts: DataFrame) -> DataFrame:
    """Valid volume per provider and month, each payment counted once; 0.00 when none is valid.

    One row per provider-month with at least one attempt.  Copies are found in
    as many partitions as the attempts ask for, so a task's memory stays the same.
    """
    per_payment = (
        attempts.select(
            "payment_system_id",
            month_of("created_at").alias("pricing_month"),
            "payment_id",
            F.when(is_valid(), F.col("amount")).alias("_valid_amount"),
        )
        .repartition(partitions_for(attempts.sparkSession, attempts.count()), "payment_id")
        .groupBy("payment_system_id", "pricing_month", "payment_id")
        .agg(F.max("_valid_amount").alias("_valid_amount"))
    )
    return per_payment.groupBy("payment_system_id", "pricing_month").agg(
        F.coalesce(F.sum("_valid_amount"), F.lit(0)).cast(TOTAL).alias("monthly_volume"),
        F.count("_valid_amount").cast(LongType()).alias("valid_payments"),
    )


def assign_volume_tier(volumes: DataFrame, tiers: DataFrame, volume_col: str = "monthly_volume") -> DataFrame:
    """Attach the provider's band with ``min <= volume < max`` (NULL max is open).

    Where bands overlap the lowest minimum wins (then the lowest id).  A row
    that falls in no band fails the job.
    """
    bands = bounded_broadcast(
        tiers.select(
            F.col("payment_system_id").alias("_tier_provider"),
            "volume_tier_id",
            "min_monthly_volume",
            "max_monthly_volume",
            "provider_cost_rate",
        )
    )
    volume = F.col(volume_col)
    matched = volumes.join(
        bands,
        (F.col("payment_system_id") == F.col("_tier_provider"))
        & (F.col("min_monthly_volume") <= volume)
        & (F.col("max_monthly_volume").isNull() | (volume < F.col("max_monthly_volume"))),
        "left",
    )
    keys = [c for c in volumes.columns]
    best = F.min(
        F.when(
            F.col("volume_tier_id").isNotNull(),
            F.struct("min_monthly_volume", "volume_tier_id", "provider_cost_rate"),
        )
    ).alias("_tier")
    picked = matched.groupBy(*keys).agg(best)
    picked = guard(picked, [(F.col("_tier").isNull(), "a provider-month falls in no volume tier")])
    return picked.select(
        *keys,
        F.col("_tier.volume_tier_id").cast(ID).alias("volume_tier_id"),
        F.col("_tier.provider_cost_rate").cast(RATE).alias("provider_cost_rate"),
    )


def monthly_provider_pricing(attempts: DataFrame, tiers: DataFrame) -> DataFrame:
    """Monthly provider pricing: volume, tier reached and the cost rate it sets.

    ``monthly_pricing_id`` numbers rows from 1 by provider, then month; the
    numbering runs over the small aggregate only.
    """
    priced = assign_volume_tier(monthly_volumes(attempts), tiers)
    order = Window.orderBy("payment_system_id", "pricing_month")
    return priced.select(
        F.row_number().over(order).cast(LongType()).alias("monthly_pricing_id"),
        "payment_system_id",
        "pricing_month",
        "monthly_volume",
        "volume_tier_id",
        "provider_cost_rate",
    )


def build_volume_tiers(bands: DataFrame, provider_costs: DataFrame) -> DataFrame:
    """Provider volume-tier table from volume bands and a provider-by-band cost matrix.

    ``bands``: ``tier_name``, ``min_monthly_volume``, ``max_monthly_volume``.
    ``provider_costs``: ``payment_system_id`` and one rate column per tier
    name.  Ids run from 1 in provider, band-floor order.
    """
    tier_names = [c for c in provider_costs.columns if c != "payment_system_id"]
    long_costs = provider_costs.unpivot(
        ["payment_system_id"], tier_names, "tier_name", "provider_cost_rate"
    )
    joined = long_costs.join(bounded_broadcast(bands), "tier_name", "inner")
    order = Window.orderBy("payment_system_id", "min_monthly_volume", "tier_name")
    return joined.select(
        F.row_number().over(order).cast(ID).alias("volume_tier_id"),
        F.col("payment_system_id").cast(ID).alias("payment_system_id"),
        "tier_name",
        F.col("min_monthly_volume").cast(MONEY).alias("min_monthly_volume"),
        F.col("max_monthly_volume").cast(MONEY).alias("max_monthly_volume"),
        F.col("provider_cost_rate").cast(RATE).alias("provider_cost_rate"),
    )


def tier_bands_and_costs(tiers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a tier table into its band list and its provider-by-band cost matrix."""
    bands = tiers.groupBy("tier_name").agg(
        F.min("min_monthly_volume").alias("min_monthly_volume"),
        F.max("max_monthly_volume").alias("max_monthly_volume"),
    )
    names = sorted(r["tier_name"] for r in bands.select("tier_name").collect())
    costs = tiers.groupBy("payment_system_id").pivot("tier_name", names).agg(F.first("provider_cost_rate"))
    return bands, costs
