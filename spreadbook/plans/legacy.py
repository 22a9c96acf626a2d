"""Reports in the older payment shape: one commission column and the provider name as text.

In this shape ``gross_revenue`` is payment volume, ``total_commission`` the
client fees and ``net_revenue`` their difference (merchant net); the names
are kept for the reports that still use them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spreadbook.functions.exact import half_up_ratio, pct
from spreadbook.functions.joins import bounded_broadcast
from spreadbook.functions.measures import PCT2, is_valid
from spreadbook.sources.schemas import MONEY, TOTAL


def legacy_payments(priced: DataFrame, systems: DataFrame) -> DataFrame:
    """Priced payments with ``commission_amount`` and the provider name as ``payment_system``."""
    names = bounded_broadcast(
        systems.select(F.col("payment_system_id").alias("_ps"), F.col("payment_system_name").alias("payment_system"))
    )
    joined = priced.join(names, priced["payment_system_id"] == F.col("_ps"), "left")
    return joined.select(
        "payment_id",
        "account_id",
        "payment_system",
        "created_at",
        "amount",
        F.col("client_fee_amount").alias("commission_amount"),
        "status",
        "is_deleted",
    )


def _valid(legacy: DataFrame) -> DataFrame:
    return legacy.filter(is_valid())


def _money_sums():
    return [
        F.count(F.lit(1)).cast(LongType()).alias("successful_payments"),
        F.count_distinct("account_id").cast(LongType()).alias("unique_clients"),
        F.sum("amount").alias("_gross"),
        F.sum("commission_amount").alias("_commission"),
    ]


def revenue_by_month(legacy: DataFrame) -> DataFrame:
    """Valid payments, clients, gross, commission and net by ``YYYY-MM`` month label."""
    sums = _valid(legacy).groupBy(F.date_format("created_at", "yyyy-MM").alias("payment_month")).agg(*_money_sums())
    return sums.select(
        "payment_month",
        "successful_payments",
        "unique_clients",
        F.col("_gross").cast(TOTAL).alias("gross_revenue"),
        F.col("_commission").cast(TOTAL).alias("total_commission"),
        (F.col("_gross") - F.col("_commission")).cast(TOTAL).alias("net_revenue"),
    )


def revenue_by_payment_system(legacy: DataFrame) -> DataFrame:
    """Per provider name: payments, clients, gross, order value, commission, net and commission rate."""
    sums = _valid(legacy).groupBy("payment_system").agg(*_money_sums())
    return sums.select(
        "payment_system",
        "successful_payments",
        "unique_clients",
        F.col("_gross").cast(TOTAL).alias("gross_revenue"),
        half_up_ratio(F.col("_gross"), F.col("successful_payments"), 2, den_scale=0, result=MONEY).alias("aov"),
        F.col("_commission").cast(TOTAL).alias("total_commission"),
        (F.col("_gross") - F.col("_commission")).cast(TOTAL).alias("net_revenue"),
        pct(F.col("_commission"), F.col("_gross"), 2, result=PCT2).alias("avg_ecr"),
    ).orderBy(F.col("gross_revenue").desc_nulls_last())


def _by_system(legacy: DataFrame) -> DataFrame:
    """Valid payments, volume and commission of each merchant and provider name."""
    return _valid(legacy).groupBy("account_id", "payment_system").agg(
        F.count(F.lit(1)).alias("_count"), F.sum("amount").alias("_volume"), F.sum("commission_amount").alias("_commission")
    )


def _main_system() -> Column:
    """The row of :func:`_by_system` with a merchant's greatest volume; ties go to the first name."""
    return F.min(F.struct((-F.col("_volume")).alias("_neg"), F.col("payment_system"), F.col("_count"), F.col("_volume")))


def customer_main_system(legacy: DataFrame) -> DataFrame:
    """Each merchant's top provider name by valid volume (ties to the first name), with count and volume."""
    best = _by_system(legacy).groupBy("account_id").agg(_main_system().alias("_b"))
    return best.select(
        "account_id",
        F.col("_b.payment_system").alias("payment_system"),
        F.col("_b._count").cast(LongType()).alias("payment_count"),
        F.col("_b._volume").cast(TOTAL).alias("revenue"),
    )


def top_clients(legacy: DataFrame, accounts: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` merchants by valid volume with their main provider and share of all volume.

    The share is of all merchants that exist in ``accounts``, computed before
    the limit.  One aggregate by merchant and provider gives the sums and the
    main provider; it is checkpointed by merchant, and the total is read from
    that, so the fact is priced once.
    """
    per_account = _by_system(legacy).groupBy("account_id").agg(
        F.sum("_count").alias("successful_payments"),
        F.sum("_volume").cast(TOTAL).alias("_gross"),
        F.sum("_commission").cast(TOTAL).alias("_commission"),
        _main_system()["payment_system"].alias("main_payment_system"),
    )
    known = per_account.join(
        accounts.select("account_id", "email", "region", "business_segment", "company_size"), "account_id", "inner"
    ).checkpoint(eager=True)
    total = known.agg(F.sum("_gross")).first()[0]
    ranked = known.withColumn("_total", F.lit(total).cast(TOTAL)).orderBy(
        F.col("_gross").desc(), F.col("account_id").asc()
    ).limit(top)
    return ranked.select(
        "account_id",
        "email",
        "region",
        "business_segment",
        "company_size",
        "main_payment_system",
        "successful_payments",
        F.col("_gross").cast(TOTAL).alias("gross_revenue"),
        F.col("_commission").cast(TOTAL).alias("total_commission"),
        (F.col("_gross") - F.col("_commission")).cast(TOTAL).alias("net_revenue"),
        pct(F.col("_gross"), F.col("_total"), 2, result=PCT2).alias("revenue_share_pct"),
    )


def payment_amount_checks(legacy: DataFrame) -> DataFrame:
    """Sanity counts on amounts and commissions over every payment."""
    return legacy.agg(
        F.count_if(F.col("amount") < 0).cast(LongType()).alias("negative_amounts"),
        F.count_if(F.col("commission_amount") < 0).cast(LongType()).alias("negative_commissions"),
        F.count_if(F.col("commission_amount") > F.col("amount")).cast(LongType()).alias("commission_above_amount"),
        F.count_if(F.col("account_id").isNull()).cast(LongType()).alias("null_account_id"),
    )
