"""Payment economics by month at every level of four dimensions, for dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spreadbook.functions.joins import bounded_broadcast
from spreadbook.functions.measures import COST, FEES, GMV, REV, RISK, N, finish, flag_valid, valid_aggs

ALL = "(all)"
UNKNOWN = "(unknown)"
#: The dimensions in which one merchant has several values.
PAID_BY = ["payment_system_name", "tariff_name"]
COUNTS = ["all_attempts", N]
SUMS = [GMV, FEES, COST, REV, RISK]


def _level(name: str) -> Column:
    return F.when(F.grouping(name) == 1, F.lit(ALL)).otherwise(F.col(name)).alias(f"_{name}")


def _subsets(names: list[str]) -> list[list[str]]:
    subsets: list[list[str]] = [[]]
    for name in names:
        subsets += [[*s, name] for s in subsets]
    return subsets


def _first_of_merchant(names: list[str]) -> dict[str, Column]:
    """For each subset of ``names``, whether a row is its merchant's first of the month with a valid payment and these values.

    Their sums count each merchant once at that level.
    """
    before = Window.partitionBy("payment_month", "account_id").orderBy("payment_system_id", "tariff_id").rowsBetween(Window.unboundedPreceding, -1)
    flags = {}
    for subset in _subsets(names):
        values = F.struct(F.lit(ALL).alias("all"), *subset)
        seen = F.array_contains(F.collect_set(F.when(F.col(N) > 0, values)).over(before), values)
        flags[_merchants(subset)] = ((F.col(N) > 0) & ~seen).cast("long")
    return flags


def _merchants(subset: list[str]) -> str:
    return "_".join(["_merchants", *subset])


def dashboard_cube(priced: DataFrame, accounts: DataFrame, risk_profiles: DataFrame, systems: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Monthly economics for each of the 16 subsets of provider, tariff, risk level and segment.

    The fact is shuffled once, by month and merchant, and summed by these,
    provider and tariff.  There each merchant is marked once for every subset of provider and tariff; risk
    level and segment belong to the merchant.  So all measures add up, and the
    levels are rolled up last, over a few rows.
    """
    per_merchant = (
        flag_valid(priced)
        .withColumnRenamed("pricing_month", "payment_month")
        .repartition("payment_month", "account_id")
        .groupBy("payment_month", "account_id", "payment_system_id", "tariff_id")
        .agg(F.count(F.lit(1)).alias("all_attempts"), *valid_aggs(N, *SUMS))
    )
    named = (
        per_merchant.join(bounded_broadcast(systems.select("payment_system_id", "payment_system_name")), "payment_system_id", "left")
        .join(bounded_broadcast(tariffs.select("tariff_id", "tariff_name")), "tariff_id", "left")
        .fillna(UNKNOWN, ["payment_system_name", "tariff_name"])
    )
    flags = _first_of_merchant(PAID_BY)
    merchants = accounts.select("account_id", "business_segment").join(
        risk_profiles.select("account_id", "risk_level"), "account_id", "full")
    described = named.withColumns(flags).join(merchants, "account_id", "left").fillna(UNKNOWN, ["risk_level", "business_segment"])
    dimensions = [*PAID_BY, "risk_level", "business_segment"]
    summed = described.groupBy("payment_month", *dimensions).agg(*[F.sum(m).alias(m) for m in [*COUNTS, *SUMS, *flags]])
    counted = F.lit(None)
    for subset in _subsets(PAID_BY):
        here = F.lit(True)
        for name in PAID_BY:
            here = here & (F.grouping(name) == (0 if name in subset else 1))
        counted = F.when(here, F.sum(_merchants(subset))).otherwise(counted)
    cube = (
        summed.groupingSets([["payment_month", *s] for s in _subsets(dimensions)], "payment_month", *dimensions)
        .agg(*[F.sum(m).alias(m) for m in COUNTS + SUMS], counted.alias("transacting_accounts"), *[_level(d) for d in dimensions])
        .drop(*dimensions).withColumnsRenamed({f"_{d}": d for d in dimensions})
    )
    counts = [*COUNTS, "transacting_accounts"]
    return finish(
        cube.withColumns({c: F.col(c).cast(LongType()) for c in counts}),
        ["payment_month", "payment_system_name", "tariff_name", "risk_level", "business_segment"],
        [*counts, "gross_payment_volume", "total_client_fees", "total_provider_cost", "platform_transaction_revenue",
         "risk_surcharge_revenue"],
    )
