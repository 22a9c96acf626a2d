"""Reports on how providers worked: when they were down, and whether their statements agree with the books."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spreadbook.functions.measures import is_valid
from spreadbook.sources.schemas import MONEY, TOTAL


def provider_outages(attempts: DataFrame, min_failures: int = 3) -> DataFrame:
    """Stretches of at least ``min_failures`` attempts of a provider that all failed, and when it worked again.

    Attempts are numbered by how many before them did work, so those that
    fail between two that work share a number with the later one.  A
    provider's attempts are counted hour by hour, and each hour goes on from
    the hours before it; no task holds all attempts of a provider.
    """
    decided = (
        attempts.filter("status != 'pending'").select("payment_system_id", "payment_id", "account_id", "created_at", "amount", "status").distinct()
        .select("*", F.date_trunc("hour", "created_at").alias("_hour"), (F.col("status") != "failed").cast("int").alias("_works"))
    )
    before = Window.partitionBy("payment_system_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = decided.groupBy("payment_system_id", "_hour").agg(F.sum("_works").alias("_worked")).select(
        "payment_system_id", "_hour", F.coalesce(F.sum("_worked").over(before), F.lit(0)).alias("_earlier"))
    within = Window.partitionBy("payment_system_id", "_hour").orderBy("created_at", "payment_id").rowsBetween(Window.unboundedPreceding, -1)
    numbered = decided.withColumn("_number", F.coalesce(F.sum("_works").over(within), F.lit(0))).join(hours, ["payment_system_id", "_hour"])
    failed = F.col("_works") == 0
    runs = numbered.groupBy("payment_system_id", (F.col("_number") + F.col("_earlier")).alias("_run")).agg(
        F.min(F.when(failed, F.struct("created_at", "payment_id"))).alias("_first"),
        F.max(F.when(failed, F.col("created_at"))).alias("last_failure_at"),
        F.max(F.when(~failed, F.col("created_at"))).alias("recovered_at"),
        F.count_if(failed).cast(LongType()).alias("failed_payments"),
        F.sum(F.when(failed, F.col("amount"))).cast(TOTAL).alias("failed_amount"),
        F.count_distinct(F.when(failed, F.col("account_id"))).cast(LongType()).alias("affected_accounts"),
    )
    return runs.filter(F.col("failed_payments") >= min_failures).select(
        "payment_system_id", F.col("_first.payment_id").alias("first_payment_id"), F.col("_first.created_at").alias("started_at"),
        "last_failure_at", "recovered_at", "failed_payments", "failed_amount", "affected_accounts",
    )


def reconcile_provider_statements(attempts: DataFrame, lines: DataFrame) -> DataFrame:
    """Payments on which the books and the providers' statement ``lines`` (payment_id, amount) disagree.

    Books and lines are stacked and reduced to one row per payment in a
    single aggregate.  The first finding that applies is given: a booked
    payment without a line, lines of a payment that isn't booked, several
    lines, or another amount.
    """
    booked = F.when(is_valid(), F.col("amount"))
    stacked = attempts.select("payment_id", "payment_system_id", booked.alias("_booked"), F.lit(None).cast(MONEY).alias("_reported")).unionByName(
        lines.select("payment_id", F.lit(None).cast(LongType()).alias("payment_system_id"), F.lit(None).cast(MONEY).alias("_booked"),
                     F.col("amount").alias("_reported")))
    payments = stacked.groupBy("payment_id").agg(
        F.max("payment_system_id").alias("payment_system_id"),
        F.max("_booked").alias("_booked"),
        F.count("_reported").cast(LongType()).alias("reported_lines"),
        F.coalesce(F.sum("_reported"), F.lit(0)).cast(TOTAL).alias("reported_amount"),
    )
    lines_found = F.col("reported_lines")
    finding = (
        F.when(F.col("_booked").isNotNull() & (lines_found == 0), "missing")
        .when(F.col("_booked").isNull() & (lines_found > 0), "unbooked")
        .when(lines_found > 1, "repeated")
        .when(F.col("_booked") != F.col("reported_amount"), "amount")
    )
    amount = F.coalesce("_booked", F.lit(0)).cast(MONEY)
    return payments.withColumn("finding", finding).filter("finding IS NOT NULL").select(
        "payment_id", "payment_system_id", "finding", amount.alias("booked_amount"), "reported_lines", "reported_amount",
        (F.col("reported_amount") - amount).cast(TOTAL).alias("difference"),
    )
