"""Publishes each provider's month once, when no more late payments are awaited.

Payments of a month are awaited until its cutoff, some days after it ends.  The
stream's clock is the latest arrival, and each payment's copies are remembered
until the clock passes its month's cutoff.  Two watermarks express that: one on
the cutoffs, by which Spark drops its state, and one on the arrivals.  Spark goes
by the lower one, which is the clock, as a month's cutoff lies ahead of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spreadbook.functions.measures import is_valid, month_of
from spreadbook.sources.schemas import PAYMENT_ATTEMPTS, TOTAL
from spreadbook.streaming.attempts import _run

SETTLED = "payment_system_id bigint, pricing_month date, all_attempts bigint, valid_payments bigint, monthly_volume decimal(22,2)"
LATE = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PAYMENT_ATTEMPTS.fields) + ", arrived_at timestamp_ntz"
#: Days after the end of a month in which its payments may still arrive.
AWAITED_DAYS = 60


def _instant(local: Column) -> Column:
    """A time without zone as an instant in UTC, whatever the session's time zone."""
    seconds = F.unix_date(local.cast("date")).cast("long") * 86400 + F.hour(local) * 3600 + F.minute(local) * 60
    return F.timestamp_seconds(seconds + F.extract(F.lit("SECOND"), local))


def _timed(arrivals: DataFrame, days: int) -> DataFrame:
    cutoff = F.date_add(F.add_months("pricing_month", 1), days).cast("timestamp_ntz")
    return arrivals.withColumn("pricing_month", month_of("created_at")).withColumns(
        {"_clock": _instant(F.col("arrived_at")), "_cutoff": _instant(cutoff)}
    )


def settled_provider_months(arrivals: DataFrame, days: int = AWAITED_DAYS) -> DataFrame:
    """A row for each provider and month, once an arrival reaches the month's cutoff.

    ``arrivals`` is a stream of payment attempts with ``arrived_at``, in that
    order, copies included.  Attempts that arrived before the cutoff count,
    each payment once.
    """
    timed = _timed(arrivals, days)
    columns = ["payment_id", "payment_system_id", "pricing_month", F.when(is_valid(), F.col("amount")).alias("_valid_amount")]
    awaited = timed.filter("_clock < _cutoff").select(*columns, "_cutoff").withWatermark("_cutoff", "0 seconds")
    # Only the watermark of the clock's rows counts. They all go, as no time lies before the first one.
    clock = timed.select(*columns, F.col("_clock").alias("_cutoff")).withWatermark("_cutoff", "0 seconds")
    clock = clock.filter(F.col("_cutoff") < F.timestamp_seconds(F.lit(-(10**11))))
    return (
        awaited.unionByName(clock).dropDuplicates(["payment_id", "_cutoff"])
        .groupBy("payment_system_id", "pricing_month", "_cutoff")
        .agg(
            F.count(F.lit(1)).cast(LongType()).alias("all_attempts"),
            F.count("_valid_amount").cast(LongType()).alias("valid_payments"),
            F.coalesce(F.sum("_valid_amount"), F.lit(0)).cast(TOTAL).alias("monthly_volume"),
        )
        .drop("_cutoff")
    )


def late_arrivals(arrivals: DataFrame, days: int = AWAITED_DAYS) -> DataFrame:
    """The rows that arrive at or after the cutoff of their month."""
    return _timed(arrivals, days).filter("_clock >= _cutoff").drop("pricing_month", "_clock", "_cutoff")


def run_settlement(arrivals: DataFrame, out: str) -> DataFrame:
    """Append settled provider-months to ``out/settled`` and late rows to ``out/late``; return the settled ones.

    Both are files that Spark's own sink commits with each micro-batch, so a
    row is written once, also after a restart.
    """
    for name, rows in (("settled", settled_provider_months(arrivals)), ("late", late_arrivals(arrivals))):
        _run(rows.writeStream.format("parquet").option("path", f"{out}/{name}").outputMode("append"), f"{out}/_checkpoint_{name}")
    return arrivals.sparkSession.read.schema(SETTLED).parquet(f"{out}/settled")
