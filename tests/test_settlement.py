"""Settled months are published once, also after a restart, and statements are reconciled payment by payment."""

import datetime as dt
import os
from decimal import Decimal

from spreadbook.plans.operations import reconcile_provider_statements
from spreadbook.streaming.settlement import LATE, run_settlement


def _write(spark, inbox, rows):
    """Made-up attempts as one file: id, day made, day arrived, amount and status."""
    full = [(i, 7, 1, made, Decimal(amount), status, None, arrived) for i, made, arrived, amount, status in rows]
    spark.createDataFrame(full, LATE).coalesce(1).write.mode("append").parquet(inbox)


def test_months_settle_once_across_a_restart(spark, scratch):
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    day = lambda month, n: dt.datetime(2024, month, n)

    def run():
        feed = spark.readStream.schema(LATE).option("maxFilesPerTrigger", "1").parquet(inbox)
        return sorted(tuple(x) for x in run_settlement(feed, out).collect())

    _write(spark, inbox, [(1, day(1, 5), day(1, 5), 10, "succeeded"), (2, day(1, 6), day(1, 6), 5, "failed"), (3, day(2, 1), day(2, 1), 7, "succeeded")])
    assert run() == []
    # Payment 1 comes again and payment 4 is late, but before the cutoff of January, which is 1 April.
    _write(spark, inbox, [(1, day(1, 5), day(3, 1), 10, "succeeded"), (4, day(1, 31), day(3, 31), 20, "succeeded")])
    assert run() == []
    _write(spark, inbox, [(5, day(1, 31), day(4, 1), 40, "succeeded"), (6, day(4, 1), day(4, 2), 1, "succeeded")])
    january = (1, dt.date(2024, 1, 1), 3, 2, Decimal("30.00"))
    assert run() == [january]
    _write(spark, inbox, [(1, day(1, 5), day(4, 30), 10, "succeeded"), (7, day(4, 30), day(5, 1), 1, "succeeded")])
    assert run() == [january, (1, dt.date(2024, 2, 1), 1, 1, Decimal("7.00"))]
    late = spark.read.parquet(f"{out}/late").select("payment_id", "arrived_at").collect()
    assert sorted(map(tuple, late)) == [(1, day(4, 30)), (5, day(4, 1))]


def test_each_disagreement_with_a_statement_has_its_finding(spark):
    attempts = [(i, 1, Decimal(10), "succeeded", False) for i in range(1, 6)] + [(6, 1, Decimal(10), "failed", None), (1, 1, Decimal(10), "succeeded", False)]
    lines = [(1, Decimal(10)), (2, Decimal(11)), (3, Decimal(10)), (3, Decimal(10)), (5, Decimal(10)), (6, Decimal(10))]
    found = reconcile_provider_statements(
        spark.createDataFrame(attempts, "payment_id long, payment_system_id long, amount decimal(18,2), status string, is_deleted boolean"),
        spark.createDataFrame(lines, "payment_id long, amount decimal(18,2)"),
    )
    assert sorted((x.payment_id, x.finding, int(x.difference)) for x in found.collect()) == [
        (2, "amount", 1), (3, "repeated", 10), (4, "missing", -10), (6, "unbooked", 10),
    ]
