"""Physical plans: no Python UDFs, no nested-loop or cartesian joins, one shuffle of the fact for pricing."""

import contextlib
import io
import math

import pytest
from pyspark.sql import functions as F

from spreadbook import jobs
from spreadbook.functions.joins import hot_keys
from spreadbook.operators.attempts import valid_payments
from spreadbook.operators.pricing import attach_tariff, price_payments
from spreadbook.operators.tiers import monthly_volumes
from spreadbook.plans.analysis import SPAN_END, SPAN_START, billed_subscriptions
from spreadbook.plans.cube import dashboard_cube
from spreadbook.sources.files import distinct_for_write
from spreadbook.sources.tables import Tables

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

JOBS = [
    "monthly_payment_kpis", "headline_economics", "provider_performance", "tariff_economics",
    "tariff_provider_matrix", "risk_level_economics", "customer_payment_summary", "segment_size_mix",
    "top_clients", "data_quality_report", "foreign_key_violations", "key_violations", "orphan_counts",
    "eligible_providers", "total_platform_revenue", "revenue_bridge", "monthly_driver_tree",
    "paid_tariff_payback", "graduated_provider_pricing", "tier_threshold_proximity", "provider_volume_share",
    "load_payment_tables", "merchant_cohort_retention",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_nested_loop(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in text, (name, op)


def _fact_shuffles(text: str) -> list[str]:
    blocks = text.split("\n\n")
    return [b for b in blocks if ") Exchange" in b and "payment_id" in b and "hashpartitioning(account_id" in b]


@pytest.mark.parametrize("hot_min_rows", ["1000000", "1"])
def test_pricing_shuffles_the_fact_once_and_aggregates_by_hash(spark, small_dir, hot_min_rows):
    spark.conf.set("spreadbook.hotKeyMinRows", hot_min_rows)
    try:
        text = plan_text(jobs.monthly_payment_kpis(spark, small_dir))
    finally:
        spark.conf.unset("spreadbook.hotKeyMinRows")
    shuffles = _fact_shuffles(text)
    assert len(shuffles) == 1, shuffles
    if hot_min_rows == "1":
        assert "_salt" in shuffles[0]
    assert "SortAggregate" not in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(jobs.monthly_status_mix(spark, small_dir))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("amount" not in line and "account_id" not in line for line in read), read


def test_finding_copies_shuffles_only_the_columns_asked_for(spark, small_dir):
    attempts = Tables(spark, small_dir).payment_attempts
    amounts = valid_payments(attempts, ["amount"])
    assert "account_id" not in plan_text(amounts) and "created_at" not in plan_text(amounts)
    assert amounts.count() == valid_payments(attempts).count()  # equal amounts of different payments stay


def test_partitions_of_priced_payments_grow_with_their_number(spark, small_dir, monkeypatch):
    monkeypatch.setattr("spreadbook.functions.joins.ROWS_PER_TASK", 100)
    tables = Tables(spark, small_dir)
    looked_up = attach_tariff(tables.payment_attempts, tables.subscriptions)
    assert looked_up.rdd.getNumPartitions() >= tables.payment_attempts.count() / 100


def test_cube_rolls_up_no_rows_of_single_merchants(spark, small_dir):
    tables, priced = jobs._payments(spark, small_dir)
    result = dashboard_cube(priced, tables.accounts, tables.account_risk_profiles, tables.payment_systems, tables.tariffs)
    copied = [b for b in plan_text(result).split("\n\n") if ") Expand" in b]
    assert copied and all("account_id" not in b for b in copied), copied


def test_offers_of_tariffs_are_not_shuffled_with_each_month(spark, small_dir):
    text = plan_text(jobs.recommend_tariffs(spark, small_dir))
    assert "monthly_price" in text
    assert not [b for b in text.split("\n\n") if ") Exchange" in b and "monthly_price" in b]


def test_payments_are_gathered_before_rates_and_money_are_added(spark, small_dir):
    t = Tables(spark, small_dir)
    result = price_payments(t.payment_attempts, t.subscriptions, t.account_risk_profiles, t.tariff_payment_conditions,
                            t.payment_system_volume_tiers, gather=lambda payments: payments.repartition("payment_month"))
    gathered = [b for b in plan_text(result.payments).split("\n\n") if ") Exchange" in b and "hashpartitioning(payment_month" in b]
    assert len(gathered) == 1 and "client_fee" not in gathered[0] and "provider_cost_rate" not in gathered[0]


def test_a_merchant_with_many_payments_is_dealt_over_small_buckets(spark):
    rows = spark.range(400_000).select(F.when(F.col("id") < 300_000, 0).otherwise(F.col("id")).alias("account_id"))
    assert [tuple(r) for r in hot_keys(rows, "account_id", 400_000).collect()] == [(0, 6)]


def test_copies_are_found_in_partitions_that_grow_with_the_payments(spark, small_dir, monkeypatch):
    monkeypatch.setattr("spreadbook.functions.joins.ROWS_PER_TASK", 100)
    attempts = Tables(spark, small_dir).payment_attempts
    n = math.ceil(attempts.count() / 100)
    assert f", {n})" in "".join(b for b in plan_text(monthly_volumes(attempts)).split("\n\n") if "hashpartitioning(payment_id" in b)


def test_billing_holds_no_row_for_each_month_of_an_account(spark, small_dir):
    t = Tables(spark, small_dir)
    text = plan_text(billed_subscriptions(t.subscriptions, t.tariffs, t.accounts, SPAN_START, SPAN_END))
    grouped = [b for b in text.split("\n\n") if "Aggregate\n" in b]
    assert grouped and all("payment_month" not in b for b in grouped), grouped


def test_distinct_rows_are_gathered_for_a_write_by_one_shuffle(spark, small_dir):
    attempts = Tables(spark, small_dir).payment_attempts
    text = plan_text(distinct_for_write(attempts, ["status"], "payment_id"))
    assert len([b for b in text.split("\n\n") if ") Exchange" in b]) == 1
