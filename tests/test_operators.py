"""Operators on small hand-built tables: boundaries, ties, golden values and error bounds."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from spreadbook.functions.exact import half_up_ratio
from spreadbook.functions.quantiles import exact_median
from spreadbook.operators.attempts import conform_payment_attempts, guard
from spreadbook.operators.pricing import attach_tariff, price_payments
from spreadbook.operators.risk import score_account_risk
from spreadbook.operators.subscriptions import build_subscription_periods
from spreadbook.operators.tiers import build_volume_tiers, monthly_provider_pricing, tier_bands_and_costs
from spreadbook.plans import analysis, kpis, quality
from spreadbook.sources import schemas
from spreadbook.sources.tables import Tables

D = Decimal
T0 = dt.datetime(2024, 1, 1)


def ts(day: int, hour: int = 0) -> dt.datetime:
    return T0 + dt.timedelta(days=day, hours=hour)


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def tiers_table(spark, provider=1, floors=("0", "1000", "5000"), rates=("0.020000", "0.015000", "0.010000")):
    rows = []
    for i, (lo, rate) in enumerate(zip(floors, rates)):
        hi = D(floors[i + 1]) if i + 1 < len(floors) else None
        rows.append((provider * 10 + i + 1, provider, f"Tier {i + 1}", D(lo), hi, D(rate)))
    return frame(spark, schemas.VOLUME_TIERS, rows)


def attempt(pid, account, provider, created, amount, status="succeeded", deleted=False):
    return (pid, account, provider, created, D(amount), status, deleted)


@pytest.fixture()
def world(spark):
    """Two merchants, one provider with three tiers, two tariffs."""
    # Made-up merchants, periods and rates for the test.
    subs = frame(spark, schemas.SUBSCRIPTIONS, [
        (1, 1, 1, ts(0), ts(0), ts(10), "expired"),
        (2, 1, 2, ts(10), ts(10), ts(400), "active"),
        # An overlapping later period wins where it covers.
        (3, 1, 1, ts(20), ts(20), ts(25), "cancelled"),
        (3, 1, 1, ts(20), ts(20), ts(25), "cancelled"),
        (4, 2, 1, ts(0), ts(0), ts(400), "active"),
        # Covers nothing: starts after it ends.
        (5, 2, 2, ts(5), ts(50), ts(40), "cancelled"),
    ])
    risk = frame(spark, schemas.RISK_PROFILES, [
        (1, 1, "low", D("0.1000"), D("0.005500"), D("0.016000"), D("0"), ts(0)),
        (2, 2, "medium", D("0.2000"), D("0.011000"), D("0.032000"), D("0.001500"), ts(0)),
    ])
    card = frame(spark, schemas.TARIFF_CONDITIONS, [
        (1, 1, 1, D("0.029000")),
        (2, 2, 1, D("0.025000")),
    ])
    return subs, risk, card, tiers_table(spark)


def test_tariff_in_force_at_boundaries_and_overlaps(spark, world):
    subs, _, _, _ = world
    attempts = frame(spark, schemas.PAYMENT_ATTEMPTS, [
        attempt(1, 1, 1, ts(9, 23), "10.00"),
        attempt(2, 1, 1, ts(10), "10.00"),       # exactly at paid_till: the next period
        attempt(3, 1, 1, ts(21), "10.00"),       # inside the overlapping later period
        attempt(3, 1, 1, ts(21), "10.00"),       # a re-delivered copy
        attempt(4, 1, 1, ts(25), "10.00"),       # the overlap has ended
        attempt(5, 2, 1, ts(45), "10.00"),       # a reversed period covers nothing
    ])
    got = {r["payment_id"]: (r["subscription_id"], r["tariff_id"]) for r in attach_tariff(attempts, subs).collect()}
    assert got == {1: (1, 1), 2: (2, 2), 3: (3, 1), 4: (2, 2), 5: (4, 1)}


def test_payment_without_covering_period_fails(spark, world):
    subs, _, _, _ = world
    attempts = frame(spark, schemas.PAYMENT_ATTEMPTS, [attempt(1, 1, 1, ts(500), "10.00")])
    with pytest.raises(Exception, match="no covering subscription period"):
        attach_tariff(attempts, subs).collect()


def test_volume_on_a_floor_reaches_the_higher_tier(spark):
    attempts = frame(spark, schemas.PAYMENT_ATTEMPTS, [
        attempt(1, 1, 1, ts(1), "600.00"),
        attempt(2, 1, 1, ts(2), "400.00"),                 # January total exactly 1000: tier 2
        attempt(3, 1, 1, ts(3), "99999.00", "failed"),     # invalid: not counted
        attempt(4, 1, 1, ts(40), "999.99"),                # February below the floor: tier 1
        attempt(5, 1, 1, ts(41), "5.00", "succeeded", True),
    ])
    rows = monthly_provider_pricing(conform_payment_attempts(attempts), tiers_table(spark)).collect()
    got = {(r["pricing_month"], r["monthly_volume"], r["volume_tier_id"]) for r in rows}
    assert got == {(dt.date(2024, 1, 1), D("1000.00"), 12), (dt.date(2024, 2, 1), D("999.99"), 11)}
    assert [r["monthly_pricing_id"] for r in sorted(rows, key=lambda r: r["pricing_month"])] == [1, 2]


def test_fee_split_golden_values_and_rounding_ties(spark, world):
    subs, risk, card, _ = world
    # One band at 2.5% so a 1,000,000 payment at 2.9% gives the published split.
    tiers = tiers_table(spark, floors=("0",), rates=("0.025000",))
    attempts = frame(spark, schemas.PAYMENT_ATTEMPTS, [
        attempt(1, 2, 1, ts(1), "1000000.00"),
        attempt(2, 2, 1, ts(2), "0.25"),
        attempt(3, 2, 1, ts(3), "50.00", "refunded"),
    ])
    card = frame(spark, schemas.TARIFF_CONDITIONS, [(1, 1, 1, D("0.027500"))])  # + 0.0015 surcharge = 2.9%
    priced = price_payments(attempts, subs, risk, card, tiers).payments
    rows = {r["payment_id"]: r for r in priced.collect()}
    big = rows[1]
    assert big["client_fee_rate"] == D("0.029000")
    assert (big["client_fee_amount"], big["payment_system_fee_amount"], big["platform_fee_amount"],
            big["merchant_net_amount"]) == (D("29000.00"), D("25000.00"), D("4000.00"), D("971000.00"))
    small = rows[2]
    # 0.25 x 2.9% = 0.00725 -> 0.01; 0.25 x 2.5% = 0.00625 -> 0.01; 0.25 x 0.4% = 0.001 -> 0.00.
    assert (small["client_fee_amount"], small["payment_system_fee_amount"], small["platform_fee_amount"]) == (
        D("0.01"), D("0.01"), D("0.00"))
    refunded = rows[3]
    assert (refunded["client_fee_amount"], refunded["merchant_net_amount"]) == (D("0.00"), D("0.00"))
    assert refunded["client_fee_rate"] == D("0.029000")
    totals = kpis.fee_allocation_totals(priced).first()
    assert totals["rounding_difference"] == D("0.00")
    checks = quality.fee_formula_checks(priced).first()
    assert all(v == 0 for v in checks)


def test_client_rate_below_cost_fails(spark, world):
    subs, risk, card, _ = world
    tiers = tiers_table(spark, floors=("0",), rates=("0.030000",))
    attempts = frame(spark, schemas.PAYMENT_ATTEMPTS, [attempt(1, 1, 1, ts(1), "10.00")])
    with pytest.raises(Exception, match="below its provider cost rate"):
        price_payments(attempts, subs, risk, card, tiers).payments.collect()


def test_salting_hot_merchants_keeps_results(spark, small_dir):
    t = Tables(spark, small_dir)
    args = (t.payment_attempts, t.subscriptions, t.account_risk_profiles, t.tariff_payment_conditions,
            t.payment_system_volume_tiers)
    plain = price_payments(*args).payments
    salted = price_payments(*args, hot_min_rows=1).payments
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, salted.collect()))


def test_half_up_ratio_is_exact(spark):
    rng = random.Random(7)
    cases = [(D("1.2345"), D("1")), (D("0.0005"), D("1")), (D("-0.0005"), D("1")), (D("1"), D("3")),
             (D("2"), D("3")), (D("-2"), D("3")), (D("5"), D("0"))]
    cases += [(D(rng.randint(-10**9, 10**9)) / 100, D(rng.randint(1, 10**7)) / 100) for _ in range(200)]
    df = spark.createDataFrame([(n, d) for n, d in cases], "n decimal(20,4), d decimal(20,4)")
    got = df.select(half_up_ratio(F.col("n"), F.col("d"), 3, num_scale=4, den_scale=4).alias("q")).collect()
    for (n, d), row in zip(cases, got):
        if d == 0:
            assert row["q"] is None
            continue
        exact = (n / d).quantize(D("0.001"), rounding=ROUND_HALF_UP) if abs(n / d) < 10**20 else None
        # Decimal division above is to 28 digits, enough for these inputs.
        assert row["q"] == exact, (n, d, row["q"], exact)


def test_exact_median(spark):
    odd = spark.createDataFrame([(D(x),) for x in ["1.00", "2.01", "3.00"]], "amount decimal(18,2)")
    even = spark.createDataFrame([(D(x),) for x in ["1.00", "2.01"]], "amount decimal(18,2)")
    many = spark.createDataFrame([(D(i) / 100,) for i in range(1, 20002, 3)] + [(D("50000000.00"),)],
                                 "amount decimal(18,2)")
    assert exact_median(odd, "amount") == D("2.01")
    assert exact_median(even, "amount") == D("1.505")
    values = sorted([D(i) / 100 for i in range(1, 20002, 3)] + [D("50000000.00")])
    n = len(values)
    expected = values[n // 2] if n % 2 else (values[n // 2 - 1] + values[n // 2]) / 2
    assert exact_median(many, "amount") == expected
    assert exact_median(spark.createDataFrame([], "amount decimal(18,2)"), "amount") is None
    # The two middle values fall in different first-pass buckets.
    far = spark.createDataFrame([(D("0.00"),), (D("50000000.00"),)], "amount decimal(18,2)")
    assert exact_median(far, "amount") == D("25000000.00")


def test_risk_score_thresholds(spark):
    # Made-up merchants for the test.
    accounts = frame(spark, schemas.ACCOUNTS, [
        (1, "a@x", ts(0), "EU", "education", "small", "active", None),      # 0.13 exactly: medium
        (2, "b@x", ts(0), "EU", "saas", "large", "active", None),           # 0.02
        (3, "c@x", ts(0), "EU", "travel", "small", "active", None),         # 0.32: high
        (4, "d@x", ts(0), "EU", "Travel", "small", "active", None),         # not an exact match
        (5, "e@x", ts(0), "EU", None, "small", "active", None),
    ])
    got = {r["account_id"]: r for r in score_account_risk(accounts).collect()}
    assert (got[1]["risk_level"], got[1]["risk_score"], got[1]["risk_surcharge_rate"]) == ("medium", D("0.1300"), D("0.001500"))
    assert (got[2]["risk_level"], got[2]["chargeback_rate"], got[2]["refund_rate"]) == ("low", D("0.001100"), D("0.003200"))
    assert (got[3]["risk_level"], got[3]["risk_surcharge_rate"]) == ("high", D("0.004000"))
    for i in (4, 5):
        assert [got[i][c] for c in ("risk_score", "risk_level", "risk_surcharge_rate", "chargeback_rate",
                                    "refund_rate")] == [None] * 5


def _priced_rows(spark, months):
    """Priced rows with one valid payment per month carrying a month's volume and revenue."""
    rows = []
    for i, (month, gmv, rev) in enumerate(months):
        rows.append((i + 1, 1, 1, 1, 1, month, dt.datetime.combine(month, dt.time()), D(gmv), "succeeded", False,
                     D("0.029000"), D("0.025000"), D("0"), D("0.004000"), D("0"), D("0"), D(rev), D("0")))
    return spark.createDataFrame(rows, schemas.PRICED_PAYMENTS)


def test_revenue_bridge_reproduces_published_effects(spark):
    priced = _priced_rows(spark, [
        (dt.date(2023, 8, 1), "4047841345.58", "17579554.88"),
        (dt.date(2023, 9, 1), "4336316035.71", "22318248.81"),
        (dt.date(2023, 11, 1), "1.00", "1.00"),  # after a gap: no bridge row
    ])
    rows = analysis.revenue_bridge(priced).collect()
    assert len(rows) == 1
    row = rows[0]
    assert row["payment_month"] == dt.date(2023, 9, 1)
    assert (row["volume_effect"], row["margin_effect"]) == (D("1252829.89"), D("3485864.04"))
    assert row["revenue_change_pct"] == D("26.96")


def test_break_even_golden_value(spark):
    conditions = frame(spark, schemas.TARIFF_CONDITIONS, [(1, 2, 1, D("0.027000")), (2, 1, 1, D("0.030000"))])
    tariffs = frame(spark, schemas.TARIFFS, [(1, "Free", D("0"), "", True), (2, "Pro", D("20000"), "", True)])
    systems = frame(spark, schemas.PAYMENT_SYSTEMS, [(1, "provider_1", "card", D("0.030000"), "", "", True)])
    got = {r["tariff_name"]: r["break_even_monthly_gmv"] for r in
           analysis.tariff_break_even(conditions, tariffs, systems).collect()}
    assert got == {"Pro": D("6666666.67"), "Free": None}


def test_approximate_aggregates_meet_their_bounds(spark, small_dir):
    from spreadbook import jobs

    valid = jobs.valid_payments(spark, small_dir).collect()
    groups: dict = {}
    for r in valid:
        groups.setdefault((r["payment_system_id"], r["created_at"].date().replace(day=1)), []).append(r["amount"])
    quantiles = jobs.approx_payment_amount_quantiles(spark, small_dir).collect()
    assert len(quantiles) == len(groups)
    for r in quantiles:
        amounts = sorted(groups[(r["payment_system_id"], r["payment_month"])])
        n = len(amounts)
        assert r["valid_payments"] == n
        for q, col in ((0.5, "p50_amount"), (0.9, "p90_amount"), (0.99, "p99_amount")):
            ranks = [i + 1 for i, a in enumerate(amounts) if a == r[col]]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r, q)
    accounts: dict = {}
    for r in valid:
        accounts.setdefault(r["created_at"].date().replace(day=1), set()).add(r["account_id"])
    for r in jobs.approx_transacting_accounts_by_month(spark, small_dir).collect():
        exact = len(accounts[r["payment_month"]])
        assert abs(r["approx_transacting_accounts"] - exact) <= 0.03 * exact
        assert r["approx_transacting_accounts"] >= 1


def test_volume_tier_table_round_trip(spark, small_dir):
    tiers = Tables(spark, small_dir).payment_system_volume_tiers
    bands, costs = tier_bands_and_costs(tiers)
    rebuilt = build_volume_tiers(bands, costs)
    key = ["payment_system_id", "tier_name", "min_monthly_volume", "max_monthly_volume", "provider_cost_rate"]
    assert sorted(map(tuple, rebuilt.select(*key).collect())) == sorted(map(tuple, tiers.select(*key).collect()))


def test_row_rules_count_each_broken_rule(spark):
    # Made-up rows for the test: a long email, a bad size, a churned account without a closing date.
    accounts = frame(spark, schemas.ACCOUNTS, [
        (1, "x" * 300, ts(0), "EU", "saas", "tiny", "active", None),
        (2, None, ts(0), "EU", "saas", "small", "churned", None),
        (3, "ok@x", ts(5), "EU", "saas", "small", "churned", ts(1)),
    ])
    out = {r["rule_name"]: r["violations"] for r in
           quality.row_constraint_violations({"accounts": accounts}).collect()}
    assert out["email_length"] == 1
    assert out["email_not_null"] == 1
    assert out["company_size_allowed"] == 1
    assert out["closed_at_matches_status"] == 1
    assert out["closed_after_created"] == 1
    assert out["account_status_allowed"] == 0


def test_priced_row_rules_catch_broken_fee_rows(spark, small_dir):
    t = Tables(spark, small_dir)
    priced = price_payments(t.payment_attempts, t.subscriptions, t.account_risk_profiles,
                            t.tariff_payment_conditions, t.payment_system_volume_tiers)
    clean = {r["rule_name"]: r["violations"] for r in quality.row_constraint_violations(
        {"payments": priced.payments, "payment_system_monthly_pricing": priced.monthly_pricing}).collect()}
    assert clean and all(v == 0 for v in clean.values()), clean
    # A deliberately corrupted row for the test: money on a failed payment and a fee split off by 0.02.
    bad = priced.payments.limit(1).withColumn("status", F.lit("failed")).withColumn(
        "platform_fee_amount", F.col("client_fee_amount") - F.col("payment_system_fee_amount") + F.lit(D("0.02")))
    out = {r["rule_name"]: r["violations"] for r in quality.row_constraint_violations({"payments": bad}).collect()}
    assert out["fee_split_within_a_cent"] == 1
    assert out["money_only_on_valid_payments"] == (0 if bad.first()["client_fee_amount"] == 0
                                                   and bad.first()["platform_fee_amount"] == 0 else 1)


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_periods_are_ordered_by_the_clock_also_in_the_hour_that_summer_time_skips(spark, new_york):
    subscriptions = spark.sql("""SELECT bigint(id) AS subscription_id, 1L AS account_id, bigint(tariff) AS tariff_id,
        TIMESTAMP_NTZ '2024-03-01 00:00:00' AS purchased_at, to_timestamp_ntz(start) AS valid_from,
        TIMESTAMP_NTZ '2024-04-01 00:00:00' AS paid_till, 'active' AS status
        FROM VALUES (1, 20, '2024-03-10 03:00:00'), (2, 10, '2024-03-10 02:30:00') AS t(id, tariff, start)""")
    attempts = spark.sql("""SELECT 1L AS payment_id, 1L AS account_id, 1L AS payment_system_id,
        TIMESTAMP_NTZ '2024-03-11 00:00:00' AS created_at, 1BD AS amount, 'failed' AS status, false AS is_deleted""")
    assert attach_tariff(attempts, subscriptions).first().tariff_id == 20


def test_last_period_ends_at_the_as_of_instant_in_any_time_zone(spark, new_york):
    subscriptions = spark.sql("""SELECT 1L AS subscription_id, 1L AS account_id, 1L AS tariff_id,
        TIMESTAMP_NTZ '2024-03-01 00:00:00' AS purchased_at, TIMESTAMP_NTZ '2024-03-01 00:00:00' AS valid_from,
        TIMESTAMP_NTZ '2024-04-01 00:00:00' AS paid_till, 'active' AS status""")
    accounts = spark.sql("""SELECT 1L AS account_id, TIMESTAMP_NTZ '2024-03-01 00:00:00' AS created_at,
        'active' AS account_status, CAST(NULL AS TIMESTAMP_NTZ) AS closed_at""")
    periods = build_subscription_periods(subscriptions, accounts)
    assert periods.select(F.col("paid_till").cast("string")).first()[0] == "2026-07-01 00:00:00"


def test_later_filters_cannot_hide_a_failing_row(spark):
    rows = guard(spark.range(4), [(F.col("id") == 3, "three")])
    with pytest.raises(Exception, match="three"):
        rows.filter("id < 2").count()
