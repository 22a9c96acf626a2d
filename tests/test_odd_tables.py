"""Jobs against their DuckDB statements on a small copy of the tables with nulls, repeated rows and keys.

The copy is the ``odd`` folder beside the scale folders; the tests are skipped where it is absent.
"""

import os

import pytest
from compare import assert_same

from spreadbook import jobs
from spreadbook.operators import pricing_sql, providers_sql, risk_sql, subscriptions_sql
from spreadbook.plans import analysis_sql, cube_sql, decisions_sql, kpis_sql, legacy_sql, merchants_sql, operations_sql, quality_sql, reports_sql

CASES = {
    "price_payments": pricing_sql.PRICE_PAYMENTS_SQL,
    "dedupe_payment_attempts": pricing_sql.DEDUPE_PAYMENT_ATTEMPTS_SQL,
    "score_account_risk": risk_sql.SCORE_ACCOUNT_RISK_SQL,
    "build_subscription_periods": subscriptions_sql.BUILD_SUBSCRIPTION_PERIODS_SQL,
    "headline_economics": kpis_sql.HEADLINE_ECONOMICS_SQL,
    "segment_size_mix": reports_sql.SEGMENT_SIZE_MIX_SQL,
    "top_clients": legacy_sql.TOP_CLIENTS_SQL,
    "data_quality_report": quality_sql.DATA_QUALITY_REPORT_SQL,
    "key_violations": quality_sql.KEY_VIOLATIONS_SQL,
    "foreign_key_violations": quality_sql.FOREIGN_KEY_VIOLATIONS_SQL,
    "duplicate_emails": quality_sql.DUPLICATE_EMAILS_SQL,
    "dashboard_cube": cube_sql.DASHBOARD_CUBE_SQL,
    "merchant_profitability": analysis_sql.MERCHANT_PROFITABILITY_SQL,
    "month_close_cost_true_up": decisions_sql.MONTH_CLOSE_COST_TRUE_UP_SQL,
    "plan_tier_moves": decisions_sql.PLAN_TIER_MOVES_SQL,
    "recommend_tariffs": decisions_sql.RECOMMEND_TARIFFS_SQL,
    "provider_enablement_time": providers_sql.PROVIDER_ENABLEMENT_TIME_SQL,
    "merchant_payouts": merchants_sql.MERCHANT_PAYOUTS_SQL,
    "merchant_survival": merchants_sql.MERCHANT_SURVIVAL_SQL,
    "review_refund_risk": merchants_sql.REVIEW_REFUND_RISK_SQL,
    "near_equal_emails": merchants_sql.NEAR_EQUAL_EMAILS_SQL,
    "provider_outages": operations_sql.PROVIDER_OUTAGES_SQL,
}


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd copy of the tables")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_tables(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, CASES[name])
