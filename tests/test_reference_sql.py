"""Each job against a DuckDB statement that states its result, over the same tables."""

import pytest
from compare import assert_same

from spreadbook import jobs
from spreadbook.operators import pricing_sql, providers_sql, risk_sql, subscriptions_sql
from spreadbook.sources import files_sql
from spreadbook.streaming import streams_sql
from spreadbook.plans import analysis_sql, cube_sql, decisions_sql, kpis_sql, legacy_sql, merchants_sql, operations_sql, quality_sql, reports_sql

CASES = {
    "monthly_provider_pricing": pricing_sql.MONTHLY_PROVIDER_PRICING_SQL,
    "attach_tariff": pricing_sql.ATTACH_TARIFF_SQL,
    "build_volume_tiers": pricing_sql.BUILD_VOLUME_TIERS_SQL,
    "conform_payment_attempts": pricing_sql.CONFORM_PAYMENT_ATTEMPTS_SQL,
    "dedupe_payment_attempts": pricing_sql.DEDUPE_PAYMENT_ATTEMPTS_SQL,
    "valid_payments": pricing_sql.VALID_PAYMENTS_SQL,
    "build_subscription_periods": subscriptions_sql.BUILD_SUBSCRIPTION_PERIODS_SQL,
    "latest_tariff_distribution": subscriptions_sql.LATEST_TARIFF_DISTRIBUTION_SQL,
    "tariff_migration_matrix": subscriptions_sql.TARIFF_MIGRATION_MATRIX_SQL,
    "score_account_risk": risk_sql.SCORE_ACCOUNT_RISK_SQL,
    "primary_provider": providers_sql.PRIMARY_PROVIDER_SQL,
    "eligible_providers": providers_sql.ELIGIBLE_PROVIDERS_SQL,
    "ineligible_checkout_requests": providers_sql.INELIGIBLE_CHECKOUT_REQUESTS_SQL,
    "checkout_request_summary": providers_sql.CHECKOUT_REQUEST_SUMMARY_SQL,
    "build_tariff_conditions": providers_sql.BUILD_TARIFF_CONDITIONS_SQL,
    "monthly_payment_kpis": kpis_sql.MONTHLY_PAYMENT_KPIS_SQL,
    "payment_status_distribution": kpis_sql.PAYMENT_STATUS_DISTRIBUTION_SQL,
    "monthly_status_mix": kpis_sql.MONTHLY_STATUS_MIX_SQL,
    "headline_economics": kpis_sql.HEADLINE_ECONOMICS_SQL,
    "fee_allocation_totals": kpis_sql.FEE_ALLOCATION_TOTALS_SQL,
    "provider_performance": reports_sql.PROVIDER_PERFORMANCE_SQL,
    "provider_tier_history": reports_sql.PROVIDER_TIER_HISTORY_SQL,
    "provider_volume_share": reports_sql.PROVIDER_VOLUME_SHARE_SQL,
    "tier_distribution": reports_sql.TIER_DISTRIBUTION_SQL,
    "tariff_economics": reports_sql.TARIFF_ECONOMICS_SQL,
    "tariff_provider_matrix": reports_sql.TARIFF_PROVIDER_MATRIX_SQL,
    "risk_level_economics": reports_sql.RISK_LEVEL_ECONOMICS_SQL,
    "customer_payment_summary": reports_sql.CUSTOMER_PAYMENT_SUMMARY_SQL,
    "segment_size_mix": reports_sql.SEGMENT_SIZE_MIX_SQL,
    "provider_revenue_ranking": reports_sql.PROVIDER_REVENUE_RANKING_SQL,
    "legacy_payments": legacy_sql.LEGACY_PAYMENTS_SQL,
    "revenue_by_month": legacy_sql.REVENUE_BY_MONTH_SQL,
    "revenue_by_payment_system": legacy_sql.REVENUE_BY_PAYMENT_SYSTEM_SQL,
    "customer_main_system": legacy_sql.CUSTOMER_MAIN_SYSTEM_SQL,
    "top_clients": legacy_sql.TOP_CLIENTS_SQL,
    "payment_amount_checks": legacy_sql.PAYMENT_AMOUNT_CHECKS_SQL,
    "table_row_counts": quality_sql.TABLE_ROW_COUNTS_SQL,
    "duplicate_emails": quality_sql.DUPLICATE_EMAILS_SQL,
    "account_null_profile": quality_sql.ACCOUNT_NULL_PROFILE_SQL,
    "orphan_counts": quality_sql.ORPHAN_COUNTS_SQL,
    "invalid_subscription_dates": quality_sql.INVALID_SUBSCRIPTION_DATES_SQL,
    "fee_formula_checks": quality_sql.FEE_FORMULA_CHECKS_SQL,
    "risk_surcharge_check": quality_sql.RISK_SURCHARGE_CHECK_SQL,
    "key_violations": quality_sql.KEY_VIOLATIONS_SQL,
    "row_constraint_violations": quality_sql.ROW_CONSTRAINT_VIOLATIONS_SQL,
    "foreign_key_violations": quality_sql.FOREIGN_KEY_VIOLATIONS_SQL,
    "validate_dataset": quality_sql.VALIDATE_DATASET_SQL,
    "data_quality_report": quality_sql.DATA_QUALITY_REPORT_SQL,
    "provider_month_economics": analysis_sql.PROVIDER_MONTH_ECONOMICS_SQL,
    "account_month_economics": analysis_sql.ACCOUNT_MONTH_ECONOMICS_SQL,
    "monthly_driver_tree": analysis_sql.MONTHLY_DRIVER_TREE_SQL,
    "revenue_bridge": analysis_sql.REVENUE_BRIDGE_SQL,
    "tier_transitions": analysis_sql.TIER_TRANSITIONS_SQL,
    "tier_threshold_proximity": analysis_sql.TIER_THRESHOLD_PROXIMITY_SQL,
    "tariff_break_even": analysis_sql.TARIFF_BREAK_EVEN_SQL,
    "paid_tariff_payback": analysis_sql.PAID_TARIFF_PAYBACK_SQL,
    "graduated_provider_pricing": analysis_sql.GRADUATED_PROVIDER_PRICING_SQL,
    "total_platform_revenue": analysis_sql.TOTAL_PLATFORM_REVENUE_SQL,
    "price_payments": pricing_sql.PRICE_PAYMENTS_SQL,
    "merchant_cohort_retention": analysis_sql.MERCHANT_COHORT_RETENTION_SQL,
    "tier_headroom_forecast": analysis_sql.TIER_HEADROOM_FORECAST_SQL,
    "churned_merchant_revenue_loss": analysis_sql.CHURNED_MERCHANT_REVENUE_LOSS_SQL,
    "provider_routing_savings": analysis_sql.PROVIDER_ROUTING_SAVINGS_SQL,
    "load_payment_tables": files_sql.LOAD_PAYMENT_TABLES_SQL,
    "export_priced_tables_csv": files_sql.EXPORT_PRICED_TABLES_CSV_SQL,
    "stream_provider_month_volume": streams_sql.STREAM_PROVIDER_MONTH_VOLUME_SQL,
    "stream_tier_crossing_alerts": streams_sql.STREAM_TIER_CROSSING_ALERTS_SQL,
    "dashboard_cube": cube_sql.DASHBOARD_CUBE_SQL,
    "merchant_profitability": analysis_sql.MERCHANT_PROFITABILITY_SQL,
    "month_close_cost_true_up": decisions_sql.MONTH_CLOSE_COST_TRUE_UP_SQL,
    "plan_tier_moves": decisions_sql.PLAN_TIER_MOVES_SQL,
    "recommend_tariffs": decisions_sql.RECOMMEND_TARIFFS_SQL,
    "provider_enablement_time": providers_sql.PROVIDER_ENABLEMENT_TIME_SQL,
    "check_priced_tables": quality_sql.CHECK_PRICED_TABLES_SQL,
    "merchant_payouts": merchants_sql.MERCHANT_PAYOUTS_SQL,
    "merchant_survival": merchants_sql.MERCHANT_SURVIVAL_SQL,
    "review_refund_risk": merchants_sql.REVIEW_REFUND_RISK_SQL,
    "near_equal_emails": merchants_sql.NEAR_EQUAL_EMAILS_SQL,
    "provider_outages": operations_sql.PROVIDER_OUTAGES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, small_dir, name):
    assert_same(getattr(jobs, name)(spark, small_dir), small_dir, CASES[name])
