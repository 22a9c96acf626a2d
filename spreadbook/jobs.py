"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Every job reads the tables it needs with their declared schemas, builds one
lazy plan from the operators and reports, and returns the result DataFrame.
Jobs over the priced fact price the attempts inside the same plan; in a
deployment that publishes the priced tables (:func:`publish_priced_tables`)
the report functions in :mod:`spreadbook.plans` can read those instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadbook.operators import attempts as attempt_ops
from spreadbook.operators import pricing as pricing_ops
from spreadbook.operators import providers, risk, subscriptions, tiers
from spreadbook.plans import analysis, cube, decisions, kpis, legacy, merchants, operations, quality, reports
from spreadbook.sources import files
from spreadbook.sources.schemas import INPUT_TABLES
from spreadbook.sources.tables import Tables
from spreadbook.streaming import attempts as streams
from spreadbook.streaming.repricing import IncrementalPricer, run_incremental_pricing


def _priced(t: Tables) -> pricing_ops.PricingResult:
    return pricing_ops.price_payments(
        t.payment_attempts,
        t.subscriptions,
        t.account_risk_profiles,
        t.tariff_payment_conditions,
        t.payment_system_volume_tiers,
    )


def _payments(spark: SparkSession, path: str) -> tuple[Tables, DataFrame]:
    t = Tables(spark, path)
    return t, _priced(t).payments


def _legacy(spark: SparkSession, path: str) -> tuple[Tables, DataFrame]:
    t, priced = _payments(spark, path)
    return t, legacy.legacy_payments(priced, t.payment_systems)


# Pricing pipeline ---------------------------------------------------------------------------


def price_payments(spark: SparkSession, path: str) -> DataFrame:
    """Price every attempt, publish the priced tables under the checkpoint folder and return the fact."""
    out = files.job_output_dir(spark, "priced", path)
    written = files.publish_priced_tables(spark, path, out)
    return written["payments"]


def monthly_provider_pricing(spark: SparkSession, path: str) -> DataFrame:
    """Monthly provider volume, tier reached and the cost rate it sets, written as a new version of that table."""
    return files.publish(spark, {"payment_system_monthly_pricing": _monthly_pricing(spark, path)},
                         files.job_output_dir(spark, "pricing", path))["payment_system_monthly_pricing"]


def _monthly_pricing(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    conformed = attempt_ops.conform_payment_attempts(t.payment_attempts)
    return tiers.monthly_provider_pricing(conformed, t.payment_system_volume_tiers)


def conform_payment_attempts(spark: SparkSession, path: str) -> DataFrame:
    """Raw attempts with declared types, defaults and their month; every row kept."""
    return attempt_ops.conform_payment_attempts(Tables(spark, path).payment_attempts)


def dedupe_payment_attempts(spark: SparkSession, path: str) -> DataFrame:
    """One row per payment with the number of re-delivered copies."""
    return attempt_ops.dedupe_payment_attempts(Tables(spark, path).payment_attempts)


def valid_payments(spark: SparkSession, path: str) -> DataFrame:
    """Distinct payments that count for money KPIs."""
    return attempt_ops.valid_payments(Tables(spark, path).payment_attempts)


def attach_tariff(spark: SparkSession, path: str) -> DataFrame:
    """Tariff in force for each payment."""
    t = Tables(spark, path)
    return pricing_ops.attach_tariff(t.payment_attempts, t.subscriptions)


def build_volume_tiers(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild the volume-tier table from its band list and provider-by-band cost matrix."""
    bands, costs = tiers.tier_bands_and_costs(Tables(spark, path).payment_system_volume_tiers)
    return tiers.build_volume_tiers(bands, costs)


def build_tariff_conditions(spark: SparkSession, path: str) -> DataFrame:
    """Rate card with each cell's discount from the market rate."""
    t = Tables(spark, path)
    return providers.build_tariff_conditions(t.tariff_payment_conditions, t.payment_systems)


def build_subscription_periods(spark: SparkSession, path: str) -> DataFrame:
    """Contiguous tariff periods per merchant from the subscription change points."""
    t = Tables(spark, path)
    return subscriptions.build_subscription_periods(t.subscriptions, t.accounts)


def score_account_risk(spark: SparkSession, path: str) -> DataFrame:
    """Risk score, level, surcharge and expected chargeback and refund rates per merchant."""
    return risk.score_account_risk(Tables(spark, path).accounts)


def primary_provider(spark: SparkSession, path: str) -> DataFrame:
    """Each merchant's main provider by valid volume."""
    return providers.primary_provider(Tables(spark, path).payment_attempts)


def eligible_providers(spark: SparkSession, path: str) -> DataFrame:
    """Providers each merchant may request to enable."""
    t = Tables(spark, path)
    return providers.eligible_providers(t.accounts, t.payment_systems, t.payment_attempts)


def legacy_payments(spark: SparkSession, path: str) -> DataFrame:
    """Priced payments in the older report shape."""
    return _legacy(spark, path)[1]


def ineligible_checkout_requests(spark: SparkSession, path: str) -> DataFrame:
    """Checkout requests asking for the merchant's main provider."""
    t = Tables(spark, path)
    return providers.ineligible_checkout_requests(t.checkout_requests, t.payment_attempts)


def checkout_request_summary(spark: SparkSession, path: str) -> DataFrame:
    """Requests per requested provider and status."""
    t = Tables(spark, path)
    return providers.checkout_request_summary(t.checkout_requests, t.payment_systems)


# Quality and reconciliation -------------------------------------------------------------------


def _inputs(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    return Tables(spark, path).many(INPUT_TABLES)


def table_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows as stored in every platform table."""
    return quality.table_row_counts(_inputs(spark, path))


def duplicate_emails(spark: SparkSession, path: str) -> DataFrame:
    """Emails shared by several merchant accounts."""
    return quality.duplicate_emails(Tables(spark, path).accounts)


def account_null_profile(spark: SparkSession, path: str) -> DataFrame:
    """Accounts missing email, region, segment or size."""
    return quality.account_null_profile(Tables(spark, path).accounts)


def payment_amount_checks(spark: SparkSession, path: str) -> DataFrame:
    """Sanity counts on amounts and commissions."""
    return legacy.payment_amount_checks(_legacy(spark, path)[1])


def orphan_counts(spark: SparkSession, path: str) -> DataFrame:
    """Payments and subscriptions pointing to missing accounts or tariffs."""
    t = Tables(spark, path)
    return quality.orphan_counts(t.payment_attempts, t.subscriptions, t.accounts, t.tariffs)


def invalid_subscription_dates(spark: SparkSession, path: str) -> DataFrame:
    """Subscription rows with impossible dates."""
    return quality.invalid_subscription_dates(Tables(spark, path).subscriptions)


def fee_formula_checks(spark: SparkSession, path: str) -> DataFrame:
    """Fee split, merchant net and margin checks on the priced fact."""
    return quality.fee_formula_checks(_payments(spark, path)[1])


def risk_surcharge_check(spark: SparkSession, path: str) -> DataFrame:
    """Client rate against base rate plus surcharge."""
    t, priced = _payments(spark, path)
    return quality.risk_surcharge_check(priced, t.tariff_payment_conditions)


def row_constraint_violations(spark: SparkSession, path: str) -> DataFrame:
    """Violations of every declared row rule."""
    return quality.row_constraint_violations(_inputs(spark, path))


def key_violations(spark: SparkSession, path: str) -> DataFrame:
    """Duplicates of every declared key."""
    return quality.key_violations(_inputs(spark, path))


def foreign_key_violations(spark: SparkSession, path: str) -> DataFrame:
    """Orphans of every declared link."""
    return quality.foreign_key_violations(_inputs(spark, path))


def validate_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Pass or fail per publishing rule."""
    t, priced = _payments(spark, path)
    return quality.validate_dataset(t.many(INPUT_TABLES), priced)


def fee_allocation_totals(spark: SparkSession, path: str) -> DataFrame:
    """Client fees against provider cost plus platform revenue."""
    return kpis.fee_allocation_totals(_payments(spark, path)[1])


def data_quality_report(spark: SparkSession, path: str) -> DataFrame:
    """All row-level quality checks as named counts."""
    t, priced = _payments(spark, path)
    return quality.data_quality_report(t.many(INPUT_TABLES), priced)


# KPI reports ---------------------------------------------------------------------------------


def monthly_payment_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Monthly attempts, success rate, money, weighted rates and running totals."""
    return kpis.monthly_payment_kpis(_payments(spark, path)[1])


def payment_status_distribution(spark: SparkSession, path: str) -> DataFrame:
    """Attempts by status and deletion flag."""
    return kpis.payment_status_distribution(Tables(spark, path).payment_attempts)


def headline_economics(spark: SparkSession, path: str) -> DataFrame:
    """One-row platform overview with the exact median payment."""
    t, priced = _payments(spark, path)
    amounts = attempt_ops.valid_payments(t.payment_attempts, ["amount"])
    return kpis.headline_economics(priced, amounts)


def monthly_status_mix(spark: SparkSession, path: str) -> DataFrame:
    """Monthly share of each status among non-deleted attempts."""
    return kpis.monthly_status_mix(Tables(spark, path).payment_attempts)


def provider_performance(spark: SparkSession, path: str) -> DataFrame:
    """Per-provider traffic, conversion, money and weighted rates."""
    t, priced = _payments(spark, path)
    return reports.provider_performance(t.payment_systems, priced)


def provider_tier_history(spark: SparkSession, path: str) -> DataFrame:
    """Each provider's monthly volume, tier, band, cost and discount."""
    t = Tables(spark, path)
    return reports.provider_tier_history(_monthly_pricing(spark, path), t.payment_systems,
                                         t.payment_system_volume_tiers)


def provider_volume_share(spark: SparkSession, path: str) -> DataFrame:
    """Each provider's share of valid volume."""
    t = Tables(spark, path)
    return reports.provider_volume_share(attempt_ops.valid_payments(t.payment_attempts, ["payment_system_id", "amount"]), t.payment_systems)


def tier_distribution(spark: SparkSession, path: str) -> DataFrame:
    """Months per provider and tier with the volume range."""
    t = Tables(spark, path)
    return reports.tier_distribution(_monthly_pricing(spark, path), t.payment_systems,
                                     t.payment_system_volume_tiers)


def tariff_economics(spark: SparkSession, path: str) -> DataFrame:
    """Per-tariff economics, idle tariffs included."""
    t, priced = _payments(spark, path)
    return reports.tariff_economics(t.tariffs, priced)


def tariff_provider_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Economics of every rate-card cell."""
    t, priced = _payments(spark, path)
    return reports.tariff_provider_matrix(t.tariff_payment_conditions, t.tariffs, t.payment_systems, priced)


def latest_tariff_distribution(spark: SparkSession, path: str) -> DataFrame:
    """Merchants by tariff and status of their latest subscription."""
    t = Tables(spark, path)
    return subscriptions.latest_tariff_distribution(t.subscriptions, t.tariffs)


def risk_level_economics(spark: SparkSession, path: str) -> DataFrame:
    """Per risk level: profile averages and payment economics."""
    t, priced = _payments(spark, path)
    return reports.risk_level_economics(t.account_risk_profiles, priced)


def customer_payment_summary(spark: SparkSession, path: str) -> DataFrame:
    """The 100 merchants bringing the most platform revenue."""
    t, priced = _payments(spark, path)
    return reports.customer_payment_summary(priced, t.accounts, t.account_risk_profiles)


def segment_size_mix(spark: SparkSession, path: str) -> DataFrame:
    """Volume, revenue and margin by segment and company size."""
    t, priced = _payments(spark, path)
    return reports.segment_size_mix(priced, t.accounts)


def provider_revenue_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Providers ranked by platform revenue, with attempted volume."""
    return reports.provider_revenue_ranking(_payments(spark, path)[1])


# Older report shape --------------------------------------------------------------------------


def revenue_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Older monthly report by ``YYYY-MM`` label."""
    return legacy.revenue_by_month(_legacy(spark, path)[1])


def revenue_by_payment_system(spark: SparkSession, path: str) -> DataFrame:
    """Older provider report."""
    return legacy.revenue_by_payment_system(_legacy(spark, path)[1])


def customer_main_system(spark: SparkSession, path: str) -> DataFrame:
    """Each merchant's top provider name by valid volume."""
    return legacy.customer_main_system(_legacy(spark, path)[1])


def top_clients(spark: SparkSession, path: str) -> DataFrame:
    """The 20 merchants with the largest valid volume."""
    t, shaped = _legacy(spark, path)
    return legacy.top_clients(shaped, t.accounts)


# Analyses ------------------------------------------------------------------------------------


def provider_month_economics(spark: SparkSession, path: str) -> DataFrame:
    """Provider by month: tier, cost and valid-payment economics."""
    t = Tables(spark, path)
    result = _priced(t)
    return analysis.provider_month_economics(result.monthly_pricing, result.payments)


def account_month_economics(spark: SparkSession, path: str) -> DataFrame:
    """Merchant by month: valid payments, volume, fees and revenue."""
    return analysis.account_month_economics(_payments(spark, path)[1])


def monthly_driver_tree(spark: SparkSession, path: str) -> DataFrame:
    """Month-on-month driver tree of platform revenue."""
    return analysis.monthly_driver_tree(_payments(spark, path)[1])


def revenue_bridge(spark: SparkSession, path: str) -> DataFrame:
    """Volume and margin effects of each month's revenue change."""
    return analysis.revenue_bridge(_payments(spark, path)[1])


def tier_transitions(spark: SparkSession, path: str) -> DataFrame:
    """Provider-months whose tier changed."""
    t = Tables(spark, path)
    return analysis.tier_transitions(_monthly_pricing(spark, path), t.payment_system_volume_tiers,
                                     t.payment_systems)


def tier_threshold_proximity(spark: SparkSession, path: str) -> DataFrame:
    """Distance to the next tier and cushion above the floor, per provider-month."""
    t = Tables(spark, path)
    return analysis.tier_threshold_proximity(_monthly_pricing(spark, path), t.payment_system_volume_tiers)


def tariff_break_even(spark: SparkSession, path: str) -> DataFrame:
    """Monthly volume at which a tariff pays for itself with each provider."""
    t = Tables(spark, path)
    return analysis.tariff_break_even(t.tariff_payment_conditions, t.tariffs, t.payment_systems)


def paid_tariff_payback(spark: SparkSession, path: str) -> DataFrame:
    """Whether each merchant-month's fee saving covered its paid tariff."""
    t, priced = _payments(spark, path)
    return analysis.paid_tariff_payback(priced, t.tariffs, t.tariff_payment_conditions, t.payment_systems)


def graduated_provider_pricing(spark: SparkSession, path: str) -> DataFrame:
    """Whole-volume against graduated provider cost per provider-month."""
    t = Tables(spark, path)
    return analysis.graduated_provider_pricing(_monthly_pricing(spark, path), t.payment_system_volume_tiers)


def total_platform_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Monthly transaction plus subscription revenue."""
    t, priced = _payments(spark, path)
    return analysis.total_platform_revenue(priced, t.subscriptions, t.tariffs, t.accounts)


def tariff_migration_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Moves between tariffs from one period to the next."""
    return subscriptions.tariff_migration_matrix(Tables(spark, path).subscriptions)


def approx_payment_amount_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate amount quantiles per provider and month."""
    return analysis.approx_payment_amount_quantiles(
        attempt_ops.valid_payments(Tables(spark, path).payment_attempts, ["payment_system_id", "created_at", "amount"])
    )


def approx_transacting_accounts_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct merchants with a valid payment per month."""
    return analysis.approx_transacting_accounts_by_month(
        attempt_ops.valid_payments(Tables(spark, path).payment_attempts, ["account_id", "created_at"])
    )


# Loading and export --------------------------------------------------------------------------


def load_payment_tables(spark: SparkSession, path: str) -> DataFrame:
    """Full refresh of the platform tables into a versioned folder under the checkpoint folder."""
    return files.load_payment_tables(spark, path, files.job_output_dir(spark, "tables", path))


def export_priced_tables_csv(spark: SparkSession, path: str) -> DataFrame:
    """Priced payments and monthly pricing as CSV folders under the checkpoint folder."""
    return files.export_priced_tables_csv(spark, path, files.job_output_dir(spark, "csv", path))



# Streaming -----------------------------------------------------------------------------------


def _pricer(spark: SparkSession, path: str) -> IncrementalPricer:
    t = Tables(spark, path)
    out = files.job_output_dir(spark, "priced-stream", path)
    pricer = IncrementalPricer(out, t.subscriptions, t.account_risk_profiles, t.tariff_payment_conditions,
                               t.payment_system_volume_tiers)
    run_incremental_pricing(streams.attempt_stream(spark, path), pricer, f"{out}/_checkpoint")
    return pricer


def reprice_changed_months(spark: SparkSession, path: str) -> DataFrame:
    """Price the attempt stream incrementally, repricing provider-months whose tier moved."""
    return _pricer(spark, path).priced(spark)


def stream_monthly_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Monthly KPIs kept current as attempts stream in, late tier moves included."""
    return _pricer(spark, path).monthly_kpis(spark)


def stream_dedupe_attempts(spark: SparkSession, path: str) -> DataFrame:
    """Each attempt forwarded once to an append-only table."""
    streams.use_rocksdb_state_store(spark)
    out = files.job_output_dir(spark, "dedupe", path)
    return streams.run_stream_dedupe(streams.attempt_stream(spark, path), out)


def stream_provider_month_volume(spark: SparkSession, path: str) -> DataFrame:
    """Running valid volume per provider and month from the attempt stream."""
    streams.use_rocksdb_state_store(spark)
    out = files.job_output_dir(spark, "volume", path)
    streams.run_provider_month_volume(streams.attempt_stream(spark, path), out)
    return streams.read_snapshot(spark, f"{out}/volume", streams.VOLUME_SCHEMA)


def stream_tier_crossing_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Alerts when a provider's running monthly volume reaches a higher tier floor."""
    streams.use_rocksdb_state_store(spark)
    out = files.job_output_dir(spark, "alerts", path)
    tiers_table = Tables(spark, path).payment_system_volume_tiers
    streams.run_provider_month_volume(streams.attempt_stream(spark, path), out, tiers_table)
    return streams.read_alerts(spark, out)


def stream_hourly_payment_counts(spark: SparkSession, path: str) -> DataFrame:
    """Hourly attempt counts and amounts by status from the attempt stream."""
    streams.use_rocksdb_state_store(spark)
    out = files.job_output_dir(spark, "hourly", path)
    return streams.run_hourly_payment_counts(streams.attempt_stream(spark, path), out)


# Further analyses ----------------------------------------------------------------------------


def merchant_cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    """Share of each creation-month cohort of merchants making valid payments N months later."""
    t = Tables(spark, path)
    return analysis.merchant_cohort_retention(attempt_ops.valid_payments(t.payment_attempts, ["account_id", "created_at"]), t.accounts)


def provider_routing_savings(spark: SparkSession, path: str) -> DataFrame:
    """Monthly provider cost against routing all valid volume at the month's cheapest provider rate."""
    result = _priced(Tables(spark, path))
    return analysis.provider_routing_savings(result.payments, result.monthly_pricing)


def churned_merchant_revenue_loss(spark: SparkSession, path: str) -> DataFrame:
    """Merchants closed each month and the revenue they brought in the three months before."""
    t, priced = _payments(spark, path)
    return analysis.churned_merchant_revenue_loss(priced, t.accounts)


def tier_headroom_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Months each provider needs at its recent volume trend to reach its next tier floor."""
    t = Tables(spark, path)
    return analysis.tier_headroom_forecast(_monthly_pricing(spark, path), t.payment_system_volume_tiers)


def dashboard_cube(spark: SparkSession, path: str) -> DataFrame:
    """Monthly economics at every level of provider, tariff, risk level and segment, written for dashboard tools."""
    t, priced = _payments(spark, path)
    result = cube.dashboard_cube(priced, t.accounts, t.account_risk_profiles, t.payment_systems, t.tariffs)
    return files.publish(spark, {"dashboard_cube": result}, files.job_output_dir(spark, "cube", path))["dashboard_cube"]


def merchant_profitability(spark: SparkSession, path: str) -> DataFrame:
    """Transaction and subscription revenue of each merchant, less the chargebacks to be expected."""
    t, priced = _payments(spark, path)
    return analysis.merchant_profitability(priced, t.subscriptions, t.tariffs, t.accounts, t.account_risk_profiles)


def month_close_cost_true_up(spark: SparkSession, path: str) -> DataFrame:
    """What late payments change in each provider's tier and cost after the month has closed."""
    t = Tables(spark, path)
    return decisions.month_close_cost_true_up(t.payment_attempts, t.payment_arrivals, t.payment_system_volume_tiers)


def plan_tier_moves(spark: SparkSession, path: str) -> DataFrame:
    """Volume to move between providers so that one reaches its next tier at a net gain."""
    tiers_table = Tables(spark, path).payment_system_volume_tiers
    return decisions.plan_tier_moves(_monthly_pricing(spark, path).checkpoint(), tiers_table)


def recommend_tariffs(spark: SparkSession, path: str) -> DataFrame:
    """The tariff that would have cost each merchant least, and the saving."""
    t = Tables(spark, path)
    return decisions.recommend_tariffs(t.payment_attempts, t.subscriptions, t.tariff_payment_conditions, t.tariffs)


def provider_enablement_time(spark: SparkSession, path: str) -> DataFrame:
    """How long merchants wait for a provider that they asked for."""
    t = Tables(spark, path)
    return providers.provider_enablement_time(t.payment_systems, t.checkout_requests, t.checkout_request_changes)


def check_priced_tables(spark: SparkSession, path: str) -> DataFrame:
    """Keys and links of the priced tables, checked as published."""
    t = Tables(spark, path)
    written = files.publish_priced_tables(spark, path, files.job_output_dir(spark, "priced", path))
    parents = t.many(["accounts", "payment_systems", "tariffs", "payment_system_volume_tiers"])
    return quality.check_priced_tables(written["payments"], written["payment_system_monthly_pricing"], parents)


def merchant_payouts(spark: SparkSession, path: str) -> DataFrame:
    """What each merchant is paid out every month, with debts carried over."""
    t, priced = _payments(spark, path)
    return merchants.merchant_payouts(priced, t.subscriptions, t.tariffs, t.accounts)


def merchant_survival(spark: SparkSession, path: str) -> DataFrame:
    """The share of each business segment still open after any number of days."""
    return merchants.merchant_survival(Tables(spark, path).accounts)


def review_refund_risk(spark: SparkSession, path: str) -> DataFrame:
    """Each merchant's refunds against what its risk profile expects."""
    t = Tables(spark, path)
    return merchants.review_refund_risk(t.payment_attempts, t.accounts, t.account_risk_profiles)


def near_equal_emails(spark: SparkSession, path: str) -> DataFrame:
    """Emails that are equal but for case, or one typing error apart."""
    return merchants.near_equal_emails(Tables(spark, path).accounts)


def provider_outages(spark: SparkSession, path: str) -> DataFrame:
    """Stretches in which all payments of a provider failed."""
    return operations.provider_outages(Tables(spark, path).payment_attempts)
