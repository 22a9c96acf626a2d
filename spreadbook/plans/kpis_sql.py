"""DuckDB statements that state what the KPI reports return."""

from __future__ import annotations

from spreadbook.functions.duck import (
    ALL_MEASURES,
    measure_list,
    month,
    pct,
    select_finished,
)
from spreadbook.operators.pricing_sql import PRICED_CTES

_MONTHLY_COLUMNS = [
    "successful_payments",
    "transacting_accounts",
    "gross_payment_volume",
    "average_payment_amount",
    "total_client_fees",
    "total_provider_cost",
    "platform_transaction_revenue",
    "merchant_net_volume",
    "risk_surcharge_revenue",
    "weighted_client_fee_rate_pct",
    "weighted_provider_cost_rate_pct",
    "weighted_platform_margin_rate_pct",
]

MONTHLY_PAYMENT_KPIS_SQL = f"""WITH {PRICED_CTES},
sums AS (
  SELECT pricing_month AS payment_month, count(*) AS all_attempts,
  {measure_list(ALL_MEASURES)}
  FROM priced GROUP BY pricing_month
)
SELECT payment_month, CAST(all_attempts AS BIGINT) AS all_attempts,
  CAST(n AS BIGINT) AS successful_payments,
  CAST(acc AS BIGINT) AS transacting_accounts,
  {pct('n', 'all_attempts', 2, num_scale=0, den_scale=0, result='DECIMAL(9,2)')} AS success_rate_pct,
  {select_finished(_MONTHLY_COLUMNS[2:])},
  CAST(sum(coalesce(gmv, 0)) OVER (ORDER BY payment_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DECIMAL(22,2)) AS cumulative_gross_payment_volume,
  CAST(sum(coalesce(rev, 0)) OVER (ORDER BY payment_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DECIMAL(22,2)) AS cumulative_platform_revenue
FROM sums"""

PAYMENT_STATUS_DISTRIBUTION_SQL = f"""WITH d AS (
  SELECT DISTINCT payment_id, status, coalesce(is_deleted, false) AS is_deleted FROM payment_attempts
), c AS (
  SELECT status, is_deleted, count(*) AS payment_count FROM d GROUP BY status, is_deleted
)
SELECT status, is_deleted, CAST(payment_count AS BIGINT) AS payment_count,
  {pct('payment_count', 'sum(payment_count) OVER ()', 2, num_scale=0, den_scale=0, result='DECIMAL(9,2)')}
    AS share_of_all_payments_pct
FROM c"""

MONTHLY_STATUS_MIX_SQL = f"""WITH d AS (
  SELECT DISTINCT payment_id, status, {month('created_at')} AS payment_month
  FROM payment_attempts WHERE NOT coalesce(is_deleted, false)
), c AS (
  SELECT payment_month, status, count(*) AS payment_count FROM d GROUP BY payment_month, status
)
SELECT payment_month, status, CAST(payment_count AS BIGINT) AS payment_count,
  {pct('payment_count', 'sum(payment_count) OVER (PARTITION BY payment_month)', 2, num_scale=0, den_scale=0,
       result='DECIMAL(9,2)')} AS monthly_status_share_pct
FROM c"""

_HEADLINE = [
    "successful_payments",
    "transacting_accounts",
]
_HEADLINE_MONEY = [
    "gross_payment_volume",
    "average_payment_amount",
]
_HEADLINE_REST = [
    "total_client_fees",
    "total_provider_cost",
    "platform_transaction_revenue",
    "merchant_net_volume",
    "weighted_client_fee_rate_pct",
    "weighted_provider_cost_rate_pct",
    "weighted_platform_margin_rate_pct",
]

HEADLINE_ECONOMICS_SQL = f"""WITH {PRICED_CTES},
sums AS (
  SELECT {measure_list(ALL_MEASURES)},
    count(DISTINCT payment_system_id) FILTER (WHERE valid) AS providers,
    quantile_cont(CAST(amount * 100 AS BIGINT), 0.5) FILTER (WHERE valid) AS median_cents2
  FROM priced
)
SELECT {select_finished(_HEADLINE)},
  CAST(providers AS BIGINT) AS payment_systems_used,
  {select_finished(_HEADLINE_MONEY)},
  CAST(CAST(CAST(floor(median_cents2 + 0.5) AS BIGINT) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
    AS median_payment_amount,
  {select_finished(_HEADLINE_REST)}
FROM sums"""

FEE_ALLOCATION_TOTALS_SQL = f"""WITH {PRICED_CTES}
SELECT CAST(sum(client_fee_amount) FILTER (WHERE valid) AS DECIMAL(22,2)) AS total_client_fees,
  CAST(sum(payment_system_fee_amount) FILTER (WHERE valid) + sum(platform_fee_amount) FILTER (WHERE valid)
       AS DECIMAL(22,2)) AS provider_cost_plus_platform_revenue,
  CAST(sum(client_fee_amount) FILTER (WHERE valid) - sum(payment_system_fee_amount) FILTER (WHERE valid)
       - sum(platform_fee_amount) FILTER (WHERE valid) AS DECIMAL(22,2)) AS rounding_difference
FROM priced"""

