"""DuckDB statements that state what the provider, tariff, risk and merchant reports return."""

from __future__ import annotations

from spreadbook.functions.duck import measure_list, pct, ratio, select_finished
from spreadbook.operators.pricing_sql import MONTHLY_PRICING_CTES, PRICED_CTES


def _rate_pct(expr: str) -> str:
    return f"CAST(round(({expr}) * 100, 3) AS DECIMAL(9,3))"


PROVIDER_PERFORMANCE_SQL = f"""WITH {PRICED_CTES},
sums AS (
  SELECT payment_system_id, count(*) AS all_attempts, {measure_list(['n', 'acc', 'gmv', 'fees', 'cost', 'rev'])}
  FROM priced GROUP BY payment_system_id
),
j AS (
  SELECT s.payment_system_id, s.payment_system_name, s.provider_type, s.base_market_fee_rate,
         coalesce(m.all_attempts, 0) AS all_attempts, coalesce(m.n, 0) AS n, coalesce(m.acc, 0) AS acc,
         m.gmv, m.fees, m.cost, m.rev
  FROM payment_systems s LEFT JOIN sums m ON m.payment_system_id = s.payment_system_id
)
SELECT payment_system_id, payment_system_name, provider_type,
  {_rate_pct('base_market_fee_rate')} AS base_market_fee_rate_pct,
  CAST(all_attempts AS BIGINT) AS all_attempts,
  {select_finished(['successful_payments', 'transacting_accounts'])},
  {pct('n', 'all_attempts', 2, num_scale=0, den_scale=0, result='DECIMAL(9,2)')} AS success_rate_pct,
  {select_finished(['gross_payment_volume', 'average_payment_amount', 'total_client_fees', 'total_provider_cost',
                    'platform_transaction_revenue', 'weighted_client_fee_rate_pct',
                    'weighted_provider_cost_rate_pct', 'weighted_platform_margin_rate_pct'])}
FROM j"""

PROVIDER_TIER_HISTORY_SQL = f"""WITH {MONTHLY_PRICING_CTES}
SELECT m.pricing_month, s.payment_system_name, m.monthly_volume, t.tier_name,
  t.min_monthly_volume AS tier_min_volume, t.max_monthly_volume AS tier_max_volume,
  {_rate_pct('s.base_market_fee_rate')} AS market_fee_rate_pct,
  {_rate_pct('m.provider_cost_rate')} AS provider_cost_rate_pct,
  {_rate_pct('s.base_market_fee_rate - m.provider_cost_rate')} AS wholesale_discount_vs_market_pct_points
FROM monthly_pricing m
JOIN payment_systems s ON s.payment_system_id = m.payment_system_id
JOIN payment_system_volume_tiers t ON t.volume_tier_id = m.volume_tier_id"""

PROVIDER_VOLUME_SHARE_SQL = f"""WITH v AS (
  SELECT DISTINCT payment_id, payment_system_id, amount FROM payment_attempts
  WHERE status = 'succeeded' AND NOT coalesce(is_deleted, false)
), g AS (
  SELECT s.payment_system_name, sum(v.amount) AS gmv
  FROM v JOIN payment_systems s ON s.payment_system_id = v.payment_system_id
  GROUP BY s.payment_system_id, s.payment_system_name
)
SELECT payment_system_name, CAST(gmv AS DECIMAL(22,2)) AS gross_payment_volume,
  {pct('gmv', 'sum(gmv) OVER ()', 2, result='DECIMAL(9,2)')} AS payment_volume_share_pct
FROM g"""

TIER_DISTRIBUTION_SQL = f"""WITH {MONTHLY_PRICING_CTES}
SELECT s.payment_system_name, t.tier_name, CAST(count(*) AS BIGINT) AS months_in_tier,
  CAST(min(m.monthly_volume) AS DECIMAL(22,2)) AS min_monthly_volume,
  CAST(max(m.monthly_volume) AS DECIMAL(22,2)) AS max_monthly_volume
FROM monthly_pricing m
JOIN payment_systems s ON s.payment_system_id = m.payment_system_id
JOIN payment_system_volume_tiers t ON t.volume_tier_id = m.volume_tier_id
GROUP BY s.payment_system_name, t.tier_name"""

TARIFF_ECONOMICS_SQL = f"""WITH {PRICED_CTES},
sums AS (
  SELECT tariff_id, {measure_list(['n', 'acc', 'gmv', 'fees', 'cost', 'rev', 'risk', 'base'])},
    count(DISTINCT payment_system_id) FILTER (WHERE valid) AS providers
  FROM priced GROUP BY tariff_id
),
j AS (
  SELECT t.tariff_id, t.tariff_name, t.monthly_price, coalesce(m.n, 0) AS n, coalesce(m.acc, 0) AS acc,
         coalesce(m.providers, 0) AS providers, m.gmv, m.fees, m.cost, m.rev, m.risk, m.base
  FROM tariffs t LEFT JOIN sums m ON m.tariff_id = t.tariff_id
)
SELECT tariff_id, tariff_name, monthly_price,
  {select_finished(['successful_payments', 'transacting_accounts'])},
  CAST(providers AS BIGINT) AS payment_systems_used,
  {select_finished(['gross_payment_volume', 'average_payment_amount', 'total_client_fees', 'total_provider_cost',
                    'platform_transaction_revenue', 'risk_surcharge_revenue', 'weighted_base_client_fee_rate_pct',
                    'weighted_effective_client_fee_rate_pct', 'weighted_provider_cost_rate_pct',
                    'weighted_platform_margin_rate_pct'])}
FROM j"""

TARIFF_PROVIDER_MATRIX_SQL = f"""WITH {PRICED_CTES},
sums AS (
  SELECT tariff_id, payment_system_id, {measure_list(['n', 'acc', 'gmv', 'cost', 'rev', 'risk'])}
  FROM priced GROUP BY tariff_id, payment_system_id
),
j AS (
  SELECT t.tariff_name, s.payment_system_name, c.client_fee_rate, s.base_market_fee_rate,
         coalesce(m.n, 0) AS n, coalesce(m.acc, 0) AS acc, m.gmv, m.cost, m.rev, m.risk
  FROM tariff_payment_conditions c
  JOIN tariffs t ON t.tariff_id = c.tariff_id
  JOIN payment_systems s ON s.payment_system_id = c.payment_system_id
  LEFT JOIN sums m ON m.tariff_id = c.tariff_id AND m.payment_system_id = c.payment_system_id
)
SELECT tariff_name, payment_system_name,
  {_rate_pct('client_fee_rate')} AS base_client_fee_rate_pct,
  {_rate_pct('base_market_fee_rate - client_fee_rate')} AS discount_from_market_pct_points,
  {select_finished(['successful_payments', 'transacting_accounts', 'gross_payment_volume',
                    'weighted_risk_surcharge_rate_pct', 'weighted_provider_cost_rate_pct',
                    'weighted_platform_margin_rate_pct', 'platform_transaction_revenue'])}
FROM j"""


RISK_LEVEL_ECONOMICS_SQL = f"""WITH {PRICED_CTES},
profiles AS (
  SELECT risk_level, count(*) AS accounts_in_profile, sum(risk_score) AS score, count(risk_score) AS n_score,
    sum(chargeback_rate) AS cb, count(chargeback_rate) AS n_cb, sum(refund_rate) AS rf, count(refund_rate) AS n_rf,
    sum(risk_surcharge_rate) AS sc, count(risk_surcharge_rate) AS n_sc
  FROM account_risk_profiles GROUP BY risk_level
),
pay AS (
  SELECT r.risk_level, {measure_list(['n', 'acc', 'gmv', 'fees', 'cost', 'rev', 'risk'], 'p.')}
  FROM priced p JOIN account_risk_profiles r ON r.account_id = p.account_id
  WHERE p.valid
  GROUP BY r.risk_level
)
SELECT f.risk_level, CAST(f.accounts_in_profile AS BIGINT) AS accounts_in_profile,
  CAST(y.acc AS BIGINT) AS transacting_accounts, CAST(y.n AS BIGINT) AS successful_payments,
  {ratio('f.score', 'f.n_score', 4, num_scale=4, den_scale=0, result='DECIMAL(7,4)')} AS average_risk_score,
  {pct('f.cb', 'f.n_cb', 3, num_scale=6, den_scale=0, result='DECIMAL(9,3)')} AS average_chargeback_rate_pct,
  {pct('f.rf', 'f.n_rf', 3, num_scale=6, den_scale=0, result='DECIMAL(9,3)')} AS average_refund_rate_pct,
  {pct('f.sc', 'f.n_sc', 3, num_scale=6, den_scale=0, result='DECIMAL(9,3)')} AS configured_risk_surcharge_pct,
  {select_finished(['gross_payment_volume', 'average_payment_amount', 'total_client_fees', 'total_provider_cost',
                    'platform_transaction_revenue', 'risk_surcharge_revenue'], 'y')},
  CAST(round(y.rev - y.risk, 2) AS DECIMAL(22,2)) AS base_margin_revenue,
  {select_finished(['weighted_effective_client_fee_rate_pct', 'weighted_provider_cost_rate_pct',
                    'weighted_platform_margin_rate_pct'], 'y')}
FROM profiles f LEFT JOIN pay y ON y.risk_level = f.risk_level"""

CUSTOMER_PAYMENT_SUMMARY_SQL = f"""WITH {PRICED_CTES},
sums AS (
  SELECT account_id, {measure_list(['n', 'gmv', 'fees', 'cost', 'rev', 'risk', 'net'])},
    count(DISTINCT payment_system_id) AS providers, count(DISTINCT tariff_id) AS tariffs_n,
    min(created_at) AS first_payment_at, max(created_at) AS last_payment_at
  FROM priced WHERE valid GROUP BY account_id
),
j AS (
  SELECT s.*, a.email, a.region, a.business_segment, a.company_size, a.account_status,
         r.risk_level, r.risk_score, r.chargeback_rate, r.refund_rate
  FROM sums s JOIN accounts a ON a.account_id = s.account_id
  JOIN account_risk_profiles r ON r.account_id = s.account_id
  ORDER BY s.rev DESC NULLS LAST, s.account_id
  LIMIT 100
)
SELECT account_id, email, region, business_segment, company_size, account_status, risk_level, risk_score,
  {_rate_pct('chargeback_rate')} AS chargeback_rate_pct, {_rate_pct('refund_rate')} AS refund_rate_pct,
  CAST(n AS BIGINT) AS successful_payments, CAST(providers AS BIGINT) AS payment_systems_used,
  CAST(tariffs_n AS BIGINT) AS tariffs_used, first_payment_at, last_payment_at,
  {select_finished(['gross_payment_volume', 'average_payment_amount', 'total_client_fees', 'total_provider_cost',
                    'platform_transaction_revenue', 'risk_surcharge_revenue', 'merchant_net_volume',
                    'weighted_platform_margin_rate_pct'])}
FROM j"""

SEGMENT_SIZE_MIX_SQL = f"""WITH {PRICED_CTES},
sums AS (
  SELECT a.business_segment, a.company_size, {measure_list(['n', 'acc', 'gmv', 'rev'], 'p.')}
  FROM priced p JOIN accounts a ON a.account_id = p.account_id
  WHERE p.valid
  GROUP BY a.business_segment, a.company_size
)
SELECT business_segment, company_size,
  {select_finished(['transacting_accounts', 'successful_payments', 'gross_payment_volume',
                    'platform_transaction_revenue', 'weighted_platform_margin_rate_pct', 'average_payment_amount'])}
FROM sums"""

PROVIDER_REVENUE_RANKING_SQL = f"""WITH {PRICED_CTES}
SELECT payment_system_id, CAST(sum(amount) AS DECIMAL(22,2)) AS gmv,
  CAST(sum(platform_fee_amount) AS DECIMAL(22,2)) AS revenue
FROM priced GROUP BY payment_system_id"""
