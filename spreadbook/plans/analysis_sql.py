"""DuckDB statements that state what the analyses return."""

from __future__ import annotations

from spreadbook.functions.duck import measure_list, month, pct, ratio, select_finished
from spreadbook.operators.pricing_sql import MONTHLY_PRICING_CTES, PRICED_CTES

PROVIDER_MONTH_ECONOMICS_SQL = f"""WITH {PRICED_CTES},
sums AS (
  SELECT payment_system_id, pricing_month, {measure_list(['n', 'acc', 'gmv', 'fees', 'cost', 'rev'])}
  FROM priced GROUP BY payment_system_id, pricing_month
),
j AS (
  SELECT m.payment_system_id, m.pricing_month, m.volume_tier_id, m.provider_cost_rate,
         coalesce(s.n, 0) AS n, coalesce(s.acc, 0) AS acc, s.gmv, s.fees, s.cost, s.rev
  FROM monthly_pricing m LEFT JOIN sums s
    ON s.payment_system_id = m.payment_system_id AND s.pricing_month = m.pricing_month
)
SELECT payment_system_id, pricing_month, volume_tier_id, provider_cost_rate,
  {select_finished(['successful_payments', 'transacting_accounts', 'gross_payment_volume', 'total_client_fees',
                    'total_provider_cost', 'platform_transaction_revenue', 'weighted_platform_margin_rate_pct'])}
FROM j"""

ACCOUNT_MONTH_ECONOMICS_SQL = f"""WITH {PRICED_CTES}
SELECT account_id, pricing_month AS payment_month, CAST(count(*) AS BIGINT) AS successful_payments,
  CAST(sum(amount) AS DECIMAL(22,2)) AS gross_payment_volume,
  CAST(sum(client_fee_amount) AS DECIMAL(22,2)) AS total_client_fees,
  CAST(sum(platform_fee_amount) AS DECIMAL(22,2)) AS platform_transaction_revenue,
  CAST(count(DISTINCT tariff_id) AS BIGINT) AS tariffs_used
FROM priced WHERE valid GROUP BY account_id, pricing_month"""

_MONTH_PAIRS = f"""{PRICED_CTES},
months AS (
  SELECT pricing_month AS payment_month, {measure_list(['n', 'acc', 'gmv', 'fees', 'cost', 'rev'])}
  FROM priced WHERE valid GROUP BY pricing_month
),
pairs AS (
  SELECT m.*, p.n AS pn, p.acc AS pacc, p.gmv AS pgmv, p.fees AS pfees, p.cost AS pcost, p.rev AS prev
  FROM months m JOIN months p ON p.payment_month = m.payment_month - INTERVAL 1 MONTH
)"""


def _w(x: str, s: int = 2) -> str:
    return f"CAST(({x}) * {10 ** s} AS HUGEINT)"


def _change(now: str, before: str, s: int) -> str:
    return pct(f"{_w(now, s)} - {_w(before, s)}", _w(before, s), 2, num_scale=0, den_scale=0, result="DECIMAL(12,2)")


def _ratio_change(a1: str, b1: str, a0: str, b0: str) -> str:
    inner = pct(f"({a1}) * ({b0}) - ({a0}) * ({b1})", f"({b1}) * ({a0})", 2, num_scale=0, den_scale=0,
                result="DECIMAL(12,2)")
    return f"(CASE WHEN ({b1}) <> 0 AND ({b0}) <> 0 THEN {inner} END)"


def _rate_change(x1: str, g1: str, x0: str, g0: str) -> str:
    a1, b1, a0, b0 = (_w(v) for v in (x1, g1, x0, g0))
    return pct(f"{a1} * {b0} - {a0} * {b1}", f"{b1} * {b0}", 3, num_scale=0, den_scale=0, result="DECIMAL(9,3)")


MONTHLY_DRIVER_TREE_SQL = f"""WITH {_MONTH_PAIRS}
SELECT payment_month,
  {_change('rev', 'prev', 2)} AS revenue_change_pct,
  {_change('gmv', 'pgmv', 2)} AS gmv_change_pct,
  {_change('acc', 'pacc', 0)} AS active_accounts_change_pct,
  {_ratio_change('CAST(n AS HUGEINT)', 'CAST(acc AS HUGEINT)', 'CAST(pn AS HUGEINT)', 'CAST(pacc AS HUGEINT)')}
    AS payments_per_account_change_pct,
  {_ratio_change(_w('gmv'), 'CAST(n AS HUGEINT)', _w('pgmv'), 'CAST(pn AS HUGEINT)')} AS average_payment_change_pct,
  {_rate_change('rev', 'gmv', 'prev', 'pgmv')} AS margin_change_pp,
  {_rate_change('fees', 'gmv', 'pfees', 'pgmv')} AS client_rate_change_pp,
  {_rate_change('cost', 'gmv', 'pcost', 'pgmv')} AS provider_rate_change_pp
FROM pairs"""

_R1, _R0, _G1, _G0 = _w("rev"), _w("prev"), _w("gmv"), _w("pgmv")
_VOLUME = f"(({_G1} - {_G0}) * {_R0})"
_MARGIN = f"({_R1} * {_G0} - {_G1} * {_R0})"
_SHARE_DEN = f"({_G0} * ({_R1} - {_R0}))"

REVENUE_BRIDGE_SQL = f"""WITH {_MONTH_PAIRS}
SELECT payment_month,
  CAST(prev AS DECIMAL(22,2)) AS revenue_before,
  CAST(rev AS DECIMAL(22,2)) AS revenue_after,
  CAST(rev - prev AS DECIMAL(22,2)) AS revenue_change,
  {pct(f'{_R1} - {_R0}', _R0, 2, num_scale=0, den_scale=0, result='DECIMAL(12,2)')} AS revenue_change_pct,
  {ratio(_VOLUME, f'{_G0} * 100', 2, num_scale=0, den_scale=0, result='DECIMAL(22,2)')} AS volume_effect,
  {ratio(_MARGIN, f'{_G0} * 100', 2, num_scale=0, den_scale=0, result='DECIMAL(22,2)')} AS margin_effect,
  {pct(_VOLUME, _SHARE_DEN, 2, num_scale=0, den_scale=0, result='DECIMAL(12,2)')} AS volume_effect_share_pct,
  {pct(_MARGIN, _SHARE_DEN, 2, num_scale=0, den_scale=0, result='DECIMAL(12,2)')} AS margin_effect_share_pct
FROM pairs"""

TIER_TRANSITIONS_SQL = f"""WITH {MONTHLY_PRICING_CTES},
t AS (
  SELECT m.*, v.tier_name, v.min_monthly_volume FROM monthly_pricing m
  JOIN payment_system_volume_tiers v ON v.volume_tier_id = m.volume_tier_id
)
SELECT s.payment_system_name, cur.pricing_month, prv.tier_name AS previous_tier_name, cur.tier_name,
  prv.provider_cost_rate AS previous_cost_rate, cur.provider_cost_rate,
  prv.monthly_volume AS previous_volume, cur.monthly_volume,
  CASE WHEN cur.min_monthly_volume > prv.min_monthly_volume THEN 'up' ELSE 'down' END AS direction
FROM t cur JOIN t prv ON prv.payment_system_id = cur.payment_system_id
  AND prv.pricing_month = cur.pricing_month - INTERVAL 1 MONTH
JOIN payment_systems s ON s.payment_system_id = cur.payment_system_id
WHERE prv.volume_tier_id <> cur.volume_tier_id"""

TIER_THRESHOLD_PROXIMITY_SQL = f"""WITH {MONTHLY_PRICING_CTES},
j AS (
  SELECT m.*, v.min_monthly_volume AS floor_volume,
    (SELECT min(o.min_monthly_volume) FROM payment_system_volume_tiers o
      WHERE o.payment_system_id = v.payment_system_id AND o.min_monthly_volume > v.min_monthly_volume)
      AS next_tier_floor
  FROM monthly_pricing m JOIN payment_system_volume_tiers v ON v.volume_tier_id = m.volume_tier_id
)
SELECT payment_system_id, pricing_month, monthly_volume, volume_tier_id,
  CAST(next_tier_floor AS DECIMAL(18,2)) AS next_tier_floor,
  CAST(next_tier_floor - monthly_volume AS DECIMAL(22,2)) AS volume_to_next_tier,
  CAST(monthly_volume - floor_volume AS DECIMAL(22,2)) AS cushion_above_floor,
  coalesce(next_tier_floor - monthly_volume <= 0.05 * next_tier_floor, false) AS near_next_tier,
  coalesce(floor_volume > 0 AND monthly_volume - floor_volume < 0.05 * floor_volume, false) AS near_lower_tier
FROM j"""

TARIFF_BREAK_EVEN_SQL = f"""WITH c AS (
  SELECT t.tariff_name, s.payment_system_name, t.monthly_price,
    CAST(s.base_market_fee_rate - c.client_fee_rate AS DECIMAL(7,6)) AS rate_saving
  FROM tariff_payment_conditions c JOIN tariffs t ON t.tariff_id = c.tariff_id
  JOIN payment_systems s ON s.payment_system_id = c.payment_system_id
)
SELECT tariff_name, payment_system_name, monthly_price, rate_saving,
  CASE WHEN rate_saving > 0 THEN
    {ratio('monthly_price', 'rate_saving', 2, num_scale=2, den_scale=6, result='DECIMAL(22,2)')} END
    AS break_even_monthly_gmv
FROM c"""

PAID_TARIFF_PAYBACK_SQL = f"""WITH {PRICED_CTES},
v AS (
  SELECT p.account_id, p.pricing_month, p.tariff_id, t.monthly_price, p.amount,
    p.amount * (s.base_market_fee_rate - c.client_fee_rate) AS saving
  FROM priced p JOIN tariffs t ON t.tariff_id = p.tariff_id AND t.monthly_price > 0
  LEFT JOIN tariff_payment_conditions c ON c.tariff_id = p.tariff_id AND c.payment_system_id = p.payment_system_id
  LEFT JOIN payment_systems s ON s.payment_system_id = p.payment_system_id
  WHERE p.valid
)
SELECT account_id, pricing_month AS payment_month, tariff_id, CAST(sum(amount) AS DECIMAL(22,2)) AS gross_payment_volume,
  CAST(round(sum(saving), 2) AS DECIMAL(22,2)) AS fee_saving, monthly_price,
  CAST(round(sum(saving), 2) AS DECIMAL(22,2)) >= monthly_price AS covers_price
FROM v GROUP BY account_id, pricing_month, tariff_id, monthly_price"""

GRADUATED_PROVIDER_PRICING_SQL = f"""WITH {MONTHLY_PRICING_CTES},
g AS (
  SELECT m.payment_system_id, m.pricing_month, m.monthly_volume, m.provider_cost_rate,
    sum(t.provider_cost_rate * greatest(least(m.monthly_volume, coalesce(t.max_monthly_volume, m.monthly_volume))
        - t.min_monthly_volume, 0)) AS graduated
  FROM monthly_pricing m LEFT JOIN payment_system_volume_tiers t ON t.payment_system_id = m.payment_system_id
  GROUP BY m.payment_system_id, m.pricing_month, m.monthly_volume, m.provider_cost_rate
)
SELECT payment_system_id, pricing_month, monthly_volume,
  CAST(round(monthly_volume * provider_cost_rate, 2) AS DECIMAL(22,2)) AS whole_volume_cost,
  CAST(round(graduated, 2) AS DECIMAL(22,2)) AS graduated_cost,
  CAST(round(graduated, 2) - round(monthly_volume * provider_cost_rate, 2) AS DECIMAL(22,2)) AS cost_difference
FROM g"""

BILLED_CTES = """cal AS (
  SELECT CAST(m AS DATE) AS payment_month FROM range(DATE '2022-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) r(m)
),
sub_periods AS (
  SELECT DISTINCT subscription_id, account_id, tariff_id, valid_from, paid_till
  FROM subscriptions WHERE valid_from < paid_till
),
billed AS (
  SELECT c.payment_month, a.account_id, p.tariff_id
  FROM cal c CROSS JOIN accounts a
  JOIN sub_periods p ON p.account_id = a.account_id
    AND p.valid_from <= CAST(c.payment_month AS TIMESTAMP) AND CAST(c.payment_month AS TIMESTAMP) < p.paid_till
  QUALIFY row_number() OVER (PARTITION BY c.payment_month, a.account_id
                             ORDER BY p.valid_from DESC, p.subscription_id DESC) = 1
)"""

TOTAL_PLATFORM_REVENUE_SQL = f"""WITH {PRICED_CTES},
{BILLED_CTES},
subs AS (
  SELECT b.payment_month, sum(t.monthly_price) AS price, count(*) FILTER (WHERE t.monthly_price > 0) AS billed
  FROM billed b JOIN tariffs t ON t.tariff_id = b.tariff_id GROUP BY b.payment_month
),
tx AS (
  SELECT pricing_month AS payment_month, sum(platform_fee_amount) AS rev FROM priced WHERE valid GROUP BY pricing_month
)
SELECT c.payment_month, CAST(coalesce(tx.rev, 0) AS DECIMAL(22,2)) AS transaction_revenue,
  CAST(coalesce(subs.price, 0) AS DECIMAL(22,2)) AS subscription_revenue,
  CAST(coalesce(subs.billed, 0) AS BIGINT) AS billed_accounts,
  CAST(coalesce(tx.rev, 0) + coalesce(subs.price, 0) AS DECIMAL(22,2)) AS total_revenue
FROM cal c LEFT JOIN tx ON tx.payment_month = c.payment_month LEFT JOIN subs ON subs.payment_month = c.payment_month"""


MERCHANT_COHORT_RETENTION_SQL = f"""WITH active AS (
  SELECT DISTINCT account_id, {month('created_at')} AS payment_month FROM payment_attempts
  WHERE status = 'succeeded' AND NOT coalesce(is_deleted, false)
), cohorts AS (
  SELECT account_id, {month('created_at')} AS cohort_month FROM accounts
), sizes AS (
  SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY cohort_month
), counts AS (
  SELECT c.cohort_month,
    (year(a.payment_month) - year(c.cohort_month)) * 12 + month(a.payment_month) - month(c.cohort_month) AS k,
    count(*) AS active_accounts
  FROM active a JOIN cohorts c ON c.account_id = a.account_id
  GROUP BY ALL HAVING k >= 0
), ages AS (
  SELECT cohort_month, size, unnest(range(0, date_diff('month', cohort_month, (SELECT max(payment_month) FROM active)) + 1)) AS k
  FROM sizes
)
SELECT s.cohort_month, CAST(s.k AS INTEGER) AS months_since_creation, CAST(s.size AS BIGINT) AS cohort_accounts,
  CAST(coalesce(c.active_accounts, 0) AS BIGINT) AS active_accounts,
  {pct('coalesce(c.active_accounts, 0)', 's.size', 2, num_scale=0, den_scale=0, result='DECIMAL(9,2)')} AS retention_pct
FROM ages s LEFT JOIN counts c ON c.cohort_month = s.cohort_month AND c.k = s.k"""

PROVIDER_ROUTING_SAVINGS_SQL = f"""WITH {PRICED_CTES},
sums AS (
  SELECT pricing_month AS payment_month, sum(amount) AS gmv, sum(payment_system_fee_amount) AS cost
  FROM priced WHERE valid GROUP BY pricing_month
), cheapest AS (
  SELECT pricing_month AS payment_month, min(provider_cost_rate) AS rate FROM monthly_pricing GROUP BY pricing_month
)
SELECT s.payment_month, CAST(s.gmv AS DECIMAL(22,2)) AS gross_payment_volume,
  CAST(s.cost AS DECIMAL(22,2)) AS actual_provider_cost, c.rate AS cheapest_cost_rate,
  CAST(round(s.gmv * c.rate, 2) AS DECIMAL(22,2)) AS routed_provider_cost,
  CAST(CAST(s.cost AS DECIMAL(22,2)) - round(s.gmv * c.rate, 2) AS DECIMAL(22,2)) AS potential_saving
FROM sums s JOIN cheapest c ON c.payment_month = s.payment_month"""


CHURNED_MERCHANT_REVENUE_LOSS_SQL = f"""WITH {PRICED_CTES},
per_month AS (
  SELECT account_id, pricing_month AS payment_month, sum(amount) AS gmv, sum(platform_fee_amount) AS rev
  FROM priced WHERE valid GROUP BY account_id, pricing_month
), closed AS (
  SELECT account_id, {month('closed_at')} AS churn_month FROM accounts WHERE closed_at IS NOT NULL
), sums AS (
  SELECT c.churn_month, count(DISTINCT c.account_id) AS churned,
    coalesce(sum(p.gmv) FILTER (WHERE p.payment_month >= c.churn_month - INTERVAL 3 MONTH
                                  AND p.payment_month < c.churn_month), 0) AS gmv,
    coalesce(sum(p.rev) FILTER (WHERE p.payment_month >= c.churn_month - INTERVAL 3 MONTH
                                  AND p.payment_month < c.churn_month), 0) AS rev
  FROM closed c LEFT JOIN per_month p ON p.account_id = c.account_id
  GROUP BY c.churn_month
)
SELECT churn_month, CAST(churned AS BIGINT) AS churned_accounts,
  CAST(gmv AS DECIMAL(22,2)) AS trailing_gross_payment_volume, CAST(rev AS DECIMAL(22,2)) AS trailing_platform_revenue,
  {ratio('rev', '3', 2, den_scale=0, result='DECIMAL(22,2)')} AS monthly_revenue_at_risk
FROM sums"""


TIER_HEADROOM_FORECAST_SQL = f"""WITH {MONTHLY_PRICING_CTES},
floors AS (
  SELECT v.volume_tier_id,
    (SELECT min(o.min_monthly_volume) FROM payment_system_volume_tiers o
      WHERE o.payment_system_id = v.payment_system_id AND o.min_monthly_volume > v.min_monthly_volume)
      AS next_tier_floor
  FROM payment_system_volume_tiers v
), j AS (
  SELECT m.payment_system_id, m.pricing_month, m.monthly_volume, b.monthly_volume AS volume_before, f.next_tier_floor,
    CAST((m.monthly_volume - b.monthly_volume) * 100 AS HUGEINT) AS delta,
    CAST((f.next_tier_floor - m.monthly_volume) * 100 AS HUGEINT) AS need
  FROM monthly_pricing m
  JOIN monthly_pricing b ON b.payment_system_id = m.payment_system_id
   AND b.pricing_month = m.pricing_month - INTERVAL 3 MONTH
  JOIN floors f ON f.volume_tier_id = m.volume_tier_id
)
SELECT payment_system_id, pricing_month, monthly_volume, volume_before,
  {ratio('monthly_volume - volume_before', '3', 2, den_scale=0, result='DECIMAL(22,2)')} AS average_monthly_change,
  CAST(next_tier_floor AS DECIMAL(18,2)) AS next_tier_floor,
  CAST(CASE WHEN next_tier_floor IS NOT NULL AND delta > 0 THEN
    CASE WHEN need <= 0 THEN 0 ELSE (need * 3 + delta - 1) // delta END END AS BIGINT) AS months_to_next_tier
FROM j"""

MERCHANT_PROFITABILITY_SQL = f"""WITH {PRICED_CTES},
{BILLED_CTES},
earned AS (
  SELECT account_id, sum(amount) AS gmv, sum(platform_fee_amount) AS rev FROM priced WHERE valid GROUP BY account_id
),
fees AS (
  SELECT b.account_id, sum(t.monthly_price) AS price FROM billed b JOIN tariffs t ON t.tariff_id = b.tariff_id GROUP BY b.account_id
),
parts AS (
  SELECT a.account_id, CAST(coalesce(e.gmv, 0) AS DECIMAL(22,2)) AS gross_payment_volume,
    CAST(coalesce(e.rev, 0) AS DECIMAL(22,2)) AS transaction_revenue,
    CAST(coalesce(f.price, 0) AS DECIMAL(22,2)) AS subscription_revenue,
    CAST(coalesce(round(e.gmv * r.chargeback_rate, 2), 0) AS DECIMAL(22,2)) AS expected_chargeback_loss
  FROM accounts a LEFT JOIN earned e ON e.account_id = a.account_id LEFT JOIN fees f ON f.account_id = a.account_id
  LEFT JOIN account_risk_profiles r ON r.account_id = a.account_id
)
SELECT *, CAST(transaction_revenue + subscription_revenue - expected_chargeback_loss AS DECIMAL(22,2)) AS contribution
FROM parts"""
