"""DuckDB statements that state what the decision reports return."""

from __future__ import annotations

from spreadbook.functions.duck import VALID, month
from spreadbook.operators.pricing_sql import ATTEMPTS_CTE, MONTHLY_PRICING_CTES


def _tier_of(volume: str, column: str) -> str:
    """The column of the lowest tier of provider ``payment_system_id`` of relation s whose band holds the volume."""
    return f"""(SELECT arg_min(t.{column}, (t.min_monthly_volume, t.volume_tier_id)) FROM payment_system_volume_tiers t
    WHERE t.payment_system_id = s.payment_system_id AND t.min_monthly_volume <= {volume}
      AND (t.max_monthly_volume IS NULL OR {volume} < t.max_monthly_volume))"""


MONTH_CLOSE_COST_TRUE_UP_SQL = f"""WITH {ATTEMPTS_CTE},
first_arrivals AS (SELECT payment_id, min(arrived_at) AS arrived_at FROM payment_arrivals GROUP BY payment_id),
known AS (
  SELECT a.*, coalesce(f.arrived_at, a.created_at) AS arrived,
    coalesce(f.arrived_at, a.created_at) >= CAST(a.pricing_month AS TIMESTAMP) + INTERVAL 1 MONTH AS late
  FROM attempts a LEFT JOIN first_arrivals f ON f.payment_id = a.payment_id
),
s AS (
  SELECT payment_system_id, pricing_month,
    CAST(coalesce(sum(amount) FILTER (WHERE valid AND NOT late), 0) AS DECIMAL(22,2)) AS volume_at_close,
    count(*) FILTER (WHERE valid AND late) AS late_payments,
    CAST(coalesce(sum(amount) FILTER (WHERE valid), 0) AS DECIMAL(22,2)) AS final_volume,
    greatest(max((epoch_us(arrived) - epoch_us(created_at)) // 86400000000), 0) AS longest_delay_days
  FROM known GROUP BY payment_system_id, pricing_month
),
rated AS (
  SELECT *, {_tier_of('s.volume_at_close', 'volume_tier_id')} AS tier_at_close_id,
    {_tier_of('s.volume_at_close', 'provider_cost_rate')} AS cost_rate_at_close,
    {_tier_of('s.final_volume', 'volume_tier_id')} AS final_tier_id,
    {_tier_of('s.final_volume', 'provider_cost_rate')} AS final_cost_rate
  FROM s
),
costs AS (
  SELECT *, CAST(round(volume_at_close * cost_rate_at_close, 2) AS DECIMAL(22,2)) AS cost_at_close,
    CAST(round(final_volume * final_cost_rate, 2) AS DECIMAL(22,2)) AS final_cost
  FROM rated
)
SELECT payment_system_id, pricing_month, volume_at_close, tier_at_close_id, cost_rate_at_close, cost_at_close,
  late_payments, final_volume, final_tier_id, final_cost_rate, final_cost,
  CAST(final_cost - cost_at_close AS DECIMAL(22,2)) AS cost_true_up, longest_delay_days
FROM costs"""

PLAN_TIER_MOVES_SQL = f"""WITH {MONTHLY_PRICING_CTES},
receivers AS (
  SELECT m.pricing_month, m.payment_system_id AS receiver, m.monthly_volume, m.provider_cost_rate,
    t.min_monthly_volume - m.monthly_volume AS missing_volume, t.provider_cost_rate AS next_rate
  FROM monthly_pricing m JOIN payment_system_volume_tiers own ON own.volume_tier_id = m.volume_tier_id
  JOIN payment_system_volume_tiers t ON t.payment_system_id = m.payment_system_id AND t.min_monthly_volume > own.min_monthly_volume
  QUALIFY row_number() OVER (PARTITION BY m.payment_system_id, m.pricing_month ORDER BY t.min_monthly_volume, t.volume_tier_id) = 1
),
s AS (
  SELECT d.payment_system_id, d.pricing_month, d.provider_cost_rate AS rate, d.monthly_volume - r.missing_volume AS remaining,
    r.receiver, r.missing_volume, round(r.monthly_volume * (r.provider_cost_rate - r.next_rate), 2) AS receiver_gain
  FROM receivers r JOIN monthly_pricing d ON d.pricing_month = r.pricing_month AND d.payment_system_id <> r.receiver
    AND d.monthly_volume >= r.missing_volume
),
moves AS (
  SELECT *, round(remaining * ({_tier_of('s.remaining', 'provider_cost_rate')} - rate), 2) AS donor_loss FROM s
)
SELECT pricing_month, receiver AS payment_system_id, payment_system_id AS donor_payment_system_id,
  CAST(missing_volume AS DECIMAL(22,2)) AS missing_volume, CAST(receiver_gain AS DECIMAL(22,2)) AS receiver_gain,
  CAST(donor_loss AS DECIMAL(22,2)) AS donor_loss, CAST(receiver_gain - donor_loss AS DECIMAL(22,2)) AS net_gain
FROM moves WHERE receiver_gain > donor_loss
QUALIFY row_number() OVER (PARTITION BY pricing_month, receiver ORDER BY receiver_gain - donor_loss DESC, payment_system_id) = 1"""

RECOMMEND_TARIFFS_SQL = f"""WITH valid AS (
  SELECT DISTINCT payment_id, account_id, payment_system_id, created_at, amount, {month('created_at')} AS m
  FROM payment_attempts WHERE {VALID}
),
latest AS (
  SELECT account_id, created_at, payment_id FROM valid
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY created_at DESC, payment_id DESC) = 1
),
in_force AS (
  SELECT l.account_id, p.tariff_id
  FROM latest l LEFT JOIN subscriptions p
    ON p.account_id = l.account_id AND p.valid_from <= l.created_at AND l.created_at < p.paid_till
  QUALIFY row_number() OVER (PARTITION BY l.account_id ORDER BY p.valid_from DESC, p.subscription_id DESC) = 1
),
costs AS (
  SELECT v.account_id, t.tariff_id, coalesce(any_value(t.is_active), true) AS active,
    CASE WHEN count(*) = count(c.client_fee_rate) THEN
      CAST(round(sum(v.amount * c.client_fee_rate) + any_value(t.monthly_price) * count(DISTINCT v.m), 2) AS DECIMAL(22,2)) END AS cost
  FROM valid v CROSS JOIN tariffs t
  LEFT JOIN tariff_payment_conditions c ON c.tariff_id = t.tariff_id AND c.payment_system_id = v.payment_system_id
  GROUP BY v.account_id, t.tariff_id
),
best AS (
  SELECT c.account_id, c.tariff_id, c.cost FROM costs c JOIN in_force f ON f.account_id = c.account_id
  WHERE c.active AND c.cost IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.account_id
                             ORDER BY c.cost, c.tariff_id IS DISTINCT FROM f.tariff_id, c.tariff_id) = 1
)
SELECT f.account_id, f.tariff_id AS current_tariff_id, c.cost AS current_cost, b.tariff_id AS recommended_tariff_id,
  b.cost AS recommended_cost, CAST(c.cost - b.cost AS DECIMAL(22,2)) AS saving
FROM in_force f LEFT JOIN costs c ON c.account_id = f.account_id AND c.tariff_id = f.tariff_id
LEFT JOIN best b ON b.account_id = f.account_id"""
