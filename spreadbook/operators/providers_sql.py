"""DuckDB statements that state what the provider and checkout operators return."""

from __future__ import annotations

MAIN_PROVIDER_CTE = """main_provider AS (
  SELECT account_id, payment_system_id, provider_volume FROM (
    SELECT account_id, payment_system_id, sum(amount) AS provider_volume
    FROM (SELECT DISTINCT payment_id, account_id, payment_system_id, amount FROM payment_attempts
          WHERE status = 'succeeded' AND NOT coalesce(is_deleted, false))
    GROUP BY account_id, payment_system_id)
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY provider_volume DESC, payment_system_id) = 1
)"""

PRIMARY_PROVIDER_SQL = f"""WITH {MAIN_PROVIDER_CTE}
SELECT account_id, payment_system_id, CAST(provider_volume AS DECIMAL(22,2)) AS provider_volume FROM main_provider"""

ELIGIBLE_PROVIDERS_SQL = f"""WITH {MAIN_PROVIDER_CTE}
SELECT a.account_id, s.payment_system_id
FROM accounts a CROSS JOIN (SELECT DISTINCT payment_system_id FROM payment_systems) s
LEFT JOIN main_provider m ON m.account_id = a.account_id
WHERE m.payment_system_id IS NULL OR m.payment_system_id <> s.payment_system_id"""

INELIGIBLE_CHECKOUT_REQUESTS_SQL = f"""WITH {MAIN_PROVIDER_CTE}
SELECT r.request_id, r.account_id, r.requested_payment_system_id, r.created_at, r.status,
  CAST(m.provider_volume AS DECIMAL(22,2)) AS main_provider_volume
FROM checkout_requests r JOIN main_provider m
  ON m.account_id = r.account_id AND m.payment_system_id = r.requested_payment_system_id"""

CHECKOUT_REQUEST_SUMMARY_SQL = """WITH grid AS (
  SELECT s.payment_system_id, s.payment_system_name, st.status
  FROM payment_systems s CROSS JOIN (VALUES ('new'), ('in_progress'), ('approved'), ('rejected')) st(status)
), c AS (
  SELECT requested_payment_system_id AS payment_system_id, status, count(*) AS n,
         count(DISTINCT account_id) AS accounts
  FROM checkout_requests GROUP BY requested_payment_system_id, status
)
SELECT g.payment_system_id, g.payment_system_name, g.status, CAST(coalesce(c.n, 0) AS BIGINT) AS request_count,
  CAST(coalesce(c.accounts, 0) AS BIGINT) AS requesting_accounts
FROM grid g LEFT JOIN c ON c.payment_system_id = g.payment_system_id AND c.status = g.status"""

BUILD_TARIFF_CONDITIONS_SQL = """SELECT c.condition_id, c.tariff_id, c.payment_system_id, c.client_fee_rate,
  CAST(s.base_market_fee_rate - c.client_fee_rate AS DECIMAL(7,6)) AS discount_from_market_rate
FROM tariff_payment_conditions c LEFT JOIN payment_systems s ON s.payment_system_id = c.payment_system_id"""

PROVIDER_ENABLEMENT_TIME_SQL = """WITH approvals AS (
  SELECT request_id, min(changed_at) AS enabled_at FROM checkout_request_changes WHERE status = 'approved' GROUP BY request_id
), waits AS (
  SELECT r.requested_payment_system_id AS payment_system_id,
    CASE WHEN r.status = 'approved' THEN (epoch_us(a.enabled_at) - epoch_us(r.created_at)) / 3600000000 END AS hours
  FROM checkout_requests r LEFT JOIN approvals a ON a.request_id = r.request_id
)
SELECT s.payment_system_id, any_value(s.payment_system_name) AS payment_system_name,
  count(w.payment_system_id) AS request_count, count(w.hours) AS enabled_count,
  quantile_cont(w.hours, 0.5) AS median_hours, quantile_cont(w.hours, 0.9) AS p90_hours, max(w.hours) AS longest_hours
FROM payment_systems s LEFT JOIN waits w ON w.payment_system_id = s.payment_system_id
GROUP BY s.payment_system_id"""
