"""DuckDB statements that state what the subscription operators return."""

from __future__ import annotations

BUILD_SUBSCRIPTION_PERIODS_SQL = """WITH points AS (
  SELECT s.account_id, s.valid_from AS changed_at, s.tariff_id, s.purchased_at, s.subscription_id
  FROM (SELECT DISTINCT * FROM subscriptions) s
  WHERE s.valid_from < s.paid_till AND s.account_id IN (SELECT account_id FROM accounts)
  QUALIFY row_number() OVER (PARTITION BY s.account_id, s.valid_from ORDER BY s.subscription_id DESC) = 1
),
bounded AS (
  SELECT p.*, a.created_at, a.account_status, coalesce(a.closed_at, TIMESTAMP '2026-07-01 00:00:00') AS end_at
  FROM points p JOIN accounts a ON a.account_id = p.account_id
  WHERE p.changed_at < coalesce(a.closed_at, TIMESTAMP '2026-07-01 00:00:00')
)
SELECT account_id,
  CAST(row_number() OVER (PARTITION BY account_id ORDER BY changed_at) AS INTEGER) AS period_number,
  tariff_id, greatest(purchased_at, created_at) AS purchased_at, changed_at AS valid_from,
  coalesce(lead(changed_at) OVER (PARTITION BY account_id ORDER BY changed_at), end_at) AS paid_till,
  CASE WHEN lead(changed_at) OVER (PARTITION BY account_id ORDER BY changed_at) IS NULL
        AND account_status = 'active' THEN 'active' ELSE 'expired' END AS status
FROM bounded"""

LATEST_TARIFF_DISTRIBUTION_SQL = """WITH latest AS (
  SELECT account_id, tariff_id, status FROM (SELECT DISTINCT * FROM subscriptions)
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY valid_from DESC, subscription_id DESC) = 1
)
SELECT t.tariff_name, t.monthly_price, l.status AS subscription_status, CAST(count(*) AS BIGINT) AS accounts
FROM latest l JOIN tariffs t ON t.tariff_id = l.tariff_id
GROUP BY t.tariff_name, t.monthly_price, l.status"""

TARIFF_MIGRATION_MATRIX_SQL = """WITH rows AS (
  SELECT DISTINCT * FROM subscriptions WHERE valid_from < paid_till
), moves AS (
  SELECT account_id,
    lag(tariff_id) OVER (PARTITION BY account_id ORDER BY valid_from, subscription_id) AS from_tariff_id,
    tariff_id AS to_tariff_id,
    row_number() OVER (PARTITION BY account_id ORDER BY valid_from, subscription_id) AS pos
  FROM rows
)
SELECT from_tariff_id, to_tariff_id, CAST(count(*) AS BIGINT) AS moves,
  CAST(count(DISTINCT account_id) AS BIGINT) AS accounts
FROM moves WHERE pos > 1 GROUP BY from_tariff_id, to_tariff_id"""
