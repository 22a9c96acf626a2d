"""DuckDB statements that state what the reports on providers return."""

from __future__ import annotations

from spreadbook.functions.duck import VALID

PROVIDER_OUTAGES_SQL = """WITH decided AS (
  SELECT *, lead(created_at) OVER w AS next_at, row_number() OVER w - row_number() OVER (
    PARTITION BY payment_system_id, status = 'failed' ORDER BY created_at, payment_id) AS run
  FROM (SELECT DISTINCT * FROM payment_attempts WHERE status <> 'pending')
  WINDOW w AS (PARTITION BY payment_system_id ORDER BY created_at, payment_id)
)
SELECT payment_system_id, arg_min(payment_id, (created_at, payment_id)) AS first_payment_id, min(created_at) AS started_at,
  max(created_at) AS last_failure_at, arg_max((next_at,), (created_at, payment_id))[1] AS recovered_at,
  CAST(count(*) AS BIGINT) AS failed_payments, CAST(sum(amount) AS DECIMAL(22,2)) AS failed_amount,
  CAST(count(DISTINCT account_id) AS BIGINT) AS affected_accounts
FROM decided WHERE status = 'failed' GROUP BY payment_system_id, run HAVING count(*) >= 3"""

#: Over a table `lines` of payment_id and amount.
RECONCILE_PROVIDER_STATEMENTS_SQL = f"""WITH books AS (SELECT DISTINCT payment_id, amount AS booked FROM payment_attempts WHERE {VALID}),
reported AS (SELECT payment_id, count(*) AS n, sum(amount) AS total FROM lines GROUP BY payment_id),
found AS (
  SELECT coalesce(b.payment_id, r.payment_id) AS payment_id, booked, coalesce(n, 0) AS n, coalesce(total, 0) AS total,
    CASE WHEN n IS NULL THEN 'missing' WHEN booked IS NULL THEN 'unbooked' WHEN n > 1 THEN 'repeated' WHEN total <> booked THEN 'amount' END AS finding
  FROM books b FULL JOIN reported r ON b.payment_id = r.payment_id
)
SELECT payment_id, payment_system_id, finding, CAST(coalesce(booked, 0) AS DECIMAL(18,2)) AS booked_amount, CAST(n AS BIGINT) AS reported_lines,
  CAST(total AS DECIMAL(22,2)) AS reported_amount, CAST(total - coalesce(booked, 0) AS DECIMAL(22,2)) AS difference
FROM found JOIN (SELECT DISTINCT payment_id, payment_system_id FROM payment_attempts) USING (payment_id) WHERE finding IS NOT NULL"""
