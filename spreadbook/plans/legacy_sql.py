"""DuckDB statements that state what the reports in the older payment shape return."""

from __future__ import annotations

from spreadbook.functions.duck import pct, ratio
from spreadbook.operators.pricing_sql import PRICED_CTES

LEGACY_CTES = f"""{PRICED_CTES},
legacy AS (
  SELECT p.payment_id, p.account_id, s.payment_system_name AS payment_system, p.created_at, p.amount,
         p.client_fee_amount AS commission_amount, p.status, p.is_deleted, p.valid
  FROM priced p LEFT JOIN payment_systems s ON s.payment_system_id = p.payment_system_id
)"""

LEGACY_PAYMENTS_SQL = f"""WITH {LEGACY_CTES}
SELECT payment_id, account_id, payment_system, created_at, amount, commission_amount, status, is_deleted
FROM legacy"""

REVENUE_BY_MONTH_SQL = f"""WITH {LEGACY_CTES}
SELECT strftime(created_at, '%Y-%m') AS payment_month, CAST(count(*) AS BIGINT) AS successful_payments,
  CAST(count(DISTINCT account_id) AS BIGINT) AS unique_clients,
  CAST(sum(amount) AS DECIMAL(22,2)) AS gross_revenue,
  CAST(sum(commission_amount) AS DECIMAL(22,2)) AS total_commission,
  CAST(sum(amount) - sum(commission_amount) AS DECIMAL(22,2)) AS net_revenue
FROM legacy WHERE valid GROUP BY strftime(created_at, '%Y-%m')"""

REVENUE_BY_PAYMENT_SYSTEM_SQL = f"""WITH {LEGACY_CTES},
s AS (
  SELECT payment_system, count(*) AS n, count(DISTINCT account_id) AS clients, sum(amount) AS gross,
         sum(commission_amount) AS commission
  FROM legacy WHERE valid GROUP BY payment_system
)
SELECT payment_system, CAST(n AS BIGINT) AS successful_payments, CAST(clients AS BIGINT) AS unique_clients,
  CAST(gross AS DECIMAL(22,2)) AS gross_revenue,
  {ratio('gross', 'n', 2, den_scale=0, result='DECIMAL(18,2)')} AS aov,
  CAST(commission AS DECIMAL(22,2)) AS total_commission,
  CAST(gross - commission AS DECIMAL(22,2)) AS net_revenue,
  {pct('commission', 'gross', 2, result='DECIMAL(9,2)')} AS avg_ecr
FROM s"""

_MAIN_SYSTEM_CTES = f"""{LEGACY_CTES},
per_system AS (
  SELECT account_id, payment_system, count(*) AS payment_count, sum(amount) AS revenue
  FROM legacy WHERE valid GROUP BY account_id, payment_system
),
main_system AS (
  SELECT account_id, payment_system, payment_count, revenue FROM per_system
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY revenue DESC, payment_system NULLS FIRST) = 1
)"""

CUSTOMER_MAIN_SYSTEM_SQL = f"""WITH {_MAIN_SYSTEM_CTES}
SELECT account_id, payment_system, CAST(payment_count AS BIGINT) AS payment_count,
  CAST(revenue AS DECIMAL(22,2)) AS revenue
FROM main_system"""

TOP_CLIENTS_SQL = f"""WITH {_MAIN_SYSTEM_CTES},
per_account AS (
  SELECT l.account_id, count(*) AS n, sum(l.amount) AS gross, sum(l.commission_amount) AS commission
  FROM legacy l JOIN accounts a ON a.account_id = l.account_id
  WHERE l.valid GROUP BY l.account_id
),
shared AS (
  SELECT *, sum(gross) OVER () AS total FROM per_account
),
top AS (
  SELECT * FROM shared ORDER BY gross DESC, account_id LIMIT 20
)
SELECT t.account_id, a.email, a.region, a.business_segment, a.company_size,
  m.payment_system AS main_payment_system, CAST(t.n AS BIGINT) AS successful_payments,
  CAST(t.gross AS DECIMAL(22,2)) AS gross_revenue, CAST(t.commission AS DECIMAL(22,2)) AS total_commission,
  CAST(t.gross - t.commission AS DECIMAL(22,2)) AS net_revenue,
  {pct('t.gross', 't.total', 2, result='DECIMAL(9,2)')} AS revenue_share_pct
FROM top t JOIN accounts a ON a.account_id = t.account_id
LEFT JOIN main_system m ON m.account_id = t.account_id"""

PAYMENT_AMOUNT_CHECKS_SQL = f"""WITH {LEGACY_CTES}
SELECT CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS negative_amounts,
  CAST(count(*) FILTER (WHERE commission_amount < 0) AS BIGINT) AS negative_commissions,
  CAST(count(*) FILTER (WHERE commission_amount > amount) AS BIGINT) AS commission_above_amount,
  CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS null_account_id
FROM legacy"""
