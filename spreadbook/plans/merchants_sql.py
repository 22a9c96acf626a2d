"""DuckDB statements that state what the analyses of merchants return."""

from __future__ import annotations

from spreadbook.functions.duck import VALID
from spreadbook.operators.pricing_sql import PRICED_CTES

MERCHANT_PAYOUTS_SQL = f"""WITH RECURSIVE {PRICED_CTES},
calendar AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS m),
billed AS (
  SELECT p.account_id, c.m, t.monthly_price
  FROM calendar c JOIN periods p ON p.valid_from <= c.m AND c.m < p.paid_till
  JOIN (SELECT DISTINCT account_id FROM accounts) a ON a.account_id = p.account_id
  LEFT JOIN tariffs t ON t.tariff_id = p.tariff_id
  QUALIFY row_number() OVER (PARTITION BY p.account_id, c.m ORDER BY p.valid_from DESC, p.subscription_id DESC) = 1
),
nets AS (SELECT account_id, pricing_month AS m, sum(merchant_net_amount) AS net FROM priced WHERE valid GROUP BY ALL),
months AS (
  SELECT coalesce(n.account_id, b.account_id) AS account_id, coalesce(n.m, b.m) AS m,
    CAST(coalesce(n.net, 0) AS DECIMAL(22,2)) AS net, CAST(coalesce(b.monthly_price, 0) AS DECIMAL(22,2)) AS fee
  FROM nets n FULL JOIN (SELECT * FROM billed WHERE monthly_price > 0) b ON n.account_id = b.account_id AND n.m = b.m
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY m) AS i FROM months),
ledger AS (
  SELECT account_id, i, m, net, fee, CAST(0 AS DECIMAL(22,2)) AS before FROM numbered WHERE i = 1
  UNION ALL
  SELECT n.account_id, n.i, n.m, n.net, n.fee, CAST(greatest(l.before - l.net + l.fee, 0) AS DECIMAL(22,2))
  FROM ledger l JOIN numbered n ON n.account_id = l.account_id AND n.i = l.i + 1
)
SELECT account_id, m AS payment_month, net AS merchant_net_volume, fee AS subscription_fee, before AS debt_before,
  CAST(greatest(net - fee - before, 0) AS DECIMAL(22,2)) AS payout, CAST(greatest(before + fee - net, 0) AS DECIMAL(22,2)) AS debt_after
FROM ledger"""

MERCHANT_SURVIVAL_SQL = """WITH seen AS (
  SELECT coalesce(business_segment, '(unknown)') AS s, coalesce(closed_at < TIMESTAMP '2026-07-01', false) AS gone,
    epoch_us(CASE WHEN closed_at < TIMESTAMP '2026-07-01' THEN closed_at ELSE TIMESTAMP '2026-07-01' END - created_at) // 86400000000 AS days
  FROM accounts
  WHERE created_at < TIMESTAMP '2026-07-01' AND coalesce(closed_at >= created_at, true)
    AND NOT coalesce(account_status = 'churned' AND closed_at IS NULL, false)
),
both_ways AS (SELECT * FROM seen UNION ALL SELECT '(all)', gone, days FROM seen),
steps AS (
  SELECT d.s, d.days, count(*) AS at_risk, count(*) FILTER (WHERE b.gone AND b.days = d.days) AS closed
  FROM (SELECT DISTINCT s, days FROM both_ways WHERE gone) d JOIN both_ways b ON b.s = d.s AND b.days >= d.days GROUP BY d.s, d.days
)
SELECT s AS business_segment, CAST(days AS BIGINT) AS days, CAST(at_risk AS BIGINT) AS at_risk, CAST(closed AS BIGINT) AS closed,
  product(1 - closed / at_risk) OVER (PARTITION BY s ORDER BY days) AS surviving_share
FROM steps"""

REVIEW_REFUND_RISK_SQL = """WITH done AS (
  SELECT DISTINCT payment_id, account_id, status FROM payment_attempts
  WHERE status IN ('succeeded', 'refunded') AND NOT coalesce(is_deleted, false)
),
own AS (
  SELECT d.account_id, any_value(a.business_segment) AS s, count(*) AS n, count(*) FILTER (WHERE status = 'refunded') AS r
  FROM done d LEFT JOIN accounts a USING (account_id) GROUP BY d.account_id
),
rates AS (SELECT *, sum(r) OVER (PARTITION BY s) / sum(n) OVER (PARTITION BY s) AS segment_rate FROM own),
profile AS (
  SELECT account_id, refund_rate FROM account_risk_profiles
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY assessed_at DESC, risk_profile_id DESC) = 1
)
SELECT account_id, CAST(n AS BIGINT) AS completed_payments, CAST(r AS BIGINT) AS refunded_payments, segment_rate AS segment_refund_rate,
  (r + 50 * segment_rate) / (n + 50) AS adjusted_refund_rate, refund_rate AS expected_refund_rate,
  (r + 50 * segment_rate) / (n + 50) - CAST(refund_rate AS DOUBLE) AS refund_gap
FROM rates LEFT JOIN profile USING (account_id)"""

NEAR_EQUAL_EMAILS_SQL = """WITH forms AS (
  SELECT translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS f, count(*) AS n
  FROM accounts WHERE email LIKE '%@%' GROUP BY 1
),
cut AS (SELECT *, split_part(f, '@', -1) AS host, left(f, length(f) - length(split_part(f, '@', -1)) - 1) AS name FROM forms)
SELECT f AS email_a, f AS email_b, 0 AS edit_distance, CAST(n AS BIGINT) AS accounts_a, CAST(n AS BIGINT) AS accounts_b FROM forms WHERE n > 1
UNION ALL
SELECT a.f, b.f, 1, CAST(a.n AS BIGINT), CAST(b.n AS BIGINT) FROM cut a JOIN cut b ON a.host = b.host AND a.f < b.f
  AND abs(length(a.name) - length(b.name)) <= 1
WHERE (length(a.name) = length(b.name) AND len(list_filter(range(1, length(a.name) + 1), lambda i: a.name[i] <> b.name[i])) = 1)
  OR (length(a.name) < length(b.name) AND len(list_filter(range(1, length(b.name) + 1), lambda i: left(b.name, i - 1) || substr(b.name, i + 1) = a.name)) > 0)
  OR (length(a.name) > length(b.name) AND len(list_filter(range(1, length(a.name) + 1), lambda i: left(a.name, i - 1) || substr(a.name, i + 1) = b.name)) > 0)"""
