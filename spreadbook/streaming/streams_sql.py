"""DuckDB statements that state what the streaming jobs hold after the whole attempt table."""

from __future__ import annotations

from spreadbook.functions.duck import VALID, month
from spreadbook.operators.pricing_sql import PRICE_PAYMENTS_SQL
from spreadbook.plans.kpis_sql import MONTHLY_PAYMENT_KPIS_SQL

# After all batches the incrementally priced fact and its KPIs equal the batch results.
REPRICE_CHANGED_MONTHS_SQL = PRICE_PAYMENTS_SQL
STREAM_MONTHLY_KPIS_SQL = MONTHLY_PAYMENT_KPIS_SQL

STREAM_DEDUPE_ATTEMPTS_SQL = """SELECT DISTINCT payment_id, account_id, payment_system_id, created_at, amount, status,
  is_deleted
FROM payment_attempts"""

STREAM_PROVIDER_MONTH_VOLUME_SQL = f"""WITH d AS (SELECT DISTINCT * FROM payment_attempts)
SELECT payment_system_id, {month('created_at')} AS pricing_month,
  CAST(count(*) FILTER (WHERE {VALID}) AS BIGINT) AS valid_payments,
  CAST(coalesce(sum(amount) FILTER (WHERE {VALID}), 0) AS DECIMAL(22,2)) AS monthly_volume
FROM d GROUP BY payment_system_id, {month('created_at')}"""

STREAM_TIER_CROSSING_ALERTS_SQL = f"""WITH v AS ({STREAM_PROVIDER_MONTH_VOLUME_SQL})
SELECT v.payment_system_id, v.pricing_month, t.volume_tier_id, t.min_monthly_volume AS tier_floor
FROM v JOIN payment_system_volume_tiers t
  ON t.payment_system_id = v.payment_system_id AND t.min_monthly_volume > 0
 AND t.min_monthly_volume <= v.monthly_volume"""

STREAM_HOURLY_PAYMENT_COUNTS_SQL = """SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS window_start, status,
  CAST(count(*) AS BIGINT) AS payment_count, CAST(sum(amount) AS DECIMAL(22,2)) AS amount_total
FROM (SELECT DISTINCT * FROM payment_attempts) GROUP BY ALL"""

#: Over a table `feed` of payment attempts with arrived_at.
SETTLED_PROVIDER_MONTHS_SQL = f"""WITH timed AS (
  SELECT *, {month('created_at')} AS pricing_month, date_trunc('month', created_at) + INTERVAL 1 MONTH + INTERVAL 60 DAY AS cutoff
  FROM feed
),
known AS (
  SELECT DISTINCT payment_id, payment_system_id, pricing_month, amount, {VALID} AS valid FROM timed
  WHERE arrived_at < cutoff AND cutoff <= (SELECT max(arrived_at) FROM feed)
)
SELECT payment_system_id, pricing_month, CAST(count(*) AS BIGINT) AS all_attempts,
  CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS valid_payments,
  CAST(coalesce(sum(amount) FILTER (WHERE valid), 0) AS DECIMAL(22,2)) AS monthly_volume
FROM known GROUP BY payment_system_id, pricing_month"""
