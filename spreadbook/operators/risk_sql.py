"""DuckDB statement that states what risk scoring returns."""

from __future__ import annotations

SCORE_ACCOUNT_RISK_SQL = """WITH s AS (
  SELECT account_id, created_at,
    CASE WHEN base_plus_size IS NOT NULL THEN least(greatest(base_plus_size, 0.01), 0.55) END AS raw
  FROM (SELECT account_id, created_at,
      CASE business_segment WHEN 'saas' THEN 0.05 WHEN 'education' THEN 0.08 WHEN 'services' THEN 0.10
        WHEN 'retail' THEN 0.12 WHEN 'other' THEN 0.14 WHEN 'ecommerce' THEN 0.16
        WHEN 'entertainment' THEN 0.19 WHEN 'travel' THEN 0.27 END
      + CASE company_size WHEN 'small' THEN 0.05 WHEN 'medium' THEN 0.00 WHEN 'large' THEN -0.03 END
        AS base_plus_size
    FROM accounts)
), l AS (
  SELECT *, CASE WHEN raw IS NULL THEN NULL WHEN raw < 0.13 THEN 'low' WHEN raw < 0.25 THEN 'medium'
    ELSE 'high' END AS risk_level FROM s
)
SELECT account_id, CAST(round(raw, 4) AS DECIMAL(7,4)) AS risk_score, risk_level,
  CAST(CASE risk_level WHEN 'low' THEN 0 WHEN 'medium' THEN 0.0015 WHEN 'high' THEN 0.004 END AS DECIMAL(7,6))
    AS risk_surcharge_rate,
  CAST(CASE WHEN raw IS NOT NULL THEN round(least(greatest(raw * 0.055, 0.0001), 0.04), 6) END AS DECIMAL(7,6))
    AS chargeback_rate,
  CAST(CASE WHEN raw IS NOT NULL THEN round(least(greatest(raw * 0.16, 0.001), 0.12), 6) END AS DECIMAL(7,6))
    AS refund_rate,
  created_at AS assessed_at
FROM l"""
