"""DuckDB statement that states what the dashboard cube returns."""

from __future__ import annotations

from spreadbook.functions.duck import measure_list, select_finished
from spreadbook.operators.pricing_sql import PRICED_CTES

_DIMENSIONS = ["payment_system_name", "tariff_name", "risk_level", "business_segment"]

DASHBOARD_CUBE_SQL = f"""WITH {PRICED_CTES},
described AS (
  SELECT p.*, coalesce(s.payment_system_name, '(unknown)') AS payment_system_name,
    coalesce(t.tariff_name, '(unknown)') AS tariff_name, coalesce(r.risk_level, '(unknown)') AS risk_level,
    coalesce(a.business_segment, '(unknown)') AS business_segment
  FROM priced p LEFT JOIN payment_systems s ON s.payment_system_id = p.payment_system_id
  LEFT JOIN tariffs t ON t.tariff_id = p.tariff_id LEFT JOIN account_risk_profiles r ON r.account_id = p.account_id
  LEFT JOIN accounts a ON a.account_id = p.account_id
),
sums AS (
  SELECT pricing_month AS payment_month, {', '.join(_DIMENSIONS)}, count(*) AS all_attempts,
    {measure_list(['n', 'acc', 'gmv', 'fees', 'cost', 'rev', 'risk'])}
  FROM described GROUP BY pricing_month, CUBE ({', '.join(_DIMENSIONS)})
)
SELECT payment_month, {', '.join(f"coalesce({d}, '(all)') AS {d}" for d in _DIMENSIONS)}, all_attempts,
  {select_finished(['successful_payments', 'transacting_accounts', 'gross_payment_volume', 'total_client_fees',
                    'total_provider_cost', 'platform_transaction_revenue', 'risk_surcharge_revenue'])}
FROM sums"""
