"""DuckDB statements that state what the pricing operators return.

``PRICED_CTES`` defines, as common table expressions over the raw tables:
``attempts`` (one conformed row per payment, with ``valid``),
``monthly_pricing`` and ``priced`` (the priced fact, with ``valid``).
Reports over the priced fact start with ``WITH {PRICED_CTES}, ...``.
"""

from __future__ import annotations

from spreadbook.functions.duck import VALID, month

ATTEMPTS_CTE = f"""attempts AS (
  SELECT payment_id, account_id, payment_system_id, created_at, amount, status,
         coalesce(is_deleted, false) AS is_deleted,
         {month('created_at')} AS pricing_month,
         {VALID} AS valid
  FROM payment_attempts
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY created_at) = 1
)"""

MONTHLY_PRICING_CTES = f"""{ATTEMPTS_CTE},
volumes AS (
  SELECT payment_system_id, pricing_month,
         CAST(coalesce(sum(amount) FILTER (WHERE valid), 0) AS DECIMAL(22,2)) AS monthly_volume
  FROM attempts GROUP BY payment_system_id, pricing_month
),
tiered AS (
  SELECT v.payment_system_id, v.pricing_month, v.monthly_volume, t.volume_tier_id, t.provider_cost_rate
  FROM volumes v JOIN payment_system_volume_tiers t
    ON t.payment_system_id = v.payment_system_id
   AND t.min_monthly_volume <= v.monthly_volume
   AND (t.max_monthly_volume IS NULL OR v.monthly_volume < t.max_monthly_volume)
  QUALIFY row_number() OVER (PARTITION BY v.payment_system_id, v.pricing_month
                             ORDER BY t.min_monthly_volume, t.volume_tier_id) = 1
),
monthly_pricing AS (
  SELECT CAST(row_number() OVER (ORDER BY payment_system_id, pricing_month) AS BIGINT) AS monthly_pricing_id,
         payment_system_id, pricing_month, monthly_volume, volume_tier_id, provider_cost_rate
  FROM tiered
)"""

PRICED_CTES = f"""{MONTHLY_PRICING_CTES},
periods AS (
  SELECT DISTINCT subscription_id, account_id, tariff_id, valid_from, paid_till
  FROM subscriptions WHERE valid_from < paid_till
),
in_force AS (
  SELECT a.payment_id, p.tariff_id
  FROM attempts a JOIN periods p
    ON p.account_id = a.account_id AND p.valid_from <= a.created_at AND a.created_at < p.paid_till
  QUALIFY row_number() OVER (PARTITION BY a.payment_id ORDER BY p.valid_from DESC, p.subscription_id DESC) = 1
),
rated AS (
  SELECT a.*, f.tariff_id, m.volume_tier_id, m.provider_cost_rate, r.risk_surcharge_rate,
         CAST(c.client_fee_rate + r.risk_surcharge_rate AS DECIMAL(7,6)) AS client_fee_rate
  FROM attempts a
  JOIN in_force f ON f.payment_id = a.payment_id
  JOIN account_risk_profiles r ON r.account_id = a.account_id
  JOIN tariff_payment_conditions c ON c.tariff_id = f.tariff_id AND c.payment_system_id = a.payment_system_id
  JOIN monthly_pricing m ON m.payment_system_id = a.payment_system_id AND m.pricing_month = a.pricing_month
),
priced AS (
  SELECT payment_id, account_id, payment_system_id, tariff_id, volume_tier_id, pricing_month, created_at,
         amount, status, is_deleted, client_fee_rate, provider_cost_rate, risk_surcharge_rate,
         CAST(client_fee_rate - provider_cost_rate AS DECIMAL(7,6)) AS platform_margin_rate,
         CAST(CASE WHEN valid THEN round(amount * client_fee_rate, 2) ELSE 0 END AS DECIMAL(18,2))
           AS client_fee_amount,
         CAST(CASE WHEN valid THEN round(amount * provider_cost_rate, 2) ELSE 0 END AS DECIMAL(18,2))
           AS payment_system_fee_amount,
         CAST(CASE WHEN valid THEN round(amount * (client_fee_rate - provider_cost_rate), 2) ELSE 0 END
           AS DECIMAL(18,2)) AS platform_fee_amount,
         CAST(CASE WHEN valid THEN round(amount * (1 - client_fee_rate), 2) ELSE 0 END AS DECIMAL(18,2))
           AS merchant_net_amount,
         valid
  FROM rated
)"""

PRICE_PAYMENTS_SQL = f"""WITH {PRICED_CTES}
SELECT payment_id, account_id, payment_system_id, tariff_id, volume_tier_id, pricing_month, created_at, amount,
       status, is_deleted, client_fee_rate, provider_cost_rate, risk_surcharge_rate, platform_margin_rate,
       client_fee_amount, payment_system_fee_amount, platform_fee_amount, merchant_net_amount
FROM priced"""

MONTHLY_PROVIDER_PRICING_SQL = f"""WITH {MONTHLY_PRICING_CTES}
SELECT * FROM monthly_pricing"""

ATTACH_TARIFF_SQL = f"""WITH {ATTEMPTS_CTE},
periods AS (
  SELECT DISTINCT subscription_id, account_id, tariff_id, valid_from, paid_till
  FROM subscriptions WHERE valid_from < paid_till
)
SELECT a.payment_id, a.account_id, a.created_at, p.subscription_id, p.tariff_id
FROM attempts a JOIN periods p
  ON p.account_id = a.account_id AND p.valid_from <= a.created_at AND a.created_at < p.paid_till
QUALIFY row_number() OVER (PARTITION BY a.payment_id ORDER BY p.valid_from DESC, p.subscription_id DESC) = 1"""

CONFORM_PAYMENT_ATTEMPTS_SQL = f"""SELECT payment_id, account_id, payment_system_id, created_at, amount, status,
       coalesce(is_deleted, false) AS is_deleted, {month('created_at')} AS payment_month
FROM payment_attempts"""

DEDUPE_PAYMENT_ATTEMPTS_SQL = """SELECT payment_id, any_value(account_id) AS account_id,
       any_value(payment_system_id) AS payment_system_id, any_value(created_at) AS created_at,
       any_value(amount) AS amount, any_value(status) AS status, any_value(is_deleted) AS is_deleted,
       CAST(count(*) - 1 AS BIGINT) AS duplicate_copies
FROM payment_attempts GROUP BY payment_id"""

VALID_PAYMENTS_SQL = f"""SELECT DISTINCT payment_id, account_id, payment_system_id, created_at, amount, status,
       false AS is_deleted
FROM payment_attempts WHERE {VALID}"""

BUILD_VOLUME_TIERS_SQL = """WITH bands AS (
  SELECT tier_name, min(min_monthly_volume) AS min_monthly_volume, max(max_monthly_volume) AS max_monthly_volume
  FROM payment_system_volume_tiers GROUP BY tier_name
), costs AS (
  SELECT payment_system_id, tier_name, first(provider_cost_rate) AS provider_cost_rate
  FROM payment_system_volume_tiers GROUP BY payment_system_id, tier_name
)
SELECT CAST(row_number() OVER (ORDER BY c.payment_system_id, b.min_monthly_volume, c.tier_name) AS BIGINT)
    AS volume_tier_id,
  c.payment_system_id, c.tier_name, b.min_monthly_volume, b.max_monthly_volume, c.provider_cost_rate
FROM costs c JOIN bands b ON b.tier_name = c.tier_name"""
