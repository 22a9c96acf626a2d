"""DuckDB statements that state what the quality and reconciliation checks return."""

from __future__ import annotations

from spreadbook.operators.pricing_sql import PRICED_CTES
from spreadbook.plans.quality import DECLARED_KEYS, DECLARED_LINKS
from spreadbook.sources.schemas import INPUT_TABLES

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in INPUT_TABLES
)

DUPLICATE_EMAILS_SQL = """SELECT email, CAST(count(*) AS BIGINT) AS duplicate_count
FROM accounts WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1"""

ACCOUNT_NULL_PROFILE_SQL = """SELECT CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_email,
  CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS null_region,
  CAST(count(*) FILTER (WHERE business_segment IS NULL) AS BIGINT) AS null_segment,
  CAST(count(*) FILTER (WHERE company_size IS NULL) AS BIGINT) AS null_company_size
FROM accounts"""

ORPHAN_COUNTS_SQL = """SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM payment_attempts p
    WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = p.account_id)) AS payments_without_account,
  (SELECT CAST(count(*) AS BIGINT) FROM subscriptions s
    WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = s.account_id)) AS subscriptions_without_account,
  (SELECT CAST(count(*) AS BIGINT) FROM subscriptions s
    WHERE NOT EXISTS (SELECT 1 FROM tariffs t WHERE t.tariff_id = s.tariff_id)) AS subscriptions_without_tariff"""

INVALID_SUBSCRIPTION_DATES_SQL = """SELECT CAST(count(*) FILTER (WHERE purchased_at > valid_from OR valid_from >= paid_till)
  AS BIGINT) AS invalid_subscription_dates
FROM subscriptions"""

FEE_FORMULA_CHECKS_SQL = f"""WITH {PRICED_CTES}
SELECT
  CAST(count(*) FILTER (WHERE abs(client_fee_amount - payment_system_fee_amount - platform_fee_amount) > 0.01)
       AS BIGINT) AS invalid_fee_split_rows,
  CAST(count(*) FILTER (WHERE valid AND abs(merchant_net_amount - (amount - client_fee_amount)) > 0.01)
       AS BIGINT) AS invalid_merchant_net_rows,
  CAST(count(*) FILTER (WHERE abs(platform_margin_rate - (client_fee_rate - provider_cost_rate)) > 0.000001)
       AS BIGINT) AS invalid_margin_rate_rows,
  CAST(count(*) FILTER (WHERE NOT valid AND (client_fee_amount <> 0 OR payment_system_fee_amount <> 0
       OR platform_fee_amount <> 0 OR merchant_net_amount <> 0)) AS BIGINT) AS non_successful_rows_with_money
FROM priced"""

RISK_SURCHARGE_CHECK_SQL = f"""WITH {PRICED_CTES},
d AS (
  SELECT abs(p.client_fee_rate - c.client_fee_rate - p.risk_surcharge_rate) AS diff
  FROM priced p JOIN tariff_payment_conditions c
    ON c.tariff_id = p.tariff_id AND c.payment_system_id = p.payment_system_id
)
SELECT CAST(count(*) AS BIGINT) AS checked_rows,
  CAST(count(*) FILTER (WHERE diff > 0.000001) AS BIGINT) AS invalid_risk_surcharge_rows,
  CAST(round(max(diff), 6) AS DECIMAL(7,6)) AS maximum_rate_difference
FROM d"""


def _key_sql(table: str, cols: list[str]) -> str:
    keys = ", ".join(cols)
    present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return f"""SELECT '{table}.{'+'.join(cols)}' AS key_name, CAST(count(*) AS BIGINT) AS duplicated_values,
  CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS excess_rows
FROM (SELECT {keys}, count(*) AS n FROM {table} WHERE {present} GROUP BY {keys} HAVING count(*) > 1)"""


KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(_key_sql(t, c) for t, c in DECLARED_KEYS)


def _link_sql(child: str, col: str, parent: str, pcol: str) -> str:
    return f"""SELECT '{child}.{col}' AS link_name, CAST(count(*) AS BIGINT) AS orphan_rows,
  CAST(count(DISTINCT {col}) AS BIGINT) AS orphan_values
FROM {child} c WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"""


FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(_link_sql(*link) for link in DECLARED_LINKS)

VALIDATE_DATASET_SQL = f"""WITH {PRICED_CTES},
rules AS (
  SELECT 'payment_systems_count' AS rule_name, abs((SELECT count(*) FROM payment_systems) - 8) AS failing_rows
  UNION ALL SELECT 'volume_tiers_count', abs((SELECT count(*) FROM payment_system_volume_tiers) - 32)
  UNION ALL SELECT 'tariffs_count', abs((SELECT count(*) FROM tariffs) - 3)
  UNION ALL SELECT 'tariff_conditions_count', abs((SELECT count(*) FROM tariff_payment_conditions) - 24)
  UNION ALL SELECT 'risk_profiles_count',
    abs((SELECT count(*) FROM account_risk_profiles) - (SELECT count(*) FROM accounts))
  UNION ALL SELECT 'priced_no_nulls', (SELECT count(*) FROM priced WHERE payment_id IS NULL OR account_id IS NULL
    OR payment_system_id IS NULL OR tariff_id IS NULL OR volume_tier_id IS NULL OR pricing_month IS NULL
    OR created_at IS NULL OR amount IS NULL OR status IS NULL OR is_deleted IS NULL OR client_fee_rate IS NULL
    OR provider_cost_rate IS NULL OR risk_surcharge_rate IS NULL OR platform_margin_rate IS NULL
    OR client_fee_amount IS NULL OR payment_system_fee_amount IS NULL OR platform_fee_amount IS NULL
    OR merchant_net_amount IS NULL)
  UNION ALL SELECT 'client_rate_not_below_cost',
    (SELECT count(*) FROM priced WHERE client_fee_rate < provider_cost_rate)
  UNION ALL SELECT 'platform_fee_not_negative', (SELECT count(*) FROM priced WHERE platform_fee_amount < 0)
  UNION ALL SELECT 'subscription_periods_positive',
    (SELECT count(*) FROM subscriptions WHERE NOT (paid_till > valid_from))
)
SELECT rule_name, CAST(failing_rows AS BIGINT) AS failing_rows, failing_rows = 0 AS passed FROM rules"""

DATA_QUALITY_REPORT_SQL = f"""WITH {PRICED_CTES},
fee AS (
  SELECT
    count(*) FILTER (WHERE abs(client_fee_amount - payment_system_fee_amount - platform_fee_amount) > 0.01) AS a,
    count(*) FILTER (WHERE valid AND abs(merchant_net_amount - (amount - client_fee_amount)) > 0.01) AS b,
    count(*) FILTER (WHERE abs(platform_margin_rate - (client_fee_rate - provider_cost_rate)) > 0.000001) AS c,
    count(*) FILTER (WHERE NOT valid AND (client_fee_amount <> 0 OR payment_system_fee_amount <> 0
       OR platform_fee_amount <> 0 OR merchant_net_amount <> 0)) AS d
  FROM priced
),
risk AS (
  SELECT count(*) FILTER (WHERE abs(p.client_fee_rate - c.client_fee_rate - p.risk_surcharge_rate) > 0.000001) AS r
  FROM priced p JOIN tariff_payment_conditions c
    ON c.tariff_id = p.tariff_id AND c.payment_system_id = p.payment_system_id
),
checks AS (
  SELECT 'duplicate_email_values' AS check_name,
    (SELECT count(*) FROM (SELECT email FROM accounts WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1))
      AS issue_count
  UNION ALL SELECT 'null_email', (SELECT count(*) FROM accounts WHERE email IS NULL)
  UNION ALL SELECT 'null_region', (SELECT count(*) FROM accounts WHERE region IS NULL)
  UNION ALL SELECT 'null_segment', (SELECT count(*) FROM accounts WHERE business_segment IS NULL)
  UNION ALL SELECT 'null_company_size', (SELECT count(*) FROM accounts WHERE company_size IS NULL)
  UNION ALL SELECT 'payments_without_account', (SELECT count(*) FROM payment_attempts p
    WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = p.account_id))
  UNION ALL SELECT 'subscriptions_without_account', (SELECT count(*) FROM subscriptions s
    WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = s.account_id))
  UNION ALL SELECT 'subscriptions_without_tariff', (SELECT count(*) FROM subscriptions s
    WHERE NOT EXISTS (SELECT 1 FROM tariffs t WHERE t.tariff_id = s.tariff_id))
  UNION ALL SELECT 'invalid_subscription_dates',
    (SELECT count(*) FROM subscriptions WHERE purchased_at > valid_from OR valid_from >= paid_till)
  UNION ALL SELECT 'invalid_fee_split_rows', (SELECT a FROM fee)
  UNION ALL SELECT 'invalid_merchant_net_rows', (SELECT b FROM fee)
  UNION ALL SELECT 'invalid_margin_rate_rows', (SELECT c FROM fee)
  UNION ALL SELECT 'non_successful_rows_with_money', (SELECT d FROM fee)
  UNION ALL SELECT 'invalid_risk_surcharge_rows', (SELECT r FROM risk)
)
SELECT check_name, CAST(issue_count AS BIGINT) AS issue_count FROM checks"""


def _not_null(cols: list[str]) -> list[tuple[str, str]]:
    return [(f"{c}_not_null", f"{c} IS NOT NULL") for c in cols]


def _length(col: str, n: int) -> tuple[str, str]:
    return f"{col}_length", f"length({col}) <= {n}"


def _rate(col: str) -> tuple[str, str]:
    return f"{col}_range", f"{col} >= 0 AND {col} < 1"


# Declared row rules of the input tables, as SQL conditions that must hold.
ROW_RULES_SQL: dict[str, list[tuple[str, str]]] = {
    "payment_systems": _not_null(["payment_system_id", "payment_system_name", "provider_type",
                                  "base_market_fee_rate", "description", "benefits", "is_active"])
    + [_length("payment_system_name", 100), _length("provider_type", 50), _rate("base_market_fee_rate")],
    "payment_system_volume_tiers": _not_null(["volume_tier_id", "payment_system_id", "tier_name",
                                              "min_monthly_volume", "provider_cost_rate"])
    + [_length("tier_name", 50), ("min_monthly_volume_not_negative", "min_monthly_volume >= 0"),
       _rate("provider_cost_rate"),
       ("max_above_min", "max_monthly_volume IS NULL OR max_monthly_volume > min_monthly_volume")],
    "tariffs": _not_null(["tariff_id", "tariff_name", "monthly_price", "description", "is_active"])
    + [_length("tariff_name", 50), ("monthly_price_not_negative", "monthly_price >= 0")],
    "tariff_payment_conditions": _not_null(["condition_id", "tariff_id", "payment_system_id", "client_fee_rate"])
    + [_rate("client_fee_rate")],
    "accounts": _not_null(["account_id", "email", "created_at", "region", "business_segment", "company_size",
                           "account_status"])
    + [_length("email", 255), _length("region", 100), _length("business_segment", 50),
       _length("company_size", 20), _length("account_status", 20),
       ("company_size_allowed", "company_size IN ('small', 'medium', 'large')"),
       ("account_status_allowed", "account_status IN ('active', 'churned')"),
       ("closed_at_matches_status", "(account_status = 'active' AND closed_at IS NULL) OR "
                                    "(account_status = 'churned' AND closed_at IS NOT NULL)"),
       ("closed_after_created", "closed_at IS NULL OR closed_at > created_at")],
    "subscriptions": _not_null(["subscription_id", "account_id", "tariff_id", "purchased_at", "valid_from",
                                "paid_till", "status"])
    + [_length("status", 30), ("status_allowed", "status IN ('active', 'expired', 'cancelled')"),
       ("purchased_not_after_start", "purchased_at <= valid_from"), ("ends_after_start", "paid_till > valid_from")],
    "account_risk_profiles": _not_null(["risk_profile_id", "account_id", "risk_level", "risk_score",
                                        "chargeback_rate", "refund_rate", "risk_surcharge_rate", "assessed_at"])
    + [_length("risk_level", 20), ("risk_level_allowed", "risk_level IN ('low', 'medium', 'high')"),
       ("risk_score_range", "risk_score >= 0 AND risk_score <= 1"), _rate("chargeback_rate"), _rate("refund_rate"),
       _rate("risk_surcharge_rate")],
    "payment_attempts": _not_null(["payment_id", "account_id", "payment_system_id", "created_at", "amount",
                                   "status"])
    + [_length("status", 30), ("amount_not_negative", "amount >= 0"),
       ("status_allowed", "status IN ('succeeded', 'failed', 'refunded', 'pending')")],
    "checkout_requests": _not_null(["request_id", "account_id", "requested_payment_system_id", "created_at",
                                    "status", "request_reason"])
    + [_length("status", 30), _length("request_reason", 100),
       ("status_allowed", "status IN ('new', 'in_progress', 'approved', 'rejected')")],
}

ROW_CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule_name, "
    f"CAST(count(*) FILTER (WHERE NOT ({cond})) AS BIGINT) AS violations FROM {table}"
    for table, rules in ROW_RULES_SQL.items()
    for rule, cond in rules
)


def _priced_key(table: str, source: str, columns: str) -> str:
    return f"""SELECT '{table}.{columns.replace(', ', '+')}' AS check_name, 'key' AS check_type, count(*) AS checked_rows,
  count(*) - count(DISTINCT ({columns})) AS violating_rows FROM {source}"""


def _priced_link(table: str, source: str, columns: str, parent: str) -> str:
    return f"""SELECT '{table}.{columns.replace(', ', '+')}' AS check_name, 'link' AS check_type, count(*) AS checked_rows,
  count(*) FILTER (WHERE ({columns}) NOT IN (SELECT ({columns}) FROM {parent})) AS violating_rows FROM {source}"""


CHECK_PRICED_TABLES_SQL = f"WITH {PRICED_CTES}\n" + "\nUNION ALL\n".join([
    _priced_key("payments", "priced", "payment_id"),
    _priced_key("pricing", "monthly_pricing", "monthly_pricing_id"),
    _priced_key("pricing", "monthly_pricing", "payment_system_id, pricing_month"),
    _priced_link("payments", "priced", "account_id", "accounts"),
    _priced_link("payments", "priced", "payment_system_id", "payment_systems"),
    _priced_link("pricing", "monthly_pricing", "payment_system_id", "payment_systems"),
    _priced_link("payments", "priced", "tariff_id", "tariffs"),
    _priced_link("payments", "priced", "volume_tier_id", "payment_system_volume_tiers"),
    _priced_link("pricing", "monthly_pricing", "volume_tier_id", "payment_system_volume_tiers"),
    _priced_link("payments", "priced", "payment_system_id, pricing_month", "monthly_pricing"),
])
