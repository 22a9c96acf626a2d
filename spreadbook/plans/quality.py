"""Data-quality and reconciliation checks.

Checks count problems; on clean data most counts are 0.  Link checks first
reduce the child table to one row per linking value (with its row count),
so the anti join against the parent moves one row per value: a merchant
with a third of all payments is one row like any other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spreadbook.functions.joins import bounded_broadcast
from spreadbook.functions.measures import is_valid
from spreadbook.sources.schemas import INPUT_TABLES

TABLE_ORDER = list(INPUT_TABLES)


def _long(c: Column) -> Column:
    return c.cast(LongType())


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows as stored per table, repeats included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), _long(F.col("row_count")).alias("row_count"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_emails(accounts: DataFrame) -> DataFrame:
    """Emails held by more than one account row, compared exactly."""
    return (
        accounts.filter(F.col("email").isNotNull())
        .groupBy("email")
        .agg(_long(F.count(F.lit(1))).alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
    )


def account_null_profile(accounts: DataFrame) -> DataFrame:
    """Accounts missing email, region, segment or company size."""
    return accounts.agg(
        _long(F.count_if(F.col("email").isNull())).alias("null_email"),
        _long(F.count_if(F.col("region").isNull())).alias("null_region"),
        _long(F.count_if(F.col("business_segment").isNull())).alias("null_segment"),
        _long(F.count_if(F.col("company_size").isNull())).alias("null_company_size"),
    )


def _value_counts(child: DataFrame, column: str) -> DataFrame:
    return child.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))


def _unmatched(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Per distinct child value with no parent row: the value and its row count (NULL values included)."""
    keys = parent.select(F.col(parent_column).alias("_value")).filter(F.col("_value").isNotNull()).distinct()
    return _value_counts(child, column).join(keys, "_value", "left_anti")


def orphan_counts(attempts: DataFrame, subscriptions: DataFrame, accounts: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Payments and subscriptions pointing to a missing account or tariff; NULL keys count."""
    parts = {
        "payments_without_account": _unmatched(attempts, "account_id", accounts, "account_id"),
        "subscriptions_without_account": _unmatched(subscriptions, "account_id", accounts, "account_id"),
        "subscriptions_without_tariff": _unmatched(subscriptions, "tariff_id", tariffs, "tariff_id"),
    }
    return one_row({name: df.agg(F.sum("_rows").alias("_value")) for name, df in parts.items()})


def one_row(counts: Mapping[str, DataFrame]) -> DataFrame:
    """One row with a bigint column per named one-row count (``_value``); a NULL count is 0.

    The counts are stacked as (name, value) rows and pivoted back into
    columns, an aggregate rather than a join of one-row tables.
    """
    names = list(counts)
    stacked = None
    for name, df in counts.items():
        part = df.select(F.lit(name).alias("_metric"), F.col("_value").cast(LongType()).alias("_value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    wide = stacked.groupBy().pivot("_metric", names).agg(F.first("_value"))
    return wide.select(*[_long(F.coalesce(F.col(n), F.lit(0))).alias(n) for n in names])


def invalid_subscription_dates(subscriptions: DataFrame) -> DataFrame:
    """Subscription rows bought after they start, or starting at or after their end."""
    bad = (F.col("purchased_at") > F.col("valid_from")) | (F.col("valid_from") >= F.col("paid_till"))
    return subscriptions.agg(_long(F.count_if(bad)).alias("invalid_subscription_dates"))


def _priced_check_columns() -> dict[str, Column]:
    valid = is_valid()
    cent = F.lit(0.01).cast("decimal(3,2)")
    micro = F.lit(0.000001).cast("decimal(7,6)")
    split = F.abs(F.col("client_fee_amount") - F.col("payment_system_fee_amount") - F.col("platform_fee_amount"))
    net = F.abs(F.col("merchant_net_amount") - (F.col("amount") - F.col("client_fee_amount")))
    margin = F.abs(F.col("platform_margin_rate") - (F.col("client_fee_rate") - F.col("provider_cost_rate")))
    money = [F.col(c) != 0 for c in
             ("client_fee_amount", "payment_system_fee_amount", "platform_fee_amount", "merchant_net_amount")]
    any_money = money[0] | money[1] | money[2] | money[3]
    matched = F.col("_card_rate").isNotNull()
    diff = F.when(matched, F.abs(F.col("client_fee_rate") - F.col("_card_rate") - F.col("risk_surcharge_rate")))
    return {
        "invalid_fee_split_rows": _long(F.count_if(split > cent)),
        "invalid_merchant_net_rows": _long(F.count_if(valid & (net > cent))),
        "invalid_margin_rate_rows": _long(F.count_if(margin > micro)),
        "non_successful_rows_with_money": _long(F.count_if(~valid & any_money)),
        "checked_rows": _long(F.count_if(matched)),
        "invalid_risk_surcharge_rows": _long(F.count_if(diff > micro)),
        "maximum_rate_difference": F.round(F.max(diff), 6).cast("decimal(7,6)"),
    }


def priced_row_checks(priced: DataFrame, conditions: DataFrame) -> DataFrame:
    """Every row-level check of the priced fact in one pass.

    Fee split, merchant net and margin rate against their formulas, money on
    invalid rows, and the client rate against rate-card base rate plus
    surcharge (over rows whose tariff and provider have a rate card).  The
    rate card is small and broadcast, so the fact is read once.
    """
    card = bounded_broadcast(
        conditions.select("tariff_id", "payment_system_id", F.col("client_fee_rate").alias("_card_rate"))
    )
    joined = priced.join(card, ["tariff_id", "payment_system_id"], "left")
    return joined.agg(*[c.alias(n) for n, c in _priced_check_columns().items()])


FEE_CHECKS = ["invalid_fee_split_rows", "invalid_merchant_net_rows", "invalid_margin_rate_rows",
              "non_successful_rows_with_money"]


def fee_formula_checks(priced: DataFrame) -> DataFrame:
    """Fee split, merchant net and margin rate against their formulas; money on invalid rows."""
    cols = _priced_check_columns()
    return priced.withColumn("_card_rate", F.lit(None).cast("decimal(7,6)")).agg(
        *[cols[n].alias(n) for n in FEE_CHECKS]
    )


def risk_surcharge_check(priced: DataFrame, conditions: DataFrame) -> DataFrame:
    """Client rate against rate-card base rate plus surcharge, over rows with a rate card."""
    return priced_row_checks(priced, conditions).select(
        "checked_rows", "invalid_risk_surcharge_rows", "maximum_rate_difference"
    )


def _in(col: str, values: list[str]) -> Column:
    return F.col(col).isin(values)


def _between_rate(col: str) -> Column:
    return (F.col(col) >= 0) & (F.col(col) < 1)


def _length(col: str, n: int) -> tuple[str, Column]:
    return f"{col}_length", F.length(F.col(col)) <= n


def _not_null(cols: list[str]) -> list[tuple[str, Column]]:
    return [(f"{c}_not_null", F.col(c).isNotNull()) for c in cols]


def row_rules(columns: Mapping[str, list[str]] | None = None) -> dict[str, list[tuple[str, Column]]]:
    """Row rules of each input table: NOT NULL columns, lengths, value sets and checks.

    ``columns`` (table to column names) turns on rules for optional columns,
    such as a stored discount on the rate card.
    """
    columns = columns or {}
    return {
        "accounts": _not_null(["account_id", "email", "created_at", "region", "business_segment",
                               "company_size", "account_status"]) + [
            _length("email", 255), _length("region", 100), _length("business_segment", 50),
            _length("company_size", 20), _length("account_status", 20),
            ("company_size_allowed", _in("company_size", ["small", "medium", "large"])),
            ("account_status_allowed", _in("account_status", ["active", "churned"])),
            ("closed_at_matches_status",
             ((F.col("account_status") == "active") & F.col("closed_at").isNull())
             | ((F.col("account_status") == "churned") & F.col("closed_at").isNotNull())),
            ("closed_after_created", F.col("closed_at").isNull() | (F.col("closed_at") > F.col("created_at"))),
        ],
        "payment_systems": _not_null(["payment_system_id", "payment_system_name", "provider_type",
                                      "base_market_fee_rate", "description", "benefits", "is_active"]) + [
            _length("payment_system_name", 100), _length("provider_type", 50),
            ("base_market_fee_rate_range", _between_rate("base_market_fee_rate")),
        ],
        "payment_system_volume_tiers": _not_null(["volume_tier_id", "payment_system_id", "tier_name",
                                                  "min_monthly_volume", "provider_cost_rate"]) + [
            _length("tier_name", 50),
            ("min_monthly_volume_not_negative", F.col("min_monthly_volume") >= 0),
            ("provider_cost_rate_range", _between_rate("provider_cost_rate")),
            ("max_above_min", F.col("max_monthly_volume").isNull()
             | (F.col("max_monthly_volume") > F.col("min_monthly_volume"))),
        ],
        "tariffs": _not_null(["tariff_id", "tariff_name", "monthly_price", "description", "is_active"]) + [
            _length("tariff_name", 50),
            ("monthly_price_not_negative", F.col("monthly_price") >= 0),
        ],
        "tariff_payment_conditions": _not_null(["condition_id", "tariff_id", "payment_system_id",
                                                "client_fee_rate"]) + [
            ("client_fee_rate_range", _between_rate("client_fee_rate")),
        ] + ([("discount_from_market_rate_range", _between_rate("discount_from_market_rate"))]
             if "discount_from_market_rate" in columns.get("tariff_payment_conditions", ()) else []),
        "subscriptions": _not_null(["subscription_id", "account_id", "tariff_id", "purchased_at",
                                    "valid_from", "paid_till", "status"]) + [
            _length("status", 30),
            ("status_allowed", _in("status", ["active", "expired", "cancelled"])),
            ("purchased_not_after_start", F.col("purchased_at") <= F.col("valid_from")),
            ("ends_after_start", F.col("paid_till") > F.col("valid_from")),
        ],
        "account_risk_profiles": _not_null(["risk_profile_id", "account_id", "risk_level", "risk_score",
                                            "chargeback_rate", "refund_rate", "risk_surcharge_rate",
                                            "assessed_at"]) + [
            _length("risk_level", 20),
            ("risk_level_allowed", _in("risk_level", ["low", "medium", "high"])),
            ("risk_score_range", (F.col("risk_score") >= 0) & (F.col("risk_score") <= 1)),
            ("chargeback_rate_range", _between_rate("chargeback_rate")),
            ("refund_rate_range", _between_rate("refund_rate")),
            ("risk_surcharge_rate_range", _between_rate("risk_surcharge_rate")),
        ],
        "payment_attempts": _not_null(["payment_id", "account_id", "payment_system_id", "created_at",
                                       "amount", "status"]) + [
            _length("status", 30),
            ("amount_not_negative", F.col("amount") >= 0),
            ("status_allowed", _in("status", ["succeeded", "failed", "refunded", "pending"])),
        ],
        "checkout_requests": _not_null(["request_id", "account_id", "requested_payment_system_id",
                                        "created_at", "status", "request_reason"]) + [
            _length("status", 30), _length("request_reason", 100),
            ("status_allowed", _in("status", ["new", "in_progress", "approved", "rejected"])),
        ],
    }


def priced_row_rules() -> dict[str, list[tuple[str, Column]]]:
    """Row rules of the two priced tables, checked when they are among the tables given."""
    valid = (F.col("status") == "succeeded") & (F.col("is_deleted") == F.lit(False))
    fees = ["client_fee_amount", "payment_system_fee_amount", "platform_fee_amount", "merchant_net_amount"]
    no_money = F.col(fees[0]) == 0
    for c in fees[1:]:
        no_money = no_money & (F.col(c) == 0)
    return {
        "payment_system_monthly_pricing": _not_null(["monthly_pricing_id", "payment_system_id", "pricing_month",
                                                     "monthly_volume", "volume_tier_id", "provider_cost_rate"]) + [
            ("monthly_volume_not_negative", F.col("monthly_volume") >= 0),
            ("provider_cost_rate_range", _between_rate("provider_cost_rate")),
        ],
        "payments": _not_null(["payment_id", "account_id", "payment_system_id", "tariff_id", "created_at",
                               "amount", "client_fee_rate", "provider_cost_rate", "risk_surcharge_rate", *fees,
                               "status", "is_deleted"]) + [
            _length("status", 30),
            ("amount_not_negative", F.col("amount") >= 0),
            ("client_fee_rate_range", _between_rate("client_fee_rate")),
            ("provider_cost_rate_range", _between_rate("provider_cost_rate")),
            ("risk_surcharge_rate_range", _between_rate("risk_surcharge_rate")),
            *[(f"{c}_not_negative", F.col(c) >= 0) for c in fees],
            ("status_allowed", _in("status", ["succeeded", "failed", "refunded", "pending"])),
            ("client_rate_not_below_cost", F.col("client_fee_rate") >= F.col("provider_cost_rate")),
            ("client_fee_not_below_provider_fee", F.col("client_fee_amount") >= F.col("payment_system_fee_amount")),
            ("fee_split_within_a_cent",
             F.abs(F.col("platform_fee_amount") - (F.col("client_fee_amount") - F.col("payment_system_fee_amount")))
             <= F.lit(0.01).cast("decimal(3,2)")),
            ("money_only_on_valid_payments", valid | no_money),
        ],
    }


PRICED_TABLE_ORDER = ["payment_system_monthly_pricing", "payments"]


def row_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations per table and declared row rule; a rule that evaluates to NULL passes.

    Each table is scanned once: all its rules are counted in one aggregate.
    """
    rules = {**row_rules({n: df.columns for n, df in tables.items()}), **priced_row_rules()}
    parts = []
    for name in TABLE_ORDER + PRICED_TABLE_ORDER:
        if name not in tables:
            continue
        checks = rules[name]
        counts = tables[name].agg(*[_long(F.count_if(~cond)).alias(rule) for rule, cond in checks])
        long_form = counts.unpivot([], [rule for rule, _ in checks], "rule_name", "violations")
        parts.append(long_form.select(F.lit(name).alias("table_name"), "rule_name", "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Declared keys: (table, key columns).  Each table's first column, then the unique keys.
DECLARED_KEYS = [
    ("payment_systems", ["payment_system_id"]),
    ("payment_system_volume_tiers", ["volume_tier_id"]),
    ("tariffs", ["tariff_id"]),
    ("tariff_payment_conditions", ["condition_id"]),
    ("accounts", ["account_id"]),
    ("subscriptions", ["subscription_id"]),
    ("account_risk_profiles", ["risk_profile_id"]),
    ("payment_attempts", ["payment_id"]),
    ("checkout_requests", ["request_id"]),
    ("accounts", ["email"]),
    ("payment_systems", ["payment_system_name"]),
    ("tariffs", ["tariff_name"]),
    ("payment_system_volume_tiers", ["payment_system_id", "tier_name"]),
    ("tariff_payment_conditions", ["tariff_id", "payment_system_id"]),
    ("account_risk_profiles", ["account_id"]),
]


def key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Duplicated values and excess rows of every declared key, over rows as stored."""
    parts = []
    for table, cols in DECLARED_KEYS:
        df = tables[table]
        present = df
        for c in cols:
            present = present.filter(F.col(c).isNotNull())
        dups = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 1)
        summary = dups.agg(
            _long(F.count(F.lit(1))).alias("duplicated_values"),
            _long(F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0))).alias("excess_rows"),
        )
        parts.append(summary.select(F.lit(f"{table}.{'+'.join(cols)}").alias("key_name"), "duplicated_values", "excess_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Declared links: (child table, column, parent table, parent column).
DECLARED_LINKS = [
    ("subscriptions", "account_id", "accounts", "account_id"),
    ("account_risk_profiles", "account_id", "accounts", "account_id"),
    ("payment_attempts", "account_id", "accounts", "account_id"),
    ("checkout_requests", "account_id", "accounts", "account_id"),
    ("payment_system_volume_tiers", "payment_system_id", "payment_systems", "payment_system_id"),
    ("tariff_payment_conditions", "payment_system_id", "payment_systems", "payment_system_id"),
    ("payment_attempts", "payment_system_id", "payment_systems", "payment_system_id"),
    ("checkout_requests", "requested_payment_system_id", "payment_systems", "payment_system_id"),
    ("subscriptions", "tariff_id", "tariffs", "tariff_id"),
    ("tariff_payment_conditions", "tariff_id", "tariffs", "tariff_id"),
]


def foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan rows and values of every link; NULL values are left to the row rules."""
    parts = []
    for child, col, parent, pcol in DECLARED_LINKS:
        unmatched = _unmatched(tables[child].filter(F.col(col).isNotNull()), col, tables[parent], pcol)
        summary = unmatched.agg(
            _long(F.coalesce(F.sum("_rows"), F.lit(0))).alias("orphan_rows"),
            _long(F.count(F.lit(1))).alias("orphan_values"),
        )
        parts.append(summary.select(F.lit(f"{child}.{col}").alias("link_name"), "orphan_rows", "orphan_values"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PRICED_KEYS = [
    ("payments", ["payment_id"]),
    ("pricing", ["monthly_pricing_id"]),
    ("pricing", ["payment_system_id", "pricing_month"]),
]

# Links of the priced tables: (child table, columns, parent table with the same columns).
PRICED_LINKS = [
    ("payments", ["account_id"], "accounts"),
    ("payments", ["payment_system_id"], "payment_systems"),
    ("pricing", ["payment_system_id"], "payment_systems"),
    ("payments", ["tariff_id"], "tariffs"),
    ("payments", ["volume_tier_id"], "payment_system_volume_tiers"),
    ("pricing", ["volume_tier_id"], "payment_system_volume_tiers"),
    ("payments", ["payment_system_id", "pricing_month"], "pricing"),
]


def check_priced_tables(payments: DataFrame, pricing: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated keys and dangling links of the published priced tables, one row for each check.

    Rows are counted by value before a link is looked up, so a parent meets
    one row for each value, however many payments share it.
    """
    tables = {**parents, "payments": payments, "pricing": pricing}
    parts = []
    for table, columns in PRICED_KEYS:
        counts = tables[table].groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
        parts.append(("key", table, columns, counts.withColumn("_bad", F.col("_rows") - 1)))
    for table, columns, parent in PRICED_LINKS:
        counts = tables[table].groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
        known = tables[parent].select(*columns).distinct().withColumn("_known", F.lit(True))
        bad = F.when(F.col("_known").isNull(), F.col("_rows"))
        parts.append(("link", table, columns, counts.join(known, columns, "left").withColumn("_bad", bad)))
    out = None
    for kind, table, columns, counts in parts:
        part = counts.agg(F.sum("_rows").alias("_rows"), F.sum("_bad").alias("_bad")).select(
            F.lit(f"{table}.{'+'.join(columns)}").alias("check_name"),
            F.lit(kind).alias("check_type"),
            _long(F.coalesce("_rows", F.lit(0))).alias("checked_rows"),
            _long(F.coalesce("_bad", F.lit(0))).alias("violating_rows"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def validate_dataset(
    tables: Mapping[str, DataFrame], priced: DataFrame, expected: Mapping[str, int] | None = None
) -> DataFrame:
    """Pass or fail per publishing rule: fixed sizes, complete priced rows, margins and periods."""
    sizes = {
        "payment_systems_count": ("payment_systems", 8),
        "volume_tiers_count": ("payment_system_volume_tiers", 32),
        "tariffs_count": ("tariffs", 3),
        "tariff_conditions_count": ("tariff_payment_conditions", 24),
    }
    if expected:
        sizes = {rule: (table, expected.get(rule, n)) for rule, (table, n) in sizes.items()}
    parts = []
    for rule, (table, n) in sizes.items():
        parts.append(tables[table].agg(_long(F.abs(F.count(F.lit(1)) - F.lit(n))).alias("failing_rows"))
                     .select(F.lit(rule).alias("rule_name"), "failing_rows"))
    signed = tables["account_risk_profiles"].select(F.lit(1).alias("_s")).unionByName(
        tables["accounts"].select(F.lit(-1).alias("_s")))
    parts.append(signed.agg(_long(F.abs(F.coalesce(F.sum("_s"), F.lit(0)))).alias("failing_rows")).select(
        F.lit("risk_profiles_count").alias("rule_name"), "failing_rows"))
    any_null = None
    for c in priced.columns:
        any_null = F.col(c).isNull() if any_null is None else (any_null | F.col(c).isNull())
    priced_checks = priced.agg(
        _long(F.count_if(any_null)).alias("priced_no_nulls"),
        _long(F.count_if(F.col("client_fee_rate") < F.col("provider_cost_rate"))).alias("client_rate_not_below_cost"),
        _long(F.count_if(F.col("platform_fee_amount") < 0)).alias("platform_fee_not_negative"),
    )
    parts.append(priced_checks.unpivot([], ["priced_no_nulls", "client_rate_not_below_cost", "platform_fee_not_negative"],
                                       "rule_name", "failing_rows"))
    parts.append(tables["subscriptions"].agg(
        _long(F.count_if(~(F.col("paid_till") > F.col("valid_from")))).alias("failing_rows")
    ).select(F.lit("subscription_periods_positive").alias("rule_name"), "failing_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule_name", "failing_rows", (F.col("failing_rows") == 0).alias("passed"))


CHECK_NAMES = [
    "duplicate_email_values",
    "null_email",
    "null_region",
    "null_segment",
    "null_company_size",
    "payments_without_account",
    "subscriptions_without_account",
    "subscriptions_without_tariff",
    "invalid_subscription_dates",
    "invalid_fee_split_rows",
    "invalid_merchant_net_rows",
    "invalid_margin_rate_rows",
    "non_successful_rows_with_money",
    "invalid_risk_surcharge_rows",
]


def _one_row_checks(df: DataFrame, names: list[str]) -> DataFrame:
    return df.select(*names).unpivot([], names, "check_name", "issue_count")


def data_quality_report(tables: Mapping[str, DataFrame], priced: DataFrame) -> DataFrame:
    """All row-level checks in one report: one named count per check, expected 0 on clean data."""
    accounts = tables["accounts"]
    dup = duplicate_emails(accounts).agg(_long(F.count(F.lit(1))).alias("duplicate_email_values"))
    parts = [
        _one_row_checks(dup, ["duplicate_email_values"]),
        _one_row_checks(account_null_profile(accounts), ["null_email", "null_region", "null_segment", "null_company_size"]),
        _one_row_checks(
            orphan_counts(tables["payment_attempts"], tables["subscriptions"], accounts, tables["tariffs"]),
            ["payments_without_account", "subscriptions_without_account", "subscriptions_without_tariff"],
        ),
        _one_row_checks(invalid_subscription_dates(tables["subscriptions"]), ["invalid_subscription_dates"]),
        _one_row_checks(
            priced_row_checks(priced, tables["tariff_payment_conditions"]),
            FEE_CHECKS + ["invalid_risk_surcharge_rows"],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", _long(F.col("issue_count")).alias("issue_count"))

