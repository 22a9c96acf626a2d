"""Declared schemas of the platform's tables.

Every table is read with an explicit schema so that a file whose column has
the wrong type fails the read instead of being silently re-typed.  Money is
one currency with two decimals, rates are fractions with six decimals and
timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
MONEY = DecimalType(18, 2)
PRICE = DecimalType(14, 2)
RATE = DecimalType(7, 6)
SCORE = DecimalType(7, 4)
TS = TimestampNTZType()
TEXT = StringType()
FLAG = BooleanType()
MONTH = DateType()
# Sums of money over many rows.
TOTAL = DecimalType(22, 2)


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PAYMENT_SYSTEMS = _struct(
    ("payment_system_id", ID),
    ("payment_system_name", TEXT),
    ("provider_type", TEXT),
    ("base_market_fee_rate", RATE),
    ("description", TEXT),
    ("benefits", TEXT),
    ("is_active", FLAG),
)

VOLUME_TIERS = _struct(
    ("volume_tier_id", ID),
    ("payment_system_id", ID),
    ("tier_name", TEXT),
    ("min_monthly_volume", MONEY),
    ("max_monthly_volume", MONEY),
    ("provider_cost_rate", RATE),
)

TARIFFS = _struct(
    ("tariff_id", ID),
    ("tariff_name", TEXT),
    ("monthly_price", PRICE),
    ("description", TEXT),
    ("is_active", FLAG),
)

TARIFF_CONDITIONS = _struct(
    ("condition_id", ID),
    ("tariff_id", ID),
    ("payment_system_id", ID),
    ("client_fee_rate", RATE),
)

ACCOUNTS = _struct(
    ("account_id", ID),
    ("email", TEXT),
    ("created_at", TS),
    ("region", TEXT),
    ("business_segment", TEXT),
    ("company_size", TEXT),
    ("account_status", TEXT),
    ("closed_at", TS),
)

SUBSCRIPTIONS = _struct(
    ("subscription_id", ID),
    ("account_id", ID),
    ("tariff_id", ID),
    ("purchased_at", TS),
    ("valid_from", TS),
    ("paid_till", TS),
    ("status", TEXT),
)

RISK_PROFILES = _struct(
    ("risk_profile_id", ID),
    ("account_id", ID),
    ("risk_level", TEXT),
    ("risk_score", SCORE),
    ("chargeback_rate", RATE),
    ("refund_rate", RATE),
    ("risk_surcharge_rate", RATE),
    ("assessed_at", TS),
)

PAYMENT_ATTEMPTS = _struct(
    ("payment_id", ID),
    ("account_id", ID),
    ("payment_system_id", ID),
    ("created_at", TS),
    ("amount", MONEY),
    ("status", TEXT),
    ("is_deleted", FLAG),
)

CHECKOUT_REQUESTS = _struct(
    ("request_id", ID),
    ("account_id", ID),
    ("requested_payment_system_id", ID),
    ("created_at", TS),
    ("status", TEXT),
    ("request_reason", TEXT),
)

PAYMENT_ARRIVALS = _struct(("payment_id", ID), ("arrived_at", TS))

CHECKOUT_REQUEST_CHANGES = _struct(("change_id", ID), ("request_id", ID), ("status", TEXT), ("changed_at", TS))

# Tables the pricing job writes.
MONTHLY_PRICING = _struct(
    ("monthly_pricing_id", ID),
    ("payment_system_id", ID),
    ("pricing_month", MONTH),
    ("monthly_volume", TOTAL),
    ("volume_tier_id", ID),
    ("provider_cost_rate", RATE),
)

PRICED_PAYMENTS = _struct(
    ("payment_id", ID),
    ("account_id", ID),
    ("payment_system_id", ID),
    ("tariff_id", ID),
    ("volume_tier_id", ID),
    ("pricing_month", MONTH),
    ("created_at", TS),
    ("amount", MONEY),
    ("status", TEXT),
    ("is_deleted", FLAG),
    ("client_fee_rate", RATE),
    ("provider_cost_rate", RATE),
    ("risk_surcharge_rate", RATE),
    ("platform_margin_rate", RATE),
    ("client_fee_amount", MONEY),
    ("payment_system_fee_amount", MONEY),
    ("platform_fee_amount", MONEY),
    ("merchant_net_amount", MONEY),
)

# The nine input tables, parents before children, with their declared schemas.
INPUT_TABLES: dict[str, StructType] = {
    "payment_systems": PAYMENT_SYSTEMS,
    "payment_system_volume_tiers": VOLUME_TIERS,
    "tariffs": TARIFFS,
    "tariff_payment_conditions": TARIFF_CONDITIONS,
    "accounts": ACCOUNTS,
    "subscriptions": SUBSCRIPTIONS,
    "account_risk_profiles": RISK_PROFILES,
    "payment_attempts": PAYMENT_ATTEMPTS,
    "checkout_requests": CHECKOUT_REQUESTS,
}

# Logs kept beside the input tables; only the jobs that need them read them.
LOG_TABLES: dict[str, StructType] = {
    "payment_arrivals": PAYMENT_ARRIVALS,
    "checkout_request_changes": CHECKOUT_REQUEST_CHANGES,
}

OUTPUT_TABLES: dict[str, StructType] = {
    "payment_system_monthly_pricing": MONTHLY_PRICING,
    "payments": PRICED_PAYMENTS,
}


def column_names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
