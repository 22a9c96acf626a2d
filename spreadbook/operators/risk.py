"""Merchant risk scoring.

The score is a segment base plus a company-size adjustment plus optional
noise, clipped to [0.01, 0.55].  The unrounded score sets the level
(below 0.13 low, below 0.25 medium, else high) and with it the surcharge;
expected chargeback and refund rates are the score times a factor, clipped.
All arithmetic is exact decimal.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spreadbook.sources.schemas import RATE, SCORE

# Score base by business segment.
SEGMENT_BASE = {
    "saas": "0.05",
    "education": "0.08",
    "services": "0.10",
    "retail": "0.12",
    "other": "0.14",
    "ecommerce": "0.16",
    "entertainment": "0.19",
    "travel": "0.27",
}

# Score adjustment by company size.
SIZE_ADJUSTMENT = {"small": "0.05", "medium": "0.00", "large": "-0.03"}

# Level thresholds on the unrounded score, and the surcharge of each level.
LOW_BELOW = "0.13"
MEDIUM_BELOW = "0.25"
SURCHARGE = {"low": "0", "medium": "0.0015", "high": "0.004"}

SCORE_CLIP = ("0.01", "0.55")
CHARGEBACK_FACTOR, CHARGEBACK_CLIP = "0.055", ("0.0001", "0.04")
REFUND_FACTOR, REFUND_CLIP = "0.16", ("0.001", "0.12")

_EXACT = DecimalType(12, 8)


def _dec(x: str) -> Column:
    return F.lit(Decimal(x)).cast(_EXACT)


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), _dec(v)]
    return F.create_map(*pairs)[key]


def _clip(x: Column, bounds: tuple[str, str]) -> Column:
    """Clip to ``bounds``; NULL stays NULL (``greatest`` and ``least`` alone would skip it)."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, _dec(bounds[0])), _dec(bounds[1])))


def score_account_risk(accounts: DataFrame, noise: str | None = None,
                       chargeback_factor: str | None = None, refund_factor: str | None = None) -> DataFrame:
    """One risk profile per account.

    ``noise``, ``chargeback_factor`` and ``refund_factor`` name optional
    decimal columns of ``accounts``; by default noise is 0 and the factors
    are 0.055 and 0.16.  A segment or size outside the lists (compared
    exactly) gives NULL in every derived column.
    """
    base = _lookup(SEGMENT_BASE, F.col("business_segment"))
    size = _lookup(SIZE_ADJUSTMENT, F.col("company_size"))
    jitter = F.col(noise).cast(_EXACT) if noise else _dec("0")
    raw = _clip((base + size + jitter).cast(_EXACT), SCORE_CLIP)
    level = (
        F.when(raw.isNull(), F.lit(None).cast("string"))
        .when(raw < _dec(LOW_BELOW), F.lit("low"))
        .when(raw < _dec(MEDIUM_BELOW), F.lit("medium"))
        .otherwise(F.lit("high"))
    )
    cb_factor = F.col(chargeback_factor).cast(_EXACT) if chargeback_factor else _dec(CHARGEBACK_FACTOR)
    rf_factor = F.col(refund_factor).cast(_EXACT) if refund_factor else _dec(REFUND_FACTOR)
    scored = accounts.select("account_id", "created_at", raw.alias("_raw"), level.alias("risk_level"))
    raw_col = F.col("_raw")
    return scored.select(
        "account_id",
        F.round(raw_col, 4).cast(SCORE).alias("risk_score"),
        "risk_level",
        _lookup(SURCHARGE, F.col("risk_level")).cast(RATE).alias("risk_surcharge_rate"),
        F.round(_clip((raw_col * cb_factor).cast(DecimalType(24, 16)), CHARGEBACK_CLIP), 6)
        .cast(RATE)
        .alias("chargeback_rate"),
        F.round(_clip((raw_col * rf_factor).cast(DecimalType(24, 16)), REFUND_CLIP), 6).cast(RATE).alias("refund_rate"),
        F.col("created_at").alias("assessed_at"),
    )
