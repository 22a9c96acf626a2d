"""Conforming, de-duplicating and filtering raw payment attempts.

Attempts arrive with re-delivered copies (same ``payment_id``, same values)
and a nullable deletion flag.  These operators give every later job the
same view: typed columns, ``is_deleted`` defaulted to false, each payment
once, and the validity rule of :mod:`spreadbook.functions.measures`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spreadbook.functions.measures import is_valid, month_of
from spreadbook.sources.schemas import FLAG, ID, MONEY, TEXT, TS

ATTEMPT_COLUMNS = ["payment_id", "account_id", "payment_system_id", "created_at", "amount", "status", "is_deleted"]


def guard(df: DataFrame, failures: list[tuple[Column, str]]) -> DataFrame:
    """Fail the job when any row meets a failure condition.

    The check is a filter, so column pruning cannot drop it.  Its random part is
    always true; it keeps Spark from moving later filters below the check, where
    they would hide failing rows from it.
    """
    check = None
    for bad, message in failures:
        check = (F.when(bad, F.raise_error(F.lit(message))) if check is None
                 else check.when(bad, F.raise_error(F.lit(message))))
    if check is None:
        return df
    return df.filter(check.otherwise(F.rand(0) >= 0))


def conform_payment_attempts(raw: DataFrame) -> DataFrame:
    """Declared types, NULL ``is_deleted`` as false, and ``payment_month``; keeps every row."""
    return raw.select(
        F.col("payment_id").cast(ID).alias("payment_id"),
        F.col("account_id").cast(ID).alias("account_id"),
        F.col("payment_system_id").cast(ID).alias("payment_system_id"),
        F.col("created_at").cast(TS).alias("created_at"),
        F.col("amount").cast(MONEY).alias("amount"),
        F.col("status").cast(TEXT).alias("status"),
        F.coalesce(F.col("is_deleted").cast(FLAG), F.lit(False)).alias("is_deleted"),
        month_of("created_at").alias("payment_month"),
    )


def distinct_attempts(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each payment once.

    Rows sharing a ``payment_id`` are identical copies, so grouping on all
    columns keeps exactly one row per payment.  Grouping on every column
    (rather than on the id with ``first`` of the rest) keeps the aggregate a
    hash aggregate that combines map-side, with no sort of the fact.
    """
    return raw.select(*(columns or ATTEMPT_COLUMNS)).distinct()


def dedupe_payment_attempts(raw: DataFrame) -> DataFrame:
    """One row per ``payment_id`` with its stored values and the number of extra copies."""
    return raw.groupBy(*ATTEMPT_COLUMNS).agg(
        (F.count(F.lit(1)) - F.lit(1)).cast(LongType()).alias("duplicate_copies")
    ).select(*ATTEMPT_COLUMNS, "duplicate_copies")


def valid_payments(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct payments that succeeded and are not deleted, with ``is_deleted`` false.

    With ``columns``, only these and the id are shuffled to find the copies, and only these are returned.
    """
    wanted = columns or ATTEMPT_COLUMNS
    valid = raw.filter(is_valid()).withColumn("is_deleted", F.lit(False))
    return valid.select(*dict.fromkeys(["payment_id", *wanted])).distinct().select(*wanted)
