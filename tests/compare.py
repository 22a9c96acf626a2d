"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb

TABLES = [
    "payment_systems",
    "payment_system_volume_tiers",
    "tariffs",
    "tariff_payment_conditions",
    "accounts",
    "subscriptions",
    "account_risk_profiles",
    "payment_attempts",
    "checkout_requests",
    "payment_arrivals",
    "checkout_request_changes",
]


def duck_rows(path: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(path, t)}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _norm(v):
    if isinstance(v, float):
        return Decimal(f"{v:.12g}")  # the last digits depend on the order of the operations
    return v


def assert_same(spark_df, path: str, sql: str):
    names, expected = duck_rows(path, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert g == e, (g, e)
