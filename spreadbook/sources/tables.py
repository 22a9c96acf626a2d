"""Typed reads of the platform's tables.

Each table lives under a base path as ``<base>/<table>.parquet`` (a file or a
folder of part files).  Reads use the declared schema, so Catalyst prunes
columns and pushes filters into the Parquet scan, and a column stored with
another type fails the read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from spreadbook.sources.schemas import INPUT_TABLES, LOG_TABLES, OUTPUT_TABLES
from spreadbook.sources.storage import shared_folder

SCHEMAS = INPUT_TABLES | LOG_TABLES | OUTPUT_TABLES


def table_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(base, table))


class Tables:
    """Lazy, memoised access to the tables under one base path.

    ``tables.payment_attempts`` returns the typed DataFrame; nothing is read
    until an action runs.
    """

    def __init__(self, spark: SparkSession, base: str):
        shared_folder(spark)  # jobs checkpoint
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = read_table(self.spark, self.base, table)
        return self._frames[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        if table not in SCHEMAS:
            raise AttributeError(f"unknown table {table!r}")
        return self[table]

    def many(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: self[name] for name in names}
