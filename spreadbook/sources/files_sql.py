"""DuckDB statements that state what the load and export jobs report."""

from __future__ import annotations

from spreadbook.sources.schemas import INPUT_TABLES

PARENTS = {"account_id": "accounts", "payment_system_id": "payment_systems", "requested_payment_system_id": "payment_systems",
           "tariff_id": "tariffs", "volume_tier_id": "payment_system_volume_tiers"}

EXPORT_PRICED_TABLES_CSV_SQL = """SELECT 'payments' AS table_name, CAST(count(DISTINCT payment_id) AS BIGINT) AS row_count
FROM payment_attempts
UNION ALL
SELECT 'payment_system_monthly_pricing',
  CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT payment_system_id, date_trunc('month', created_at)
                                 FROM payment_attempts)"""


def _conformed(table: str, columns: list[str], source: str) -> str:
    defaults = {"is_active": "coalesce(is_active, true) AS is_active", "is_deleted": "coalesce(is_deleted, false) AS is_deleted"}
    return f"c_{table} AS (SELECT DISTINCT {', '.join(defaults.get(c, c) for c in columns)} FROM {source})"


def _report(table: str, columns: list[str]) -> str:
    key, *others = columns
    missing = " OR ".join(
        f"({c} IS NOT NULL AND {c} NOT IN (SELECT {c.removeprefix('requested_')} FROM c_{PARENTS[c]}))" for c in others if c in PARENTS
    )
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM c_{table}) AS row_count,
  (SELECT coalesce(sum({' + '.join(f'({c} IS NULL)::INT' for c in columns)}), 0) FROM c_{table}) AS null_fields,
  (SELECT count(*) FROM (SELECT {key} FROM c_{table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1))
    AS duplicate_keys,
  (SELECT count(*) FROM c_{table} WHERE {missing or 'false'}) AS orphan_rows"""


def refresh_sql(tables: dict[str, list[str]], *, ctes: str = "", sources: dict[str, str] | None = None) -> str:
    """The report of a refresh of ``tables`` (name to columns), each read from its source, by default its own name."""
    sources = sources or {}
    parts = ([ctes] if ctes else []) + [_conformed(t, columns, sources.get(t, t)) for t, columns in tables.items()]
    return "WITH " + ",\n".join(parts) + ",\nreport AS (\n" + "\nUNION ALL\n".join(_report(t, c) for t, c in tables.items()) + """
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(null_fields AS BIGINT) AS null_fields,
  CAST(duplicate_keys AS BIGINT) AS duplicate_keys, CAST(orphan_rows AS BIGINT) AS orphan_rows,
  bool_and(duplicate_keys = 0 AND orphan_rows = 0) OVER () AS loaded
FROM report"""


LOAD_PAYMENT_TABLES_SQL = f"SELECT * EXCLUDE (null_fields) FROM ({refresh_sql({t: s.names for t, s in INPUT_TABLES.items()})})"
