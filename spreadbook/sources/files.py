"""Loading, publishing and exporting the platform tables.

Parquet has no multi-table transaction, so publishing is versioned: each
run writes every table into a new ``v=<version>`` folder and marks the
version complete only after all tables are written.  Readers take the
latest complete version, so a stopped run leaves the previous version in
force and never a mix.  Nothing is deleted; old versions stay for the
operator to retire.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from spreadbook.functions.joins import DEFAULT_BROADCAST_ROWS, partitions_for, shuffle_partitions
from spreadbook.operators.pricing import PRICED_COLUMNS, price_payments
from spreadbook.sources.storage import shared_folder
from spreadbook.sources.schemas import INPUT_TABLES, MONTHLY_PRICING, PRICED_PAYMENTS, column_names
from spreadbook.sources.tables import Tables, read_table

COMPLETE_MARK = "_version_complete"

PRICED_SCHEMAS = {"payments": PRICED_PAYMENTS, "payment_system_monthly_pricing": MONTHLY_PRICING}

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "nullValue": "",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


#: What an empty text reads as: in the files it is quoted, while NULL is an empty field.
EMPTY_TEXT = "\x00empty\x00"


def job_output_dir(spark: SparkSession, kind: str, path: str) -> str:
    """The folder for the output of one kind of job over the tables in ``path``, the same for every run.

    It lies in the folder that spreadbook.outputDir names, or else in the
    shared one, so a later run finds and continues what earlier ones left.
    """
    root = spark.conf.get("spreadbook.outputDir", None) or shared_folder(spark)
    return f"{root.rstrip('/')}/spreadbook/{kind}-{hashlib.sha256(path.rstrip('/').encode()).hexdigest()[:16]}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def clustered_for_write(df: DataFrame, partition_columns: list[str], spread_column: str,
                        buckets: int | None = None) -> DataFrame:
    """Gather each output partition's rows into a few tasks before a partitioned write.

    Without this every task writes a file into every partition it holds rows
    for (tasks x partitions small files).  Rows are hashed on the partition
    columns plus a bucket of ``spread_column``, so a partition gets at most
    ``buckets`` files and a large partition is still spread over that many
    tasks.  The default is one bucket per 8 shuffle partitions.
    """
    if buckets is None:
        buckets = max(1, shuffle_partitions(df.sparkSession) // 8)
    bucket = F.pmod(F.xxhash64(F.col(spread_column)), F.lit(buckets))
    return df.repartition(*[F.col(c) for c in partition_columns], bucket)


def distinct_for_write(df: DataFrame, partition_columns: list[str], spread_column: str) -> DataFrame:
    """Distinct rows, gathered as by :func:`clustered_for_write`, with one shuffle for both.

    A task holds its rows twice, to compare and to sort them, so there are twice as many as for other steps.
    """
    n = partitions_for(df.sparkSession, 2 * df.count())
    buckets = max(1, shuffle_partitions(df.sparkSession) // 8)
    spread = df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(spread_column)), F.lit(buckets)))
    return spread.repartition(n, *partition_columns, "_bucket").distinct().drop("_bucket")


def new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def mark_complete(spark: SparkSession, version_dir: str) -> None:
    spark.createDataFrame([(version_dir,)], "value string").coalesce(1).write.mode("error").text(
        f"{version_dir}/{COMPLETE_MARK}"
    )


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete ``v=<version>`` folder under ``root``, or None."""
    fs, p = _hadoop_fs(spark, root)
    if not fs.exists(p):
        return None
    done = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix(f"/{COMPLETE_MARK}")):
            done.append(name)
    if not done:
        return None
    return f"{root.rstrip('/')}/{max(done)}"


def read_published(spark: SparkSession, root: str, table: str, schema: StructType | None = None) -> DataFrame:
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no complete version under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(f"{version}/{table}")
    return df.select(*column_names(schema)) if schema is not None else df


def publish_priced_tables(spark: SparkSession, path: str, out: str) -> dict[str, DataFrame]:
    """Price the attempts under ``path`` and publish both priced tables as a new version of ``out``.

    The priced fact is partitioned by pricing month so reports over a span
    of months prune the rest.  Returns both tables read back from the
    published version.
    """
    t = Tables(spark, path)
    result = price_payments(
        t.payment_attempts, t.subscriptions, t.account_risk_profiles, t.tariff_payment_conditions,
        t.payment_system_volume_tiers, gather=lambda payments: clustered_for_write(payments, ["payment_month"], "payment_id"),
    )
    version_dir = f"{out.rstrip('/')}/v={new_version()}"
    result.monthly_pricing.write.mode("error").parquet(f"{version_dir}/payment_system_monthly_pricing")
    result.payments.write.mode("error").partitionBy("pricing_month").parquet(f"{version_dir}/payments")
    mark_complete(spark, version_dir)
    return {
        "payment_system_monthly_pricing": read_published(spark, out, "payment_system_monthly_pricing", MONTHLY_PRICING),
        "payments": read_published(spark, out, "payments", PRICED_PAYMENTS),
    }


def publish(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """Write ``tables`` as one new version of ``out`` and return them read back from it."""
    version_dir = f"{out.rstrip('/')}/v={new_version()}"
    for name, df in tables.items():
        df.write.parquet(f"{version_dir}/{name}")
    mark_complete(spark, version_dir)
    return {name: spark.read.schema(df.schema).parquet(f"{version_dir}/{name}") for name, df in tables.items()}


def load_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Typed read of a UTF-8 CSV with a header: empty fields are NULL, a bad value fails the read.

    Columns go by their names in the header, in any order; further ones are
    left out.  Files of one folder whose headers differ fail the read.
    """
    declared = INPUT_TABLES.get(table) or PRICED_SCHEMAS[table]
    reader = spark.read.option("mode", "FAILFAST").option("emptyValue", EMPTY_TEXT).option("enforceSchema", "false")
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    fields = {f.name: f for f in declared.fields}
    stored = reader.csv(path).columns
    missing = [c for c in fields if c not in stored]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    rows = reader.schema(StructType([fields.get(c, StructField(c, StringType())) for c in stored])).csv(path)
    return rows.select(*[
        F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)).alias(c) if isinstance(f.dataType, StringType) else c for c, f in fields.items()
    ])


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new folder of gzipped CSV files with a header: NULL as an empty field, empty text in quotes."""
    writer = df.write.option("emptyValue", '""').option("compression", "gzip")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def export_priced_tables_csv(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Price the attempts and write payments and monthly pricing as CSV folders in a new version of ``out``.

    The new version takes the place of earlier exports once both are
    written.  Returns the data rows of each table, counted from the files.
    """
    version_dir = f"{out.rstrip('/')}/v={new_version()}"
    t = Tables(spark, path)
    result = price_payments(
        t.payment_attempts, t.subscriptions, t.account_risk_profiles, t.tariff_payment_conditions,
        t.payment_system_volume_tiers,
    )
    targets = {
        "payments": result.payments.select(*PRICED_COLUMNS),
        "payment_system_monthly_pricing": result.monthly_pricing.select(*column_names(MONTHLY_PRICING)),
    }
    counts = []
    for name, df in targets.items():
        folder = f"{version_dir}/{name}"
        export_csv(df, folder)
        counts.append((name, load_csv(spark, folder, name).count()))
    mark_complete(spark, version_dir)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


#: The tables of a refresh from priced files: the priced ones instead of the unpriced attempts.
PRICED_REFRESH = {name: schema for name, schema in INPUT_TABLES.items() if name != "payment_attempts"} | PRICED_SCHEMAS

#: The parent table of each linking column, and its key.
LINKED = {
    "account_id": ("accounts", "account_id"),
    "payment_system_id": ("payment_systems", "payment_system_id"),
    "requested_payment_system_id": ("payment_systems", "payment_system_id"),
    "tariff_id": ("tariffs", "tariff_id"),
    "volume_tier_id": ("payment_system_volume_tiers", "volume_tier_id"),
}


def conform_table(df: DataFrame, table: str) -> DataFrame:
    """Declared types and column defaults: NULL ``is_active`` is true, NULL ``is_deleted`` false.

    For the priced ``payments`` table a missing ``platform_margin_rate`` is
    derived as client rate minus provider cost rate.
    """
    schema = INPUT_TABLES.get(table) or PRICED_SCHEMAS[table]
    if table == "payments" and "platform_margin_rate" not in df.columns:
        df = df.withColumn("platform_margin_rate", F.col("client_fee_rate") - F.col("provider_cost_rate"))
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if field.name == "is_active":
            c = F.coalesce(c, F.lit(True))
        if field.name == "is_deleted":
            c = F.coalesce(c, F.lit(False))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _orphan_rows(child: DataFrame, links: list[tuple[str, str, str]], parents: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-NULL linking id is missing from its parent, counted once per row.

    Parents of few rows are looked up where the child's rows are.  For the
    others the child is reduced to one row per combination of linking ids, so
    their lookups move one row per combination.
    """
    large = []
    rows = child.select(*[c for c, _, _ in links], F.lit(False).alias("_missing"))
    for link in links:
        if parents[link[1]].count() > DEFAULT_BROADCAST_ROWS:
            large.append(link)
        else:
            rows = _mark_orphans(rows, link, parents, F.broadcast)
    rows = rows.groupBy(*[c for c, _, _ in large], "_missing").agg(F.count(F.lit(1)).alias("_rows"))
    for link in large:
        rows = _mark_orphans(rows, link, parents)
    return rows.agg(F.coalesce(F.sum(F.when(F.col("_missing"), F.col("_rows"))), F.lit(0)).cast(LongType()).alias("orphan_rows"))


def _mark_orphans(rows: DataFrame, link: tuple[str, str, str], parents: dict[str, DataFrame],
                  hint: Callable[[DataFrame], DataFrame] = lambda keys: keys) -> DataFrame:
    """Sets ``_missing`` where the linking id has no parent."""
    col, parent, key = link
    keys = parents[parent].select(F.col(key).alias("_key"), F.lit(True).alias("_hit")).distinct()
    gone = F.col(col).isNotNull() & F.col("_hit").isNull()
    return rows.join(hint(keys), F.col(col) == F.col("_key"), "left").withColumn("_missing", F.col("_missing") | gone).drop("_key", "_hit")


def _read_complete(spark: SparkSession, path: str, table: str, schema: StructType, form: str) -> DataFrame:
    """One table with its declared types; a table that lacks a declared column fails."""
    folder = f"{path.rstrip('/')}/{table}.{form}"
    stored = spark.read.option("header", "true").format(form).load(folder).columns
    missing = [c for c in column_names(schema) if c not in stored]
    if missing:
        raise ValueError(f"{folder} has no column {', '.join(missing)}")
    return load_csv(spark, folder, table) if form == "csv" else read_table(spark, path, table)


def load_payment_tables(spark: SparkSession, path: str, out: str, form: str = "parquet") -> DataFrame:
    """Full refresh of the input tables from ``parquet`` or ``csv`` files (see :func:`refresh_tables`)."""
    return refresh_tables(spark, path, out, INPUT_TABLES, form).drop("null_fields")


def refresh_tables(spark: SparkSession, path: str, out: str, schemas: dict[str, StructType], form: str) -> DataFrame:
    """Full refresh: typed read, defaults, exact repeats dropped, all tables or none.

    Every table is written once, into a new version of ``out``.  The stored
    rows are then counted and checked; only when every table has unique
    first-column values and no orphan links is the version marked complete,
    which is when readers see it.  Returns the load report.
    """
    version_dir = f"{out.rstrip('/')}/v={new_version()}"
    given = {name: _read_complete(spark, path, name, schema, form) for name, schema in schemas.items()}
    for name, df in given.items():
        df = conform_table(df, name)
        if name in ("payments", "payment_attempts"):
            df = df.withColumn("payment_month", F.trunc(F.col("created_at").cast("date"), "month"))
            rows = distinct_for_write(df, ["payment_month"], "payment_id")
            rows.write.option("compression", "zstd").partitionBy("payment_month").parquet(f"{version_dir}/{name}")
        else:
            df.distinct().write.parquet(f"{version_dir}/{name}")
    tables = {name: spark.read.schema(schema).parquet(f"{version_dir}/{name}").select(*column_names(schema))
              for name, schema in schemas.items()}
    report = _load_report(tables).checkpoint()
    loaded = report.filter((F.col("duplicate_keys") > 0) | (F.col("orphan_rows") > 0)).isEmpty()
    if loaded:
        mark_complete(spark, version_dir)
    return report.withColumn("loaded", F.lit(loaded))


def _load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULL fields, repeated first-column values and rows with a dangling link, per table."""
    metrics = ["row_count", "null_fields", "duplicate_keys", "orphan_rows"]
    parts = []
    for name, df in tables.items():
        key, *others = df.columns
        nulls = F.lit(0)
        for c in df.columns:
            nulls = nulls + F.col(c).isNull().cast("int")
        rows = df.agg(F.count(F.lit(1)).alias("row_count"), F.sum(nulls).alias("null_fields"))
        repeated = df.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").agg(F.count(F.lit(1)).alias("duplicate_keys"))
        found = [rows.unpivot([], ["row_count", "null_fields"], "_metric", "_value"),
                 repeated.unpivot([], ["duplicate_keys"], "_metric", "_value")]
        links = [(c, *LINKED[c]) for c in others if c in LINKED]
        if links:
            found.append(_orphan_rows(df, links, tables).unpivot([], ["orphan_rows"], "_metric", "_value"))
        parts += [part.select(F.lit(name).alias("table_name"), "_metric", "_value") for part in found]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return (
        stacked.groupBy("table_name").pivot("_metric", metrics).agg(F.first("_value"))
        .select("table_name", *[F.coalesce(F.col(m), F.lit(0)).cast(LongType()).alias(m) for m in metrics])
    )
