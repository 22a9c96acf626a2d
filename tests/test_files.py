"""Loading, publishing and exporting: lossless CSV round trip, all-or-nothing refresh, versioned reads."""

import os

import pytest
from pyspark.sql import functions as F

from spreadbook.operators.pricing import PRICED_COLUMNS, price_payments
from spreadbook.sources import files
from spreadbook.sources.schemas import INPUT_TABLES, MONTHLY_PRICING, PRICED_PAYMENTS, column_names
from spreadbook.sources.tables import Tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_export_round_trips_without_loss(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    priced = price_payments(t.payment_attempts, t.subscriptions, t.account_risk_profiles,
                            t.tariff_payment_conditions, t.payment_system_volume_tiers)
    out = os.path.join(scratch, "csv")
    report = {r["table_name"]: r["row_count"] for r in files.export_priced_tables_csv(spark, small_dir, out).collect()}
    version = files.latest_version(spark, out)
    back = files.load_csv(spark, os.path.join(version, "payments"), "payments").select(*PRICED_COLUMNS)
    assert _rows(back) == _rows(priced.payments.select(*PRICED_COLUMNS))
    pricing = files.load_csv(spark, os.path.join(version, "payment_system_monthly_pricing"), "payment_system_monthly_pricing")
    assert _rows(pricing) == _rows(priced.monthly_pricing.select(*column_names(MONTHLY_PRICING)))
    assert report == {"payments": back.count(), "payment_system_monthly_pricing": pricing.count()}
    # A second export replaces the first.
    files.export_priced_tables_csv(spark, small_dir, out)
    second = files.latest_version(spark, out)
    assert second > version
    assert files.load_csv(spark, os.path.join(second, "payments"), "payments").count() == report["payments"]


def test_csv_keeps_spaces_and_tells_empty_text_from_null(spark, scratch):
    # Made-up statuses.
    statuses = [" succeeded ", "", None, 'a "quoted", one', "\t", "two\nlines", "back\\slash", '"', "a\r\nb", "\\"]
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(statuses)], "payment_id long, status string")
    full = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in PRICED_PAYMENTS.fields])
    files.export_csv(full, os.path.join(scratch, "csv"))
    back = files.load_csv(spark, os.path.join(scratch, "csv"), "payments")
    assert [r.status for r in back.orderBy("payment_id").collect()] == statuses


def test_csv_columns_go_by_name(spark, small_dir, scratch):
    attempts = Tables(spark, small_dir).payment_attempts
    names = attempts.columns
    swapped = [names[0], names[2], names[1], *names[3:]]
    folder = os.path.join(scratch, "csv")
    files.export_csv(attempts.select(F.lit("x").alias("note"), *swapped), folder)
    assert _rows(files.load_csv(spark, folder, "payment_attempts").filter("amount > 0")) == _rows(attempts.filter("amount > 0"))
    attempts.select(*names).write.mode("append").options(**files.CSV_OPTIONS).csv(folder)
    with pytest.raises(Exception, match="header"):
        files.load_csv(spark, folder, "payment_attempts").collect()


def test_refresh_refuses_a_table_without_a_declared_column(spark, small_dir, scratch):
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    t = Tables(spark, small_dir)
    for name in INPUT_TABLES:
        df = t[name].drop("amount") if name == "payment_attempts" else t[name]
        df.write.parquet(os.path.join(source, f"{name}.parquet"))
    with pytest.raises(ValueError, match="no column amount"):
        files.load_payment_tables(spark, source, out)
    assert files.latest_version(spark, out) is None


def test_refresh_writes_nothing_when_a_check_fails(spark, small_dir, scratch):
    out = os.path.join(scratch, "tables")
    report = files.load_payment_tables(spark, small_dir, out)
    rows = {r["table_name"]: r for r in report.collect()}
    assert len(rows) == 9
    orphans = sum(r["orphan_rows"] for r in rows.values())
    dups = sum(r["duplicate_keys"] for r in rows.values())
    loaded = {r["loaded"] for r in rows.values()}
    assert loaded == {orphans == 0 and dups == 0}
    if not loaded.pop():
        assert files.latest_version(spark, out) is None


def test_refresh_publishes_clean_tables_as_one_version(spark, small_dir, scratch):
    # Clean copies of the tables: drop the rows whose links or keys break a check.
    t = Tables(spark, small_dir)
    src = os.path.join(scratch, "clean")
    accounts = t.accounts
    for name in ["payment_systems", "payment_system_volume_tiers", "tariffs", "tariff_payment_conditions"]:
        t[name].write.parquet(os.path.join(src, f"{name}.parquet"))
    accounts.write.parquet(os.path.join(src, "accounts.parquet"))
    ids = accounts.select("account_id")
    tariffs = t.tariffs.select("tariff_id")
    t.subscriptions.join(ids, "account_id", "left_semi").join(tariffs, "tariff_id", "left_semi").distinct() \
        .write.parquet(os.path.join(src, "subscriptions.parquet"))
    for name in ["account_risk_profiles", "payment_attempts", "checkout_requests"]:
        t[name].join(ids, "account_id", "left_semi").write.parquet(os.path.join(src, f"{name}.parquet"))
    out = os.path.join(scratch, "tables")
    report = {r["table_name"]: r for r in files.load_payment_tables(spark, src, out).collect()}
    assert all(r["loaded"] for r in report.values()), report
    version = files.latest_version(spark, out)
    assert version is not None
    stored = spark.read.parquet(os.path.join(version, "payment_attempts"))
    assert stored.count() == report["payment_attempts"]["row_count"]


def test_readers_take_the_latest_complete_version(spark, small_dir, scratch):
    out = os.path.join(scratch, "priced")
    first = files.publish_priced_tables(spark, small_dir, out)["payments"]
    # A version folder without its completion mark, as left by a stopped run.
    spark.range(3).write.parquet(os.path.join(out, "v=99999999999999999999-stopped", "payments"))
    again = files.read_published(spark, out, "payments", PRICED_PAYMENTS)
    assert _rows(again) == _rows(first)


def test_conform_derives_the_margin_rate_of_priced_rows(spark, small_dir):
    t = Tables(spark, small_dir)
    priced = price_payments(t.payment_attempts, t.subscriptions, t.account_risk_profiles,
                            t.tariff_payment_conditions, t.payment_system_volume_tiers).payments
    conformed = files.conform_table(priced.drop("platform_margin_rate"), "payments")
    assert conformed.columns == PRICED_COLUMNS
    assert _rows(conformed) == _rows(priced.select(*PRICED_COLUMNS))


def test_csv_export_is_compressed(spark, scratch):
    folder = os.path.join(scratch, "csv")
    files.export_csv(spark.range(10), folder)
    parts = [name for name in os.listdir(folder) if name.startswith("part-")]
    assert parts and all(name.endswith(".csv.gz") for name in parts)
