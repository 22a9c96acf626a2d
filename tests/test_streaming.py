"""Streaming and incremental jobs end equal to the batch jobs over the same attempts.

The attempts are split, in file order, into several files and streamed one
file per micro-batch, so late rows and re-delivered copies fall in later
batches.  A second run resumes from the same checkpoint after more files
arrive, as after a stop.
"""

import os

import pytest
from compare import assert_same
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spreadbook import jobs
from spreadbook.operators import pricing_sql
from spreadbook.plans import kpis_sql
from spreadbook.sources.tables import Tables
from spreadbook.streaming import attempts as streams
from spreadbook.streaming import streams_sql
from spreadbook.streaming.repricing import IncrementalPricer, run_incremental_pricing

CHUNKS = 4


def _rows_key(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def staged(spark, small_dir, tmp_path_factory):
    """The attempts split in file order into CHUNKS files in separate folders."""
    root = tmp_path_factory.mktemp("stream-input")
    raw = Tables(spark, small_dir).payment_attempts.coalesce(1).withColumn("_pos", F.monotonically_increasing_id())
    n = raw.count()
    folders = []
    for i in range(CHUNKS):
        lo, hi = i * n // CHUNKS, (i + 1) * n // CHUNKS
        folder = str(root / f"chunk{i}")
        raw.filter((F.col("_pos") >= lo) & (F.col("_pos") < hi)).drop("_pos").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _feed(spark, staged, upto, inbox):
    """Copy the first ``upto`` chunk files into the stream's input folder, oldest first."""
    os.makedirs(inbox, exist_ok=True)
    for i in range(upto):
        target = os.path.join(inbox, f"part-{i:03d}.parquet")
        if os.path.exists(target):
            continue
        src = [f for f in os.listdir(staged[i]) if f.endswith(".parquet")][0]
        with open(os.path.join(staged[i], src), "rb") as fin, open(target, "wb") as fout:
            fout.write(fin.read())


def _stream(spark, inbox):
    from spreadbook.sources.schemas import PAYMENT_ATTEMPTS

    return spark.readStream.schema(PAYMENT_ATTEMPTS).option("maxFilesPerTrigger", "1").parquet(inbox)


def test_incremental_pricing_equals_batch_pricing(spark, small_dir, staged, scratch):
    t = Tables(spark, small_dir)
    out = os.path.join(scratch, "out")
    inbox = os.path.join(scratch, "inbox")
    checkpoint = os.path.join(out, "_checkpoint")
    pricing_of = (t.subscriptions, t.account_risk_profiles, t.tariff_payment_conditions, t.payment_system_volume_tiers)

    class Stopped(IncrementalPricer):
        """Stops in its second batch, after the payments are written."""

        def _finish(self, months):
            if months.first()["batch"] == 1:
                raise RuntimeError("stopped")
            super()._finish(months)

    _feed(spark, staged, 2, inbox)
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_incremental_pricing(_stream(spark, inbox), Stopped(out, *pricing_of), checkpoint)
    pricer = IncrementalPricer(out, *pricing_of)
    run_incremental_pricing(_stream(spark, inbox), pricer, checkpoint)
    _feed(spark, staged, CHUNKS, inbox)
    run_incremental_pricing(_stream(spark, inbox), pricer, checkpoint)
    assert_same(pricer.priced(spark), small_dir, pricing_sql.PRICE_PAYMENTS_SQL)
    assert_same(pricer.monthly_kpis(spark), small_dir, kpis_sql.MONTHLY_PAYMENT_KPIS_SQL)
    assert_same(pricer.pricing(spark), small_dir, pricing_sql.MONTHLY_PROVIDER_PRICING_SQL)


def test_stateful_streams_count_each_payment_once(spark, small_dir, staged, scratch):
    inbox = os.path.join(scratch, "inbox")
    _feed(spark, staged, 2, inbox)
    out = os.path.join(scratch, "volume")
    tiers = Tables(spark, small_dir).payment_system_volume_tiers
    streams.run_provider_month_volume(_stream(spark, inbox), out, tiers)
    _feed(spark, staged, CHUNKS, inbox)
    streams.run_provider_month_volume(_stream(spark, inbox), out, tiers)
    volume = streams.read_snapshot(spark, f"{out}/volume", streams.VOLUME_SCHEMA)
    expected = jobs.monthly_provider_pricing(spark, small_dir).select("payment_system_id", "pricing_month",
                                                                      "monthly_volume")
    assert _rows_key(volume.drop("valid_payments")) == _rows_key(expected)
    alerts = streams.read_alerts(spark, out)
    assert alerts.count() == alerts.distinct().count()
    crossed = streams.tier_crossings(volume, tiers)
    assert _rows_key(alerts) == _rows_key(crossed)

    dedupe_out = os.path.join(scratch, "dedupe")
    forwarded = streams.run_stream_dedupe(_stream(spark, inbox), dedupe_out)
    forwarded = streams.run_stream_dedupe(_stream(spark, inbox), dedupe_out)
    assert_same(forwarded, small_dir, streams_sql.STREAM_DEDUPE_ATTEMPTS_SQL)

    hourly = streams.run_hourly_payment_counts(_stream(spark, inbox), os.path.join(scratch, "hourly"))
    assert_same(hourly, small_dir, streams_sql.STREAM_HOURLY_PAYMENT_COUNTS_SQL)



def test_a_small_batch_leaves_one_file_for_each_provider_and_month(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    pricer = IncrementalPricer(scratch, t.subscriptions, t.account_risk_profiles, t.tariff_payment_conditions, t.payment_system_volume_tiers)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        pricer.process(t.payment_attempts.distinct(), 0)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stored = spark.read.parquet(f"{scratch}/payments")
    assert len(stored.inputFiles()) == stored.select("pricing_month", "payment_system_id").distinct().count()


def test_a_payment_that_comes_again_in_a_later_batch_is_priced_once_without_stream_state(spark, small_dir, staged, scratch):
    t = Tables(spark, small_dir)
    pricer = IncrementalPricer(f"{scratch}/out", t.subscriptions, t.account_risk_profiles, t.tariff_payment_conditions, t.payment_system_volume_tiers)
    _feed(spark, staged, 1, f"{scratch}/inbox")
    run_incremental_pricing(_stream(spark, f"{scratch}/inbox"), pricer, f"{scratch}/checkpoint")
    assert not os.path.exists(f"{scratch}/checkpoint/state")
    pricer.process(t.payment_attempts, 1)  # the first file's payments again, and all others
    assert_same(pricer.priced(spark), small_dir, pricing_sql.PRICE_PAYMENTS_SQL)
    pricer.process(t.payment_attempts, 2)
    assert pricer.priced(spark).count() == t.payment_attempts.distinct().count()
