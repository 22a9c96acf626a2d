"""Incremental pricing: keep the priced fact current as attempts stream in.

A provider-month's tier prices its whole volume, so a late valid payment can
change the cost rate and fees of every payment of that provider and month.
Each micro-batch therefore

1. drops the payments that an earlier batch had; of these only the ids in the
   batch's own provider-months are read;
2. adds its valid amounts to the monthly volumes so far and finds the tiers;
3. prices its own rows, and again the rows so far of those provider-months
   whose tier moved;
4. appends both to the table ``payments``, and then one row for each of its
   provider-months to the small table ``months``.

Both are plain Parquet that only grows.  The latest row of a provider-month
says which batch priced all of it last (``since``); its current payments are
those of that batch and of later ones.  A batch counts once its rows of
``months``, a single file, are there.  A batch that stopped earlier is done
again under another ``run``, and payments of a run that ``months`` doesn't name
are not read.
"""

from __future__ import annotations

import math
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from spreadbook.functions.joins import bounded_broadcast, partitions_for
from spreadbook.operators.attempts import ATTEMPT_COLUMNS, conform_payment_attempts
from spreadbook.operators.pricing import PRICED_COLUMNS, price_conformed
from spreadbook.operators.tiers import assign_volume_tier, monthly_volumes
from spreadbook.plans.kpis import finish_monthly_kpis, monthly_sums
from spreadbook.sources.files import clustered_for_write
from spreadbook.sources.schemas import MONTHLY_PRICING, PRICED_PAYMENTS, column_names
from spreadbook.streaming.attempts import _run

PROVIDER_MONTH = ["payment_system_id", "pricing_month"]
RUN = StructField("run", StringType())
PAYMENTS = StructType([*PRICED_PAYMENTS.fields, RUN])
MONTHS = StructType([
    *(f for f in MONTHLY_PRICING.fields if f.name != "monthly_pricing_id"),
    StructField("batch", LongType()), StructField("since", LongType()), RUN,
])
#: Payments of a provider and month that one file holds, on average.
ROWS_PER_FILE = 100_000
#: The partition columns of each table.
STORED_BY = {"payments": ["pricing_month", "payment_system_id"], "months": []}


class IncrementalPricer:
    """Maintains the priced fact in the tables ``payments`` and ``months`` under ``out``."""

    def __init__(self, out: str, subscriptions: DataFrame, risk_profiles: DataFrame,
                 conditions: DataFrame, tiers: DataFrame):
        self.out = out.rstrip("/")
        self.subscriptions = subscriptions
        self.risk_profiles = risk_profiles
        self.conditions = conditions
        self.tiers = tiers

    def _table(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        path = f"{self.out}/{name}"
        spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*STORED_BY[name]).parquet(path)  # only where there is none yet
        return spark.read.schema(schema).parquet(path)

    def _months(self, spark: SparkSession) -> DataFrame:
        """The latest row of each provider and month."""
        months = self._table(spark, "months", MONTHS)
        values = [c for c in months.columns if c not in PROVIDER_MONTH]
        latest = F.max_by(F.struct(*values), "batch").alias("latest")
        return months.groupBy(*PROVIDER_MONTH).agg(latest).select(*PROVIDER_MONTH, "latest.*")

    def priced(self, spark: SparkSession, provider_months: DataFrame | None = None) -> DataFrame:
        """The current rows of the priced fact, for all or some provider-months."""
        latest = self._months(spark).select(*PROVIDER_MONTH, F.col("since").alias("_since"))
        if provider_months is not None:
            latest = latest.join(provider_months, PROVIDER_MONTH, "left_semi")
        runs = self._table(spark, "months", MONTHS).select(*PROVIDER_MONTH, "batch", "run")
        current = runs.join(latest, PROVIDER_MONTH).filter("batch >= _since").select(*PROVIDER_MONTH, "run").checkpoint()
        stored = self._table(spark, "payments", PAYMENTS)
        return stored.join(bounded_broadcast(current), [*PROVIDER_MONTH, "run"], "left_semi").select(*PRICED_COLUMNS)

    def pricing(self, spark: SparkSession) -> DataFrame:
        order = Window.orderBy(*PROVIDER_MONTH)  # one row for each provider and month
        numbered = self._months(spark).withColumn("monthly_pricing_id", F.row_number().over(order).cast(LongType()))
        return numbered.select(*column_names(MONTHLY_PRICING))

    def monthly_kpis(self, spark: SparkSession) -> DataFrame:
        return finish_monthly_kpis(monthly_sums(self.priced(spark)))

    def _unseen(self, attempts: DataFrame, touched: DataFrame) -> DataFrame:
        """The attempts whose payment no earlier batch had.

        Copies of a payment share its provider and month, so only ids stored for those in ``touched`` are read.
        """
        ids, stored = attempts.select("payment_id"), self.priced(attempts.sparkSession, touched).select("payment_id")
        sought = bounded_broadcast(ids)
        if sought is ids:  # too many to broadcast
            n = partitions_for(attempts.sparkSession, ids.count())
            sought, stored = ids.repartition(n, "payment_id").hint("shuffle_hash"), stored.repartition(n, "payment_id")
        seen = stored.join(sought, "payment_id", "left_semi").checkpoint()
        return attempts.join(bounded_broadcast(seen), "payment_id", "left_anti")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Prices the payments of one micro-batch, copies allowed, that no earlier batch had."""
        spark = batch.sparkSession
        before = self._months(spark).checkpoint()
        if not before.filter(F.col("batch") >= batch_id).isEmpty():
            return
        attempts = conform_payment_attempts(batch).persist(StorageLevel.DISK_ONLY)  # of which each step reads only its own columns
        try:
            self._append(attempts, before, batch_id)
        finally:
            attempts.unpersist()

    def _append(self, new: DataFrame, before: DataFrame, batch_id: int) -> None:
        spark = new.sparkSession
        if not before.isEmpty():
            new = self._unseen(new, new.select("payment_system_id", F.col("payment_month").alias("pricing_month")).distinct())
        added = monthly_volumes(new).select(*PROVIDER_MONTH, "monthly_volume").checkpoint()
        if added.isEmpty():
            return
        volumes = (
            before.join(added, PROVIDER_MONTH, "left_semi").select(*PROVIDER_MONTH, "monthly_volume").unionByName(added)
            .groupBy(*PROVIDER_MONTH).agg(F.sum("monthly_volume").cast("decimal(22,2)").alias("monthly_volume"))
        )
        run = uuid.uuid4().hex
        known = before.select(*PROVIDER_MONTH, F.col("volume_tier_id").alias("_tier"), F.col("since").alias("_since"))
        same_tier = F.col("_tier") == F.col("volume_tier_id")
        months = (
            assign_volume_tier(volumes, self.tiers).join(known, PROVIDER_MONTH, "left")
            .withColumn("since", F.when(same_tier, F.col("_since")).otherwise(F.lit(batch_id)))
            .withColumns({"batch": F.lit(batch_id).cast(LongType()), "run": F.lit(run)}).checkpoint()
        )
        moved = months.filter("_tier != volume_tier_id").select(*PROVIDER_MONTH)
        again = conform_payment_attempts(self.priced(spark, moved).select(*ATTEMPT_COLUMNS))
        changed = again.unionByName(new)
        files = math.ceil(changed.count() / months.count() / ROWS_PER_FILE)
        priced = price_conformed(
            changed, self.subscriptions, self.risk_profiles, self.conditions, months,
            gather=lambda payments: clustered_for_write(payments, ["payment_month", "payment_system_id"], "payment_id", files),
        )
        priced.withColumn("run", F.lit(run)).select(*PAYMENTS.fieldNames()).write.mode("append").partitionBy(*STORED_BY["payments"]).parquet(f"{self.out}/payments")
        self._finish(months.select(*MONTHS.fieldNames()))

    def _finish(self, months: DataFrame) -> None:
        """Makes a batch count."""
        months.coalesce(1).write.mode("append").parquet(f"{self.out}/months")


def run_incremental_pricing(stream: DataFrame, pricer: IncrementalPricer, checkpoint: str) -> None:
    """Drive ``pricer`` over the attempt stream until all available input is processed.

    The pricer drops re-delivered copies, whenever they arrive, so the stream keeps no state.
    """
    _run(stream.writeStream.foreachBatch(pricer.process), checkpoint)
