"""Analyses of merchants: what they are paid out, how long they stay, how many payments they refund, who registered twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spreadbook.functions.joins import bounded_broadcast
from spreadbook.functions.measures import flag_valid
from spreadbook.plans.analysis import SPAN_END, SPAN_START, billed_subscriptions
from spreadbook.sources.schemas import TOTAL

DAY = 86_400


def merchant_payouts(
    priced: DataFrame,
    subscriptions: DataFrame,
    tariffs: DataFrame,
    accounts: DataFrame,
    first_month: dt.date = SPAN_START,
    last_month: dt.date = SPAN_END,
) -> DataFrame:
    """What each merchant is paid out every month: its payments less fees and subscription, and less what it still owed.

    A debt is carried over until later payments cover it.  With S the running
    sum of what the months leave, the debt after a month is the highest S so
    far (0 at least) less S, so two running windows replace a loop over months.
    """
    volumes = flag_valid(priced).filter("_valid").groupBy("account_id", F.col("pricing_month").alias("payment_month")).agg(
        F.sum("merchant_net_amount").alias("_net"))
    billed = billed_subscriptions(subscriptions, tariffs, accounts, first_month, last_month).filter("monthly_price > 0").select(
        "account_id", "payment_month", F.col("monthly_price").alias("_fee"))
    months = volumes.join(billed, ["account_id", "payment_month"], "full").select(
        "account_id", "payment_month",
        F.coalesce("_net", F.lit(0)).cast(TOTAL).alias("merchant_net_volume"),
        F.coalesce("_fee", F.lit(0)).cast(TOTAL).alias("subscription_fee"),
    )
    so_far = Window.partitionBy("account_id").orderBy("payment_month").rowsBetween(Window.unboundedPreceding, 0)
    left = F.col("merchant_net_volume") - F.col("subscription_fee")
    summed = months.withColumn("_sum", F.sum(left).over(so_far))
    debts = summed.withColumn("debt_after", (F.greatest(F.max("_sum").over(so_far), F.lit(0)) - F.col("_sum")).cast(TOTAL))
    before = F.lag("debt_after", 1, 0).over(Window.partitionBy("account_id").orderBy("payment_month"))
    return debts.withColumn("debt_before", before.cast(TOTAL)).select(
        "account_id", "payment_month", "merchant_net_volume", "subscription_fee", "debt_before",
        F.greatest(left - F.col("debt_before"), F.lit(0)).cast(TOTAL).alias("payout"), "debt_after",
    )


def merchant_survival(accounts: DataFrame, end: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    """The share of each business segment still open after any number of days (Kaplan-Meier).

    Accounts that are open at ``end`` count as at risk for as long as they
    were seen.  Churned accounts without a closing time, those closed before
    they were created and those created at or after ``end`` are left out.  The
    windows run over one row for each segment and lifetime.
    """
    closed = F.col("closed_at") < F.lit(end)
    until = F.when(closed, F.col("closed_at")).otherwise(F.lit(end))
    # An interval between times without a zone is exact; its whole days are the lifetime.
    lifetime = F.extract(F.lit("DAY"), until - F.col("created_at")).cast(LongType())
    seen = accounts.filter(
        (F.col("created_at") < F.lit(end))
        & (F.col("closed_at").isNull() | (F.col("closed_at") >= F.col("created_at")))
        & ~((F.col("account_status") == "churned") & F.col("closed_at").isNull())
    ).groupBy(F.coalesce("business_segment", F.lit("(unknown)")).alias("business_segment"), lifetime.alias("days")).agg(
        F.count(F.lit(1)).alias("_accounts"), F.count_if(F.coalesce(closed, F.lit(False))).alias("closed"))
    segments = seen.withColumn("business_segment", F.explode(F.array("business_segment", F.lit("(all)")))).groupBy("business_segment", "days").agg(
        F.sum("_accounts").alias("_accounts"), F.sum("closed").cast(LongType()).alias("closed"))
    by_days = Window.partitionBy("business_segment").orderBy("days")
    at_risk = F.sum("_accounts").over(by_days.rowsBetween(0, Window.unboundedFollowing)).cast(LongType())
    return (
        segments.withColumn("at_risk", at_risk).filter("closed > 0")
        .withColumn("surviving_share", F.product(1 - F.col("closed") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0)))
        .select("business_segment", "days", "at_risk", "closed", "surviving_share")
    )


def review_refund_risk(attempts: DataFrame, accounts: DataFrame, risk_profiles: DataFrame, prior_payments: int = 50) -> DataFrame:
    """Each merchant's refund share, drawn towards that of its segment, against what its risk profile expects.

    A merchant counts as if it had made ``prior_payments`` more payments with
    its segment's refund share, so a few refunds don't make a small one stand out.
    """
    completed = attempts.filter(F.col("status").isin("succeeded", "refunded") & ~F.coalesce("is_deleted", F.lit(False)))
    counts = completed.select("payment_id", "account_id", "status").distinct().groupBy("account_id").agg(
        F.count(F.lit(1)).cast(LongType()).alias("completed_payments"),
        F.count_if(F.col("status") == "refunded").cast(LongType()).alias("refunded_payments"),
    )
    merchants = counts.join(accounts.select("account_id", "business_segment"), "account_id", "left").checkpoint()
    segments = merchants.groupBy(F.col("business_segment").alias("_segment")).agg(
        (F.sum("refunded_payments") / F.sum("completed_payments")).alias("segment_refund_rate"))
    latest = risk_profiles.groupBy("account_id").agg(
        F.max(F.struct("assessed_at", "risk_profile_id", "refund_rate"))["refund_rate"].alias("expected_refund_rate"))
    adjusted = (F.col("refunded_payments") + prior_payments * F.col("segment_refund_rate")) / (F.col("completed_payments") + prior_payments)
    return (
        merchants.join(bounded_broadcast(segments.checkpoint()), F.col("business_segment").eqNullSafe(F.col("_segment")))
        .join(latest, "account_id", "left").withColumn("adjusted_refund_rate", adjusted)
        .select("account_id", "completed_payments", "refunded_payments", "segment_refund_rate", "adjusted_refund_rate", "expected_refund_rate",
                (F.col("adjusted_refund_rate") - F.col("expected_refund_rate").cast("double")).alias("refund_gap"))
    )


def near_equal_emails(accounts: DataFrame) -> DataFrame:
    """Emails that several accounts hold, and pairs of emails one typing error apart before the same host.

    An email's form is the email without spaces around it and with A-Z in lower
    case.  Forms that differ in one character are equal without it, so each
    form is looked up by what is left when one character is taken out.  A hot
    host doesn't matter, and forms only meet if they are a pair.
    """
    form = F.translate(F.trim("email"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    forms = accounts.select(form.alias("form")).filter(F.col("form").contains("@")).groupBy("form").agg(
        F.count(F.lit(1)).cast(LongType()).alias("accounts")).checkpoint()
    host = F.substring_index("form", "@", -1)
    name = forms.select("form", "accounts", host.alias("host"), F.expr("left(form, length(form) - length(substring_index(form, '@', -1)) - 1)").alias("name"))
    cut = name.filter("name != ''").withColumn("at", F.explode(F.sequence(F.lit(1), F.length("name")))).withColumn(
        "rest", F.expr("concat(left(name, at - 1), substr(name, at + 1))"))
    one, other = cut.select("form", "accounts", "host", "at", "rest"), cut.select(
        F.col("form").alias("form_b"), F.col("accounts").alias("accounts_b"), "host", "at", "rest")
    replaced = one.join(other, ["host", "at", "rest"]).filter("form < form_b").select("form", "accounts", "form_b", "accounts_b")
    shorter = name.select(F.col("form").alias("form_b"), F.col("accounts").alias("accounts_b"), "host", F.col("name").alias("rest"))
    inserted = one.join(shorter, ["host", "rest"]).select(
        F.least("form", "form_b").alias("form"), F.when(F.col("form") < F.col("form_b"), F.col("accounts")).otherwise(F.col("accounts_b")).alias("accounts"),
        F.greatest("form", "form_b").alias("form_b"), F.when(F.col("form") < F.col("form_b"), F.col("accounts_b")).otherwise(F.col("accounts")).alias("accounts_b"))
    shared = forms.filter("accounts > 1").select("form", F.col("form").alias("form_b"), F.lit(0).alias("distance"), "accounts", F.col("accounts").alias("accounts_b"))
    near = replaced.unionByName(inserted).distinct().select("form", "form_b", F.lit(1).alias("distance"), "accounts", "accounts_b")
    return shared.unionByName(near).toDF("email_a", "email_b", "edit_distance", "accounts_a", "accounts_b")
