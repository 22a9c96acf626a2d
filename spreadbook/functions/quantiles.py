"""Exact quantiles without holding a whole group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not survive a global median over billions of
payments.  Instead the values are first counted per distinct cent amount
(a distributed aggregate that combines map-side), the count table is
checkpointed, and then at most a few narrowing passes each bring back a
histogram of at most ``buckets`` rows (65,536 by default) until the ranks needed are pinned to
exact values.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadbook.functions.exact import WHOLE, whole_div

DEFAULT_BUCKETS = 65536


def _value_counts(df: DataFrame, column: str, scale: int) -> DataFrame:
    units = (F.col(column) * F.lit(10**scale)).cast("long")
    return (
        df.select(units.alias("_v"))
        .filter(F.col("_v").isNotNull())
        .groupBy("_v")
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def _values_at_ranks(counts: DataFrame, ranks: list[int], lo: int, hi: int, buckets: int) -> dict[int, int]:
    """Values with the given 1-based ranks among the counted values, all in ``[lo, hi]``.

    Ranks that fall in the same bucket share each narrowing pass (the two
    middle ranks of a median nearly always do).
    """
    found: dict[int, int] = {}
    pending = [(sorted(ranks), lo, hi, 0)]
    while pending:
        wanted, lo, hi, offset = pending.pop()
        window = counts.filter((F.col("_v") >= lo) & (F.col("_v") <= hi))
        width = hi - lo + 1
        if width <= buckets:
            rows = window.groupBy("_v").agg(F.sum("_n").alias("_n")).orderBy("_v").collect()
            seen = offset
            todo = list(wanted)
            for row in rows:
                seen += row["_n"]
                while todo and seen >= todo[0]:
                    found[todo.pop(0)] = row["_v"]
            if todo:
                raise ValueError("rank beyond the counted values")
            continue
        shifted = ((F.col("_v") - F.lit(lo)).cast(WHOLE) * F.lit(buckets)).cast(WHOLE)
        bucket = whole_div(shifted, F.lit(width).cast(WHOLE)).cast("long")
        rows = window.groupBy(bucket.alias("_b")).agg(F.sum("_n").alias("_n")).orderBy("_b").collect()
        seen = offset
        groups: dict[int, tuple[list[int], int]] = {}
        todo = list(wanted)
        for row in rows:
            while todo and seen + row["_n"] >= todo[0]:
                groups.setdefault(row["_b"], ([], seen))[0].append(todo.pop(0))
            seen += row["_n"]
        if todo:
            raise ValueError("rank beyond the counted values")
        for b, (group, before) in groups.items():
            new_lo = lo + (b * width + buckets - 1) // buckets
            new_hi = min(lo + ((b + 1) * width + buckets - 1) // buckets - 1, hi)
            pending.append((group, new_lo, new_hi, before))
    return found


def exact_quantile_cont(
    df: DataFrame, column: str, q: float, *, scale: int = 2, buckets: int = DEFAULT_BUCKETS
) -> Decimal | None:
    """Continuous (interpolated) ``q`` quantile of a decimal column with ``scale`` decimals.

    Returns the exact interpolated value as a Decimal (unrounded), or None
    for no rows.  ``q`` must make ``(n - 1) * q`` land on a whole or half
    rank for the result to be finite; the median always does.
    """
    counts = _value_counts(df, column, scale).checkpoint(eager=True)
    stats = counts.agg(F.sum("_n").alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
    n = stats["n"]
    if not n:
        return None
    lo, hi = stats["lo"], stats["hi"]
    position = Decimal(n - 1) * Decimal(str(q))
    below = int(position)
    frac = position - below
    ranks = [below + 1] if frac == 0 else [below + 1, below + 2]
    values = _values_at_ranks(counts, ranks, lo, hi, buckets)
    first = values[below + 1]
    second = first if frac == 0 else values[below + 2]
    value = Decimal(first) + (Decimal(second) - Decimal(first)) * frac
    return value.scaleb(-scale)


def grouped_quantiles(df: DataFrame, key: str, column: str, percents: list[int], width: int) -> DataFrame:
    """Interpolated percentiles of a whole-number column for each ``key``, as ``p<percent>`` doubles.

    Values are counted, and the counts summed by buckets ``width`` wide.  The
    running totals of the buckets show which few of them hold the ranks that
    are asked for; only their values are ranked, each bucket on its own.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(key, F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_bucket", F.floor(F.col("_v") / F.lit(width)))
    by_key, in_order = Window.partitionBy(key), Window.partitionBy(key).orderBy("_bucket")
    buckets = counts.groupBy(key, "_bucket").agg(F.sum("_n").alias("_rows")).select(
        key, "_bucket",
        (F.sum("_rows").over(in_order) - F.col("_rows")).alias("_before"),
        F.sum("_rows").over(in_order).alias("_after"),
        (F.sum("_rows").over(by_key) - 1).alias("_last"),
    )
    low = {p: F.floor(F.col("_last") * p / 100).cast("long") for p in percents}
    ranks = {f"{side}{p}": low[p] if side == "low" else F.least(low[p] + 1, F.col("_last")) for p in percents for side in ("low", "high")}
    holds = F.lit(False)
    for rank in ranks.values():
        holds = holds | ((F.col("_before") <= rank) & (rank < F.col("_after")))
    values = counts.join(buckets.filter(holds), [key, "_bucket"])
    end = F.col("_before") + F.sum("_n").over(Window.partitionBy(key, "_bucket").orderBy("_v"))
    found = values.withColumn("_end", end).groupBy(key, "_last").agg(*[
        F.max(F.when((F.col("_end") - F.col("_n") <= rank) & (rank < F.col("_end")), F.col("_v"))).alias(name)
        for name, rank in ranks.items()
    ])
    return found.select(key, *[
        (F.col(f"low{p}") + (F.col(f"high{p}") - F.col(f"low{p}")) * (F.col("_last") * p % 100) / 100).cast("double").alias(f"p{p}")
        for p in percents
    ])


def exact_median(df: DataFrame, column: str, *, scale: int = 2) -> Decimal | None:
    """Exact interpolated median of a decimal column."""
    return exact_quantile_cont(df, column, 0.5, scale=scale)


def round_half_up(value: Decimal | None, decimals: int) -> Decimal | None:
    if value is None:
        return None
    return value.quantize(Decimal(1).scaleb(-decimals), rounding=ROUND_HALF_UP)
