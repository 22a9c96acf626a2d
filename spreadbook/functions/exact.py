"""Exact decimal helpers.

Spark's decimal division rounds at an intermediate scale, so rounding its
result a second time can move a value that sits just below a half (for
example 1.2344999 becomes 1.234500 and then 1.235).  These helpers divide
on integers instead: with ``n`` and ``d`` scaled to whole numbers,
``n / d`` rounded half-up to ``k`` decimals is
``sign(n / d) * ((2 * |n| * 10^k + |d|) div (2 * |d|)) / 10^k``.
Everything stays a JVM expression inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WHOLE = DecimalType(38, 0)


def _as_col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def scaled_integer(x, scale: int) -> Column:
    """``x * 10^scale`` as ``decimal(38,0)``; exact when ``x`` has at most ``scale`` decimals."""
    x = _as_col(x)
    if scale == 0:
        return x.cast(WHOLE)
    return (x * F.lit(10**scale)).cast(WHOLE)


def whole_div(a: Column, b: Column) -> Column:
    """Integer quotient of two non-negative whole decimals (``b > 0``)."""
    return ((a - a % b) / b).cast(WHOLE)


def half_up_ratio(
    num,
    den,
    decimals: int,
    *,
    num_scale: int = 2,
    den_scale: int = 2,
    factor: int = 1,
    result: DecimalType | None = None,
) -> Column:
    """``factor * num / den`` rounded half-up to ``decimals`` places, exactly.

    ``num_scale`` and ``den_scale`` are the decimal scales of the inputs
    (0 for counts).  NULL when either input is NULL or ``den`` is 0.
    """
    common = max(num_scale, den_scale)
    n = scaled_integer(num, common)
    if factor != 1:
        n = (n * F.lit(factor)).cast(WHOLE)
    d = scaled_integer(den, common)
    n_abs = F.abs(n).cast(WHOLE)
    d_abs = F.abs(d).cast(WHOLE)
    power = F.lit(2 * 10**decimals).cast(WHOLE)
    top = (n_abs * power + d_abs).cast(WHOLE)
    bottom = (d_abs * F.lit(2)).cast(WHOLE)
    q = whole_div(top, F.when(bottom > 0, bottom))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    if decimals > 0:
        value = signed * F.lit(Decimal(1).scaleb(-decimals))
    else:
        value = signed
    value = F.when(d != 0, value)
    return value.cast(result or DecimalType(38, decimals))


def half_up(x, decimals: int, result: DecimalType | None = None) -> Column:
    """Decimal half-up rounding (Spark's ``round`` on decimals is half-up and exact)."""
    value = F.round(_as_col(x), decimals)
    return value.cast(result) if result is not None else value


def pct(num, den, decimals: int, **kw) -> Column:
    """``100 * num / den`` rounded half-up, exactly."""
    return half_up_ratio(num, den, decimals, factor=100, **kw)
