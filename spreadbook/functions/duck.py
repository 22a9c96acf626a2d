"""SQL text fragments for the DuckDB statements that state what queries return.

The statements are written against the platform tables as views under their
own names.  These helpers spell out the same exact rules as
:mod:`spreadbook.functions.exact` so every statement rounds the same way:
ratios are divided on integers and rounded half-up.
"""

from __future__ import annotations


def whole(expr: str, scale: int) -> str:
    """``expr * 10^scale`` as HUGEINT."""
    return f"CAST(({expr}) * {10 ** scale} AS HUGEINT)" if scale else f"CAST(({expr}) AS HUGEINT)"


def ratio(num: str, den: str, decimals: int, *, num_scale: int = 2, den_scale: int = 2, factor: int = 1,
          result: str | None = None) -> str:
    """``factor * num / den`` rounded half-up to ``decimals`` places; NULL when ``den`` is 0."""
    s = max(num_scale, den_scale)
    n = f"({whole(num, s)} * {factor})"
    d = whole(den, s)
    q = f"((2 * abs({n}) * {10 ** decimals} + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    unit = f"0.{'0' * (decimals - 1)}1" if decimals > 0 else "1"
    value = f"(CASE WHEN {d} <> 0 THEN CAST({signed} AS DECIMAL(20,0)) * {unit} END)"
    return f"CAST({value} AS {result or f'DECIMAL(38,{decimals})'})"


def pct(num: str, den: str, decimals: int, **kw) -> str:
    return ratio(num, den, decimals, factor=100, **kw)


VALID = "(status = 'succeeded' AND NOT coalesce(is_deleted, false))"


def month(ts: str) -> str:
    return f"CAST(date_trunc('month', {ts}) AS DATE)"


def money_measures(prefix: str = "") -> dict[str, str]:
    """Unrounded valid-row sums, as SQL aggregate expressions over a priced relation."""
    p = prefix
    v = f"{p}valid"
    return {
        "n": f"count(*) FILTER (WHERE {v})",
        "acc": f"count(DISTINCT {p}account_id) FILTER (WHERE {v})",
        "gmv": f"sum({p}amount) FILTER (WHERE {v})",
        "fees": f"sum({p}client_fee_amount) FILTER (WHERE {v})",
        "cost": f"sum({p}payment_system_fee_amount) FILTER (WHERE {v})",
        "rev": f"sum({p}platform_fee_amount) FILTER (WHERE {v})",
        "net": f"sum({p}merchant_net_amount) FILTER (WHERE {v})",
        "risk": f"sum({p}amount * {p}risk_surcharge_rate) FILTER (WHERE {v})",
        "base": f"sum({p}amount * ({p}client_fee_rate - {p}risk_surcharge_rate)) FILTER (WHERE {v})",
    }


def finished(m: str = "") -> dict[str, str]:
    """Finished report columns from columns named n, acc, gmv, ... of relation alias ``m``."""
    a = f"{m}." if m else ""
    return {
        "successful_payments": f"CAST({a}n AS BIGINT)",
        "transacting_accounts": f"CAST({a}acc AS BIGINT)",
        "gross_payment_volume": f"CAST({a}gmv AS DECIMAL(22,2))",
        "average_payment_amount": ratio(f"{a}gmv", f"{a}n", 2, den_scale=0, result="DECIMAL(18,2)"),
        "total_client_fees": f"CAST({a}fees AS DECIMAL(22,2))",
        "total_provider_cost": f"CAST({a}cost AS DECIMAL(22,2))",
        "platform_transaction_revenue": f"CAST({a}rev AS DECIMAL(22,2))",
        "merchant_net_volume": f"CAST({a}net AS DECIMAL(22,2))",
        "risk_surcharge_revenue": f"CAST(round({a}risk, 2) AS DECIMAL(22,2))",
        "weighted_client_fee_rate_pct": pct(f"{a}fees", f"{a}gmv", 3, result="DECIMAL(9,3)"),
        "weighted_effective_client_fee_rate_pct": pct(f"{a}fees", f"{a}gmv", 3, result="DECIMAL(9,3)"),
        "weighted_base_client_fee_rate_pct": pct(f"{a}base", f"{a}gmv", 3, num_scale=8, result="DECIMAL(9,3)"),
        "weighted_provider_cost_rate_pct": pct(f"{a}cost", f"{a}gmv", 3, result="DECIMAL(9,3)"),
        "weighted_platform_margin_rate_pct": pct(f"{a}rev", f"{a}gmv", 3, result="DECIMAL(9,3)"),
        "weighted_risk_surcharge_rate_pct": pct(f"{a}risk", f"{a}gmv", 3, num_scale=8, result="DECIMAL(9,3)"),
    }


def select_finished(columns: list[str], m: str = "") -> str:
    f = finished(m)
    return ",\n  ".join(f"{f[c]} AS {c}" for c in columns)


def measure_list(names: list[str], prefix: str = "") -> str:
    m = money_measures(prefix)
    return ",\n  ".join(f"{m[n]} AS {n}" for n in names)


ALL_MEASURES = ["n", "acc", "gmv", "fees", "cost", "rev", "net", "risk", "base"]
