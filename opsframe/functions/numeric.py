"""Exact ratios of integers, rounded half away from zero.

Reports show rates such as 23 refusals of 160 requests as 14.38 %.  Dividing
doubles gives 14.37 on such inputs, so the quotient is formed in integer
arithmetic: for scale ``s`` the rounded value is
``(2·|n|·10^s + |d|) div (2·|d|)`` with the sign of ``n/d``, divided by
``10^s`` only when it is turned into a double at the end.  A zero or NULL
divisor gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(n: str | Column, d: str | Column, scale: int = 0,
                multiplier: int = 1) -> Column:
    """``round(multiplier · n / d, scale)`` for integer ``n`` and ``d``.

    Returns a bigint when ``scale`` is 0 and a double otherwise.  Operands
    small enough for the doubled, scaled numerator to fit in a long (the
    usual per-row case) take 64-bit integer arithmetic; larger ones take
    38-digit decimals.  Both are exact.
    """
    if scale < 0:
        raise ValueError("scale must be >= 0")
    factor = 2 * multiplier * 10 ** scale
    n_col, d_col = _col(n), _col(d)
    # Within these bounds |n|·factor + |d| < 2^62 and the quotient stays below
    # 2^53, so it converts to a double exactly and one division rounds it.
    fits = ((F.abs(n_col.cast("long")) <= (1 << 53) // factor)
            & (F.abs(d_col.cast("long")) <= (1 << 61)))
    narrow = _rounded_quotient(n_col.cast("long"), d_col.cast("long"), factor, wide=False)
    wide = _rounded_quotient(n_col.cast(_WIDE), d_col.cast(_WIDE), factor, wide=True)
    if scale == 0:
        return F.when(fits, narrow).otherwise(wide).cast("long")
    # Wide quotients go through their exact decimal text, which parses to the
    # nearest double.
    wide_value = (wide / F.lit(10 ** scale)).cast(f"decimal(38,{scale})").cast("string")
    return F.when(fits, narrow.cast("double") / F.lit(float(10 ** scale))).otherwise(
        wide_value.cast("double"))


def _rounded_quotient(num: Column, den: Column, factor: int, wide: bool) -> Column:
    # Truncating division of non-negative integers, then the sign.  Longs use
    # ``div``; decimals subtract the remainder first so the division is exact
    # and the quotient may exceed the long range.
    doubled = F.abs(num) * F.lit(factor) + F.abs(den)
    twice = F.abs(den) * F.lit(2)
    if wide:
        quotient = ((doubled - F.pmod(doubled, twice)) / twice).cast(_WIDE)
    else:
        quotient = F.call_function("div", doubled, twice)
    negative = (num < 0) != (den < 0)
    return F.when(den != 0, F.when(negative, -quotient).otherwise(quotient))


def exact_pct(n: str | Column, d: str | Column, scale: int = 2) -> Column:
    """Percentage ``100 · n / d`` rounded half away from zero to ``scale`` places."""
    return exact_ratio(n, d, scale, multiplier=100)


def exact_mean(total: str | Column, count: str | Column, scale: int = 4) -> Column:
    """Mean from a sum and a count of integers; NULL when the count is 0."""
    return exact_ratio(total, count, scale)
