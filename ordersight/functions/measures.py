"""Delivery flags, ratios and exact rounding.

Counts and money stay exact (longs and decimals) until the last step. Ratios divide only when
the divisor is non-zero, so results do not depend on ANSI mode, and a 0/0 percentage is 0.
Rounding is half away from zero on the exact ratio of two integers, never on a double that
may already sit just below the half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses that end the wait for a delivery: an order without a delivery time is pending unless
# its status is exactly one of these (case and spaces count; a NULL status is pending).
CLOSED_STATUSES = ("delivered", "canceled", "unavailable")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_delivered(delivered) -> Column:
    """1 when a delivery time is present, whatever the status."""
    return _col(delivered).isNotNull().cast("int")


def flag_late(delivered, estimated) -> Column:
    """1 when delivered strictly after the estimate; 0 when either time is missing."""
    return F.when(_col(delivered) > _col(estimated), F.lit(1)).otherwise(F.lit(0))


def flag_pending(delivered, status, closed=CLOSED_STATUSES) -> Column:
    """1 when there is no delivery time and the status is not a closed one (exact match)."""
    is_closed = F.coalesce(_col(status).isin(*closed), F.lit(False))
    return (_col(delivered).isNull() & ~is_closed).cast("int")


def ratio_or_zero(part, whole) -> Column:
    """``part / whole`` as double; 0 when ``whole`` is 0, NULL when either is NULL."""
    part, whole = _col(part), _col(whole)
    return F.when(whole.isNull() | part.isNull(), F.lit(None).cast("double")).when(
        whole == 0, F.lit(0.0)
    ).otherwise(part.cast("double") / whole.cast("double"))


def percent_or_zero(part, whole) -> Column:
    """``100 * part / whole``, multiplying first; 0 when ``whole`` is 0."""
    return ratio_or_zero(_col(part) * F.lit(100), whole)


def mean_or_null(total, count) -> Column:
    """``total / count`` as double, NULL when nothing was counted."""
    total, count = _col(total), _col(count)
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def round_ratio_half_away(num, den, digits: int) -> Column:
    """Round the exact ratio ``num / den`` of two integers half away from zero.

    Computed as ``floor((2|num| 10^d + |den|) / (2|den|)) / 10^d`` in integer arithmetic, so
    a ratio that is exactly on the half (1.005) rounds up in magnitude and one just below never
    does. NULL when ``den`` is 0 or NULL.
    """
    num, den = _col(num).cast("long"), _col(den).cast("long")
    scale = 10**digits
    a, b = F.abs(num), F.abs(den)
    x = a * F.lit(2 * scale) + b
    d = b * F.lit(2)
    whole = (x - F.pmod(x, d)) / d
    sign = F.when((num < 0) != (den < 0), F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(den != 0, sign * whole / F.lit(float(scale)))


def round_half_away(value, digits: int) -> Column:
    """Round a number half away from zero through a decimal, returning a double."""
    return F.round(_col(value).cast("decimal(38,18)"), digits).cast("double")


def is_finite(value) -> Column:
    """False for NaN or an infinite double; NULL stays NULL."""
    v = _col(value).cast("double")
    return ~(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
