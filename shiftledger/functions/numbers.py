"""Exact arithmetic for the hourly rate.

The rate is ``3600 * S / T`` for a salary sum ``S`` and a seconds sum ``T``,
rounded half away from zero to two decimals.  Floating point would make the
result depend on summation order and misround near ties, so the rounding is
done on decimals with integral division and only the final value becomes a
double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integral_div(a, b) -> Column:
    """``a div b``: integral quotient truncated toward zero, exact on decimals."""
    return F.call_function("div", _col(a), _col(b))


def rounded_ratio(total, parts, factor: int = 1) -> Column:
    """``factor * S / T`` rounded half away from zero to 2 decimals, for a positive ``T``.

    NULL when ``S`` is NULL or ``T`` is NULL or 0.  The quotient
    ``(200*factor*|S| + T) div (2*T)`` is the ratio in hundredths rounded half up.
    """
    s = _col(total).cast(_WIDE)
    t = _col(parts).cast(_WIDE)
    hundredths = integral_div(F.abs(s) * (200 * factor) + t, t * 2)
    signed = F.when(s < 0, -hundredths).otherwise(hundredths)
    return F.when(s.isNotNull() & t.isNotNull() & (t != 0), signed.cast("double") / 100.0)


def rate_per_hour(salary_total, seconds_total) -> Column:
    """The hourly rate ``3600 * S / T``, rounded as in :func:`rounded_ratio`."""
    return rounded_ratio(salary_total, seconds_total, 3600)
