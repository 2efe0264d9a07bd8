"""Year and month labels of the result tables.

Labels are computed from the date's fields, never through a timestamp, so the
session time zone cannot move a shift into another month.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first; the result's month labels.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _names() -> Column:
    return F.array(*[F.lit(m) for m in MONTH_NAMES])


def year_label(date) -> Column:
    """Four-digit year of a date, as text."""
    return F.lpad(F.year(_col(date)).cast("string"), 4, "0")


def month_name_of(month_number) -> Column:
    """Full English name of a month number 1-12; NULL outside that range."""
    n = _col(month_number).cast("int")
    return F.when(n.between(1, 12), F.element_at(_names(), n))


def month_label(date) -> Column:
    """Full English month name of a date, e.g. ``September``."""
    return F.element_at(_names(), F.month(_col(date)))


def month_number_of_name(name) -> Column:
    """Calendar position 1-12 of an exact English month name; NULL when unknown."""
    pos = F.array_position(_names(), _col(name)).cast("int")
    return F.when(pos > 0, pos)


def month_start(date) -> Column:
    """First day of the date's month; the grouping key behind year and month labels."""
    return F.trunc(_col(date), "month")


def in_months(date, months) -> Column:
    """Whether a date lies in one of ``months``, a list of first days; NULL dates belong to a month NULL.

    Neighbouring months form one plain date range, which the scan can use to skip files.
    """
    ranges = []
    for first in sorted(m for m in months if m is not None):
        after = (first + dt.timedelta(days=31)).replace(day=1)
        if ranges and ranges[-1][1] == first:
            ranges[-1][1] = after
        else:
            ranges.append([first, after])
    found = _col(date).isNull() if None in months else F.lit(False)
    for first, after in ranges:
        found = found | ((_col(date) >= F.lit(first)) & (_col(date) < F.lit(after)))
    return found
