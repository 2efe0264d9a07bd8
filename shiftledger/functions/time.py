"""Time-of-day punches: validation, parsing to seconds and formatting.

A punch is text ``H:MM:SS`` or ``HH:MM:SS`` with hour 0-23 and minute and
second 00-59.  Nothing else is accepted: no spaces, fractions, ``24:00:00`` or
``H:MM``.  Punches are kept as integer seconds after midnight so that the
session time zone can never shift them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour 0-23 with an optional leading zero, then two-digit minute and second.
PUNCH_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def punch_is_valid(text) -> Column:
    """True when the punch text has the fixed format, NULL for a NULL punch."""
    return _col(text).rlike(PUNCH_PATTERN)


def _seconds_of_valid(text: Column) -> Column:
    # The pattern fixes the layout, so after validation the minute and second
    # are the last five characters and the hour is everything before them.
    hour = F.substring_index(text, ":", 1).cast("int")
    minute = F.substring(text, -5, 2).cast("int")
    second = F.substring(text, -2, 2).cast("int")
    return hour * 3600 + minute * 60 + second


def punch_seconds(text) -> Column:
    """Seconds after midnight of a valid punch; NULL when NULL or invalid."""
    t = _col(text)
    return F.when(punch_is_valid(t), _seconds_of_valid(t)).cast("int")


def punch_seconds_strict(text) -> Column:
    """Seconds after midnight; NULL stays NULL and any malformed text fails the job."""
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit(None).cast("int"))
        .when(punch_is_valid(t), _seconds_of_valid(t))
        .otherwise(F.raise_error(F.concat(F.lit("invalid punch time: "), t)))
        .cast("int")
    )


def format_seconds(seconds) -> Column:
    """Seconds after midnight as zero-padded ``HH:MM:SS`` text; NULL stays NULL."""
    s = _col(seconds)
    text = F.format_string(
        "%02d:%02d:%02d",
        F.floor(s / 3600).cast("int"),
        (F.floor(s / 60) % 60).cast("int"),
        (s % 60).cast("int"),
    )
    return F.when(s.isNotNull(), text)
