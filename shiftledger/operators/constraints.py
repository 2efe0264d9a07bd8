"""Table constraints checked by jobs before they write: required columns and keys.

Parquet and the session catalog store NULLs in columns declared NOT NULL and
know no primary keys, so the checks are DataFrame aggregates: one pass
counts the NULLs of every required column, and one grouping finds repeated
keys among new and stored rows together.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions import punch_is_valid


class ConstraintViolation(ValueError):
    """Rows break a declared NOT NULL or key constraint; nothing was written."""


def null_counts(df: DataFrame, columns) -> dict:
    """NULL count per column, in one aggregation pass."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def check_not_null(df: DataFrame, columns) -> None:
    """Raise when any of ``columns`` holds a NULL."""
    bad = {c: n for c, n in null_counts(df, columns).items() if n}
    if bad:
        raise ConstraintViolation(f"NULL values in required columns: {bad}")


def duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """Key values occurring more than once, with their count (NULL keys form groups too)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def check_primary_key(new_rows: DataFrame, stored_rows, keys) -> None:
    """Raise when a key of ``new_rows`` is NULL, repeats among them, or is already stored.

    Stored keys are probed with a semi join on the new keys, so the stored
    table is scanned but only matching keys are shuffled.
    """
    check_not_null(new_rows, keys)
    new_keys = new_rows.select(*keys)
    repeated = duplicate_keys(new_keys, keys).limit(5).collect()
    if repeated:
        raise ConstraintViolation(f"repeated keys among new rows: {[tuple(r)[:-1] for r in repeated]}")
    if stored_rows is not None:
        clash = stored_rows.select(*keys).join(new_keys, list(keys), "left_semi").limit(5).collect()
        if clash:
            raise ConstraintViolation(f"keys already stored: {[tuple(r) for r in clash]}")


def check_punches(timesheets: DataFrame) -> None:
    """Raise if a punch is neither NULL nor a valid time of day."""
    valid = [F.coalesce(punch_is_valid(c), F.lit(True)) for c in ("checkin", "checkout")]
    bad = timesheets.where(~(valid[0] & valid[1])).select("timesheet_id", "checkin", "checkout").first()
    if bad:
        raise ConstraintViolation(f"malformed punch: {bad.asDict()}")
