"""Joining rows to the record of their group when a few groups are very large."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group counts as large when it holds more than this share of all rows, so
# there can never be more than 1 / LARGE_SHARE of them, whatever the data.
LARGE_SHARE = 0.001


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Give every row of ``rows`` the columns of its group.

    ``groups`` has one record per ``key`` with its number of rows in ``size``.
    The fewer than 1,000 large groups are broadcast, so none of them meets in
    one task; all others go through an ordinary join.  Both inputs are read
    twice and should be stored.  Rows whose key has no record are left out.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = groups.where(F.col(size) > total * LARGE_SHARE)
    small = groups.where(F.col(size) <= total * LARGE_SHARE)
    in_large = rows.join(F.broadcast(large), key)
    in_small = rows.join(F.broadcast(large.select(key)), key, "left_anti").join(small, key)
    return in_large.unionByName(in_small)
