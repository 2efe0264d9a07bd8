"""Checks over stored result tables (year, month, branch_id, salary_per_hour).

Result tables are small next to the inputs (one row per branch-month), but
they grow with the number of branches, so every check is a join or an
aggregate planned by Spark rather than a loop on the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions import MONTH_NAMES, month_number_of_name

KEY = ("year", "month", "branch_id")


def _null_safe_on(left: DataFrame, right: DataFrame):
    return [left[k].eqNullSafe(right[k]) for k in KEY]


def reconcile_rate_tables(snapshot: DataFrame, appended: DataFrame) -> DataFrame:
    """Count of (snapshot row, appended row) pairs with equal non-NULL keys and differing rates.

    This is the manual cross-check: keys on one side only, NULL keys and
    NULL rates add nothing; repeated appended rows pair once each.  Spark
    compares NaN equal to NaN and infinity equal only to itself.
    """
    s = snapshot.select(*KEY, F.col("salary_per_hour").alias("s_rate"))
    a = appended.select(*KEY, F.col("salary_per_hour").alias("a_rate"))
    pairs = s.join(a, list(KEY), "inner")
    return pairs.agg(F.count_if(F.col("s_rate") != F.col("a_rate")).alias("mismatches"))


def reconcile_rate_details(snapshot: DataFrame, appended: DataFrame) -> DataFrame:
    """Every branch-month where the two tables disagree, NULL branches included.

    Appended rows are reduced to distinct rows first; keys match NULL-safely.
    status is ``changed``, ``missing_in_appended`` or ``missing_in_snapshot``.
    """
    s = snapshot.select(*KEY, F.col("salary_per_hour").alias("snapshot_rate")).alias("s")
    a = appended.select(*KEY, F.col("salary_per_hour").alias("appended_rate")).distinct().alias("a")
    joined = s.join(a, _null_safe_on(s, a), "full_outer").select(
        *[F.coalesce(F.col(f"s.{k}"), F.col(f"a.{k}")).alias(k) for k in KEY],
        F.col("s.year").isNotNull().alias("in_s"),
        F.col("a.year").isNotNull().alias("in_a"),
        "snapshot_rate",
        "appended_rate",
    )
    status = (
        F.when(~F.col("in_a"), "missing_in_appended")
        .when(~F.col("in_s"), "missing_in_snapshot")
        .when(~F.col("snapshot_rate").eqNullSafe(F.col("appended_rate")), "changed")
    )
    return (
        joined.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(*KEY, "snapshot_rate", "appended_rate", "status")
    )


def reconcile_fresh_against_snapshot(fresh: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Disagreements between freshly computed rates and the stored snapshot, by key."""
    f = fresh.select(*KEY, F.col("salary_per_hour").alias("fresh_rate")).alias("f")
    s = snapshot.select(*KEY, F.col("salary_per_hour").alias("snapshot_rate")).alias("s")
    joined = f.join(s, _null_safe_on(f, s), "full_outer").select(
        *[F.coalesce(F.col(f"f.{k}"), F.col(f"s.{k}")).alias(k) for k in KEY],
        F.col("f.year").isNotNull().alias("in_f"),
        F.col("s.year").isNotNull().alias("in_s"),
        "fresh_rate",
        "snapshot_rate",
    )
    status = (
        F.when(~F.col("in_s"), "missing_in_snapshot")
        .when(~F.col("in_f"), "missing_in_fresh")
        .when(~F.col("fresh_rate").eqNullSafe(F.col("snapshot_rate")), "changed")
    )
    return (
        joined.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(*KEY, "fresh_rate", "snapshot_rate", "status")
    )


def result_key_union(snapshot: DataFrame, appended: DataFrame) -> DataFrame:
    """Distinct keys of either table, NULL branch as a key, with where each occurs."""
    s = snapshot.select(*KEY, F.lit(True).alias("in_snapshot"), F.lit(False).alias("in_appended"))
    a = appended.select(*KEY, F.lit(False).alias("in_snapshot"), F.lit(True).alias("in_appended"))
    return (
        s.unionByName(a)
        .groupBy(*KEY)
        .agg(F.max("in_snapshot").alias("in_snapshot"), F.max("in_appended").alias("in_appended"))
    )


def compact_appended_results(appended: DataFrame) -> DataFrame:
    """One row per key: copies, whether copies disagree, and the common rate when they agree."""
    grouped = appended.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("salary_per_hour").alias("lo"),
        F.max("salary_per_hour").alias("hi"),
    )
    conflicting = ~F.col("lo").eqNullSafe(F.col("hi"))
    return grouped.select(
        *KEY,
        F.when(~conflicting, F.col("lo")).alias("salary_per_hour"),
        "copies",
        conflicting.alias("conflicting"),
    )


def appended_run_months(appended: DataFrame) -> DataFrame:
    """Per year and month: rows, distinct branches, the largest copy count and whether it repeats."""
    per_key = appended.groupBy(*KEY).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_key.groupBy("year", "month")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("keys"),
            F.max("copies").alias("max_copies"),
        )
        .select(
            "year",
            "month",
            F.col("rows").cast("long"),
            "keys",
            "max_copies",
            (F.col("max_copies") > 1).alias("repeated"),
        )
    )


def table_quality(df: DataFrame, table_name: str) -> DataFrame:
    """Suspicious-value counts of one result table, in one aggregation pass."""
    rate = F.col("salary_per_hour")
    infinite = F.abs(rate) == float("inf")
    good_month = F.col("month").isin(*MONTH_NAMES)
    good_year = F.col("year").rlike("^[0-9]{4}$")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("branch_id").isNull()).alias("null_branch"),
        F.count_if(rate.isNull()).alias("null_rate"),
        F.count_if(infinite).alias("infinite"),
        F.count_if(F.isnan(rate)).alias("nan"),
        F.count_if(rate == 0).alias("zero_rate"),
        F.count_if((rate < 0) & ~infinite).alias("negative_rate"),
        F.count_if(~F.coalesce(good_month, F.lit(False))).alias("bad_month"),
        F.count_if(~F.coalesce(good_year, F.lit(False))).alias("bad_year"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def result_table_quality(snapshot: DataFrame, appended: DataFrame) -> DataFrame:
    """Quality counts of both stored result tables, one row per table."""
    return table_quality(snapshot, "effectivity_snapshot").unionByName(
        table_quality(appended, "effectivity_appended")
    )


def result_order(df: DataFrame) -> DataFrame:
    """Rows in the repeatable display order: year, calendar month, branch (NULL first), rate."""
    return df.orderBy(
        F.col("year").asc_nulls_first(),
        month_number_of_name("month").asc_nulls_first(),
        F.col("branch_id").asc_nulls_first(),
        F.col("salary_per_hour").asc_nulls_first(),
    )


def preview_rows(df: DataFrame, n: int = 100) -> DataFrame:
    """First n rows in display order; Spark keeps only a top-n per task before merging."""
    return result_order(df).limit(n)


def page_rows(df: DataFrame, offset: int = 20, length: int = 10) -> DataFrame:
    """Rows at positions offset+1 .. offset+length of the display order."""
    return result_order(df).offset(offset).limit(length)
