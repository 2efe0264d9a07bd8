"""Jobs that load received files and publish results.

Each job takes the locations of the tables it reads and writes.  Validated
intermediate results are written to a staging folder before anything is
published, both to cut the lineage (so that appending to a table a plan
also reads can never change that plan's answer) and so that a failed check
leaves the published tables untouched.

The functions at the bottom take ``(spark, data_dir)``: they read the
stored tables of ``data_dir`` as they are, write everything new into a fresh
folder under the session's checkpoint folder, and return the job's result.
A catalog table that such a run needs is dropped again at its end.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions import in_months, month_start
from shiftledger.operators import payroll, quality
from shiftledger.operators.constraints import check_punches
from shiftledger.operators.reconcile import KEY
from shiftledger.schemas import (
    EMPLOYEE_COLUMNS,
    EMPLOYEES,
    EMPLOYEES_WITH_ID,
    RESULT_COLUMNS,
    SALARY_EFFECTIVITY,
    TIMESHEET_COLUMNS,
    TIMESHEETS,
)
from shiftledger.session import new_work_dir
from shiftledger.sinks.tables import (
    append_missing,
    append_rows,
    folder_exists,
    publish_partitioned,
    read_folder,
    replace_months,
    replace_table,
    require_not_null,
    write_run,
)
from shiftledger.sinks.jdbc import write_jdbc
from shiftledger.sources import read_table
from shiftledger.sources.csv import read_typed_csv
from shiftledger.sources.jdbc import read_jdbc
from shiftledger.sources.uploads import employee_load_results, parse_employee_lines, timesheet_load_results

LEDGER_KEY = ("file_name", "line_no")
LOAD = "load_id"


class InvalidUpload(ValueError):
    """A received file holds invalid lines, so an all-or-nothing load wrote nothing."""


def _stage(spark: SparkSession, df: DataFrame, staging_root: str, name: str) -> DataFrame:
    path = new_work_dir(spark, f"staging/{name}") if staging_root is None else f"{staging_root}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _finish_last_load(spark: SparkSession, ledger: str, columns, key, target: str, quarantine: str) -> int:
    """Bring the last recorded load's lines into their tables, as far as they lack; returns its number."""
    if not folder_exists(spark, ledger):
        return 0
    recorded = spark.read.parquet(ledger)
    last = recorded.agg(F.max(LOAD)).first()[0]
    mine = recorded.where(F.col(LOAD) == last)
    append_missing(mine.where("accepted").select(*columns), target, key)
    rejected = mine.where(~F.col("accepted")).select(*LEDGER_KEY, F.col("text").alias("line"), "reason")
    append_missing(rejected, quarantine, LEDGER_KEY)
    return last


def _load_through_ledger(
    spark: SparkSession, lines: DataFrame, check, columns, key, target: str, quarantine: str, ledger: str
) -> DataFrame:
    """Record the verdicts of new lines in the ledger, then fill the tables from it.

    The ledger decides: a load enters it in one step, as a partition of its
    own, and the tables get whatever they lack of it.  A run that stopped
    anywhere is therefore completed by the next one, which starts with the load
    before.  ``check`` turns new lines and the ledger (None at first) into verdicts.
    """
    last = _finish_last_load(spark, ledger, columns, key, target, quarantine)
    recorded = spark.read.parquet(ledger) if last else None
    fresh = lines.join(recorded.select(*LEDGER_KEY), list(LEDGER_KEY), "left_anti") if last else lines
    results = check(fresh, recorded)
    write_run(results, ledger, last + 1, LOAD)
    _finish_last_load(spark, ledger, columns, key, target, quarantine)
    if not folder_exists(spark, ledger):
        return spark.createDataFrame([], results.schema).drop("text")
    return spark.read.parquet(ledger).drop("text", LOAD).join(lines.select(*LEDGER_KEY), list(LEDGER_KEY), "left_semi")


def _raise_if_rejected(results: DataFrame, what: str) -> None:
    rejected = results.where(~F.col("accepted"))
    bad = rejected.count()
    if bad:
        sample = [f"{r.file_name}:{r.line_no} {r.reason}" for r in rejected.limit(5).collect()]
        raise InvalidUpload(f"{bad} invalid {what} lines, nothing loaded; e.g. {sample}")


# --- loading received files -------------------------------------------------
#
# The loaders take the table's current rows as a DataFrame (``stored``, used
# only to check keys and to find the largest id) and the folder that
# receives the accepted rows (``target``).  For a table kept in one folder
# both come from that folder; a table made of read-only base files plus a
# folder of loaded rows passes their union (:func:`current_rows`), so the
# base is never copied.


def current_rows(spark: SparkSession, base: DataFrame, loaded: str, schema) -> DataFrame:
    """A table's rows: ``base`` plus whatever has been loaded into the folder ``loaded``."""
    if folder_exists(spark, loaded):
        return base.unionByName(read_folder(spark, loaded, schema).select(*base.columns))
    return base


def load_timesheet_files(
    spark: SparkSession, lines: DataFrame, stored: DataFrame, target: str, staging_root=None
) -> DataFrame:
    """All-or-nothing load of timesheet file lines.

    Returns the appended rows; raises :class:`InvalidUpload` and writes
    nothing if any line breaks a rule (including a timesheet_id repeated
    among the new lines or found in ``stored``).
    """
    results = _stage(spark, timesheet_load_results(lines, stored), staging_root, "timesheet_lines")
    _raise_if_rejected(results, "timesheet")
    accepted = results.select(*TIMESHEET_COLUMNS)
    append_rows(accepted, target)
    return accepted


def load_timesheet_files_quarantine(
    spark: SparkSession, lines: DataFrame, stored: DataFrame, target: str, quarantine_path: str, ledger_path: str
) -> DataFrame:
    """Load valid timesheet lines, quarantine invalid ones, and record every line handled.

    Lines already in the ledger (file_name, line_no) are skipped, so a rerun
    on the same files writes nothing twice, and a stopped run is completed by
    the next.  An id that any earlier line had is refused, even if that line was
    rejected.  Returns the ledger rows of the given lines: accepted flag, parsed
    values and reason.
    """

    def check(fresh: DataFrame, recorded: DataFrame) -> DataFrame:
        return timesheet_load_results(fresh, stored, recorded.select("received_id") if recorded else None)

    return _load_through_ledger(
        spark, lines, check, TIMESHEET_COLUMNS, ["timesheet_id"], target, quarantine_path, ledger_path
    )


def _next_id(stored: DataFrame) -> int:
    return (stored.agg(F.max("id")).first()[0] or 0) + 1


def load_employee_files(
    spark: SparkSession, lines: DataFrame, stored: DataFrame, target: str, staging_root=None
) -> DataFrame:
    """All-or-nothing load of employee file lines, each accepted record getting a new id.

    ``stored`` holds the current records with their ``id``; new ids start
    above its largest.
    """
    results = _stage(spark, employee_load_results(lines, F.lit(_next_id(stored))), staging_root, "employee_lines")
    _raise_if_rejected(results, "employee")
    accepted = results.select("id", *EMPLOYEE_COLUMNS)
    append_rows(accepted, target)
    return accepted


def load_employee_files_quarantine(
    spark: SparkSession, lines: DataFrame, stored: DataFrame, target: str, quarantine_path: str, ledger_path: str
) -> DataFrame:
    """Load valid employee records with new ids, quarantine invalid lines, record every line.

    Reruns and stopped runs behave as in :func:`load_timesheet_files_quarantine`.
    """

    def check(fresh: DataFrame, recorded: DataFrame) -> DataFrame:
        first = max(_next_id(stored), _next_id(recorded) if recorded else 1)
        return employee_load_results(fresh, F.lit(first))

    return _load_through_ledger(
        spark, lines, check, ["id", *EMPLOYEE_COLUMNS], ["id"], target, quarantine_path, ledger_path
    )


def newest_employee_records(lines: DataFrame) -> DataFrame:
    """Per non-NULL employee_id, its newest valid uploaded record (greatest file, then line)."""
    valid = parse_employee_lines(lines, F.lit(0)).where(
        F.col("reason").isNull() & F.col("employee_id").isNotNull()
    )
    newest = valid.groupBy("employee_id").agg(
        F.max_by(F.struct(*EMPLOYEE_COLUMNS[1:]), F.struct(*LEDGER_KEY)).alias("r")
    )
    return newest.select("employee_id", *[F.col(f"r.{c}").alias(c) for c in EMPLOYEE_COLUMNS[1:]])


def merged_employees(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Employee records after the uploads: stored ones of other ids (NULL ids included) stay, repeats included."""
    newest = newest_employee_records(lines)
    kept = employees.select(*EMPLOYEE_COLUMNS).join(newest.select("employee_id"), "employee_id", "left_anti")
    return kept.unionByName(newest)


def upsert_employee_uploads(
    lines: DataFrame, employees: DataFrame, table: str, root: str
) -> DataFrame:
    """Merge uploaded records so that the newest one of an id replaces all its stored records.

    The merged rows replace the content of catalog table ``table``, which may be
    the one ``employees`` was read from; a second merge of the same files gives
    the same table.
    """
    return replace_table(merged_employees(lines, employees), table, root)


# --- publishing the metric --------------------------------------------------


def run_snapshot(employees: DataFrame, timesheets: DataFrame, table: str, root: str) -> DataFrame:
    """Full-snapshot job: strict metric, no NULL in any column, whole content of the catalog table replaced.

    Safe to repeat; if a check fails the table keeps its previous content.
    """
    return replace_table(require_not_null(payroll.salary_per_hour(employees, timesheets, strict=True), RESULT_COLUMNS), table, root)


def run_append(
    spark: SparkSession, employees: DataFrame, timesheets: DataFrame, target: str, staging_root=None
) -> DataFrame:
    """Append job: non-strict metric appended once to ``target`` (created when missing).

    No key check, so running twice stores every row twice.  Returns the rows
    this run appended, read from the run's staged copy.
    """
    staged = _stage(spark, payroll.salary_per_hour(employees, timesheets), staging_root, "append_run")
    append_rows(staged, target)
    return staged


def append_from_csv_files(spark: SparkSession, employees_csv, timesheets_csv, target: str, staging_root=None) -> DataFrame:
    """The main run: read both CSV inputs, compute the metric and append it to ``target``.

    Columns bind by position, whatever the header says.  Both files are read
    whole first; a value that doesn't fit its column, or a malformed punch,
    fails the run before anything is appended.  Returns the appended rows.
    """
    employees = _stage(spark, read_typed_csv(spark, employees_csv, EMPLOYEES), staging_root, "employees_csv")
    timesheets = _stage(spark, read_typed_csv(spark, timesheets_csv, TIMESHEETS), staging_root, "timesheets_csv")
    check_punches(timesheets)
    return run_append(spark, employees, timesheets, target, staging_root)


def run_append_once(
    spark: SparkSession, employees: DataFrame, timesheets: DataFrame, target: str, run_id: str
) -> DataFrame:
    """Append job that can be restarted: the run's rows live in the run's own partition.

    Restarting the same ``run_id`` rewrites that partition whole, so a run
    stopped part way is completed without doubles; another run id appends.
    Returns the run's rows as stored.
    """
    write_run(payroll.salary_per_hour(employees, timesheets), target, run_id)
    stored = spark.read.parquet(target).where(F.col("run_id") == run_id)
    return stored.select(*RESULT_COLUMNS)


def publish_result_folder(spark: SparkSession, employees: DataFrame, timesheets: DataFrame, target: str) -> DataFrame:
    """Write the metric under ``target`` split by year and month, replacing only produced months."""
    publish_partitioned(payroll.salary_per_hour(employees, timesheets), target)
    return read_folder(spark, target, SALARY_EFFECTIVITY).select(*RESULT_COLUMNS)


def refresh_months(employees: DataFrame, timesheets: DataFrame, new_rows: DataFrame, table: str, root: str) -> DataFrame:
    """Recompute only the months that new timesheet rows touch, from all rows of those months.

    ``timesheets`` holds every row, old and new; ``table`` is a result table in
    the catalog, such as :func:`run_snapshot` keeps.  The touched months are a
    set bounded by the calendar; as date ranges they reach the scan, which
    skips the rest.  Returns the table's rows.
    """
    months = [r[0] for r in new_rows.select(month_start("date")).distinct().collect()]
    replace_months(payroll.salary_per_hour(employees, timesheets.where(in_months("date", months))), months, table, root)
    return employees.sparkSession.table(table).select(*RESULT_COLUMNS)


def upsert_results_by_key(fresh: DataFrame, stored: DataFrame, table: str, root: str) -> DataFrame:
    """Merge fresh rates into a stored result by (year, month, branch_id): update and insert.

    Only fresh rows with a branch and a rate are merged (every column of the
    target is required).  Target keys absent from the source stay as they
    are.  The merged rows replace the content of catalog table ``table``;
    merging twice changes nothing more.
    """
    source = fresh.where(F.col("branch_id").isNotNull() & F.col("salary_per_hour").isNotNull())
    kept = stored.select(*RESULT_COLUMNS).join(source.select(*KEY), list(KEY), "left_anti")
    return replace_table(require_not_null(kept.unionByName(source.select(*RESULT_COLUMNS)), RESULT_COLUMNS), table, root)


def daily_load_and_report(
    spark: SparkSession, lines: DataFrame, employees: DataFrame, timesheets: DataFrame, warehouse: str
) -> DataFrame:
    """Daily run: load received files with quarantine, recompute the metric, append it.

    ``employees`` (with ``id``) and ``timesheets`` are the stored rows;
    accepted lines are loaded into ``<warehouse>/employees`` and
    ``<warehouse>/timesheets``, rejected ones into the quarantine folders, and
    the metric over the enlarged tables is appended to
    ``<warehouse>/salary_effectivity``.  Returns the appended rows.
    """
    loaded_employees = f"{warehouse}/employees"
    loaded_timesheets = f"{warehouse}/timesheets"
    staging = f"{warehouse}/staging"
    load_employee_files_quarantine(
        spark,
        lines,
        current_rows(spark, employees, loaded_employees, EMPLOYEES_WITH_ID),
        loaded_employees,
        f"{warehouse}/employee_quarantine",
        f"{warehouse}/employee_ledger",
    ).count()
    load_timesheet_files_quarantine(
        spark,
        lines,
        current_rows(spark, timesheets, loaded_timesheets, TIMESHEETS),
        loaded_timesheets,
        f"{warehouse}/timesheet_quarantine",
        f"{warehouse}/timesheet_ledger",
    ).count()
    all_employees = current_rows(spark, employees, loaded_employees, EMPLOYEES_WITH_ID).select(*EMPLOYEE_COLUMNS)
    all_timesheets = current_rows(spark, timesheets, loaded_timesheets, TIMESHEETS)
    return run_append(spark, all_employees, all_timesheets, f"{warehouse}/salary_effectivity", staging)


# --- the jobs over a data folder ---------------------------------------------


@contextmanager
def passing_table(spark: SparkSession) -> Iterator[str]:
    """Name for a catalog table that is dropped afterwards; its files stay, so returned rows can still be read."""
    name = f"job_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _stored_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored employee records with their row ids (taken straight off the scan)."""
    return quality.assign_record_ids(read_table(spark, data_dir, "employees"))


def load_timesheet_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-or-nothing load of the received timesheet files, checked against stored timesheets."""
    root = new_work_dir(spark, "load_timesheet_files")
    lines = read_table(spark, data_dir, "upload_lines")
    stored = read_table(spark, data_dir, "timesheets")
    return load_timesheet_files(spark, lines, stored, f"{root}/timesheets", f"{root}/staging")


def load_employee_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-or-nothing load of the received employee files, ids above the stored ones."""
    root = new_work_dir(spark, "load_employee_files")
    lines = read_table(spark, data_dir, "upload_lines")
    return load_employee_files(spark, lines, _stored_employees(spark, data_dir), f"{root}/employees", f"{root}/staging")


def load_timesheet_files_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantining load of the received timesheet files."""
    root = new_work_dir(spark, "load_timesheet_files_quarantine")
    lines = read_table(spark, data_dir, "upload_lines")
    stored = read_table(spark, data_dir, "timesheets")
    out = load_timesheet_files_quarantine(
        spark, lines, stored, f"{root}/timesheets", f"{root}/quarantine", f"{root}/ledger"
    )
    return out.select("file_name", "line_no", "accepted", *TIMESHEET_COLUMNS, "reason")


def load_employee_files_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantining load of the received employee files."""
    root = new_work_dir(spark, "load_employee_files_quarantine")
    lines = read_table(spark, data_dir, "upload_lines")
    out = load_employee_files_quarantine(
        spark,
        lines,
        _stored_employees(spark, data_dir),
        f"{root}/employees",
        f"{root}/quarantine",
        f"{root}/ledger",
    )
    return out.select("file_name", "line_no", "accepted", "id", *EMPLOYEE_COLUMNS, "reason")


def upsert_employee_uploads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees after merging the newest uploaded record of each id."""
    root = new_work_dir(spark, "upsert_employee_uploads")
    lines = read_table(spark, data_dir, "upload_lines")
    with passing_table(spark) as table:
        return upsert_employee_uploads(lines, read_table(spark, data_dir, "employees"), table, root)


def snapshot_salary_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-snapshot job into a fresh result table; fails when the strict checks fail."""
    root = new_work_dir(spark, "snapshot_salary_per_hour")
    with passing_table(spark) as table:
        return run_snapshot(read_table(spark, data_dir, "employees"), read_table(spark, data_dir, "timesheets"), table, root)


def append_salary_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append job into a fresh result table; returns the appended rows."""
    root = new_work_dir(spark, "append_salary_per_hour")
    return run_append(
        spark,
        read_table(spark, data_dir, "employees"),
        read_table(spark, data_dir, "timesheets"),
        f"{root}/salary_effectivity",
        f"{root}/staging",
    )


def publish_result_folder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric published as a folder split by year and month."""
    root = new_work_dir(spark, "publish_result_folder")
    return publish_result_folder(
        spark, read_table(spark, data_dir, "employees"), read_table(spark, data_dir, "timesheets"), f"{root}/result"
    )


def upsert_results_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored snapshot after merging freshly computed rates by key."""
    root = new_work_dir(spark, "upsert_results_by_key")
    fresh = payroll.salary_per_hour(read_table(spark, data_dir, "employees"), read_table(spark, data_dir, "timesheets"))
    with passing_table(spark) as table:
        return upsert_results_by_key(fresh, read_table(spark, data_dir, "effectivity_snapshot"), table, root)


def daily_load_and_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily run over the stored tables, loading into a fresh warehouse folder."""
    root = new_work_dir(spark, "daily_load_and_report")
    return daily_load_and_report(
        spark,
        read_table(spark, data_dir, "upload_lines"),
        _stored_employees(spark, data_dir),
        read_table(spark, data_dir, "timesheets"),
        root,
    )


# --- relational databases ----------------------------------------------------


def export_rates_jdbc(
    spark: SparkSession,
    data_dir: str,
    url: str,
    table: str = "salary_effectivity",
    batch_size: int = 10,
    max_connections=None,
    properties=None,
) -> DataFrame:
    """Append the metric to a database table in batches of ``batch_size`` rows, creating it if missing.

    Every task writes its own partition over its own connection, so any row
    count (including 0 or a multiple of the batch size) writes each row once
    without an empty batch failing.  Returns the rows that were written.
    """
    result = payroll.salary_per_hour(read_table(spark, data_dir, "employees"), read_table(spark, data_dir, "timesheets"))
    staged = _stage(spark, result, None, "jdbc_export")
    write_jdbc(staged, url, table, batch_size, max_connections, properties)
    return staged


def read_result_table_jdbc(spark: SparkSession, url: str, table=None, query=None, **partitioning) -> DataFrame:
    """Read a stored result table (or a query over it) back from a database, split over tasks.

    ``partitioning`` takes ``partition_column``, ``lower_bound``,
    ``upper_bound`` and ``num_partitions``; the bounds only decide the split.
    """
    return read_jdbc(spark, url, table=table, query=query, **partitioning)
