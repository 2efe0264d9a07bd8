"""Ready-to-run queries and jobs.

Every query is a function ``(spark, data_dir) -> DataFrame`` that reads the
stored tables under ``data_dir`` and returns a lazy result.  Jobs that write
keep their tables in fresh folders under the session's checkpoint folder.
Some queries have a SQL statement of the same name beside their module that
states the result independently (it runs in any engine where the tables are
registered as views); :func:`check_sql` returns it.
"""

from importlib import resources


def check_sql(name: str) -> str:
    """The SQL text ``<name>.sql`` kept beside the query modules."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
