"""Writing results to a relational database over JDBC.

Each Spark task writes its own partition over its own connection, in
batches of ``batch_size`` rows per round trip, so the rows never pass
through the driver and the write scales with the number of partitions the
database can absorb (``max_connections``).  Append mode creates a missing
table from the DataFrame's columns.  A partition commits as a unit; a
retried task may repeat the rows of a partition that had already committed,
so targets that must not hold doubles should be written through a staging
table and merged on the database side.
"""

from pyspark.sql import DataFrame


def jdbc_write_options(url: str, table: str, batch_size: int = 10, max_connections=None, properties=None) -> dict:
    """Options for :func:`write_jdbc`."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    options = {"url": url, "dbtable": table, "batchsize": str(batch_size)}
    if max_connections:
        options["numPartitions"] = str(max_connections)
    options.update(properties or {})
    return options


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10, max_connections=None, properties=None) -> None:
    """Append ``df`` to a database table in batches of ``batch_size`` rows, creating it if missing."""
    options = jdbc_write_options(url, table, batch_size, max_connections, properties)
    df.write.format("jdbc").options(**options).mode("append").save()
