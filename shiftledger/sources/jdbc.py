"""Reading tables or query results from a relational database over JDBC.

With a numeric or date partition column and its bounds, Spark splits the
read into ``num_partitions`` range queries run by separate tasks; the
bounds only decide the split, never which rows are read, so no row is lost
or doubled however the read is split.
"""

from pyspark.sql import DataFrame, SparkSession


def jdbc_read_options(
    url: str,
    table=None,
    query=None,
    partition_column=None,
    lower_bound=None,
    upper_bound=None,
    num_partitions=None,
    properties=None,
) -> dict:
    """Options for :func:`read_jdbc`; exactly one of ``table`` and ``query``."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table and query")
    options = {"url": url}
    if table is not None:
        options["dbtable"] = table
    else:
        options["query"] = query
    if partition_column is not None:
        if query is not None:
            # Spark partitions only a table expression; wrap the query as one.
            options.pop("query")
            options["dbtable"] = f"({query}) AS q"
        options.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions or 1),
        )
    options.update(properties or {})
    return options


def read_jdbc(spark: SparkSession, url: str, table=None, query=None, **kwargs) -> DataFrame:
    """Read a database table or query as a DataFrame, in parallel when a partition column is given."""
    return spark.read.format("jdbc").options(**jdbc_read_options(url, table, query, **kwargs)).load()
