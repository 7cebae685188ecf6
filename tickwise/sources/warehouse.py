"""Reading a table or a query result from a relational database or from the session's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_warehouse(
    spark: SparkSession,
    table: str | None = None,
    query: str | None = None,
    jdbc_url: str | None = None,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A table or query result as a DataFrame.

    With ``jdbc_url`` the database is read through Spark's JDBC source; a
    numeric ``partition_column`` with bounds splits the read into
    ``num_partitions`` parallel range queries instead of one connection
    pulling everything.  Without it, the table or query runs against the
    session's own catalog (registered views and tables).
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    if jdbc_url is None:
        return spark.table(table) if table is not None else spark.sql(query)
    options = {"url": jdbc_url, **(properties or {})}
    if partition_column is None:
        options.update({"dbtable": table} if table is not None else {"query": query})
    else:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        options.update(
            {
                "dbtable": table if table is not None else f"({query}) q",
                "partitionColumn": partition_column,
                "lowerBound": str(lower_bound),
                "upperBound": str(upper_bound),
                "numPartitions": str(num_partitions),
            }
        )
    return spark.read.format("jdbc").options(**options).load()
