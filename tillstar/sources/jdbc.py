"""Parallel extracts from an operational database over JDBC.

The extract query becomes a ``dbtable`` subquery; with a numeric partition
column and its bounds, Spark opens ``num_partitions`` connections, each
reading one stride of the column, and fetches ``fetch_size`` rows per round
trip. Without a partition column the read is a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_extract(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    fetch_size: int = 1000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Run ``query`` on the source database and return its rows."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) extract_rows")
        .option("fetchsize", str(fetch_size))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned extract needs lower_bound and upper_bound")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()
