"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.session import fresh_dir


def settle(df: DataFrame, label: str, *by: str) -> DataFrame:
    """Write ``df`` once to the shared work folder, dealt ``by`` columns, and read it back.

    This cuts the lineage, so a lost executor costs no recomputation, and the
    planner learns the table's true size, so it broadcasts only small ones.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.partitionBy(*by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
