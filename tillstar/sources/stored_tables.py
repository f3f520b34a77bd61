"""Warehouse tables left by an earlier load, packed in a few files.

The product dimension is a table of its own. The others share two tables that
have one struct column for each; a row fills one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources.typed_scan import table_path

PACKED = {
    "stored_sales": ("dim_customer", "fact_orders", "fact_sales"),
    "stored_aggregates": ("product_margin", "market_basket", "cohort_retention", "customer_recurrence"),
}


def stored_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The stored warehouse tables by name; each reads only its own columns."""
    tables = {"dim_product": spark.read.parquet(table_path(source_dir, "stored_dim_product"))}
    for packed, names in PACKED.items():
        rows = spark.read.parquet(table_path(source_dir, packed))
        for name in names:
            tables[name] = rows.where(F.col(name).isNotNull()).select(f"{name}.*")
    return tables
