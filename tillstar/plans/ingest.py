"""Ingest of the raw order feeds into staged, validated current-state tables.

Both feeds are read under their declared schemas (a file that does not
match fails the job). Headers collapse to their current version and lines
to one row per line id; each row is checked against its rules in one
projection, and the good rows are staged while the bad ones go to a
quarantine table together with the rules they break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import quality
from tillstar.plans.store import TableStore
from tillstar.schemas import HEADER_REQUIRED, HEADER_TEXT_LIMITS, SOURCE_SCHEMAS
from tillstar.sources.feeds import current_order_headers, unique_order_lines
from tillstar.sources.typed_scan import read_table


def check_headers(header: DataFrame) -> DataFrame:
    """Current headers with ``is_valid`` and ``reasons``."""
    current = current_order_headers(header)
    rules = quality.conform_rules(
        current, SOURCE_SCHEMAS["sales_order_header"], HEADER_REQUIRED, HEADER_TEXT_LIMITS
    )
    return quality.split_by_rules(current, rules)


def check_lines(detail: DataFrame, current: DataFrame, product: DataFrame) -> DataFrame:
    """Distinct lines with ``is_valid`` and ``reasons``, whatever their order's status.

    A line needs a header among the ``current`` ones and a known product, and
    with the values of both it must keep the rules of extracted order lines.
    """
    lines = unique_order_lines(detail)
    orders = current.select(
        "sales_order_id",
        F.struct("order_date", "customer_id", F.col("online_order_flag").alias("is_online")).alias("_order"),
    )
    products = product.select("product_id", F.struct("standard_cost", "list_price").alias("_product"))
    found = lines.join(orders, "sales_order_id", "left").join(products, "product_id", "left")
    rules = [
        ("missing_order_header", F.col("_order").isNull()),
        ("unknown_product", F.col("_product").isNull()),
    ]
    looked_up = {"order_date": "_order", "customer_id": "_order", "is_online": "_order", "standard_cost": "_product", "list_price": "_product"}
    # Values of a missing parent are not missing on their own.
    full = found.select("*", "_order.*", "_product.*")
    for name, broken in quality.order_line_rules(full):
        parent = looked_up.get(name.removeprefix("missing_"))
        rules.append((name, broken & F.col(parent).isNotNull() if parent else broken))
    return quality.split_by_rules(full, rules).select(*lines.columns, "is_valid", "reasons")


def order_feed_ingest(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """Stage good rows, quarantine bad ones; returns per-feed row counts."""
    header = read_table(spark, source_dir, "sales_order_header")
    detail = read_table(spark, source_dir, "sales_order_detail")
    product = read_table(spark, source_dir, "product")
    # Both feeds are checked once; what is staged or quarantined is read from the result.
    store.publish(
        {
            "checked_order_header": check_headers(header),
            "checked_order_detail": lambda written: check_lines(detail, written["checked_order_header"], product),
        }
    )
    tables = {}
    for feed in ("order_header", "order_detail"):
        checked = store.read(f"checked_{feed}")
        tables[f"staged_{feed}"] = checked.filter("is_valid").drop("is_valid", "reasons")
        tables[f"quarantined_{feed}"] = checked.filter(~F.col("is_valid")).drop("is_valid")
    store.publish(tables)
    n = F.count(F.lit(1))
    parts = []
    for table, raw in (("sales_order_header", header), ("sales_order_detail", detail)):
        staged = store.read(f"staged_{table.replace('sales_', '')}")
        bad = store.read(f"quarantined_{table.replace('sales_', '')}")
        parts.append(
            raw.sparkSession.range(1).select(
                F.lit(table).alias("table_name"),
                raw.agg(n).scalar().alias("rows_read"),
                staged.agg(n).scalar().alias("rows_staged"),
                bad.agg(n).scalar().alias("rows_quarantined"),
            )
        )
    out = parts[0].unionByName(parts[1])
    return out.withColumn(
        "rows_collapsed", F.col("rows_read") - F.col("rows_staged") - F.col("rows_quarantined")
    )
