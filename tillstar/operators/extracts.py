"""Extracts of the order-entry source, shaped for the warehouse.

Headers are collapsed to their current version before the status filter
(an order's status is the one of its latest version); lines are collapsed to
one per line id. Joins keep Spark free to choose: the fixed-size lookup
tables (territory, subcategory) are small on disk, so the planner broadcasts
them after checking their size, and adaptive execution does the same at
runtime for anything that turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.schemas import COMPLETED_STATUS
from tillstar.sources.feeds import current_order_headers, unique_order_lines


def extract_customers(customer: DataFrame, person: DataFrame, territory: DataFrame) -> DataFrame:
    """Every customer with optional person names and territory attributes."""
    p = person.select(
        F.col("business_entity_id").alias("person_id"), "first_name", "last_name"
    )
    t = territory.select(
        "territory_id",
        F.col("name").alias("territory_name"),
        F.col("group").alias("region_group"),
        F.col("country_region_code").alias("country_code"),
    )
    full = F.trim(
        F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit("")))
    )
    return (
        customer.select("customer_id", "account_number", "territory_id", "person_id")
        .join(p, "person_id", "left")
        .join(t, "territory_id", "left")
        .select(
            "customer_id",
            "account_number",
            "territory_id",
            "first_name",
            "last_name",
            full.alias("full_name"),
            "territory_name",
            "region_group",
            "country_code",
        )
    )


def extract_products(product: DataFrame, subcategory: DataFrame) -> DataFrame:
    """Products with their subcategory and category, uncategorised ones kept."""
    s = subcategory.select(
        F.col("product_subcategory_id").alias("subcategory_id"),
        F.col("name").alias("subcategory_name"),
        F.col("product_category_id").alias("category_id"),
        "category_name",
    )
    return (
        product.select(
            "product_id",
            "product_number",
            F.col("name").alias("product_name"),
            "color",
            "size",
            "list_price",
            "standard_cost",
            F.col("product_subcategory_id").alias("subcategory_id"),
        )
        .join(s, "subcategory_id", "left")
        .select(
            "product_id",
            "product_number",
            "product_name",
            "color",
            "size",
            "list_price",
            "standard_cost",
            "subcategory_id",
            "subcategory_name",
            "category_id",
            "category_name",
        )
    )


def extract_territories(territory: DataFrame) -> DataFrame:
    """Territories as ``territory_id, territory_name, country_code, region_group``."""
    return territory.select(
        "territory_id",
        F.col("name").alias("territory_name"),
        F.col("country_region_code").alias("country_code"),
        F.col("group").alias("region_group"),
    )


_HEADER_FOR_LINES = ["order_date", "customer_id", "territory_id", "online_order_flag"]
_AMOUNTS = ["sub_total", "tax_amt", "freight", "total_due"]
# Header columns the extracts read, collapsed once and shared by all of them.
HEADER_COLUMNS = ["sales_order_id", "status", *_HEADER_FOR_LINES, *_AMOUNTS]
LINE_COLUMNS = [
    "sales_order_id",
    "sales_order_detail_id",
    "product_id",
    "order_qty",
    "unit_price",
    "unit_price_discount",
]


def current_headers(header: DataFrame) -> DataFrame:
    """Current version of every order, with the columns the extracts use."""
    return current_order_headers(header, HEADER_COLUMNS)


def distinct_lines(detail: DataFrame) -> DataFrame:
    """One row per line id, with the columns the extracts use."""
    return unique_order_lines(detail.select(*LINE_COLUMNS))


def details_from(
    current: DataFrame,
    lines: DataFrame,
    product: DataFrame,
    subcategory: DataFrame,
    status: int = COMPLETED_STATUS,
) -> DataFrame:
    """Lines of completed orders from collapsed headers and distinct lines."""
    orders = current.filter(F.col("status") == status).select(
        "sales_order_id", *_HEADER_FOR_LINES
    ).withColumnRenamed("online_order_flag", "is_online")
    prods = extract_products(product, subcategory).select(
        "product_id",
        "standard_cost",
        "list_price",
        "subcategory_id",
        "subcategory_name",
        "category_id",
        "category_name",
    )
    return (
        lines.join(orders, "sales_order_id")
        .join(prods, "product_id")
        .select(
            "sales_order_id",
            "sales_order_detail_id",
            "order_date",
            "customer_id",
            "territory_id",
            "is_online",
            "product_id",
            F.col("order_qty").cast("int").alias("order_qty"),
            "unit_price",
            "unit_price_discount",
            "standard_cost",
            "list_price",
            "subcategory_id",
            "subcategory_name",
            "category_id",
            "category_name",
        )
    )


def headers_from(current: DataFrame, lines: DataFrame, status: int = COMPLETED_STATUS) -> DataFrame:
    """Completed orders with a line count, from collapsed headers and lines."""
    line_counts = lines.groupBy("sales_order_id").agg(F.count(F.lit(1)).alias("line_count"))
    return (
        current.filter(F.col("status") == status)
        .join(line_counts, "sales_order_id")
        .select(
            "sales_order_id",
            "order_date",
            "customer_id",
            "territory_id",
            F.col("online_order_flag").alias("is_online"),
            *_AMOUNTS,
            "line_count",
        )
    )


def first_orders_from(current: DataFrame, status: int = COMPLETED_STATUS) -> DataFrame:
    """Earliest completed order date per customer, from collapsed headers."""
    return (
        current.filter(F.col("status") == status)
        .groupBy("customer_id")
        .agg(F.min("order_date").cast("date").alias("first_order_date"))
    )


def bounds_from(current: DataFrame) -> DataFrame:
    """First and last order date over collapsed headers of any status."""
    return current.agg(
        F.min("order_date").cast("date").alias("min_order_date"),
        F.max("order_date").cast("date").alias("max_order_date"),
    )
