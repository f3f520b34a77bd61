"""Fact builders: key resolution, line-grain sales and order-grain orders.

Natural keys are swapped for surrogate keys with left joins; a candidate
whose customer, product or territory (the order's own) does not resolve is
rejected with the list of failed lookups instead of being silently dropped,
so stored facts plus rejects always equal the candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import calendar as cal
from tillstar.functions.exact import line_amounts, ratio, round_money
from tillstar.operators.numbering import sequence_numbers


def _lookup(dim: DataFrame, natural: str, key: str) -> DataFrame:
    return dim.select(natural, key)


def resolve_keys(
    rows: DataFrame,
    customers: DataFrame,
    territories: DataFrame,
    products: DataFrame | None = None,
) -> DataFrame:
    """Add ``customer_key``, ``territory_key`` (and ``product_key``) plus
    ``reason``: the failed lookups joined by ',' (customer, product,
    territory), NULL when all resolve."""
    out = rows.join(_lookup(customers, "customer_id", "customer_key"), "customer_id", "left")
    checks = [F.when(F.col("customer_key").isNull(), F.lit("customer"))]
    if products is not None:
        out = out.join(_lookup(products, "product_id", "product_key"), "product_id", "left")
        checks.append(F.when(F.col("product_key").isNull(), F.lit("product")))
    out = out.join(_lookup(territories, "territory_id", "territory_key"), "territory_id", "left")
    checks.append(F.when(F.col("territory_key").isNull(), F.lit("territory")))
    reason = F.concat_ws(",", *checks)
    return out.withColumn("reason", F.when(reason != "", reason))


#: What the sales fact needs of an extracted line.
DETAIL_COLUMNS = [
    "sales_order_id",
    "sales_order_detail_id",
    "order_date",
    "is_online",
    "product_id",
    "order_qty",
    "unit_price",
    "unit_price_discount",
    "standard_cost",
]


def resolve_line_keys(
    details: DataFrame, resolved_orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Resolve order lines using their order's already resolved keys.

    Customer and territory belong to the order, so they are looked up once
    per order and joined to the lines on ``sales_order_id``, the key the
    lines are already partitioned on after the header join. Only the
    product lookup runs at line level.
    """
    keys = resolved_orders.select("sales_order_id", "customer_key", "territory_key")
    out = details.join(keys, "sales_order_id", "left").join(
        _lookup(products, "product_id", "product_key"), "product_id", "left"
    )
    reason = F.concat_ws(
        ",",
        F.when(F.col("customer_key").isNull(), F.lit("customer")),
        F.when(F.col("product_key").isNull(), F.lit("product")),
        F.when(F.col("territory_key").isNull(), F.lit("territory")),
    )
    return out.withColumn("reason", F.when(reason != "", reason))


def rejected_rows(resolved_lines: DataFrame, resolved_orders: DataFrame) -> DataFrame:
    """Candidates whose lookups failed: ``grain, ids, reason``."""
    lines = resolved_lines.filter(F.col("reason").isNotNull()).select(
        F.lit("line").alias("grain"),
        "sales_order_id",
        "sales_order_detail_id",
        "reason",
    )
    orders = resolved_orders.filter(F.col("reason").isNotNull()).select(
        F.lit("order").alias("grain"),
        "sales_order_id",
        F.lit(None).cast("bigint").alias("sales_order_detail_id"),
        "reason",
    )
    return lines.unionByName(orders)


FACT_SALES_COLUMNS = [
    "sales_order_id",
    "sales_order_detail_id",
    "date_key",
    "customer_key",
    "product_key",
    "territory_key",
    "order_qty",
    "unit_price",
    "unit_price_discount",
    "standard_cost",
    "line_total",
    "cost_total",
    "gross_margin",
    "gross_margin_pct",
    "is_online",
]


def sales_rows(resolved_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact columns for every resolved line, rejected ones included.

    Amounts are exact until storage: totals, cost and margin round half away
    from zero to 4 places; the margin percentage is computed from the
    unrounded amounts and rounds half to even. ``keep`` carries extra input
    columns through (``reason`` is always kept).
    """
    a = line_amounts(
        F.col("order_qty"), F.col("unit_price"), F.col("unit_price_discount"), F.col("standard_cost")
    )
    # The condition stands inside: Spark shares repeated parts only outside of one.
    sold = a["total"] > 0
    margin, total = F.when(sold, a["margin"]).otherwise(0), F.when(sold, a["total"]).otherwise(1)
    pct = ratio(margin, total, places=4, factor=100, scale=8, half_even=True)
    return resolved_lines.select(
        "sales_order_id",
        "sales_order_detail_id",
        cal.date_key(F.col("order_date")).alias("date_key"),
        "customer_key",
        "product_key",
        "territory_key",
        F.col("order_qty").cast("int").alias("order_qty"),
        "unit_price",
        "unit_price_discount",
        "standard_cost",
        round_money(a["total"]).alias("line_total"),
        round_money(a["cost"]).alias("cost_total"),
        round_money(a["margin"]).alias("gross_margin"),
        pct.cast("decimal(19,4)").alias("gross_margin_pct"),
        F.coalesce(F.col("is_online"), F.lit(False)).alias("is_online"),
        "reason",
        *keep,
    )


def fact_sales(resolved_lines: DataFrame) -> DataFrame:
    """Line-grain fact: resolved lines only, with exact amounts."""
    kept = resolved_lines.filter(F.col("reason").isNull())
    return sales_rows(kept).select(*FACT_SALES_COLUMNS)


def order_sequence(resolved_orders: DataFrame) -> DataFrame:
    """Number each customer's loaded orders 1, 2, ... by order time, then id."""
    kept = resolved_orders.filter(F.col("reason").isNull()).select(
        "sales_order_id", "customer_id", "order_date"
    )
    numbered = sequence_numbers(
        kept, ["order_date", "sales_order_id"], ["customer_id"], name="customer_order_number"
    )
    return numbered.select(
        "sales_order_id",
        "customer_id",
        F.col("customer_order_number").cast("int").alias("customer_order_number"),
    )


FACT_ORDERS_COLUMNS = [
    "sales_order_id",
    "date_key",
    "customer_key",
    "territory_key",
    "sub_total",
    "tax_amt",
    "freight",
    "total_due",
    "line_count",
    "customer_order_number",
    "is_first_order",
    "is_recurring",
    "months_since_first",
]


def fact_orders(resolved_orders: DataFrame, sequence: DataFrame, firsts: DataFrame) -> DataFrame:
    """Order-grain fact: amounts, line count, order number and month offset."""
    n = F.col("customer_order_number")
    return (
        resolved_orders.filter(F.col("reason").isNull())
        .join(sequence.select("sales_order_id", "customer_order_number"), "sales_order_id")
        .join(firsts, "customer_id", "left")
        .select(
            "sales_order_id",
            cal.date_key(F.col("order_date")).alias("date_key"),
            "customer_key",
            "territory_key",
            "sub_total",
            "tax_amt",
            "freight",
            "total_due",
            "line_count",
            n,
            (n == 1).alias("is_first_order"),
            (n > 1).alias("is_recurring"),
            cal.months_between_calendar(F.col("order_date"), F.col("first_order_date")).alias(
                "months_since_first"
            ),
        )
    )
