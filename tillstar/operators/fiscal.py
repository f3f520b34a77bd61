"""Fiscal-quarter summary of the sales fact with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ["fiscal_year", "fiscal_quarter", "region_group", "all_regions", "category_name", "all_categories"]


def fiscal_sales_summary(
    fact_sales: DataFrame, dim_date: DataFrame, dim_territory: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Orders, quantity, revenue, margin and yearly growth per quarter, region and category.

    A NULL ``category_name`` stands for all categories and a NULL
    ``region_group`` for all regions. An order has one date and one territory
    but may span categories. The lines are therefore summed once per order and
    category and once per order; every total then counts rows, and no distinct
    count has to carry order ids through the subtotals.
    """
    sums = [F.sum(c).alias(c) for c in ("order_qty", "line_total", "gross_margin")]
    order = ["sales_order_id", "date_key", "territory_key"]
    lines = fact_sales.join(dim_product.select("product_key", "category_name"), "product_key")
    per_category = lines.groupBy(*order, "category_name").agg(*sums).withColumn("all_categories", F.lit(False))
    per_order = (
        fact_sales.groupBy(*order)
        .agg(*sums)
        .withColumn("category_name", F.lit(None).cast("string"))
        .withColumn("all_categories", F.lit(True))
    )
    regions = F.array(
        F.struct(F.col("region").alias("region_group"), F.lit(False).alias("all_regions")),
        F.struct(F.lit(None).cast("string").alias("region_group"), F.lit(True).alias("all_regions")),
    )
    # Few rows are left per day, territory and category before the subtotals.
    daily = (
        per_category.unionByName(per_order)
        .groupBy("date_key", "territory_key", "category_name", "all_categories")
        .agg(F.count("*").alias("orders"), *sums)
    )
    totals = (
        daily.join(dim_date.select("date_key", "fiscal_year", "fiscal_quarter"), "date_key")
        .join(dim_territory.select("territory_key", F.col("region_group").alias("region")), "territory_key")
        .select("*", F.inline(regions))
        .groupBy(*GROUP)
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("order_qty").cast("bigint").alias("order_qty"),
            F.sum("line_total").cast("decimal(19,4)").alias("revenue"),
            F.sum("gross_margin").cast("decimal(19,4)").alias("margin"),
        )
    )
    earlier = totals.select(
        (F.col("fiscal_year") + 1).alias("fiscal_year"), *GROUP[1:], F.col("revenue").cast("double").alias("before")
    )
    same = [F.col(f"now.{c}").eqNullSafe(F.col(f"earlier.{c}")) for c in GROUP]
    revenue = F.col("revenue").cast("double")
    return (
        totals.alias("now")
        .join(earlier.alias("earlier"), same, "left")
        .select(
            *(f"now.{c}" for c in GROUP if not c.startswith("all_")),
            "orders",
            "order_qty",
            "revenue",
            "margin",
            F.when(revenue > 0, 100 * F.col("margin").cast("double") / revenue).otherwise(0.0).alias("margin_pct"),
            F.when(F.col("before") > 0, 100 * (revenue - F.col("before")) / F.col("before")).alias("growth_pct"),
        )
    )
