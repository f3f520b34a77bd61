"""Reports over the aggregate tables: summaries, shares and top-k lists.

Top-k lists break ties on ascending keys so they are repeatable; the sort
plus ``limit`` runs as a per-partition top-k followed by a merge of k rows
per partition (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.exact import ratio


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """Top ``k`` rows by ``order`` with ``rank`` 1..k (k rows, one task)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def recurrence_summary(recurrence: DataFrame) -> DataFrame:
    """Totals per customer type over all quarters, with the mean quarterly %."""
    return (
        recurrence.groupBy("customer_type")
        .agg(
            F.sum("customer_count").cast("bigint").alias("customer_count"),
            F.sum("order_count").cast("bigint").alias("order_count"),
            F.sum("actual_order_count").cast("bigint").alias("actual_order_count"),
            F.sum("total_revenue").cast("decimal(19,4)").alias("total_revenue"),
            F.avg(F.col("revenue_pct").cast("double")).alias("revenue_pct"),
        )
        .orderBy(F.desc("total_revenue"), "customer_type")
    )


def revenue_share(summary: DataFrame) -> DataFrame:
    """Each customer type's share of all revenue, weighted by revenue."""
    total = summary.agg(F.sum("total_revenue")).scalar()
    share = F.when(
        total != 0, F.col("total_revenue").cast("double") * 100.0 / total.cast("double")
    ).otherwise(F.lit(0.0))
    return summary.select("customer_type", "total_revenue", share.alias("share_pct"))


def margin_volatility(product_margin: DataFrame, dim_product: DataFrame, k: int = 20) -> DataFrame:
    """Products sold in more than one month, ranked by the spread of margin %."""
    m = F.col("margin_pct")
    stats = (
        product_margin.groupBy("product_key")
        .agg(
            F.count(F.lit(1)).alias("period_count"),
            F.sum(m).alias("_sum"),
            F.stddev_samp(m.cast("double")).alias("_sd"),
            F.min(m).alias("_min"),
            F.max(m).alias("_max"),
            F.sum("total_revenue").cast("decimal(19,4)").alias("total_revenue"),
        )
        .filter(F.col("period_count") > 1)
    )
    order = [F.desc_nulls_last(F.round("_sd", 8)), F.asc("product_key")]
    top = _ranked(stats, order, k)
    names = dim_product.select(
        "product_key", "product_name", "category_name", "subcategory_name", "price_range"
    )
    return top.join(names, "product_key", "left").select(
        "rank",
        "product_key",
        "product_name",
        "category_name",
        "subcategory_name",
        "price_range",
        "period_count",
        ratio(F.col("_sum"), F.col("period_count"), places=2, result_type="decimal(19,2)").alias(
            "avg_margin_pct"
        ),
        F.round("_sd", 2).alias("stddev_margin"),
        F.round("_min", 2).cast("decimal(19,2)").alias("min_margin"),
        F.round("_max", 2).cast("decimal(19,2)").alias("max_margin"),
        "total_revenue",
    ).orderBy("rank")


def top_product_pairs(market_basket: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most co-bought pairs with both names and categories."""
    order = [F.desc("co_occurrences"), F.asc("product_key_a"), F.asc("product_key_b")]
    top = _ranked(market_basket, order, k)
    a = dim_product.select(
        F.col("product_key").alias("product_key_a"),
        F.col("product_name").alias("product_name_a"),
        F.col("category_name").alias("category_name_a"),
    )
    b = dim_product.select(
        F.col("product_key").alias("product_key_b"),
        F.col("product_name").alias("product_name_b"),
        F.col("category_name").alias("category_name_b"),
    )
    return (
        top.join(a, "product_key_a", "left")
        .join(b, "product_key_b", "left")
        .select(
            "rank",
            "product_key_a",
            "product_name_a",
            "category_name_a",
            "product_key_b",
            "product_name_b",
            "category_name_b",
            "co_occurrences",
            "support",
        )
        .orderBy("rank")
    )


def top_cohorts(retention: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` cohorts with the largest total margin (NULLs last)."""
    per = retention.groupBy("cohort_key").agg(
        F.sum("total_margin").cast("decimal(19,4)").alias("total_margin"),
        F.sum("total_revenue").cast("decimal(19,4)").alias("total_revenue"),
        F.max("initial_customers").alias("initial_customers"),
    )
    top = _ranked(per, [F.desc_nulls_last("total_margin"), F.asc("cohort_key")], k)
    return top.select(
        "rank", "cohort_key", "total_margin", "total_revenue", "initial_customers"
    ).orderBy("rank")


def top_cohort_curves(retention: DataFrame, top: DataFrame) -> DataFrame:
    """Every period of the top cohorts with retention % and a band."""
    pct = (F.coalesce(F.col("retention_rate"), F.lit(0)) * 100).cast("decimal(12,4)")
    band = F.when(pct >= 50, "high").when(pct >= 25, "mid").otherwise("low")
    # ``top`` holds k rows, so the semi join broadcasts a bounded table.
    return (
        retention.join(F.broadcast(top.select("cohort_key")), "cohort_key", "left_semi")
        .select(
            "cohort_key",
            "period_number",
            "customer_count",
            "initial_customers",
            "retention_rate",
            pct.alias("retention_pct"),
            band.alias("band"),
            "total_revenue",
            "total_margin",
            "avg_revenue_per_customer",
        )
        .orderBy("cohort_key", "period_number")
    )


def warehouse_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each named table (0 when empty)."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The columns that identify a row of each report.
REPORT_KEYS = {
    "recurrence_summary": ("customer_type",),
    "revenue_share": ("customer_type",),
    "margin_volatility": ("rank",),
    "top_product_pairs": ("rank",),
    "top_cohorts": ("rank",),
    "top_cohort_curves": ("cohort_key", "period_number"),
    "customer_lifetime_value": ("cohort_key",),
    "warehouse_counts": ("table_name",),
}


def long_form(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports in one table: a row for each report row and column outside its key.

    ``item`` holds the key values joined by ``|``; a value is in ``number`` or
    in ``text``, whichever fits its type.
    """
    parts = []
    for name, report in reports.items():
        keys = REPORT_KEYS[name]
        cells = []
        for field in report.schema:
            if field.name not in keys:
                is_text = isinstance(field.dataType, T.StringType)
                value, none = F.col(field.name), F.lit(None)
                cells.append(
                    F.struct(
                        F.lit(field.name).alias("measure"),
                        (none if is_text else value).cast("double").alias("number"),
                        (value if is_text else none).cast("string").alias("text"),
                    )
                )
        item = F.concat_ws("|", *(F.col(k).cast("string") for k in keys))
        parts.append(report.select(F.lit(name).alias("report"), item.alias("item"), F.inline(F.array(*cells))))
    return reduce(DataFrame.unionByName, parts)


def customer_lifetime_value(retention: DataFrame) -> DataFrame:
    """Per cohort: first-month revenue per customer times summed retention."""
    per = retention.groupBy("cohort_key").agg(
        F.sum("retention_rate").cast("decimal(19,4)").alias("retention_sum"),
        F.max("initial_customers").alias("initial_customers"),
        F.max(F.when(F.col("period_number") == 0, F.col("avg_revenue_per_customer"))).alias("_arpc"),
        F.max(F.when(F.col("period_number") == 0, F.col("order_revenue_per_customer"))).alias(
            "_orpc"
        ),
    )
    # With 18 digits the exact product fits a decimal, so it is rounded once.
    s = F.col("retention_sum").cast("decimal(18,4)")
    return per.select(
        "cohort_key",
        "initial_customers",
        "retention_sum",
        F.round(F.col("_arpc") * s, 4).cast("decimal(19,4)").alias("ltv"),
        F.round(F.col("_orpc") * s, 4).cast("decimal(19,4)").alias("ltv_orders"),
    )
