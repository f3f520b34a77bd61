"""Aggregate tables computed from the facts.

All ratios go through :func:`tillstar.functions.exact.ratio`, so rounding is
exact. Year, month and quarter come straight from the ``yyyymmdd`` date key,
which saves a join with the calendar on the largest table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.exact import ratio


def _year(date_key: F.Column) -> F.Column:
    return F.floor(date_key / 10000).cast("int")


def _month(date_key: F.Column) -> F.Column:
    return F.pmod(F.floor(date_key / 100), F.lit(100)).cast("int")


def baskets(fact_sales: DataFrame) -> DataFrame:
    """Distinct ``(sales_order_id, product_key)`` pairs of the sales fact."""
    return fact_sales.select("sales_order_id", "product_key").distinct()


def basket_count(fact_sales: DataFrame) -> F.Column:
    """Scalar: the number of distinct orders in the sales fact."""
    return fact_sales.select("sales_order_id").distinct().agg(F.count(F.lit(1))).scalar()


def pair_counts(items: DataFrame, block_size: int = 1000) -> DataFrame:
    """``product_key_a < product_key_b`` with the number of orders holding both.

    The products of an order are dealt into blocks of about ``block_size``,
    and each two blocks of an order meet on their own, so the pairs of a very
    large order spread over many tasks. An order of usual size is one block.
    The pair counts are combined map-side before the shuffle on the pair.
    """
    in_order = F.count(F.lit(1)).over(Window.partitionBy("sales_order_id"))
    dealt = items.select(
        "sales_order_id", "product_key", F.ceil(in_order / block_size).cast("int").alias("blocks")
    ).withColumn("block", F.pmod(F.xxhash64("product_key"), F.col("blocks")).cast("int"))
    # Block i meets the blocks j >= i; within one block each pair counts once.
    one = dealt.select(
        "sales_order_id",
        F.col("block").alias("i"),
        F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"),
        F.col("product_key").alias("x"),
    )
    two = dealt.select(
        "sales_order_id",
        F.explode(F.sequence(F.lit(0), "block")).alias("i"),
        F.col("block").alias("j"),
        F.col("product_key").alias("y"),
    )
    pairs = one.join(two, ["sales_order_id", "i", "j"]).filter((F.col("i") < F.col("j")) | (F.col("x") < F.col("y")))
    return pairs.groupBy(
        F.least("x", "y").alias("product_key_a"), F.greatest("x", "y").alias("product_key_b")
    ).agg(F.count(F.lit(1)).alias("co_occurrences"))


def market_basket(fact_sales: DataFrame) -> DataFrame:
    """Every co-bought product pair with its order count and support."""
    return with_support(pair_counts(baskets(fact_sales)), basket_count(fact_sales))


def with_support(pairs: DataFrame, n: F.Column) -> DataFrame:
    """Pair counts with their share of ``n`` orders."""
    return pairs.select(
        "product_key_a",
        "product_key_b",
        "co_occurrences",
        ratio(F.col("co_occurrences"), n, places=6, scale=0, result_type="decimal(8,6)").alias(
            "support"
        ),
    )


def product_margin(fact_sales: DataFrame) -> DataFrame:
    """Per product and calendar month: quantity, revenue, cost, margin, margin %."""
    dk = F.col("date_key")
    sums = fact_sales.groupBy("product_key", _year(dk).alias("year"), _month(dk).alias("month")).agg(
        F.sum("order_qty").cast("bigint").alias("total_qty"),
        F.sum("line_total").alias("_rev"),
        F.sum("cost_total").alias("_cost"),
        F.sum("gross_margin").alias("_margin"),
    )
    pct = F.when(
        F.col("_rev") > 0, ratio(F.col("_margin"), F.col("_rev"), places=4, factor=100)
    ).otherwise(F.lit(0))
    return sums.select(
        "product_key",
        "year",
        "month",
        "total_qty",
        F.col("_rev").cast("decimal(19,4)").alias("total_revenue"),
        F.col("_cost").cast("decimal(19,4)").alias("total_cost"),
        F.col("_margin").cast("decimal(19,4)").alias("total_margin"),
        pct.cast("decimal(19,4)").alias("margin_pct"),
    )


def cohort_sizes(dim_customer: DataFrame) -> DataFrame:
    """Customers per monthly acquisition cohort, counted in the dimension."""
    return (
        dim_customer.filter(F.col("cohort_key").isNotNull())
        .groupBy("cohort_key")
        .agg(
            F.first("cohort_year").alias("cohort_year"),
            F.first("cohort_month").alias("cohort_month"),
            F.count(F.lit(1)).alias("initial_customers"),
        )
    )


def cohort_retention(
    fact_orders: DataFrame, fact_sales: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Per cohort and months since first order: activity, retention, revenue.

    ``total_revenue`` counts each order's ``total_due`` once per stored line
    (at least once), the figure the warehouse has always reported;
    ``order_revenue`` counts each order once.
    """
    per_order = fact_sales.groupBy("sales_order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("gross_margin").alias("_margin")
    )
    cohorts = dim_customer.filter(F.col("cohort_key").isNotNull()).select(
        "customer_key", "cohort_key", "cohort_year", "cohort_month"
    )
    orders = (
        fact_orders.filter(F.col("months_since_first").isNotNull())
        .select("sales_order_id", "customer_key", "date_key", "total_due", "months_since_first")
        .join(cohorts, "customer_key")
        .join(per_order, "sales_order_id", "left")
    )
    dk = F.col("date_key")
    label = F.format_string("%04d-%02d", _year(dk), _month(dk))
    weight = F.greatest(F.coalesce(F.col("_lines"), F.lit(1)), F.lit(1)).cast("decimal(20,0)")
    grouped = orders.groupBy("cohort_key", F.col("months_since_first").alias("period_number")).agg(
        F.first("cohort_year").alias("cohort_year"),
        F.first("cohort_month").alias("cohort_month"),
        F.min(label).alias("active_period_key"),
        F.count_distinct("customer_key").alias("customer_count"),
        F.sum(F.col("total_due") * weight).alias("_rev"),
        F.sum("_margin").alias("_margin"),
        F.sum("total_due").alias("_orev"),
    )
    sizes = cohort_sizes(dim_customer).select("cohort_key", "initial_customers")
    c = F.col("customer_count")
    return grouped.join(sizes, "cohort_key", "left").select(
        "cohort_key",
        "cohort_year",
        "cohort_month",
        F.col("period_number").cast("int").alias("period_number"),
        "active_period_key",
        "customer_count",
        "initial_customers",
        ratio(c, F.col("initial_customers"), places=4, scale=0, result_type="decimal(8,4)").alias(
            "retention_rate"
        ),
        F.col("_rev").cast("decimal(19,4)").alias("total_revenue"),
        F.col("_margin").cast("decimal(19,4)").alias("total_margin"),
        ratio(F.col("_rev"), c, places=4, result_type="decimal(19,4)").alias(
            "avg_revenue_per_customer"
        ),
        F.col("_orev").cast("decimal(19,4)").alias("order_revenue"),
        ratio(F.col("_orev"), c, places=4, result_type="decimal(19,4)").alias(
            "order_revenue_per_customer"
        ),
    )


def customer_recurrence(fact_orders: DataFrame) -> DataFrame:
    """Per calendar quarter: one-time versus recurring customers and revenue.

    A customer is ``Recurring`` in a quarter with more than one order there.
    ``order_count`` counts customer-quarters (equal to ``customer_count``, as
    the warehouse has always stored it); ``actual_order_count`` counts orders.
    """
    dk = F.col("date_key")
    quarter = (F.floor((_month(dk) - 1) / 3) + 1).cast("int")
    per_cust = fact_orders.groupBy("customer_key", _year(dk).alias("year"), quarter.alias("quarter")).agg(
        F.count_distinct("sales_order_id").alias("_n"), F.sum("total_due").alias("_r")
    )
    label = F.when(F.col("_n") > 1, "Recurring").otherwise("One-Time")
    per_type = per_cust.groupBy("year", "quarter", label.alias("customer_type")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("_n").cast("bigint").alias("actual_order_count"),
        F.sum("_r").alias("_rev"),
    )
    # At most two rows per quarter reach this window.
    q_total = F.sum("_rev").over(Window.partitionBy("year", "quarter"))
    return per_type.select(
        "year",
        "quarter",
        "customer_type",
        "customer_count",
        "order_count",
        "actual_order_count",
        F.col("_rev").cast("decimal(19,4)").alias("total_revenue"),
        ratio(F.col("_rev"), q_total, places=4, factor=100, result_type="decimal(8,4)").alias(
            "revenue_pct"
        ),
    )
