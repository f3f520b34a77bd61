"""Approximate aggregates for fast, bounded-memory reports.

Both use mergeable sketches (HyperLogLog for distinct counts, the
Greenwald-Khanna summary for percentiles), so partial results are combined
map-side and a hot group never needs its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_cohort_active_customers(
    fact_orders: DataFrame, dim_customer: DataFrame, log_buckets: int = 14
) -> DataFrame:
    """Estimated active customers per cohort and month offset, with retention.

    The sketches keep small sets whole, so small groups are counted exactly;
    large ones have a standard error below 1% with ``2 ** log_buckets`` buckets.
    """
    cohorts = dim_customer.filter(F.col("cohort_key").isNotNull()).select(
        "customer_key", "cohort_key"
    )
    sizes = cohorts.groupBy("cohort_key").agg(F.count(F.lit(1)).alias("_initial"))
    active = (
        fact_orders.filter(F.col("months_since_first").isNotNull())
        .select("customer_key", F.col("months_since_first").alias("period_number"))
        .join(cohorts, "customer_key")
        .groupBy("cohort_key", "period_number")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", log_buckets)).cast("double").alias("approx_customer_count"))
    )
    return active.join(sizes, "cohort_key").select(
        "cohort_key",
        F.col("period_number").cast("int").alias("period_number"),
        "approx_customer_count",
        (F.col("approx_customer_count") / F.col("_initial")).alias("approx_retention_rate"),
    )


def approx_margin_percentiles(fact_sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per product: exact line count and approximate p50 and p90 margin %."""
    q = F.percentile_approx("gross_margin_pct", [0.5, 0.9], accuracy)
    return (
        fact_sales.groupBy("product_key")
        .agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q"))
        .select(
            "product_key",
            "line_count",
            F.col("_q")[0].cast("decimal(19,4)").alias("p50"),
            F.col("_q")[1].cast("decimal(19,4)").alias("p90"),
        )
    )
