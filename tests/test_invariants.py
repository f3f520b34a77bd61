"""Invariants of the warehouse on the samples."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import sample
from tillstar.plans.star import Star
from tillstar.sources.typed_scan import SourceTables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def star(request, spark):
    return Star(SourceTables(spark, sample(request.param)))


def test_loaded_plus_rejected_equals_candidates(star):
    rejected = star.rejected_fact_rows
    lines = rejected.filter("grain = 'line'").count()
    orders = rejected.filter("grain = 'order'").count()
    assert star.fact_sales.count() + lines == star.order_details.count()
    assert star.fact_orders.count() + orders == star.order_headers.count()


def test_margin_revenue_equals_fact_revenue(star):
    pm = star.product_margin.agg(F.sum("total_revenue")).first()[0] or Decimal(0)
    fs = star.fact_sales.agg(F.sum("line_total")).first()[0] or Decimal(0)
    assert pm == fs


def test_quarter_shares_total_one_hundred(star):
    totals = (
        star.customer_recurrence.filter(F.col("revenue_pct").isNotNull())
        .groupBy("year", "quarter")
        .agg(F.sum("revenue_pct").alias("s"))
        .collect()
    )
    assert all(abs(r.s - 100) <= Decimal("0.0002") for r in totals)


def test_retention_is_a_positive_fraction(star):
    bad = star.cohort_retention.filter((F.col("retention_rate") <= 0) | (F.col("retention_rate") > 1))
    assert bad.count() == 0


def test_results_do_not_depend_on_partition_count(spark):
    folder = sample("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            star = Star(SourceTables(spark, folder))
            results.append(
                (
                    sorted(map(tuple, star.fact_orders.collect())),
                    sorted(map(tuple, star.dim_customer.collect()), key=repr),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
