"""Jobs over tables of an earlier load, and the fiscal summary."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.conftest import sample
from tillstar.operators import audit, dimensions
from tillstar.plans import jobs, warehouse
from tillstar.sources.stored_tables import stored_tables

SMALL = "sf0.001"


def test_audit_counts_each_broken_rule(spark):
    tables = {
        "dim_product": spark.createDataFrame(
            [(1, 7, "x" * 26, None), (2, 7, None, Decimal(1))],
            "product_key long, product_id long, product_number string, standard_cost decimal(19,4)",
        ),
        "dim_customer": spark.createDataFrame(
            [(1, 1, "12345678901", None), (2, None, "1234567890", 3)],
            "customer_key long, customer_id long, account_number string, territory_id long",
        ),
        "fact_orders": spark.createDataFrame([(5, 1), (5, 9), (5, None)], "sales_order_id long, customer_key long"),
        "fact_sales": spark.createDataFrame([(1, 3), (1, 3)], "customer_key long, product_key long"),
        "market_basket": spark.createDataFrame(
            [(1, 2, None), (2, 1, 1.0), (2, 2, 1.0)], "product_key_a long, product_key_b long, support double"
        ),
    }
    got = {tuple(r) for r in audit.warehouse_audit(tables).collect()}
    assert got == {
        ("dim_product", "product_number", "too_long", 1),
        ("dim_product", "product_number", "missing", 1),
        ("dim_product", "product_id", "duplicate", 2),
        ("dim_customer", "customer_id", "missing", 1),
        ("dim_customer", "account_number", "too_long", 1),
        ("fact_orders", "sales_order_id", "duplicate", 3),
        ("fact_orders", "customer_key", "missing", 1),
        ("fact_orders", "customer_key", "orphan", 1),
        ("fact_sales", "product_key", "orphan", 2),
        ("market_basket", "product_key_a", "unordered", 2),
    }


def test_partial_upsert_leaves_the_other_columns_alone(spark):
    old, now = dt.datetime(2020, 1, 1), dt.datetime(2025, 1, 1)
    schema = "product_key long, product_id long, name string, price double, created_at timestamp_ntz, updated_at timestamp_ntz"
    prior = spark.createDataFrame([(4, 10, "old", 1.0, old, old), (9, 11, "gone", 2.0, old, old)], schema)
    batch = spark.createDataFrame([(10, "new", None), (30, "c", 3.0), (20, "b", 2.0)], "product_id long, name string, price double")
    want = [
        (4, 10, "old", None, old, now),
        (9, 11, "gone", 2.0, old, old),
        (10, 20, "b", 2.0, now, now),
        (11, 30, "c", 3.0, now, now),
    ]

    def load(stored, rows):
        return dimensions.upsert_columns(stored, rows, "product_id", "product_key", ["price"], now)

    once = load(prior, batch)
    assert sorted(map(tuple, once.collect())) == want
    assert sorted(map(tuple, load(once, batch).collect())) == want
    assert sorted(map(tuple, load(prior, batch.limit(0)).collect())) == sorted(map(tuple, prior.collect()))


def test_stored_reports_in_long_form_hold_the_same_values(spark):
    long = defaultdict(dict)
    for r in jobs.warehouse_reports_stored(spark, sample(SMALL)).collect():
        assert r.measure not in long[r.report, r.item]
        long[r.report, r.item][r.measure] = r.text if r.number is None else r.number
    tables = stored_tables(spark, sample(SMALL))
    reports = warehouse.reports_over(tables)
    assert {name for name, _ in long} == set(reports)
    known = {r.product_key for r in tables["dim_product"].collect()}
    pairs = [r for r in tables["market_basket"].collect() if {r.product_key_a, r.product_key_b} <= known]
    pairs.sort(key=lambda r: (-r.co_occurrences, r.product_key_a, r.product_key_b))
    for rank, r in enumerate(pairs[:10], 1):
        row = long["top_product_pairs", str(rank)]
        assert (row["product_key_a"], row["product_key_b"], row["co_occurrences"]) == (r.product_key_a, r.product_key_b, r.co_occurrences)
    assert long["warehouse_counts", "market_basket"]["row_count"] == tables["market_basket"].count()
    curve = reports["top_cohort_curves"].first()
    assert long["top_cohort_curves", f"{curve.cohort_key}|{curve.period_number}"]["band"] == curve.band


def test_fiscal_summary_equals_sums_over_the_fact(spark):
    facts = jobs.fact_sales(spark, sample(SMALL)).collect()
    dates = {r.date_key: (r.fiscal_year, r.fiscal_quarter) for r in jobs.dim_date(spark, sample(SMALL)).collect()}
    regions = {r.territory_key: r.region_group for r in jobs.dim_territory(spark, sample(SMALL)).collect()}
    categories = {r.product_key: r.category_name for r in jobs.dim_product(spark, sample(SMALL)).collect()}
    orders, qty, revenue, margin = defaultdict(set), Counter(), Counter(), Counter()
    for f in facts:
        for region in (regions[f.territory_key], None):
            for category in (categories[f.product_key], None):
                key = (*dates[f.date_key], region, category)
                orders[key].add(f.sales_order_id)
                qty[key] += f.order_qty
                revenue[key] += f.line_total
                margin[key] += f.gross_margin
    got = jobs.fiscal_sales_summary(spark, sample(SMALL)).collect()
    assert len(got) == len(orders)
    for r in got:
        key = (r.fiscal_year, r.fiscal_quarter, r.region_group, r.category_name)
        assert (r.orders, r.order_qty, r.revenue, r.margin) == (len(orders[key]), qty[key], revenue[key], margin[key])
        assert r.margin_pct == pytest.approx(float(100 * margin[key] / revenue[key]) if revenue[key] > 0 else 0)
        before = revenue.get((key[0] - 1, *key[1:]), 0)
        assert r.growth_pct == (pytest.approx(float(100 * (revenue[key] - before) / before)) if before > 0 else None)
