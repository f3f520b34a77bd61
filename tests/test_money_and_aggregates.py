"""Exact amounts, rounding rules and aggregate semantics on built rows."""

from __future__ import annotations

import datetime as dt
import decimal
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillstar.functions.exact import round_quotient
from tillstar.operators import aggregates as agg
from tillstar.operators import facts, quality, reports
from tillstar.schemas import FACT_ORDERS_SCHEMA, FACT_SALES_SCHEMA

D = Decimal
LINE = (
    "sales_order_id long, sales_order_detail_id long, order_date timestamp_ntz, customer_key long, "
    "product_key long, territory_key long, order_qty int, unit_price decimal(19,4), "
    "unit_price_discount decimal(19,4), standard_cost decimal(19,4), is_online boolean, reason string"
)


def _lines(spark, *rows):
    full = [
        (i + 1, i + 1, dt.datetime(2011, 5, 31), 1, 1, 1, q, D(p), D(d), D(c), None, None)
        for i, (q, p, d, c) in enumerate(rows)
    ]
    return facts.fact_sales(spark.createDataFrame(full, LINE))


def test_line_amounts_and_percentage(spark):
    out = _lines(
        spark,
        (1, "3578.27", "0", "2171.29"),
        (1, "200", "0", "199.9975"),
        (1, "0.0099", "0.995", "0"),
        (1, "1", "0", "200"),
        (2, "10", "1", "3"),
    ).orderBy("sales_order_detail_id").collect()
    assert (out[0].line_total, out[0].cost_total, out[0].gross_margin) == (
        D("3578.2700"), D("2171.2900"), D("1406.9800"))
    assert out[0].date_key == 20110531
    # 0.00125 exactly: half to even keeps 0.0012
    assert out[1].gross_margin_pct == D("0.0012")
    # 0.00004950 rounds to 0.0000, not 0.0001
    assert out[2].line_total == D("0.0000")
    assert out[3].gross_margin_pct == D("-19900.0000")
    assert out[4].line_total == D("0") and out[4].gross_margin < 0 and out[4].gross_margin_pct == 0
    assert out[0].is_online is False


def test_product_margin_rounds_half_up(spark):
    sales = _lines(spark, (1, "200", "0", "199.9975"))
    pm = agg.product_margin(sales).first()
    assert pm.margin_pct == D("0.0013")
    assert (pm.year, pm.month, pm.total_qty) == (2011, 5, 1)


def test_line_defaults_total_six_places(spark):
    # made-up line with the smallest price and a near-full discount
    df = spark.createDataFrame(
        [(1, 1, 1, 7, D("0.0099"), D("0.995"))],
        "sales_order_id long, sales_order_detail_id long, order_qty smallint, product_id long, "
        "unit_price decimal(19,4), unit_price_discount decimal(19,4)",
    )
    out = quality.apply_line_defaults(df, dt.datetime(2024, 1, 1)).first()
    assert out.line_total == D("0.000050")
    assert out.special_offer_id == 1 and out.modified_date == dt.datetime(2024, 1, 1)


def test_recompute_margin_keeps_supplied_value_without_revenue(spark):
    df = spark.createDataFrame(
        [(1, D("200"), D("0.0025"), None), (2, D("0"), D("-5"), D("7.5")), (3, D("0"), D("-5"), None)],
        "sales_order_detail_id long, line_total decimal(19,4), gross_margin decimal(19,4), "
        "gross_margin_pct decimal(19,4)",
    )
    out = {r[0]: r[1] for r in quality.recompute_margin_pct(df).collect()}
    assert out == {1: D("0.0012"), 2: D("7.5000"), 3: None}


def _sales(spark, rows):
    """rows: (order, detail, product_key, date_key, line_total, gross_margin)."""
    full = []
    for o, d, p, k, total, margin in rows:
        full.append((o, d, k, 1, p, 1, 1, D(0), D(0), D(0), D(total), D(0), D(margin), D(0), False))
    return spark.createDataFrame(full, FACT_SALES_SCHEMA)


def _orders(spark, rows):
    """rows: (order, customer_key, date_key, total_due, months_since_first, number)."""
    full = [
        (o, k, c, 1, D(0), D(0), D(0), D(t), 1, n, n == 1, n > 1, m)
        for o, c, k, t, m, n in rows
    ]
    return spark.createDataFrame(full, FACT_ORDERS_SCHEMA)


def test_market_basket_counts_orders_once(spark):
    sales = _sales(spark, [(1, 1, 10, 20110101, "1", "0"), (1, 2, 10, 20110101, "1", "0"),
                           (1, 3, 20, 20110101, "1", "0"), (2, 4, 10, 20110101, "1", "0")])
    out = agg.market_basket(sales).collect()
    assert [(r.product_key_a, r.product_key_b, r.co_occurrences, r.support) for r in out] == [
        (10, 20, 1, D("0.500000"))
    ]


def test_top_pairs_break_ties_by_keys(spark):
    pairs = spark.createDataFrame(
        [(i, i + 100, 5, D("0.1")) for i in range(11, 0, -1)],
        "product_key_a long, product_key_b long, co_occurrences long, support decimal(8,6)",
    )
    products = spark.createDataFrame(
        [(i, f"p{i}", "c") for i in range(1, 200)], "product_key long, product_name string, category_name string"
    )
    out = reports.top_product_pairs(pairs, products).collect()
    assert [r.product_key_a for r in out] == list(range(1, 11))
    assert [r.rank for r in out] == list(range(1, 11))


def _customers(spark, rows):
    """rows: (customer_key, cohort_key)."""
    return spark.createDataFrame(
        [(k, c, int(c[:4]) if c else None, int(c[5:]) if c else None) for k, c in rows],
        "customer_key long, cohort_key string, cohort_year int, cohort_month int",
    )


def test_cohort_revenue_counts_order_per_line(spark):
    orders = _orders(spark, [(1, 1, 20110105, "100", 0, 1)])
    sales = _sales(spark, [(1, 1, 7, 20110105, "10", "2"), (1, 2, 8, 20110105, "10", "3"),
                           (1, 3, 9, 20110105, "10", "-1")])
    out = agg.cohort_retention(orders, sales, _customers(spark, [(1, "2011-01")])).first()
    assert out.total_revenue == D("300") and out.order_revenue == D("100")
    assert out.total_margin == D("4") and out.retention_rate == D("1.0000")
    assert out.active_period_key == "2011-01"


def test_cohort_without_period_zero(spark):
    # customer 1 acquired in January by an order that never reached the facts
    orders = _orders(spark, [(5, 1, 20110310, "50", 2, 1)])
    customers = _customers(spark, [(1, "2011-01"), (2, "2011-01")])
    out = agg.cohort_retention(orders, _sales(spark, []), customers).collect()
    assert [(r.period_number, r.customer_count, r.initial_customers, r.retention_rate) for r in out] == [
        (2, 1, 2, D("0.5000"))
    ]
    assert out[0].total_margin is None and out[0].total_revenue == D("50")


def test_recurrence_labels_and_shares(spark):
    # quarter 1: one one-time customer (100); quarter 2: one-time 100, recurring 3 orders of 100
    orders = _orders(
        spark,
        [(1, 1, 20110110, "100", 0, 1), (2, 2, 20110410, "100", 0, 1),
         (3, 3, 20110410, "100", 0, 1), (4, 3, 20110510, "100", 1, 2), (5, 3, 20110610, "100", 2, 3)],
    )
    rec = agg.customer_recurrence(orders)
    q2 = {r.customer_type: r for r in rec.filter("quarter = 2").collect()}
    assert q2["Recurring"].order_count == 1 and q2["Recurring"].actual_order_count == 3
    summary = {r.customer_type: r for r in reports.recurrence_summary(rec).collect()}
    assert summary["One-Time"].revenue_pct == pytest.approx(62.5)
    assert summary["Recurring"].revenue_pct == pytest.approx(75.0)
    share = {r.customer_type: r.share_pct for r in reports.revenue_share(reports.recurrence_summary(rec)).collect()}
    assert share["One-Time"] == pytest.approx(40.0) and share["Recurring"] == pytest.approx(60.0)


def test_margin_volatility_sample_deviation(spark):
    pm = spark.createDataFrame(
        [(1, 2011, 1, D("10")), (1, 2011, 2, D("20")), (2, 2011, 1, D("5"))],
        "product_key long, year int, month int, margin_pct decimal(19,4)",
    ).withColumn("total_revenue", F.lit(D("1")).cast("decimal(19,4)"))
    products = spark.createDataFrame(
        [(1, "a", "c", "s", "Low"), (2, "b", "c", "s", "Low")],
        "product_key long, product_name string, category_name string, subcategory_name string, price_range string",
    )
    out = reports.margin_volatility(pm, products).collect()
    assert len(out) == 1 and out[0].product_key == 1
    assert out[0].stddev_margin == pytest.approx(7.07) and out[0].avg_margin_pct == D("15.00")


def test_conform_flags_bad_types_and_lengths(spark):
    from tillstar.schemas import HEADER_REQUIRED, HEADER_TEXT_LIMITS, SOURCE_SCHEMAS

    # made-up header rows delivered as text: one clean, one with broken values
    cols = ["sales_order_id", *HEADER_REQUIRED, "account_number", "comment"]
    good = ["1", "1", "2023-01-01 00:00:00", "2023-01-10 00:00:00", "5", "true", "7",
            "10.5", "1", "1", "12.5", "2023-01-02 00:00:00", "AC1", None]
    bad = ["2", "x", None, "2023-01-10 00:00:00", "5", "true", "7",
           "ten", "1", "1", "12.5", "2023-01-02 00:00:00", "A" * 16, "c" * 129]
    df = spark.createDataFrame([good, bad], ", ".join(f"{c} string" for c in cols))
    out = {
        r.sales_order_id: r
        for r in quality.conform_order_headers(
            df, SOURCE_SCHEMAS["sales_order_header"], HEADER_REQUIRED, HEADER_TEXT_LIMITS
        ).collect()
    }
    assert out["1"].is_valid and out["1"].reasons == []
    assert out["2"].reasons == [
        "missing_order_date",
        "too_long_account_number",
        "too_long_comment",
        "bad_type_revision_number",
        "bad_type_sub_total",
    ]


def test_rounded_quotients_are_exact_and_use_their_operands_rarely(spark):
    big = 10**24
    pairs = [(n, d) for n in (-7, -5, -3, -1, 0, 1, 3, 5, 7, big + 1, 3 * big - 1) for d in (-2, 2, 3, 10, 2 * big)]
    rows = spark.createDataFrame([(Decimal(n), Decimal(d)) for n, d in pairs], "upper decimal(38,0), lower decimal(38,0)")
    up, even = (round_quotient(F.col("upper"), F.col("lower"), half_even) for half_even in (False, True))
    with decimal.localcontext(prec=80):
        for row in rows.select("upper", "lower", up.alias("up"), even.alias("even")).collect():
            exact = row["upper"] / row["lower"]
            assert row["up"] == exact.quantize(Decimal(1), decimal.ROUND_HALF_UP)
            assert row["even"] == exact.quantize(Decimal(1), decimal.ROUND_HALF_EVEN)
    # Each use is computed anew, and the operands are long expressions themselves.
    assert str(even).count("upper") <= 3 and str(even).count("lower") <= 8
