"""Checks of order lines before they are staged, on rows made up for the test."""

from __future__ import annotations

from datetime import datetime

from tests.conftest import sample
from tillstar.plans import jobs
from tillstar.plans.ingest import check_lines


def test_every_line_is_checked_whatever_its_order(spark):
    day = datetime(2024, 1, 1)
    headers = spark.createDataFrame(
        [(1, day, 10, True), (2, day, 10, None)],
        "sales_order_id long, order_date timestamp_ntz, customer_id long, online_order_flag boolean",
    )
    products = spark.createDataFrame([(5, 1.0, 2.0), (6, 1.0, None)], "product_id long, standard_cost double, list_price double")
    lines = [
        (1, 1, 1, 5, 1.0, 0.0),
        (1, 2, 0, 5, -1.0, 0.0),
        (1, 3, 1, 7, 1.0, 0.0),
        (9, 4, 1, 5, 1.0, 0.0),
        (2, 5, 1, 6, 1.0, 0.0),
        (9, 6, -2, 7, 1.0, 0.0),
        (1, 1, 1, 5, 1.0, 0.0),
    ]
    detail = spark.createDataFrame(
        lines,
        "sales_order_id long, sales_order_detail_id long, order_qty int, product_id long, unit_price double, unit_price_discount double",
    )
    found = {row["sales_order_detail_id"]: row["reasons"] for row in check_lines(detail, headers, products).collect()}
    assert found == {
        1: [],
        2: ["order_qty_not_positive", "unit_price_negative"],
        3: ["unknown_product"],
        4: ["missing_order_header"],
        5: ["missing_list_price", "missing_is_online"],
        6: ["missing_order_header", "unknown_product", "order_qty_not_positive"],
    }


def test_counts_of_a_whole_feed(spark):
    rows = {row["table_name"]: row for row in jobs.order_feed_ingest(spark, sample("sf0.01")).collect()}
    assert rows["sales_order_detail"]["rows_quarantined"] == 96
