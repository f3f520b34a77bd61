"""Tables stored as folders, with missing or mistyped columns, and rare values."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import sample
from tillstar.operators import models, reports
from tillstar.operators.aggregates import pair_counts
from tillstar.operators.numbering import sequence_numbers
from tillstar.plans import jobs
from tillstar.schemas import SOURCE_SCHEMAS
from tillstar.sources.typed_scan import read_table


@pytest.fixture()
def folders(spark, workdir):
    """The smallest sample with every table in a folder of two files."""
    for name in SOURCE_SCHEMAS:
        source = os.path.join(sample("sf0.001"), f"{name}.parquet")
        if os.path.exists(source):
            spark.read.parquet(source).repartition(2).write.parquet(f"{workdir}/{name}.parquet")
    return workdir


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job", [jobs.rental_stream_top_films, jobs.daily_order_intake_stream, jobs.order_stream_fact_sales])
def test_streams_read_tables_stored_as_folders(spark, folders, job):
    got = _rows(job(spark, folders))
    assert got and got == _rows(job(spark, sample("sf0.001")))


def test_missing_line_column_gets_its_default(spark, folders):
    lines = spark.read.parquet(f"{folders}/sales_order_detail.parquet").drop("special_offer_id")
    lines.write.parquet(f"{folders}/less/sales_order_detail.parquet")
    out = jobs.apply_line_defaults(spark, f"{folders}/less")
    assert out.count() == lines.select("sales_order_detail_id").distinct().count()
    assert out.where("special_offer_id is null").count() == 0


def test_text_amount_is_reported_as_bad_type(spark, folders):
    header = spark.read.parquet(f"{folders}/sales_order_header.parquet")
    text = header.withColumn("total_due", F.lit("twelve"))  # made-up value that is no amount
    text.write.parquet(f"{folders}/typed/sales_order_header.parquet")
    out = jobs.conform_order_headers(spark, f"{folders}/typed")
    assert out.where(~F.exists("reasons", lambda r: r == "bad_type_total_due")).count() == 0


def test_warehouse_report_counts_all_completed_orders(spark):
    report = jobs.warehouse_sql(spark, sample("sf0.01")).agg(F.sum("orders"), F.sum("revenue")).first()
    header = spark.read.parquet(os.path.join(sample("sf0.01"), "sales_order_header.parquet"))
    latest = header.groupBy("sales_order_id").agg(F.max_by(F.struct("status", "total_due"), "modified_date").alias("h"))
    want = latest.where("h.status = 5").agg(F.count("*"), F.sum("h.total_due")).first()
    assert tuple(report) == tuple(want)


def test_lifetime_value_is_rounded_once(spark):
    row = (1, 5, 0, Decimal("1.4995"), Decimal("1.0001"))
    df = spark.createDataFrame(
        [row], "cohort_key int, initial_customers long, period_number int, retention_rate decimal(8,4), v decimal(19,4)"
    )
    df = df.withColumn("avg_revenue_per_customer", F.col("v")).withColumn("order_revenue_per_customer", F.col("v"))
    out = reports.customer_lifetime_value(df).first()
    assert out["ltv"] == out["ltv_orders"] == Decimal("1.4996")  # 1.49964995


def test_numbering_takes_dates_far_ahead(spark):
    days = [dt.datetime(9999, 12, 31), dt.datetime(2024, 1, 1, 0, 0, 0, 5), None]
    df = spark.createDataFrame([(1, day) for day in days], "c int, day timestamp_ntz")
    out = {row["day"]: row["seq"] for row in sequence_numbers(df, ["day"], ["c"]).collect()}
    assert out == {None: 1, days[1]: 2, days[0]: 3}


def test_repeat_model_without_customers_to_learn_from(spark):
    facts = jobs._star(spark, sample("sf0.001"))
    one = facts.fact_orders.orderBy("sales_order_id").limit(1)
    out = models.repeat_customer_model(one, facts.fact_sales).collect()
    assert len(out) <= 1 and all(row["repeat_probability"] is None for row in out)


def test_values_at_the_edge_of_a_type_are_no_missing_column(spark, folders):
    path = f"{folders}/sales_order_header.parquet"
    edge = spark.read.parquet(path).limit(3).withColumn("status", F.lit(-32768).cast("short"))
    edge.write.mode("append").parquet(path)
    assert read_table(spark, folders, "sales_order_header").where("status = -32768").count() == 3


def test_pairs_of_large_orders_are_split_and_whole(spark):
    items = spark.range(60).selectExpr("1L as sales_order_id", "id as product_key").unionAll(
        spark.range(0, 60, 7).selectExpr("2L as sales_order_id", "id as product_key")
    )
    got = {(r[0], r[1]): r[2] for r in pair_counts(items, block_size=8).collect()}
    want = {(a, b): 1 + (a % 7 == 0 and b % 7 == 0) for a in range(60) for b in range(a + 1, 60)}
    assert got == want
