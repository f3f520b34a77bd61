"""Calendar, price band and category flag rules on hand-picked values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillstar.operators import dimensions as dims


def _dates(spark, *days):
    return spark.createDataFrame([(d,) for d in days], "full_date date")


def test_calendar_columns(spark):
    rows = {
        r["full_date"]: r
        for r in dims.dim_date(
            _dates(
                spark,
                dt.date(2013, 6, 15),
                dt.date(2013, 6, 16),
                dt.date(2011, 1, 1),
                dt.date(2011, 1, 3),
                dt.date(2012, 12, 31),
                dt.date(2013, 6, 30),
                dt.date(2013, 7, 1),
                dt.date(2014, 12, 31),
            )
        ).collect()
    }
    sat = rows[dt.date(2013, 6, 15)]
    assert (sat.date_key, sat.year, sat.quarter, sat.month, sat.month_name) == (20130615, 2013, 2, 6, "June")
    assert sat.is_weekend and sat.day_name == "Saturday" and sat.day_of_week == 6
    assert rows[dt.date(2013, 6, 16)].is_weekend
    assert [rows[dt.date(2011, 1, 1)].week_of_year, rows[dt.date(2011, 1, 3)].week_of_year,
            rows[dt.date(2012, 12, 31)].week_of_year] == [0, 1, 53]
    assert [rows[dt.date(2011, 1, 1)].day_of_week, rows[dt.date(2011, 1, 3)].day_of_week,
            rows[dt.date(2012, 12, 31)].day_of_week] == [6, 1, 1]
    june, july = rows[dt.date(2013, 6, 30)], rows[dt.date(2013, 7, 1)]
    assert (june.fiscal_year, june.fiscal_quarter) == (2013, 4)
    assert (july.fiscal_year, july.fiscal_quarter) == (2014, 1)
    assert rows[dt.date(2014, 12, 31)].date_key == 20141231


def test_quarters_by_month(spark):
    df = _dates(spark, *[dt.date(2020, m, 1) for m in (1, 4, 7, 10)])
    assert [r.quarter for r in dims.dim_date(df).orderBy("full_date").collect()] == [1, 2, 3, 4]


def test_date_spine_pads_whole_years(spark):
    bounds = spark.createDataFrame(
        [(dt.date(2021, 3, 5), dt.date(2022, 7, 1))], "min_order_date date, max_order_date date"
    )
    spine = dims.date_spine(bounds).agg(F.min("full_date"), F.max("full_date"), F.count("*")).first()
    assert spine[0] == dt.date(2020, 1, 1) and spine[1] == dt.date(2023, 12, 31)
    assert spine[2] == (dt.date(2023, 12, 31) - dt.date(2020, 1, 1)).days + 1


def test_empty_bounds_give_empty_spine(spark):
    bounds = spark.createDataFrame([(None, None)], "min_order_date date, max_order_date date")
    assert dims.date_spine(bounds).count() == 0


def test_price_bands_and_flags(spark):
    # made-up products covering band edges and category spellings
    rows = [
        (1, Decimal("99.99"), "Bikes"),
        (2, Decimal("100"), "Accessories"),
        (3, Decimal("999.99"), "bikes "),
        (4, Decimal("1000"), None),
        (5, None, "Components"),
        (6, Decimal("50"), "Bikes"),
        (7, Decimal("500"), "Bikes"),
        (8, Decimal("2000"), "Bikes"),
    ]
    df = spark.createDataFrame(rows, "product_id long, list_price decimal(19,4), category_name string")
    out = {r.product_id: r for r in dims.product_attributes(df).collect()}
    assert [out[i].price_range for i in range(1, 9)] == [
        "Low", "Mid", "Mid", "High", "Low", "Low", "Mid", "High"
    ]
    assert out[1].is_bike and not out[1].is_accessory
    assert out[2].is_accessory and not out[2].is_bike
    assert not out[3].is_bike and not out[3].is_accessory
    assert out[4].category_name == "" and not out[4].is_bike
