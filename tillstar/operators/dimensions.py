"""Dimension builders: calendar, territory, product and customer.

Surrogate keys are dense, ``1..n`` in natural-key order on a first load, and
come from :func:`tillstar.operators.numbering.sequence_numbers`, which never
funnels a table through one task. Upserts keep stored keys and number new
members after the current maximum.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import calendar as cal
from tillstar.operators.numbering import sequence_numbers

PRICE_BANDS = ((100, "Low"), (1000, "Mid"))  # below 100 Low, below 1000 Mid, else High


def date_spine(bounds: DataFrame, pad_years: int = 1) -> DataFrame:
    """One row per day from 1 January ``pad_years`` before the first order's
    year to 31 December ``pad_years`` after the last order's year."""
    lo = F.make_date(F.year("min_order_date") - pad_years, F.lit(1), F.lit(1))
    hi = F.make_date(F.year("max_order_date") + pad_years, F.lit(12), F.lit(31))
    return bounds.filter(F.col("min_order_date").isNotNull()).select(
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )


def dim_date(spine: DataFrame, fiscal_start_month: int = 7) -> DataFrame:
    """Calendar dimension: keys, parts, English names, weeks and fiscal year."""
    d = F.col("full_date")
    dow = cal.day_of_week(d)
    return spine.select(
        cal.date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_name"),
        cal.week_of_year(d).alias("week_of_year"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        dow.alias("day_of_week"),
        dow.isin(0, 6).alias("is_weekend"),
        cal.fiscal_year(d, fiscal_start_month).alias("fiscal_year"),
        cal.fiscal_quarter(d, fiscal_start_month).alias("fiscal_quarter"),
    )


def assign_keys(df: DataFrame, natural_key: str, key_name: str) -> DataFrame:
    """First load: ``key_name`` = 1..n in ascending ``natural_key``, put first."""
    numbered = sequence_numbers(df, [natural_key], name=key_name)
    return numbered.select(key_name, *df.columns)


class DuplicateKeyError(ValueError):
    """A batch holds the same natural key more than once."""


def check_unique(df: DataFrame, key: str) -> None:
    """Raise :class:`DuplicateKeyError` if ``key`` repeats in ``df``."""
    dup = df.groupBy(key).count().filter(F.col("count") > 1).select(key).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{key} {dup[0][0]} appears more than once in the batch")


def upsert_keyed(prior: DataFrame, batch: DataFrame, natural_key: str, key_name: str) -> DataFrame:
    """Keyed upsert (type 1) of ``batch`` into ``prior``.

    Members in both keep their stored key and take every batch value, NULLs
    included; new members get keys after the stored maximum in natural-key
    order; members only in ``prior`` are unchanged. Repeating the same batch
    changes nothing.
    """
    check_unique(batch, natural_key)
    cols = [c for c in prior.columns]
    stored = prior.select(natural_key, key_name)
    matched = batch.join(stored, natural_key, "left")
    known = matched.filter(F.col(key_name).isNotNull())
    new = matched.filter(F.col(key_name).isNull()).drop(key_name)
    top = prior.agg(F.max(key_name)).scalar()
    fresh = sequence_numbers(new, [natural_key], name=key_name, start=F.coalesce(top, F.lit(0)) + 1)
    kept = prior.join(batch.select(natural_key), natural_key, "left_anti")
    return (
        known.select(*cols)
        .unionByName(fresh.select(*cols))
        .unionByName(kept.select(*cols))
    )


def upsert_columns(
    prior: DataFrame,
    batch: DataFrame,
    natural_key: str,
    key_name: str,
    columns: Sequence[str],
    loaded_at: datetime.datetime,
) -> DataFrame:
    """Upsert that overwrites only ``columns`` of the stored members.

    ``prior`` has ``created_at`` and ``updated_at``. Every stored row stays;
    those with a member in ``batch`` take its ``columns``, NULLs included, and
    the load time as ``updated_at``. New members are added whole, with keys
    after the stored maximum. Repeating a batch changes nothing.
    """
    check_unique(batch, natural_key)
    now = F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz")
    incoming = batch.select(natural_key, F.struct(*columns).alias("incoming"))

    def value(column: str) -> F.Column:
        new = now if column == "updated_at" else F.col("incoming").getField(column)
        return F.when(F.col("incoming").isNotNull(), new).otherwise(F.col(column)).alias(column)

    taken = {*columns, "updated_at"}
    stored = prior.join(incoming, natural_key, "left").select(*(value(c) if c in taken else c for c in prior.columns))
    new = batch.drop(key_name).join(prior.select(natural_key), natural_key, "left_anti")
    top = prior.agg(F.max(key_name)).scalar()
    fresh = sequence_numbers(new, [natural_key], name=key_name, start=F.coalesce(top, F.lit(0)) + 1)
    return stored.unionByName(fresh.withColumns({"created_at": now, "updated_at": now}).select(*prior.columns))


def dim_territory(territories: DataFrame) -> DataFrame:
    """Territory dimension from the territory extract."""
    return assign_keys(territories, "territory_id", "territory_key")


def price_range(list_price: F.Column) -> F.Column:
    """``Low`` below 100, ``Mid`` below 1000, else ``High``; NULL price is 0."""
    p = F.coalesce(list_price, F.lit(0))
    (lo, lo_name), (mid, mid_name) = PRICE_BANDS
    return F.when(p < lo, lo_name).when(p < mid, mid_name).otherwise("High")


def product_attributes(
    products: DataFrame, bike_category: str = "Bikes", accessory_category: str = "Accessories"
) -> DataFrame:
    """Product extract plus price band and exact-match category flags."""
    cat = F.coalesce(F.col("category_name"), F.lit(""))
    return products.select(
        *[c for c in products.columns if c != "category_name"],
        cat.alias("category_name"),
        price_range(F.col("list_price")).alias("price_range"),
        (cat == bike_category).alias("is_bike"),
        (cat == accessory_category).alias("is_accessory"),
    ).select(*products.columns, "price_range", "is_bike", "is_accessory")


def dim_product(products: DataFrame, **flags: str) -> DataFrame:
    """Product dimension: keyed product attributes."""
    return assign_keys(product_attributes(products, **flags), "product_id", "product_key")


def customer_attributes(customers: DataFrame, firsts: DataFrame) -> DataFrame:
    """Customer extract plus first completed order and monthly cohort."""
    d = F.col("first_order_date")
    return customers.join(firsts, "customer_id", "left").select(
        *customers.columns,
        d,
        F.year(d).cast("int").alias("cohort_year"),
        F.month(d).cast("int").alias("cohort_month"),
        cal.month_label(d).alias("cohort_key"),
    )


def dim_customer(customers: DataFrame, firsts: DataFrame) -> DataFrame:
    """Customer dimension on a first load."""
    return assign_keys(customer_attributes(customers, firsts), "customer_id", "customer_key")
