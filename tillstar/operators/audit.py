"""Checks stored warehouse tables against their declared schema.

A database refuses rows that break its constraints; Parquet tables don't, so
this job counts them afterwards. Each table is read once for the rules on
single rows; keys are counted before they are compared, so a key that is on
many rows costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns that may be NULL in every table, and in the dimensions.
OPTIONAL = {
    "first_name", "last_name", "full_name", "region_group", "country_code", "first_order_date", "color", "size",
    "list_price", "price_range", "customer_order_number", "months_since_first", "gross_margin_pct", "support",
}
OPTIONAL_IN_DIMENSIONS = ("territory_", "cohort_", "subcategory_", "category_")
OPTIONAL_IN_TABLE = {("dim_product", "standard_cost")}

# Declared text lengths in characters.
MAX_CHARS = {
    "account_number": 10, "country_code": 3, "cohort_key": 7, "size": 5, "color": 15, "price_range": 20,
    "product_number": 25, "full_name": 101,
}
OTHER_MAX_CHARS = 50

UNIQUE = (("dim_customer", "customer_id"), ("dim_product", "product_id"), ("fact_orders", "sales_order_id"))

# Table, column and the dimension key it refers to.
REFERENCES = (
    ("fact_orders", "customer_key", "dim_customer", "customer_key"),
    ("fact_sales", "customer_key", "dim_customer", "customer_key"),
    ("fact_sales", "product_key", "dim_product", "product_key"),
    ("market_basket", "product_key_a", "dim_product", "product_key"),
    ("market_basket", "product_key_b", "dim_product", "product_key"),
)


def _may_be_null(table: str, column: str) -> bool:
    return (
        column in OPTIONAL
        or (table, column) in OPTIONAL_IN_TABLE
        or (table.startswith("dim_") and column.startswith(OPTIONAL_IN_DIMENSIONS))
    )


def _row_rules(table: str, df: DataFrame) -> list[tuple[str, str, Column]]:
    rules = []
    for field in df.schema:
        value = F.col(field.name)
        if not _may_be_null(table, field.name):
            rules.append((field.name, "missing", value.isNull()))
        if isinstance(field.dataType, T.StringType):
            rules.append((field.name, "too_long", F.length(value) > MAX_CHARS.get(field.name, OTHER_MAX_CHARS)))
    if table == "market_basket":
        rules.append(("product_key_a", "unordered", F.col("product_key_a") >= F.col("product_key_b")))
    return rules


def _broken_rows(table: str, df: DataFrame) -> DataFrame:
    rules = _row_rules(table, df)
    counts = df.agg(*(F.count_if(broken).alias(f"rule_{i}") for i, (_, _, broken) in enumerate(rules)))
    found = F.array(
        *(
            F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"rule_{i}").alias("bad_rows"))
            for i, (column, rule, _) in enumerate(rules)
        )
    )
    return counts.select(F.lit(table).alias("table_name"), F.inline(found))


def _finding(table: str, column: str, rule: str, keys: DataFrame) -> DataFrame:
    """Total of ``rows`` over the keys that break a rule."""
    return keys.agg(F.sum("rows").alias("bad_rows")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), "bad_rows"
    )


def _key_counts(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("key")).agg(F.count("*").alias("rows"))


def warehouse_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, rule, bad_rows`` for each rule that rows break.

    Rules: ``missing`` (NULL in a required column), ``too_long`` texts,
    ``duplicate`` natural keys (every row that shares one), ``orphan``
    references without a dimension row, and ``unordered`` product pairs.
    """
    audited = ("dim_product", "dim_customer", "fact_orders", "fact_sales", "market_basket")
    found = [_broken_rows(name, tables[name]) for name in audited]
    for name, column in UNIQUE:
        found.append(_finding(name, column, "duplicate", _key_counts(tables[name], column).where("rows > 1")))
    for name, column, dimension, key in REFERENCES:
        known = tables[dimension].select(F.col(key).alias("key"))
        found.append(_finding(name, column, "orphan", _key_counts(tables[name], column).join(known, "key", "left_anti")))
    return reduce(DataFrame.unionByName, found).where("bad_rows > 0")
