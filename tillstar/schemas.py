"""Declared schemas of the raw source tables.

Each table is read under exactly these column names and types; a file that
lacks a column or stores one in a type that cannot be read losslessly as the
declared one is rejected by :func:`tillstar.sources.typed_scan.read_table`.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    # Order entry.
    "sales_territory": _struct(
        ("territory_id", T.LongType()),
        ("name", T.StringType()),
        ("country_region_code", T.StringType()),
        ("group", T.StringType()),
        ("sales_ytd", MONEY),
        ("sales_last_year", MONEY),
        ("modified_date", TS),
    ),
    "product_subcategory": _struct(
        ("product_subcategory_id", T.LongType()),
        ("product_category_id", T.LongType()),
        ("name", T.StringType()),
        ("category_name", T.StringType()),
        ("modified_date", TS),
    ),
    "product": _struct(
        ("product_id", T.LongType()),
        ("name", T.StringType()),
        ("product_number", T.StringType()),
        ("make_flag", T.BooleanType()),
        ("finished_goods_flag", T.BooleanType()),
        ("color", T.StringType()),
        ("safety_stock_level", T.ShortType()),
        ("reorder_point", T.ShortType()),
        ("standard_cost", MONEY),
        ("list_price", MONEY),
        ("size", T.StringType()),
        ("size_unit_measure_code", T.StringType()),
        ("weight", T.DecimalType(8, 2)),
        ("days_to_manufacture", T.IntegerType()),
        ("product_subcategory_id", T.LongType()),
        ("sell_start_date", TS),
        ("sell_end_date", TS),
        ("discontinued_date", TS),
        ("modified_date", TS),
    ),
    "person": _struct(
        ("business_entity_id", T.LongType()),
        ("person_type", T.StringType()),
        ("first_name", T.StringType()),
        ("middle_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email_promotion", T.IntegerType()),
        ("modified_date", TS),
    ),
    "sales_customer": _struct(
        ("customer_id", T.LongType()),
        ("person_id", T.LongType()),
        ("store_id", T.LongType()),
        ("territory_id", T.LongType()),
        ("account_number", T.StringType()),
        ("modified_date", TS),
    ),
    "sales_order_header": _struct(
        ("sales_order_id", T.LongType()),
        ("revision_number", T.ShortType()),
        ("order_date", TS),
        ("due_date", TS),
        ("ship_date", TS),
        ("status", T.ShortType()),
        ("online_order_flag", T.BooleanType()),
        ("purchase_order_number", T.StringType()),
        ("account_number", T.StringType()),
        ("customer_id", T.LongType()),
        ("sales_person_id", T.IntegerType()),
        ("territory_id", T.LongType()),
        ("bill_to_address_id", T.IntegerType()),
        ("ship_to_address_id", T.IntegerType()),
        ("sub_total", MONEY),
        ("tax_amt", MONEY),
        ("freight", MONEY),
        ("total_due", MONEY),
        ("comment", T.StringType()),
        ("modified_date", TS),
    ),
    "sales_order_detail": _struct(
        ("sales_order_id", T.LongType()),
        ("sales_order_detail_id", T.LongType()),
        ("carrier_tracking_number", T.StringType()),
        ("order_qty", T.ShortType()),
        ("product_id", T.LongType()),
        ("special_offer_id", T.IntegerType()),
        ("unit_price", MONEY),
        ("unit_price_discount", MONEY),
        ("modified_date", TS),
    ),
    # Film rental.
    "film": _struct(
        ("film_id", T.LongType()),
        ("title", T.StringType()),
        ("description", T.StringType()),
        ("release_year", T.IntegerType()),
        ("language_id", T.ShortType()),
        ("original_language_id", T.ShortType()),
        ("rental_duration", T.ShortType()),
        ("rental_rate", T.DecimalType(4, 2)),
        ("length", T.ShortType()),
        ("replacement_cost", T.DecimalType(5, 2)),
        ("rating", T.StringType()),
        ("special_features", T.StringType()),
        ("last_update", TS),
    ),
    "film_category": _struct(
        ("film_id", T.LongType()),
        ("category_id", T.LongType()),
        ("category_name", T.StringType()),
        ("last_update", TS),
    ),
    "renter": _struct(
        ("customer_id", T.LongType()),
        ("store_id", T.ShortType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("address_id", T.IntegerType()),
        ("active", T.BooleanType()),
        ("create_date", TS),
        ("last_update", TS),
    ),
    "rental": _struct(
        ("rental_id", T.LongType()),
        ("rental_date", TS),
        ("inventory_id", T.LongType()),
        ("film_id", T.LongType()),
        ("store_id", T.ShortType()),
        ("customer_id", T.LongType()),
        ("return_date", TS),
        ("staff_id", T.ShortType()),
        ("last_update", TS),
    ),
    "payment": _struct(
        ("payment_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("staff_id", T.ShortType()),
        ("rental_id", T.LongType()),
        ("amount", T.DecimalType(5, 2)),
        ("payment_date", TS),
    ),
}

# Maximum text lengths the order header schema declares (characters).
HEADER_TEXT_LIMITS: dict[str, int] = {
    "purchase_order_number": 25,
    "account_number": 15,
    "comment": 128,
}

# Header columns the declared schema marks NOT NULL, in declaration order.
HEADER_REQUIRED: tuple[str, ...] = (
    "revision_number",
    "order_date",
    "due_date",
    "status",
    "online_order_flag",
    "customer_id",
    "sub_total",
    "tax_amt",
    "freight",
    "total_due",
    "modified_date",
)

# Status code of a completed order in the order-entry system.
COMPLETED_STATUS = 5


_SIMPLE = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "decimal(19,4)": MONEY,
}


def _parse(ddl: str) -> T.StructType:
    """``"name type, ..."`` with the few types the stored tables use."""
    fields = []
    for part in ddl.replace("(19,4)", "(19;4)").split(","):
        name, dtype = part.split()
        fields.append(T.StructField(name, _SIMPLE[dtype.replace(";", ",")], True))
    return T.StructType(fields)


# Stored fact tables, used to stand in for facts that were never loaded.
FACT_SALES_SCHEMA = _parse(
    "sales_order_id bigint, sales_order_detail_id bigint, date_key int, customer_key bigint, "
    "product_key bigint, territory_key bigint, order_qty int, unit_price decimal(19,4), "
    "unit_price_discount decimal(19,4), standard_cost decimal(19,4), line_total decimal(19,4), "
    "cost_total decimal(19,4), gross_margin decimal(19,4), gross_margin_pct decimal(19,4), "
    "is_online boolean"
)
FACT_ORDERS_SCHEMA = _parse(
    "sales_order_id bigint, date_key int, customer_key bigint, territory_key bigint, "
    "sub_total decimal(19,4), tax_amt decimal(19,4), freight decimal(19,4), "
    "total_due decimal(19,4), line_count bigint, customer_order_number int, "
    "is_first_order boolean, is_recurring boolean, months_since_first int"
)
