"""Tables of a plain-text database dump, read in parallel.

What a line of a dump means depends on the lines before it: ``COPY table
(columns) FROM stdin;`` opens a block of rows and ``\\.`` ends it. The lines are
cut into slices by their number. Each slice counts the ends in it, the sums over
the slices before it tell which block a slice starts in, and every slice then
finds its own blocks. No task reads more than a slice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.plans.store import TableStore
from tillstar.schemas import SOURCE_SCHEMAS

COPY = r'^COPY (\S+) \((.*)\) FROM stdin;$'
END = "\\."
NULL = "\\N"
#: What a backslash and a letter stand for; two backslashes are one.
ESCAPES = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}


def dump_rows(dump: DataFrame, slice_lines: int = 1 << 20) -> DataFrame:
    """``table_name``, ``columns``, ``line_no`` and ``line`` of every row in a block.

    ``dump`` has ``line_no``, without repeats, and ``line``. A block that the
    dump does not end goes on to its last line. Inside a block a line that looks
    like ``COPY`` is a row.
    """
    lines = dump.select("line_no", "line", F.floor(F.col("line_no") / slice_lines).alias("slice"), (F.col("line") == END).alias("ends"))
    # One row for each slice.
    ends = lines.groupBy("slice").agg(F.count_if("ends").alias("ended"))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select("slice", F.coalesce(F.sum("ended").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("slice").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    in_slice = F.coalesce(F.sum(F.col("ends").cast("long")).over(so_far), F.lit(0))
    numbered = lines.join(before, "slice").withColumn("block", F.col("before") + in_slice)
    opening = (
        numbered.where(F.col("line").rlike(COPY))
        .groupBy("block")
        .agg(F.min(F.struct("line_no", "line")).alias("opened"))
        .select(
            "block",
            F.col("opened.line_no").alias("opened_at"),
            F.translate(F.regexp_extract("opened.line", COPY, 1), '"', "").alias("table_name"),
            F.split(F.translate(F.regexp_extract("opened.line", COPY, 2), '"', ""), ", *").alias("columns"),
        )
    )
    rows = numbered.where(~F.col("ends")).join(opening, "block").where(F.col("line_no") > F.col("opened_at"))
    return rows.select("table_name", "columns", "line_no", "line")


def unescaped(field: Column) -> Column:
    """The value of a field: null for ``\\N``, else the text without escapes."""
    # A dump holds no NUL character, so it can keep the place of a double backslash.
    text = F.replace(field, F.lit("\\\\"), F.lit("\0"))
    for letter, meant in ESCAPES.items():
        text = F.replace(text, F.lit(f"\\{letter}"), F.lit(meant))
    return F.when(field != NULL, F.replace(text, F.lit("\0"), F.lit("\\")))


def typed_rows(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows of one table under ``schema``, with ``line_no``, ``line`` and ``reason``.

    ``reason`` is null for good rows. A row with more or fewer fields than its
    block has columns is ``field_count``; a value that its type can't hold is
    ``bad_<column>``. Columns that a block doesn't have are null.
    """
    fields = F.split("line", "\t")
    complete = F.size(fields) == F.size("columns")
    named = rows.withColumn("fields", F.when(complete, F.map_from_arrays("columns", fields)))
    values, wrong = [], [F.when(F.col("fields").isNull(), "field_count")]
    for field in schema.fields:
        text = unescaped(F.col("fields").getItem(field.name))
        value = text.try_cast(field.dataType)
        values.append(value.alias(field.name))
        wrong.append(F.when(text.isNotNull() & value.isNull(), f"bad_{field.name}"))
    return named.select(*values, "line_no", "line", F.coalesce(*wrong).alias("reason"))


def extract(
    dump: DataFrame, query: str, tables: Mapping[str, T.StructType], store: TableStore, slice_lines: int = 1 << 20
) -> DataFrame:
    """Run ``query`` on tables of a dump and return its rows.

    ``tables`` maps the full names of the tables to their schemas; ``query``
    names each in braces, without its schema's name: ``{sales_order_header}``.
    The tables are read from the dump once and stored, and rows that can't be
    read go to ``rejected_rows`` with the reason.
    """
    wanted = dump_rows(dump, slice_lines).where(F.col("table_name").isin(*tables))
    store.publish({"dump_rows": wanted})
    rows = store.read("dump_rows")
    parsed = {name: typed_rows(rows.where(F.col("table_name") == name), schema) for name, schema in tables.items()}
    rejected = None
    for name, table in parsed.items():
        bad = table.where("reason IS NOT NULL").select(F.lit(name).alias("table_name"), "line_no", "line", "reason")
        rejected = bad if rejected is None else rejected.unionByName(bad)
    store.publish({"rejected_rows": rejected})
    good = {
        name.rpartition(".")[2]: table.where("reason IS NULL").drop("line_no", "line", "reason") for name, table in parsed.items()
    }
    return dump.sparkSession.sql(query, **good)


def _columns(table: str, names: str) -> T.StructType:
    return T.StructType([SOURCE_SCHEMAS[table][name] for name in names.split()])


ORDER_TABLES = {
    "sales.sales_order_header": _columns(
        "sales_order_header",
        "sales_order_id revision_number order_date status online_order_flag customer_id territory_id "
        "sub_total tax_amt freight total_due comment",
    ),
    "sales.sales_order_detail": _columns(
        "sales_order_detail", "sales_order_id sales_order_detail_id order_qty product_id unit_price"
    ),
}

# Every order of the database with the number, units and list value of its lines.
ORDERS_WITH_LINES = """
SELECT h.*, coalesce(d.line_count, 0) AS line_count, coalesce(d.units, 0) AS units, d.line_value
FROM {sales_order_header} h
LEFT JOIN (
  SELECT sales_order_id, count(*) AS line_count, sum(order_qty) AS units, sum(order_qty * unit_price) AS line_value
  FROM {sales_order_detail}
  GROUP BY sales_order_id) d
ON d.sales_order_id = h.sales_order_id
"""
