"""Reading tables from a text dump, against a plain reader that goes line by line."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from tests.conftest import sample
from tillstar.plans.store import TableStore
from tillstar.sources import text_dump

# Made up for the test: blocks with other column orders, escapes, rows that lack a field.
DUMP = r"""-- made up
COPY public.a (id, note, "group") FROM stdin;
1	one\ttab	x
2	\N	back\\nslash
3	short
COPY public.a (id, note) FROM stdin;	looks like	a block
\.

COPY public.b (id) FROM stdin;
9
\.
not a row
COPY public.a (group, id) FROM stdin;
	4
\\N	5
z	many
\.
COPY public.c (id) FROM stdin;
\.
COPY public.a (id) FROM stdin;
6""".split("\n")
SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType()), T.StructField("group", T.StringType())])


@pytest.mark.parametrize("slice_lines", [1, 2, 5, 1000])
def test_blocks_cut_anywhere(spark, workdir, slice_lines):
    dump = spark.createDataFrame(list(enumerate(DUMP)), "line_no long, line string").repartition(5)
    store = TableStore(spark, workdir)
    rows = text_dump.extract(dump, "SELECT * FROM {a}", {"public.a": SCHEMA}, store, slice_lines).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(1, "one\ttab", "x"), (2, None, "back\\nslash"), (4, None, ""), (5, None, "\\N"), (6, None, None)], key=str
    )
    rejected = {(row["line"], row["reason"]) for row in store.read("rejected_rows").collect()}
    assert rejected == {("3\tshort", "field_count"), (DUMP[5], "bad_id"), ("z\tmany", "bad_id")}


def by_line(lines):
    """Rows of the order tables as dictionaries, and how many lack a field."""
    rows, short, columns = {name: [] for name in text_dump.ORDER_TABLES}, 0, None
    for line in lines:
        if columns is None:
            if line.startswith("COPY "):
                table, columns = line.split()[1], line[line.index("(") + 1 : line.index(")")].split(", ")
        elif line == "\\.":
            columns = None
        elif table in rows:
            fields = line.split("\t")
            if len(fields) == len(columns):
                rows[table].append(dict(zip(columns, fields)))
            else:
                short += 1
    return rows, short


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_orders_of_the_database(spark, workdir, scale):
    table = pq.read_table(f"{sample(scale)}/source_dump.parquet").sort_by("line_no")
    expected, short = by_line(table["line"].to_pylist())
    store = TableStore(spark, workdir)
    dump = spark.read.parquet(f"{sample(scale)}/source_dump.parquet")
    found = text_dump.extract(dump, text_dump.ORDERS_WITH_LINES, text_dump.ORDER_TABLES, store, 700).collect()
    headers = {int(row["sales_order_id"]): row for row in expected["sales.sales_order_header"]}
    lines = Counter(int(row["sales_order_id"]) for row in expected["sales.sales_order_detail"])
    assert len(found) == len(headers)
    for row in found:
        raw = headers[row["sales_order_id"]]
        assert row["line_count"] == lines[row["sales_order_id"]]
        assert row["total_due"] == Decimal(raw["total_due"])
        assert str(row["order_date"]) == raw["order_date"]
        assert row["online_order_flag"] == {"t": True, "f": False, "\\N": None}[raw["online_order_flag"]]
        comment = raw["comment"].replace("\\\\", "\0").replace("\\t", "\t").replace("\\n", "\n").replace("\0", "\\")
        assert row["comment"] == (None if raw["comment"] == "\\N" else comment)
    assert store.read("rejected_rows").count() == short
