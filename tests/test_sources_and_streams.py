"""Typed reads, feed collapse and the streaming jobs, including restarts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import sample
from tillstar.operators import rentals
from tillstar.sources.feeds import current_order_headers
from tillstar.sources.typed_scan import SchemaMismatch, read_table
from tillstar.streaming import order_intake


def _split_copy(src: str, dest: str, table: str, parts: int) -> None:
    """Write ``table`` of ``src`` as ``parts`` files in arrival order."""
    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    os.makedirs(dest, exist_ok=True)
    step = -(-data.num_rows // parts)
    for i in range(parts):
        chunk = data.slice(i * step, step)
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_typed_scan_rejects_missing_and_mistyped_columns(spark, workdir):
    header = read_table(spark, sample("sf0.001"), "sales_order_header")
    assert header.count() == spark.read.parquet(os.path.join(sample("sf0.001"), "sales_order_header.parquet")).count()
    header.drop("comment").write.parquet(os.path.join(workdir, "sales_order_header.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column comment"):
        read_table(spark, workdir, "sales_order_header")
    bad = os.path.join(workdir, "bad")
    header.withColumn("customer_id", header.account_number).write.parquet(
        os.path.join(bad, "sales_order_header.parquet")
    )
    with pytest.raises(SchemaMismatch, match="customer_id"):
        read_table(spark, bad, "sales_order_header")


def test_latest_header_version_wins(spark):
    # made-up change feed: order 1 arrives open, then completed; order 2 is re-sent
    rows = [
        (1, 1, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 2)),
        (1, 5, dt.datetime(2022, 12, 30), dt.datetime(2023, 3, 1)),
        (2, 5, dt.datetime(2023, 2, 1), dt.datetime(2023, 2, 2)),
        (2, 5, dt.datetime(2023, 2, 1), dt.datetime(2023, 2, 2)),
    ]
    df = spark.createDataFrame(rows, "sales_order_id long, status short, order_date timestamp_ntz, modified_date timestamp_ntz")
    out = {r.sales_order_id: r for r in current_order_headers(df).collect()}
    assert len(out) == 2 and out[1].status == 5 and out[1].order_date == dt.datetime(2022, 12, 30)


def test_daily_intake_counts_first_versions(spark, workdir):
    rows = [
        # made-up feed: order 1 on time, re-sent later; order 2 late; order 3 without territory
        (1, dt.datetime(2023, 1, 1, 15), 4, Decimal("10"), dt.datetime(2023, 1, 5)),
        (1, dt.datetime(2023, 1, 1, 15), 4, Decimal("99"), dt.datetime(2023, 2, 5)),
        (2, dt.datetime(2023, 1, 1, 9), 4, Decimal("20"), dt.datetime(2023, 1, 11)),
        (3, dt.datetime(2023, 1, 1, 9), None, Decimal("5"), dt.datetime(2023, 1, 2)),
    ]
    df = spark.createDataFrame(
        rows, "sales_order_id long, order_date timestamp_ntz, territory_id long, total_due decimal(19,4), modified_date timestamp_ntz"
    )
    out = {(r.territory_id): r for r in order_intake.daily_intake(order_intake.first_versions(df)).collect()}
    assert (out[4].orders, out[4].late_orders, out[4].order_value) == (1, 1, Decimal("10"))
    assert (out[None].orders, out[None].order_value) == (1, Decimal("5"))
