"""Daily order intake per territory while the header feed streams in.

Each order counts once, by its first-arriving version (smallest
``modified_date``). Spark's state store keeps that version per order, so
re-sent copies and later versions change nothing, while a version that
arrives late but is older than the one seen replaces it; each micro-batch
appends the orders whose first version changed to a change log. A version
is on time when it arrived within ``late_after_days`` of its order day;
late orders are counted apart and add no value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillstar.streaming.common import append_changes, latest_per_key, start_query

FIRST_SCHEMA = T.StructType(
    [
        T.StructField("sales_order_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("territory_id", T.LongType()),
        T.StructField("total_due", T.DecimalType(19, 4)),
        T.StructField("modified_date", T.TimestampNTZType()),
    ]
)


def first_versions(headers: DataFrame) -> DataFrame:
    """Per order: day, territory, amount and arrival time of its first version."""
    first = F.min_by(
        F.struct("order_date", "territory_id", "total_due", "modified_date"), F.col("modified_date")
    )
    return headers.groupBy("sales_order_id").agg(first.alias("v")).select(
        "sales_order_id", "v.order_date", "v.territory_id", "v.total_due", "v.modified_date"
    )


def daily_intake(first: DataFrame, late_after_days: int = 10) -> DataFrame:
    """Orders, late orders and on-time value per order day and territory."""
    day = F.to_date("order_date")
    deadline = F.date_trunc("day", F.col("order_date")) + F.expr(f"INTERVAL {late_after_days} DAYS")
    on_time = F.col("modified_date") < deadline
    return first.groupBy(day.alias("order_day"), "territory_id").agg(
        F.count_if(on_time).alias("orders"),
        F.count_if(~on_time).alias("late_orders"),
        F.coalesce(F.sum(F.when(on_time, F.col("total_due"))), F.lit(0))
        .cast("decimal(19,4)")
        .alias("order_value"),
    )


def start(headers: DataFrame, log: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start tracking first versions; changes are appended under ``log``."""
    cols = headers.select(*FIRST_SCHEMA.fieldNames())
    writer = first_versions(cols).writeStream.outputMode("update").foreachBatch(append_changes(log))
    return start_query(writer, checkpoint, available_now)


def result(spark: SparkSession, log: str, late_after_days: int = 10) -> DataFrame:
    """Intake per order day and territory over everything streamed so far."""
    return daily_intake(latest_per_key(spark, log, "sales_order_id", FIRST_SCHEMA), late_after_days)


# Reference SQL (DuckDB dialect): the final intake over the whole feed.
DAILY_ORDER_INTAKE_SQL = """
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT sales_order_id, order_date, territory_id, total_due, modified_date,
           row_number() OVER (PARTITION BY sales_order_id ORDER BY modified_date) AS rn
    FROM sales_order_header) WHERE rn = 1),
flagged AS (
  SELECT *, modified_date < date_trunc('day', order_date) + INTERVAL 10 DAY AS on_time FROM first)
SELECT CAST(order_date AS DATE) AS order_day, territory_id,
       count(*) FILTER (WHERE on_time) AS orders,
       count(*) FILTER (WHERE NOT on_time) AS late_orders,
       CAST(coalesce(sum(total_due) FILTER (WHERE on_time), 0) AS DECIMAL(19,4)) AS order_value
FROM flagged GROUP BY 1, 2
"""
