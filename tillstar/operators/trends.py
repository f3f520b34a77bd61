"""When customers come back, and when a product's margin shifts for good."""

from __future__ import annotations

from bisect import insort

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _day(date_key: Column) -> Column:
    return F.make_date(F.floor(date_key / 10000).cast("int"), F.pmod(F.floor(date_key / 100), F.lit(100)).cast("int"), F.pmod(date_key, F.lit(100)).cast("int"))


def time_to_second_order(fact_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per acquisition cohort, the share of customers still to order again after so many days.

    The curve is a Kaplan-Meier estimate with Greenwood's 95% bounds: customers
    who have not ordered again count up to the last order date of all and leave
    the cohort then. There is a row for day 0 and for each day with a reorder.
    """
    day = _day(F.col("date_key"))
    last = fact_orders.agg(F.max(day)).scalar()
    # Numbers one and two of a customer, whatever else they ordered.
    firsts = (
        fact_orders.where("customer_order_number <= 2")
        .groupBy("customer_key")
        .agg(
            F.min(F.when(F.col("customer_order_number") == 1, day)).alias("first"),
            F.min(F.when(F.col("customer_order_number") == 2, day)).alias("second"),
        )
    )
    cohorts = dim_customer.where("cohort_key IS NOT NULL").select("customer_key", "cohort_key")
    waited = F.datediff(F.coalesce("second", last), F.col("first"))
    leaving = (
        firsts.join(cohorts, "customer_key")
        .groupBy("cohort_key", waited.alias("day"))
        .agg(F.count(F.lit(1)).alias("leave"), F.count("second").alias("reordered"))
    )
    zero = leaving.select("cohort_key").distinct().select("cohort_key", F.lit(0).alias("day"), *(F.lit(0).alias(c) for c in ("leave", "reordered")))
    leaving = leaving.unionByName(zero).groupBy("cohort_key", "day").agg(F.sum("leave").alias("leave"), F.sum("reordered").alias("reordered"))
    # From here on there is at most one row for each cohort and day.
    later = Window.partitionBy("cohort_key").orderBy(F.desc("day"))
    rows = leaving.withColumn("at_risk", F.sum("leave").over(later)).where("reordered > 0 OR day = 0")
    so_far = Window.partitionBy("cohort_key").orderBy("day")
    left = F.col("at_risk") - F.col("reordered")
    rows = rows.withColumns(
        {
            "still_waiting": F.product(left / F.col("at_risk")).over(so_far),
            "spread": F.sqrt(F.sum(F.when(left > 0, F.col("reordered") / (F.col("at_risk") * left)).otherwise(0.0)).over(so_far)) * 1.96,
        }
    )
    waiting = F.col("still_waiting")
    return rows.select(
        "cohort_key",
        "day",
        "at_risk",
        "reordered",
        waiting,
        F.greatest(waiting * (1 - F.col("spread")), F.lit(0.0)).alias("lower"),
        F.least(waiting * (1 + F.col("spread")), F.lit(1.0)).alias("upper"),
    )


def cheapest_runs(values: list[int], shortest: int = 3, penalty: int = 10) -> list[int]:
    """Where the runs of a series begin that it is cheapest to cut it into.

    A run costs the distances of its values to their median, and each run after
    the first ``penalty`` times the median step between neighbouring values. All
    costs are doubled, so that medians of even numbers stay whole. Of equally
    cheap cuts the one with fewer, then with earlier runs counts.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    steps = sorted(abs(a - b) for a, b in zip(values, values[1:]))
    cut = penalty * (steps[(n - 1) // 2] + steps[(n - 2) // 2])
    best: list[tuple[int, int, list[int]] | None] = [(-cut, 0, [])] + [None] * n
    for start in range(n - shortest + 1):
        if best[start] is None:
            continue
        cost, runs, begins = best[start]
        in_order: list[int] = []
        for end in range(start + 1, n + 1):
            insort(in_order, values[end - 1])
            half = (end - start) // 2
            if end - start >= shortest:
                # The median itself cancels out.
                spread = sum(in_order[-half:]) - sum(in_order[:half])
                found = (cost + cut + 2 * spread, runs + 1, [*begins, start])
                if best[end] is None or found < best[end]:
                    best[end] = found
    return best[n][2]


def margin_change_points(product_margin: DataFrame) -> DataFrame:
    """Each product's months in runs of steady margin percentage.

    A single odd month is no run: one has at least three months. Products with a
    steady margin, or with few months, have one run.
    """

    def runs(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month")
        values = months["margin"].tolist()
        begins = cheapest_runs(values)
        rows = []
        for run, (begin, end) in enumerate(zip(begins, [*begins[1:], len(values)]), 1):
            in_order, n = sorted(values[begin:end]), end - begin
            median = (in_order[n // 2] + in_order[(n - 1) // 2]) / 20_000
            rows.append((months["product_key"].iloc[0], run, months["month"].iloc[begin], months["month"].iloc[end - 1], n, median))
        return pd.DataFrame(rows, columns=["product_key", "run", "first_month", "last_month", "months", "median_margin_pct"])

    months = product_margin.select(
        "product_key",
        F.format_string("%04d-%02d", "year", "month").alias("month"),
        (F.col("margin_pct") * 10_000).cast("long").alias("margin"),
    )
    schema = "product_key long, run int, first_month string, last_month string, months long, median_margin_pct double"
    return months.groupBy("product_key").applyInPandas(runs, schema)
