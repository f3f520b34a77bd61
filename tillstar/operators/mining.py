"""Basket mining over the sales fact: frequent itemsets, rules, frequent pairs.

Baskets stay as ``(sales_order_id, product_key)`` rows; no basket is ever
collected into one row. Frequent itemsets grow level by level (Apriori):
the occurrences of the frequent k-sets in each order are extended by a
larger frequent item of the same order, counted with a map-side combined
aggregate, and only the frequent results are carried to the next level.
Each level is checkpointed to the shared folder so the plan stays short.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.exact import ratio
from tillstar.operators.aggregates import basket_count, baskets, pair_counts
from tillstar.session import ensure_checkpoint_dir


def _at_least(count: Column, share: float, n: Column) -> Column:
    """``count >= share * n`` compared exactly."""
    return count.cast("decimal(38,0)") >= F.lit(Decimal(str(share))) * n.cast("decimal(38,0)")


def item_counts(items: DataFrame) -> DataFrame:
    """``product_key, order_count``: baskets holding each product."""
    return items.groupBy("product_key").agg(F.count(F.lit(1)).alias("order_count"))


def frequent_itemsets(
    fact_sales: DataFrame, min_support: float = 0.01, max_size: int | None = None
) -> DataFrame:
    """Every product set in at least ``min_support`` of the baskets."""
    spark = fact_sales.sparkSession
    ensure_checkpoint_dir(spark)
    items = baskets(fact_sales).checkpoint()
    n = basket_count(fact_sales)
    singles = item_counts(items).filter(_at_least(F.col("order_count"), min_support, n))
    frequent_items = items.join(singles.select("product_key"), "product_key", "left_semi").select(
        "sales_order_id", F.col("product_key").alias("next_key")
    )
    levels = [singles.select(F.array("product_key").alias("itemset"), "order_count")]
    occurrences = frequent_items.select(
        "sales_order_id", F.array("next_key").alias("itemset"), F.col("next_key").alias("last_key")
    )
    size = 1
    while max_size is None or size < max_size:
        grown = (
            occurrences.join(frequent_items, "sales_order_id")
            .filter(F.col("next_key") > F.col("last_key"))
            .select(
                "sales_order_id",
                F.concat("itemset", F.array("next_key")).alias("itemset"),
                F.col("next_key").alias("last_key"),
            )
        )
        counted = (
            grown.groupBy("itemset")
            .agg(F.count(F.lit(1)).alias("order_count"))
            .filter(_at_least(F.col("order_count"), min_support, n))
            .checkpoint()
        )
        if counted.isEmpty():
            break
        levels.append(counted)
        occurrences = grown.join(counted.select("itemset"), "itemset", "left_semi").checkpoint()
        size += 1
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out.select(
        "itemset",
        F.size("itemset").cast("int").alias("size"),
        "order_count",
        ratio(F.col("order_count"), n, places=6, scale=0, result_type="decimal(8,6)").alias(
            "support"
        ),
    )


def pair_association_rules(fact_sales: DataFrame, min_count: int = 5) -> DataFrame:
    """Directed rules a -> b and b -> a for pairs in at least ``min_count`` orders."""
    items = baskets(fact_sales)
    n = basket_count(fact_sales)
    per_item = item_counts(items)
    pairs = pair_counts(items).filter(F.col("co_occurrences") >= min_count)
    both = pairs.select(
        F.col("product_key_a").alias("antecedent_key"),
        F.col("product_key_b").alias("consequent_key"),
        "co_occurrences",
    ).unionByName(
        pairs.select(
            F.col("product_key_b").alias("antecedent_key"),
            F.col("product_key_a").alias("consequent_key"),
            "co_occurrences",
        )
    )
    ante = per_item.select(F.col("product_key").alias("antecedent_key"), F.col("order_count").alias("_na"))
    cons = per_item.select(F.col("product_key").alias("consequent_key"), F.col("order_count").alias("_nc"))
    joined = both.join(ante, "antecedent_key").join(cons, "consequent_key")
    return joined.select(
        "antecedent_key",
        "consequent_key",
        "co_occurrences",
        ratio(F.col("co_occurrences"), F.col("_na"), places=6, scale=0, result_type="decimal(8,6)").alias(
            "confidence"
        ),
        (
            F.col("co_occurrences").cast("double")
            * n.cast("double")
            / (F.col("_na").cast("double") * F.col("_nc").cast("double"))
        ).alias("lift"),
    )


def approx_market_basket(
    fact_sales: DataFrame, report_support: float = 0.002, floor_support: float = 0.001
) -> DataFrame:
    """Frequent pairs with their co-occurrence counts, memory bounded by pruning.

    A pair is at least as rare as its rarer product, so only products in at
    least ``floor_support`` of the baskets can pair up above that floor; the
    pair expansion is restricted to them, which bounds the pairs a large
    basket can emit to the frequent products it holds. Pairs are returned
    when their support reaches the midpoint of the two thresholds, so every
    pair at or above ``report_support`` is present and none below
    ``floor_support``.
    """
    items = baskets(fact_sales)
    n = basket_count(fact_sales)
    common = item_counts(items).filter(_at_least(F.col("order_count"), floor_support, n))
    kept = items.join(common.select("product_key"), "product_key", "left_semi")
    cut = (report_support + floor_support) / 2
    pairs = pair_counts(kept).filter(_at_least(F.col("co_occurrences"), cut, n))
    return pairs.select(
        "product_key_a",
        "product_key_b",
        F.col("co_occurrences").cast("double").alias("est_co_occurrences"),
        (F.col("co_occurrences").cast("double") / n.cast("double")).alias("est_support"),
    )
