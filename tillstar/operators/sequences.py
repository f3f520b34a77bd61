"""Products that customers buy one after another, in successive orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.exact import ratio
from tillstar.operators.mining import _at_least
from tillstar.session import stored

#: Products of a customer for which one more task shares the customer's sequences.
PRODUCTS_A_BLOCK = 64


def product_sequences(fact_sales: DataFrame, fact_orders: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every sequence of two or more products that enough customers follow.

    A customer follows a sequence if its products are in orders of theirs, each
    in a later order than the one before; other orders may lie between.
    ``min_support`` is the least share of all customers with a sale, and two
    customers are needed at least.

    Sequences grow by one product at a time. For each customer and sequence only
    the earliest order that completes it is kept: whatever can follow at all can
    follow there. A longer sequence is looked for only behind a frequent one.
    """
    customers = fact_sales.select("customer_key").distinct().agg(F.count(F.lit(1))).scalar()
    count = F.col("customer_count")

    def enough(counted: DataFrame) -> DataFrame:
        return counted.where(_at_least(count, min_support, customers) & (count >= 2))

    orders = fact_orders.select("sales_order_id", F.col("customer_order_number").cast("long").alias("at"))
    bought = stored(
        fact_sales.select("sales_order_id", "customer_key", "product_key")
        .join(orders, "sales_order_id")
        .select("customer_key", "product_key", "at")
        .distinct(),
        "purchases",
    )
    spans = bought.groupBy("customer_key", "product_key").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    common = enough(spans.groupBy("product_key").agg(F.count(F.lit(1)).alias("customer_count")))
    bought = bought.join(common.select("product_key"), "product_key", "left_semi").select(bought.columns)
    # The sequences of a customer with many products are dealt to several tasks.
    products = F.count(F.lit(1)).over(Window.partitionBy("customer_key"))
    spans = stored(
        spans.join(common.select("product_key"), "product_key", "left_semi")
        .withColumn("blocks", F.ceil(products / PRODUCTS_A_BLOCK).cast("int")),
        "purchase-spans",
    )
    block = F.pmod(F.xxhash64("sequence"), F.col("blocks")).cast("int").alias("block")
    nexts = spans.select(
        "customer_key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "product_key", "last"
    )
    followed = spans.select("customer_key", "blocks", F.array("product_key").alias("sequence"), F.col("first").alias("at"))
    levels = []
    while True:
        grown = (
            followed.select("*", block)
            .join(nexts, ["customer_key", "block"])
            .where(F.col("last") > F.col("at"))
            .select("customer_key", "blocks", "product_key", "at", F.concat("sequence", F.array("product_key")).alias("sequence"))
        )
        counted = stored(enough(grown.groupBy("sequence").agg(F.count(F.lit(1)).alias("customer_count"))), "sequences")
        levels.append(counted)
        if counted.isEmpty():
            break
        followed = stored(_completed(grown.join(counted.select("sequence"), "sequence", "left_semi"), bought), "followed")
    return reduce(DataFrame.unionAll, levels).select(
        "sequence",
        F.size("sequence").cast("int").alias("size"),
        "customer_count",
        ratio(count, customers, places=6, scale=0, result_type="decimal(8,6)").alias("support"),
    )


def _completed(grown: DataFrame, bought: DataFrame) -> DataFrame:
    """The first purchase of each sequence's last product after ``at``, as the new ``at``.

    Purchases and sequences are read together from the latest order to the
    earliest, so the work grows with their sum, not with their product.
    """
    purchases = bought.select("customer_key", "product_key", "at", F.col("at").alias("purchase"))
    later = (
        Window.partitionBy("customer_key", "product_key").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        grown.unionByName(purchases, allowMissingColumns=True)
        .withColumn("next", F.min("purchase").over(later))
        .where("sequence IS NOT NULL")
        .select("customer_key", "blocks", "sequence", F.col("next").alias("at"))
    )
