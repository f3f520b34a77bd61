"""Groups of products that are bought together more often than chance."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import stored

log = logging.getLogger(__name__)

#: The search ends when this many rounds together raise modularity by less than this share.
ROUNDS, LEAST_RISE = 4, 0.01


def modularity(communities: DataFrame) -> float | None:
    """How much more weight lies inside the communities than chance would put there.

    The sum over communities of ``i / t - (k / t)²``, where ``i`` and ``k`` are a
    community's inside and total weight and ``t`` is the total weight of all.
    """
    sums = communities.groupBy("community_id").agg(
        F.sum("weight_inside").cast("double").alias("i"), F.sum("weight_total").cast("double").alias("k")
    )
    # Exact sums of whole numbers first, so that the order of rows changes nothing that counts.
    total = communities.agg(F.sum("weight_total").cast("double")).scalar()
    return sums.agg(F.sum(F.col("i") / total - F.pow(F.col("k") / total, 2.0))).first()[0]


def product_communities(pairs: DataFrame) -> DataFrame:
    """Each product of ``pairs`` with its community, named after its smallest product.

    ``pairs`` has ``product_key_a``, ``product_key_b`` and their weight
    ``co_occurrences``. Every product starts alone. In each round all products
    look for the community next to them that raises modularity most, and half of
    them, chosen anew by a hash, move there. If all moved at once, neighbours
    would only change places. The choice is the same in every run. The
    modularity reached is logged.
    """
    a, b, weight = F.col("product_key_a"), F.col("product_key_b"), F.col("co_occurrences").alias("weight")
    links = pairs.select(a.alias("product_key"), b.alias("other"), weight)
    links = stored(links.unionAll(pairs.select(b, a, weight)), "product-links")
    members = links.groupBy("product_key").agg(F.sum("weight").alias("weight_total"))
    members = stored(members.withColumn("community", F.col("product_key")), "communities")
    total = members.agg(F.sum("weight_total").cast("double")).first()[0]
    reached: list[float] = []
    while total:
        choices = stored(_choices(links, members, total), "communities")
        inside, better = choices.agg(F.sum("weight_inside").cast("double"), F.count_if("better")).first()
        chance = choices.groupBy("community").agg(F.sum("weight_total").cast("double").alias("k"))
        reached.append(inside / total - chance.agg(F.sum(F.pow(F.col("k") / total, 2.0))).first()[0])
        settled = len(reached) > 2 * ROUNDS and reached[-1] - reached[-1 - ROUNDS] < LEAST_RISE * abs(reached[-1])
        if not better or settled:
            members = choices
            break
        turn = F.pmod(F.xxhash64("product_key", F.lit(len(reached))), F.lit(2)) == 0
        members = choices.select(
            "product_key", "weight_total", F.when(turn & F.col("better"), F.col("best")).otherwise(F.col("community")).alias("community")
        )
    if reached:
        log.info("modularity %.6f after %d rounds", reached[-1], len(reached))
    else:
        members = members.withColumn("weight_inside", F.lit(0).cast("long"))
    names = members.groupBy("community").agg(F.min("product_key").alias("community_id"))
    return members.join(names, "community").select("product_key", "community_id", "weight_inside", "weight_total")


def _choices(links: DataFrame, members: DataFrame, total: float) -> DataFrame:
    """``members`` with their weight inside, their best community and whether it is better."""
    homes = members.select(F.col("product_key").alias("other"), "community")
    near = links.join(homes, "other").select("product_key", "community", "weight")
    # Each product's own community counts too when it has no link there.
    near = near.unionAll(members.select("product_key", "community", F.lit(0).cast("long")))
    near = near.groupBy("product_key", "community").agg(F.sum("weight").alias("weight"))
    sizes = members.groupBy("community").agg(F.sum("weight_total").alias("size"))
    own = members.select("product_key", "weight_total", F.col("community").alias("own"))
    at_home = F.col("community") == F.col("own")
    others = (F.col("size") - F.when(at_home, F.col("weight_total")).otherwise(0)).cast("double")
    gain = F.col("weight") * F.lit(total) - F.col("weight_total") * others
    rated = near.join(sizes, "community").join(own, "product_key").withColumn("gain", gain)
    best = rated.groupBy("product_key", "weight_total", F.col("own").alias("community")).agg(
        F.max(F.struct("gain", (-F.col("community")).alias("name"))).alias("best"),
        F.max(F.when(at_home, F.col("gain"))).alias("stay"),
        F.max(F.when(at_home, F.col("weight"))).alias("weight_inside"),
    )
    return best.select(
        "product_key",
        "weight_total",
        "community",
        "weight_inside",
        (-F.col("best.name")).alias("best"),
        (F.col("best.gain") > F.col("stay")).alias("better"),
    )
