"""Mixes sources to target weights by Poisson replication.

Each source has a mean repetition rate: its target share of the characters
over its present share. A document's count of copies inverts the Poisson
distribution with that mean at a number hashed from the document, so reruns
and retries give the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillstar.llm.scratch import settle


def repetition_rates(
    documents: DataFrame, *, targets: dict[str, float] | None = None, exponent: float = 0.5
) -> DataFrame:
    """Per source: ``n_chars``, ``target_share`` and the mean ``rate`` of copies.

    ``targets`` gives weights by source; a source it leaves out gets none.
    Without it a source weighs its characters to the power ``exponent`` (1
    keeps the proportions, 0 makes all sources equal). The mixture has as many
    characters as the input, on average. Rows without a source form a source.
    """
    sizes = documents.groupBy("source").agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("double")).alias("n_chars")
    )
    if targets is None:
        weight = F.pow("n_chars", F.lit(float(exponent)))
    else:
        pairs = documents.sparkSession.createDataFrame(
            [(source, float(value)) for source, value in targets.items()], "target_source string, weight double"
        )
        sizes = sizes.join(pairs, F.col("source").eqNullSafe(F.col("target_source")), "left")
        weight = F.coalesce("weight", F.lit(0.0))
    weight = F.when(F.col("n_chars") > 0, weight).otherwise(0.0)
    sizes = settle(sizes.select("source", "n_chars", weight.alias("weight")), "source-sizes")
    total = sizes.agg(F.sum("n_chars").alias("n_chars"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(total["weight"] or 1.0)
    return sizes.select(
        "source",
        "n_chars",
        share.alias("target_share"),
        F.coalesce(F.try_divide(share * F.lit(total["n_chars"] or 0.0), "n_chars"), F.lit(0.0)).alias("rate"),
    )


def poisson_steps(rates: DataFrame) -> DataFrame:
    """Add ``steps``: the cumulative Poisson probabilities of 0, 1, 2 ... copies.

    They run so far past the mean that what lies beyond is less than the
    resolution of the hashed number.
    """
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 24).cast("int")
    by_source = Window.partitionBy("source").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    log_factorial = F.sum(F.ln(F.greatest("k", F.lit(1)))).over(by_source)
    log_rate = F.when(F.col("k") == 0, 0.0).otherwise(F.col("k") * F.ln("rate"))
    terms = (
        rates.where("rate > 0")
        .select("source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
        .withColumn("p", F.exp(log_rate - F.col("rate") - log_factorial))
        .withColumn("upto", F.sum("p").over(by_source))
    )
    return terms.groupBy("source", "rate").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("k", "upto"))), lambda step: step["upto"]).alias("steps")
    )


def _unit(*parts: Column) -> Column:
    """A number in [0, 1) hashed from its arguments."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def mix_sources(
    documents: DataFrame, *, targets: dict[str, float] | None = None, exponent: float = 0.5, seed: int = 17
) -> DataFrame:
    """The mixture in random order: every column of ``documents`` and ``copy``.

    ``documents`` has ``doc_id``, ``text`` and ``source``; see
    ``repetition_rates`` for the weights. ``copy`` numbers a document's copies
    from 1. A column of the input named ``copy`` is replaced. Equal rows get
    equal counts. A source without characters has no rate and is left out, and
    an empty table gives an empty mixture.
    """
    rates = poisson_steps(repetition_rates(documents, targets=targets, exponent=exponent))
    # Written first: the planner sees a small table and ships it to the
    # documents, instead of moving the documents to their source.
    rates = settle(rates.select(F.col("source").alias("_source"), "steps"), "source-rates")
    columns = [c for c in documents.columns if c.lower() != "copy"]
    rows = documents.select(
        F.struct(*columns).alias("row"),
        F.col("source").alias("_of"),
        F.xxhash64("doc_id", "text").alias("_hash"),
    )
    u = _unit(F.lit(seed), F.col("_hash"))
    counted = rows.join(rates, F.col("_of").eqNullSafe(F.col("_source"))).select(
        "row", "_hash", F.size(F.filter("steps", lambda step: step <= u)).alias("_n")
    )
    copies = counted.where("_n > 0").select(
        "row", "_hash", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("copy")
    )
    order = F.xxhash64(F.lit(seed + 1), "_hash", "copy")
    return copies.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order").select("row.*", "copy")
