"""Bounded samples of labelled documents to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, *, folds: int, fold: int, per_class: int
) -> DataFrame:
    """``text`` and ``label`` of up to ``per_class`` documents for each of 0 and 1.

    Documents of the held-out ``fold`` are never taken. The choice follows a
    hash of the id, so it is the same on each run and in each language and
    source. Null labels, ids and texts are passed over.
    """
    usable = labels.select(F.col("doc_id").alias("label_id"), F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("label_id").isNotNull() & ~held_out(F.col("label_id"), folds, fold)
    )
    order = F.xxhash64("label_id")
    chosen = (
        usable.where("label = 1").orderBy(order).limit(per_class).unionAll(usable.where("label = 0").orderBy(order).limit(per_class))
    )
    # At most 2 * per_class rows.
    return documents.join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id")).where("text is not null").select("text", "label")
