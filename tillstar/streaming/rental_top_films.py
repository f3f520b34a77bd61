"""Most-rented film per category, kept current while rentals stream in.

Spark's state store drops repeated ``rental_id`` values (however late) and
keeps a running count per film; each micro-batch appends the films whose
count changed to a change log. The current top films per category are the
latest count of every film, ranked with a grouped maximum joined back, so
ties are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.rentals import top_films_from_counts
from tillstar.streaming.common import append_changes, latest_per_key, start_query

COUNTS_SCHEMA = T.StructType(
    [T.StructField("film_id", T.LongType()), T.StructField("rental_count", T.LongType())]
)


def start(rentals: DataFrame, log: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start counting; changed film counts are appended under ``log``."""
    counts = (
        rentals.select("rental_id", "film_id")
        .dropDuplicates(["rental_id"])
        .groupBy("film_id")
        .agg(F.count(F.lit(1)).alias("rental_count"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(append_changes(log))
    return start_query(writer, checkpoint, available_now)


def result(spark: SparkSession, log: str, film: DataFrame, film_category: DataFrame) -> DataFrame:
    """The current top films per category, sorted by category name."""
    counts = latest_per_key(spark, log, "film_id", COUNTS_SCHEMA)
    return top_films_from_counts(counts, film, film_category).orderBy(
        "category_name", "category_id", "film_id"
    )
