"""Reports rented copies whose rental period ends without a return.

The stream holds one event when a copy is rented and one when it comes back, in
time order. Each batch is grouped by rental with the copies that the batch before
left open. Copies that came back in time are forgotten, those whose period has
ended are reported, and only the rest stay open for the next batch. The log of a
batch holds both, so it is all that a restart needs besides the stream's progress.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillstar.streaming.common import append_changes, batch_rows, latest_per_key, start_query

RENTED = ["customer_id", "film_id", "store_id", "inventory_id", "due_us"]
#: A rental that is ``overdue``, or open when its batch ended.
LOGGED = T.StructType(
    [T.StructField(name, T.ShortType() if name == "store_id" else T.LongType()) for name in ("rental_id", *RENTED)]
    + [T.StructField("overdue", T.BooleanType())]
)
#: An event has all but the last three of a rental when ``returned``.
EVENTS = "rental_id long, event_time timestamp, returned boolean, customer_id long, film_id long, store_id short, inventory_id long"


def instant(time: Column) -> Column:
    """A time without a zone as a point in time, the same in every session."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, time))


def _sort_out(log: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that logs the overdue and the open rentals."""

    def run(batch: DataFrame, batch_id: int) -> None:
        now = batch.agg(F.max("event_us")).first()[0]
        rented = F.struct(*RENTED)
        before = batch_rows(batch.sparkSession, log, batch_id - 1, LOGGED).where("NOT overdue")
        known = before.select("rental_id", rented.alias("rented"), F.lit(None).cast("long").alias("returned_us"))
        events = batch.select(
            "rental_id", F.when(~F.col("returned"), rented).alias("rented"), F.when(F.col("returned"), F.col("event_us")).alias("returned_us")
        )
        copies = known.unionByName(events).groupBy("rental_id").agg(F.min("rented").alias("rented"), F.min("returned_us").alias("returned_us"))
        # A return without a rental is one after the report.
        late = copies.where("rented.due_us IS NOT NULL AND (returned_us IS NULL OR returned_us > rented.due_us)")
        overdue = F.coalesce(F.col("rented.due_us") < F.lit(now), F.lit(False))
        append_changes(log)(late.select("rental_id", "rented.*", overdue.alias("overdue")), batch_id)

    return run


def start(events: DataFrame, film: DataFrame, log: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start reporting; overdue rentals are appended under ``log``.

    ``events`` is a stream with the columns of ``EVENTS``. Those of films that
    ``film`` lacks are ignored.
    """
    day = 86_400_000_000
    event_us = F.unix_micros("event_time")
    timed = events.join(film.select("film_id", "rental_duration"), "film_id").withColumns(
        {"event_us": event_us, "due_us": event_us + F.col("rental_duration").cast("long") * day}
    )
    return start_query(timed.writeStream.foreachBatch(_sort_out(log)), checkpoint, available_now)


def result(spark: SparkSession, log: str, film: DataFrame) -> DataFrame:
    """The overdue rentals found so far, each once, with the film's title."""
    found = latest_per_key(spark, log, "rental_id", LOGGED).where("overdue")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return found.join(film.select("film_id", "title"), "film_id").select(
        "rental_id",
        "customer_id",
        "film_id",
        "title",
        "store_id",
        "inventory_id",
        (epoch + F.make_dt_interval(secs=F.col("due_us").cast("decimal(20,0)") / 1_000_000)).alias("due_at"),
    )
