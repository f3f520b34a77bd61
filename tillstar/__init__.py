"""tillstar: sales and rental analytics on Spark.

The package turns the raw extracts of an order-entry system and a film-rental
shop into a star-schema warehouse and answers business questions over it.
Everything is expressed as DataFrame plans so Catalyst can prune, push down
and pick join strategies; Python runs inside tasks only where no built-in
expression fits.

Layout:

* ``sources``   typed reads of the raw tables, change-feed collapse, JDBC.
* ``functions`` column expressions: calendar parts and exact decimal rounding.
* ``operators`` table-in, table-out jobs: extracts, dimensions, facts,
  aggregates, reports, rental questions, data quality, basket mining.
* ``plans``     jobs that store tables: warehouse loads, feed ingest,
  versioned publishing, and the ``(spark, source_dir)`` entry points.
* ``streaming`` Structured Streaming versions of the feed-driven jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
