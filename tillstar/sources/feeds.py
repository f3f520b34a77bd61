"""Collapse raw change feeds to current state.

The order header extract is a change feed: an order may arrive several times
(an open version, then the final one) and some rows are re-sent copies. Lines
and rentals are re-sent as exact copies. All collapses here are aggregations,
not windows: Spark combines copies map-side before the shuffle, so a key that
is repeated millions of times never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str,
    version: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version must be identical copies; any one of them
    is returned. ``columns`` limits the carried columns (the key and version
    are always kept) so the scan reads only what the caller needs.
    """
    cols = [c for c in (columns or df.columns) if c not in (key, version)]
    latest = F.max(F.struct(F.col(version), *[F.col(c) for c in cols])).alias("_latest")
    out = df.groupBy(key).agg(latest)
    order = [c for c in (columns or df.columns) if c in {key, version, *cols}]
    if key not in order:
        order = [key, *order]
    if version not in order:
        order.append(version)
    return out.select(
        *[F.col(key) if c == key else F.col(f"_latest.`{c}`").alias(c) for c in order]
    )


def current_order_headers(header: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest version of every order header, all columns passed through."""
    return latest_per_key(header, "sales_order_id", "modified_date", columns)


def unique_rows(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Drop re-sent copies: one row per key (copies are identical)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def unique_order_lines(detail: DataFrame) -> DataFrame:
    """One row per ``sales_order_detail_id``; invalid lines are kept."""
    return unique_rows(detail, "sales_order_detail_id")


def unique_rentals(rental: DataFrame) -> DataFrame:
    """One row per ``rental_id``."""
    return unique_rows(rental, "rental_id")
