"""Data-quality jobs over whole tables.

Parquet enforces none of the rules a relational schema would (NOT NULL,
CHECK, key uniqueness, foreign keys, lengths), so each rule is a Spark job:
rule checks are column expressions evaluated in one projection, and the
key checks are aggregations that Spark combines map-side.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.exact import line_amounts, ratio
from tillstar.sources.feeds import unique_order_lines


def rule_list(rules: Iterable[tuple[str, Column]]) -> Column:
    """Array of the names of the broken rules, in rule order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def split_by_rules(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """``df`` plus ``reasons`` (broken rules) and ``is_valid`` (none broken)."""
    reasons = rule_list(rules)
    return df.withColumn("reasons", reasons).withColumn("is_valid", F.size("reasons") == 0)


LINE_REQUIRED = (
    "sales_order_id",
    "sales_order_detail_id",
    "order_date",
    "customer_id",
    "product_id",
    "order_qty",
    "unit_price",
    "unit_price_discount",
    "standard_cost",
    "list_price",
    "is_online",
)


def order_line_rules(df: DataFrame) -> list[tuple[str, Column]]:
    """Rules an extracted order line must meet. The discount has no range check."""
    rules = [
        ("order_qty_not_positive", F.col("order_qty") <= 0),
        ("unit_price_negative", F.col("unit_price") < 0),
        ("standard_cost_negative", F.col("standard_cost") < 0),
    ]
    rules += [(f"missing_{c}", F.col(c).isNull()) for c in LINE_REQUIRED if c in df.columns]
    return rules


def conform_rules(
    df: DataFrame,
    schema: T.StructType,
    required: Sequence[str],
    max_lengths: dict[str, int],
) -> list[tuple[str, Column]]:
    """Missing required values, over-long text, and values of the wrong type.

    A column stored as text but declared otherwise is checked with
    ``try_cast``: a value that does not read as the declared type is a
    ``bad_type_<column>``.
    """
    types = {f.name: f.dataType for f in schema.fields}
    stored = dict(df.dtypes)
    rules = [(f"missing_{c}", F.col(c).isNull()) for c in required]
    rules += [
        (f"too_long_{c}", F.length(F.col(c)) > n) for c, n in max_lengths.items() if c in stored
    ]
    for name, dtype in types.items():
        if name in stored and stored[name] != dtype.simpleString():
            raw = F.col(name)
            rules.append((f"bad_type_{name}", raw.isNotNull() & raw.try_cast(dtype).isNull()))
    return rules


def conform_order_headers(
    current: DataFrame,
    schema: T.StructType,
    required: Sequence[str],
    max_lengths: dict[str, int],
) -> DataFrame:
    """Current headers with ``is_valid`` and ``reasons``."""
    checked = split_by_rules(current, conform_rules(current, schema, required, max_lengths))
    return checked.select("sales_order_id", "is_valid", "reasons")


def recompute_margin_pct(fact_sales: DataFrame) -> DataFrame:
    """Margin % from stored margin and total (half-even, 4 places) where the
    total is positive; otherwise the supplied value, NULL included."""
    total, margin = F.col("line_total"), F.col("gross_margin")
    fresh = ratio(margin, total, places=4, factor=100, half_even=True)
    return fact_sales.select(
        "sales_order_detail_id",
        F.when(total > 0, fresh)
        .otherwise(F.col("gross_margin_pct"))
        .cast("decimal(19,4)")
        .alias("gross_margin_pct"),
    )


def duplicate_keys(checks: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Key values held by more than one row, per table.

    ``checks`` maps a table name to the table and its key columns. Rows with
    a NULL key part are ignored; ``key_value`` joins the parts with ``|``.
    """
    parts = []
    for name, (df, keys) in checks.items():
        present = df.select(*keys).na.drop(subset=list(keys))
        counted = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
        parts.append(
            counted.filter(F.col("occurrences") > 1).select(
                F.lit(name).alias("table_name"),
                F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
                "occurrences",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_rows(references: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Non-NULL references without a parent row.

    Each reference is ``(name, child, child_column, parent, parent_column)``.
    Child values are counted first (map-side combined), so only distinct
    values take part in the anti join with the parent keys.
    """
    parts = []
    for name, child, ccol, parent, pcol in references:
        values = (
            child.select(F.col(ccol).alias("orphan_value"))
            .filter(F.col("orphan_value").isNotNull())
            .groupBy("orphan_value")
            .agg(F.count(F.lit(1)).alias("child_rows"))
        )
        keys = parent.select(F.col(pcol).alias("orphan_value"))
        parts.append(
            values.join(keys, "orphan_value", "left_anti").select(
                F.lit(name).alias("reference"),
                F.col("orphan_value").cast("bigint").alias("orphan_value"),
                "child_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Ratings the film schema allows, and the phrases one of which a non-NULL
# special-features text must contain.
FILM_RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
FILM_FEATURES = ("Trailers", "Commentaries", "Deleted Scenes", "Behind the Scenes")


def film_check_violations(film: DataFrame) -> DataFrame:
    """One row per film and broken check rule, with the offending value."""
    rating = F.col("rating")
    features = F.col("special_features")
    has_any = F.lit(False)
    for phrase in FILM_FEATURES:
        has_any = has_any | F.contains(features, F.lit(phrase))
    checks = F.array(
        F.when(~rating.isin(*FILM_RATINGS), F.struct(F.lit("rating").alias("rule"), rating.alias("value"))),
        F.when(
            ~has_any, F.struct(F.lit("special_features").alias("rule"), features.alias("value"))
        ),
    )
    return (
        film.select("film_id", F.explode(F.array_compact(checks)).alias("v"))
        .select("film_id", "v.rule", "v.value")
    )


LINE_DEFAULTS = {"special_offer_id": 1, "unit_price_discount": 0}


def apply_line_defaults(detail: DataFrame, loaded_at) -> DataFrame:
    """Distinct lines completed with the source's defaults and line total.

    A default fills a column only when the input lacks it entirely; explicit
    NULLs stay. ``line_total`` is ``qty * price * (1 - discount)`` to 6
    places, half away from zero, NULL when a factor is NULL.
    """
    df = detail
    for name, value in LINE_DEFAULTS.items():
        if name not in df.columns:
            dtype = "int" if name == "special_offer_id" else "decimal(19,4)"
            df = df.withColumn(name, F.lit(value).cast(dtype))
    if "modified_date" not in df.columns:
        stamp = loaded_at.isoformat(sep=" ")
        df = df.withColumn("modified_date", F.lit(stamp).cast("timestamp_ntz"))
    df = unique_order_lines(df)
    a = line_amounts(
        F.col("order_qty"), F.col("unit_price"), F.col("unit_price_discount"), F.lit(0)
    )
    return df.withColumn("line_total", F.round(a["total"], 6).cast("decimal(38,6)"))
