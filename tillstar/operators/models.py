"""Customer and product models built on the warehouse facts.

* ``repeat_customer_model``: from a customer's first stored order, predict
  whether another order follows within a year (MLlib logistic regression,
  trained only on customers whose year has fully elapsed).
* ``customer_segments``: recency, frequency and spend scores from
  approximate quintiles (a mergeable sketch, no global sort) and a segment
  name per score pattern.
* ``product_demand_forecast``: next month's quantity per product from a
  least-squares trend over its monthly history. Months without sales count
  as zero; their contribution to the sums is added in closed form, so no
  product-by-month grid is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _date(date_key: Column) -> Column:
    return F.to_date(date_key.cast("string"), "yyyyMMdd")


# ------------------------------------------------------------ repeat buyers

REPEAT_FEATURES = [
    "first_total",
    "first_lines",
    "first_online",
    "first_products",
    "first_margin_pct",
    "first_month",
]


def first_order_features(fact_orders: DataFrame, fact_sales: DataFrame, horizon_days: int = 365) -> DataFrame:
    """One row per customer: features of the first stored order and a label.

    ``label`` is 1 when another order follows within ``horizon_days``;
    ``observable`` is false when the data ends before the horizon does.
    """
    lines = fact_sales.groupBy("sales_order_id").agg(
        F.count_distinct("product_key").alias("first_products"),
        F.sum("line_total").alias("_rev"),
        F.sum("gross_margin").alias("_margin"),
        F.max(F.col("is_online").cast("int")).alias("first_online"),
    )
    orders = fact_orders.select(
        "customer_key", "sales_order_id", "customer_order_number", _date(F.col("date_key")).alias("d"),
        "total_due", "line_count",
    )
    first = orders.filter(F.col("customer_order_number") == 1)
    nxt = orders.filter(F.col("customer_order_number") == 2).select(
        "customer_key", F.col("d").alias("next_date")
    )
    end = fact_orders.agg(F.max(_date(F.col("date_key")))).scalar()
    margin_pct = F.when(F.col("_rev") > 0, F.col("_margin") / F.col("_rev") * 100).otherwise(0.0)
    return (
        first.join(lines, "sales_order_id", "left")
        .join(nxt, "customer_key", "left")
        .select(
            "customer_key",
            F.col("d").alias("first_order_date"),
            F.col("total_due").cast("double").alias("first_total"),
            F.col("line_count").cast("double").alias("first_lines"),
            F.coalesce("first_online", F.lit(0)).cast("double").alias("first_online"),
            F.coalesce("first_products", F.lit(0)).cast("double").alias("first_products"),
            margin_pct.cast("double").alias("first_margin_pct"),
            F.month("d").cast("double").alias("first_month"),
            (F.col("next_date").isNotNull() & (F.datediff("next_date", "d") <= horizon_days))
            .cast("double")
            .alias("label"),
            (F.date_add("d", horizon_days) <= end).alias("observable"),
        )
    )


def train_repeat_model(features: DataFrame, holdout: float = 0.25, seed: int = 7):
    """Fit on observable customers (hash-split for a repeatable holdout).

    Returns the fitted pipeline and its holdout area under the ROC curve
    (NULL when the holdout lacks one of the classes). Without a customer to
    learn from, both are None.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    known = features.filter("observable")
    bucket = F.pmod(F.xxhash64("customer_key", F.lit(seed)), F.lit(1000)) / 1000.0
    train = known.filter(bucket >= holdout)
    test = known.filter(bucket < holdout)
    if not train.take(1):
        return None, None
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=REPEAT_FEATURES, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    classes = test.select("label").distinct().count()
    auc = (
        BinaryClassificationEvaluator(labelCol="label").evaluate(scored) if classes == 2 else None
    )
    return model, auc


def repeat_customer_model(fact_orders: DataFrame, fact_sales: DataFrame, horizon_days: int = 365) -> DataFrame:
    """Per customer: first-order features, label if known, repeat probability."""
    feats = first_order_features(fact_orders, fact_sales, horizon_days)
    model, auc = train_repeat_model(feats)
    if model is None:
        scored = feats.withColumn("prediction", F.lit(None).cast("double"))
        prob = F.lit(None).cast("double")
    else:
        from pyspark.ml.functions import vector_to_array

        scored = model.transform(feats)
        prob = vector_to_array("probability")[1]
    return scored.select(
        "customer_key",
        "first_order_date",
        *REPEAT_FEATURES,
        F.when(F.col("observable"), F.col("label").cast("int")).alias("repeat_within_horizon"),
        prob.alias("repeat_probability"),
        F.col("prediction").cast("int").alias("predicted_repeat"),
        F.lit(auc).cast("double").alias("holdout_auc"),
    )


# --------------------------------------------------------------- segments

SEGMENTS = [
    # (name, rule over r, f, m scores 1-5 where 5 is best)
    ("Champions", "r >= 4 AND f >= 4 AND m >= 4"),
    ("Loyal", "f >= 4"),
    ("Big Spenders", "m >= 4 AND r >= 3"),
    ("New", "r >= 4 AND f <= 2"),
    ("At Risk", "r <= 2 AND (f >= 3 OR m >= 3)"),
    ("Lost", "r <= 2"),
]


def _score(value: Column, cuts: Column, higher_is_better: bool = True) -> Column:
    """1-5 by how many quintile cut points ``value`` exceeds."""
    above = sum((value > cuts[i]).cast("int") for i in range(4))
    score = F.coalesce(above, F.lit(0)) + 1
    return (score if higher_is_better else F.lit(6) - score).cast("int")


def customer_segments(fact_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Recency, frequency and spend per customer, scored and named."""
    d = _date(F.col("date_key"))
    per = fact_orders.groupBy("customer_key").agg(
        F.max(d).alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_due").alias("monetary"),
    )
    end = fact_orders.agg(F.max(d)).scalar()
    per = per.withColumn("recency_days", F.datediff(end, F.col("last_order_date")))
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = per.agg(
        F.percentile_approx("recency_days", probs, accuracy).alias("r"),
        F.percentile_approx("frequency", probs, accuracy).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), probs, accuracy).alias("m"),
    )
    r_cuts = cuts.select("r").scalar()
    f_cuts = cuts.select("f").scalar()
    m_cuts = cuts.select("m").scalar()
    scored = per.select(
        "customer_key",
        "last_order_date",
        "recency_days",
        "frequency",
        F.col("monetary").cast("decimal(19,4)").alias("monetary"),
        _score(F.col("recency_days"), r_cuts, higher_is_better=False).alias("r"),
        _score(F.col("frequency"), f_cuts).alias("f"),
        _score(F.col("monetary").cast("double"), m_cuts).alias("m"),
    )
    segment = F.lit("Regular")
    for name, rule in reversed(SEGMENTS):
        segment = F.when(F.expr(rule), F.lit(name)).otherwise(segment)
    return scored.select(
        "customer_key",
        "last_order_date",
        "recency_days",
        "frequency",
        "monetary",
        F.col("r").alias("recency_score"),
        F.col("f").alias("frequency_score"),
        F.col("m").alias("monetary_score"),
        segment.alias("segment"),
    )


# --------------------------------------------------------------- forecast


def product_demand_forecast(product_margin: DataFrame, recent_months: int = 3) -> DataFrame:
    """Next month's quantity per product: a linear trend and a recent mean.

    Month index x counts from the product's first month with sales to the
    last month in the data (L); missing months are zeros. With n = months
    in that span, the sums of x and x^2 over all months are n(n-1)/2 and
    (n-1)n(2n-1)/6, and only months with sales add to the sums of y and xy.
    """
    mi = (F.col("year") * 12 + F.col("month") - 1).alias("mi")
    hist = product_margin.select("product_key", mi, F.col("total_qty").cast("double").alias("y"))
    last = hist.agg(F.max("mi")).scalar()
    per = hist.groupBy("product_key").agg(F.min("mi").alias("first_mi"))
    x = F.col("mi") - F.col("first_mi")
    sums = (
        hist.join(per, "product_key")
        .groupBy("product_key", "first_mi")
        .agg(
            F.sum("y").alias("sy"),
            F.sum(x * F.col("y")).alias("sxy"),
            F.count(F.lit(1)).alias("months_with_sales"),
            F.sum(F.when(F.col("mi") > last - recent_months, F.col("y")).otherwise(0.0)).alias("recent"),
        )
    )
    n = (last - F.col("first_mi") + 1).cast("double")
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    denom = n * sxx - sx * sx
    slope = F.when(denom != 0, (n * F.col("sxy") - sx * F.col("sy")) / denom).otherwise(0.0)
    intercept = (F.col("sy") - slope * sx) / n
    trend = F.greatest(intercept + slope * n, F.lit(0.0))
    recent_span = F.least(n, F.lit(float(recent_months)))
    next_mi = last + 1
    return sums.select(
        "product_key",
        F.format_string(
            "%04d-%02d", F.floor(next_mi / 12).cast("int"), (F.pmod(next_mi, F.lit(12)) + 1).cast("int")
        ).alias("forecast_month"),
        n.cast("int").alias("months_observed"),
        "months_with_sales",
        F.round(slope, 4).alias("monthly_trend"),
        F.round(trend, 2).alias("trend_forecast_qty"),
        F.round(F.col("recent") / recent_span, 2).alias("recent_mean_qty"),
    )
