"""Repeat purchase prediction using logistic regression.

The model is trained on the period before the cutoff, with customer features as of the start of that period
and labels indicating a purchase during it. It is then applied to the features as of the cutoff.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    lit,
    log1p,
    sqrt,
    when,
)

from tillhouse.analytics.customers import filter_identified_customers
from tillhouse.operators.ranking import rank_descending
from tillhouse.session import materialize, run_concurrently

_RECENT_DAYS = 180


def score_customers(history: DataFrame, cutoff: date, horizon_end: date) -> DataFrame:
    """Return a `score` for purchasing by `horizon_end` and the `bought_again` label per customer known at `cutoff`.

    Order lines after `cutoff` do not affect the score.
    """
    training_data, scoring_data = run_concurrently(
        history.sparkSession,
        lambda: materialize(
            _build_features_and_labels(history, cutoff - (horizon_end - cutoff), cutoff)
        ),
        lambda: materialize(_build_features_and_labels(history, cutoff, horizon_end)),
    )
    if training_data.selectExpr("min(bought_again) < max(bought_again)").first()[0]:
        score = _fit_purchase_probability(training_data)
    else:
        # Training needs both classes. Fall back to assuming that orders continue at their historical rate.
        score = 1 - exp(-_order_rate() * (horizon_end - cutoff).days)
    return scoring_data.select(
        "customer_id", "orders", "recency_days", "bought_again", score.alias("score")
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with the `customers` and `returning` counts and the `area_under_roc`, counting ties as half."""
    rank_groups = rank_descending(
        scored.select("score", "bought_again"), "score", "rank"
    ).groupBy("rank")
    rank_groups = rank_groups.agg(
        count("*").alias("tied"), count_if("bought_again").alias("positive")
    )
    totals = rank_groups.selectExpr(
        "sum(tied) AS customers",
        "sum(positive) AS returning",
        "sum(positive * (rank + (tied - 1) / 2)) AS rank_sum",
    )
    # Mann-Whitney U: the positives' rank sum exceeds its minimum by one per pair where a negative outranks a positive.
    inversions = "rank_sum - (returning + 1) / 2 * returning"
    pairs = "double(returning) * (customers - returning)"
    return totals.selectExpr(
        "customers",
        "returning",
        f"1 - try_divide({inversions}, {pairs}) AS area_under_roc",
    )


def _build_features_and_labels(
    history: DataFrame, cutoff: date, horizon_end: date
) -> DataFrame:
    """Build each customer's features as of `cutoff`, labelled by whether they purchased again by `horizon_end`."""
    order_lines = filter_identified_customers(history).filter(
        col("order_date") <= horizon_end
    )
    order_lines = order_lines.withColumn(
        "age", when(col("order_date") <= cutoff, datediff(lit(cutoff), "order_date"))
    )
    orders = order_lines.groupBy("customer_id", "order_id").agg(
        F.min("age").alias("newest"),
        F.max("age").alias("oldest"),
        expr("bool_or(age IS NULL) AS is_later"),
    )
    customers = orders.groupBy("customer_id").agg(
        count("newest").alias("orders"),
        count_if(col("newest") < _RECENT_DAYS).alias("recent_orders"),
        F.min("newest").alias("recency_days"),
        F.max("oldest").alias("tenure_days"),
        bool_or("is_later").alias("bought_again"),
    )
    return customers.filter("orders > 0")


def _order_rate() -> Column:
    """Return orders per day, smoothed to avoid overestimating the rate for new customers."""
    return col("orders") / (col("tenure_days") + _RECENT_DAYS)


def _fit_purchase_probability(training_data: DataFrame) -> Column:
    """Fit a logistic regression on `training_data` and return it as a Column expression over the same columns."""
    features = [
        log1p("orders"),
        log1p("recent_orders"),
        sqrt("recency_days"),
        sqrt("tenure_days"),
    ]
    label = col("bought_again").cast("double")
    training_vectors = training_data.select(
        array_to_vector(array(*features)).alias("features"), label.alias("label")
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4, family="binomial").fit(
        training_vectors
    )
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, features, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
