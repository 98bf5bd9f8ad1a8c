"""Named modelling jobs over the source tables or warehouse in `data_dir`.

Evaluation metrics are logged and stored under `models/`.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import today
from tillhouse.models import categories, demand, repeat_purchase, segments
from tillhouse.models.recommendations import Recommender
from tillhouse.plans.datasets import Datasets
from tillhouse.session import materialize
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Holdout periods: the last weeks before the as-of date are excluded from training and used for evaluation.
_FORECAST_WEEKS = 4
_QUARTER = timedelta(weeks=13)


def predict_product_category(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train a classifier on the catalogue and predict a category for every product, including unlabelled ones."""
    warehouse = Warehouse(spark, warehouse_dir)
    products = materialize(
        categories.split_products(Datasets(spark, data_dir).products)
    )
    model = warehouse.replace(
        "models/category_weights",
        categories.fit(products.filter("data_split = 'train'")),
    )
    predictions = categories.predict(model, products).select(
        "sku", "data_split", "category", "predicted_category"
    )
    predictions = warehouse.replace("models/category_predictions", predictions)
    _write_and_log_metrics(
        warehouse, "models/category_test", categories.evaluate(predictions)
    )
    return predictions


def forecast_category_units(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Forecast daily units per category for the last four weeks and evaluate against actual sales."""
    warehouse = Warehouse(spark, warehouse_dir)
    trained_until = (as_of or today()) - timedelta(weeks=_FORECAST_WEEKS)
    forecast = demand.forecast_units(
        Datasets(spark, data_dir, as_of).history, trained_until, _FORECAST_WEEKS
    )
    forecast = warehouse.replace("models/category_forecast", forecast)
    _write_and_log_metrics(warehouse, "models/forecast_test", demand.evaluate(forecast))
    return forecast


def discount_response(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Regress the log quantity of order lines on their discount for each subcategory."""
    return demand.discount_response(Datasets(spark, data_dir, as_of).history)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    segmented = segments.segment_customers(
        Datasets(spark, data_dir, as_of).history, as_of or today()
    )
    Warehouse(spark, warehouse_dir).replace(
        "models/segment_centres", segments.segment_centres(segmented)
    )
    return segmented.drop("point")


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Predict each customer's purchase probability for the last quarter from earlier data, and evaluate the scores."""
    as_of = as_of or today()
    scored = repeat_purchase.score_customers(
        Datasets(spark, data_dir, as_of).history, as_of - _QUARTER, as_of
    )
    _write_and_log_metrics(
        Warehouse(spark, warehouse_dir),
        "models/repeat_purchase_test",
        repeat_purchase.evaluate(scored),
    )
    return scored


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Recommend five unpurchased products to each customer and evaluate against the last quarter's purchases."""
    recommender = Recommender(
        Datasets(spark, data_dir, as_of).history, (as_of or today()) - _QUARTER
    )
    _write_and_log_metrics(
        Warehouse(spark, warehouse_dir),
        "models/recommendation_test",
        recommender.evaluate(),
    )
    return recommender.picks()


def _write_and_log_metrics(
    warehouse: Warehouse, table: str, metrics: DataFrame
) -> None:
    logger.info("%s: %s", table, warehouse.replace(table, metrics).first().asDict())
