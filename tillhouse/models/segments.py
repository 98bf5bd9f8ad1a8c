"""RFM (recency, frequency, monetary) customer segmentation using k-means."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    datediff,
    expm1,
    get,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.analytics.customers import filter_identified_customers
from tillhouse.functions.numbers import money_sum
from tillhouse.session import materialize

_RFM_FEATURES = ("recency_days", "orders", "revenue")


def segment_customers(
    history: DataFrame, as_of: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's RFM features, standardised feature array (`point`) and zero-based `segment`.

    Features are log-transformed first so that a few wholesale accounts do not dominate the
    clustering.
    """
    customers = materialize(
        filter_identified_customers(history)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count_distinct("order_id").alias("orders"),
            money_sum("revenue").alias("revenue"),
        )
    )
    log_features = [log1p(feature) for feature in _RFM_FEATURES]
    stats = customers.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        )
    ).first()
    standardised = [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_features, stats, strict=True)
    ]
    scaled_df = customers.withColumn("point", array(*standardised))
    if not any(has_variance for _, _, has_variance in stats):
        return scaled_df.withColumn("segment", lit(0))

    features_df = scaled_df.withColumn("features", array_to_vector(F.col("point")))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, both standardised (`centre`) and in original feature units."""
    return segmented.groupBy("segment").agg(
        count("*").alias("customers"),
        array(*(avg(get("point", i)) for i in range(len(_RFM_FEATURES)))).alias(
            "centre"
        ),
        *(
            expm1(avg(log1p(feature))).alias(f"typical_{feature}")
            for feature in _RFM_FEATURES
        ),
    )
