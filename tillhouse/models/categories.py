"""Product category prediction from name, brand and price.

The model is naive Bayes, stored as a table with one weight per observed (feature, category) pair.
Fitting is an aggregation and prediction is a join, so the vocabulary can scale with the catalogue.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_union,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    try_divide,
)

from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_per_group

# Pseudo-count added to each feature, distributed across categories in proportion to their size.
_SMOOTHING = 3.0

# A constant feature that makes the most frequent category a candidate for every product.
_ANY_PRODUCT = "any"


def split_products(products: DataFrame) -> DataFrame:
    """Assign each product a `data_split`, deterministically holding out a quarter of the labelled ones for testing."""
    return products.dropna(subset="sku").selectExpr(
        "sku",
        "CASE WHEN coalesce(category, '') = '' THEN 'unlabelled' WHEN md5(sku) < '4' THEN 'test' ELSE 'train' END"
        " AS data_split",
        "category",
        "product_name",
        "brand",
        "price",
    )


def fit(training: DataFrame) -> DataFrame:
    """Fit the model, returning a `weight` per feature (`clue`) and `category`, with the category's log `prior`."""
    priors = training.groupBy("category").agg(
        try_divide(count("*"), lit(training.count())).alias("share")
    )
    feature_counts = (
        training.select("category", explode(_product_features()).alias("clue"))
        .groupBy("clue", "category")
        .count()
    )
    fallback = priors.orderBy(desc("share"), "category").limit(1)
    fallback = fallback.withColumns({"clue": lit(_ANY_PRODUCT), "count": lit(0)})
    return (
        lookup(feature_counts, priors, "category")
        .unionByName(fallback)
        .select(
            "clue",
            "category",
            _to_millionths(log1p(col("count") / (_SMOOTHING * col("share")))).alias(
                "weight"
            ),
            _to_millionths(log("share")).alias("prior"),
        )
    )


def predict(model: DataFrame, products: DataFrame) -> DataFrame:
    """Add `predicted_category` to `products`. It is null only if the model has no categories."""
    features = products.select(
        "sku", explode(array_append(_product_features(), _ANY_PRODUCT)).alias("clue")
    )
    scores = lookup(features, model, "clue", "inner", spread=["sku"]).groupBy(
        "sku", "category"
    )
    scores = scores.agg(expr("sum(weight) + max(prior) AS score"))
    top_categories = top_per_group(
        scores, ["sku"], [desc("score"), "category"], 1, "place"
    )
    return products.join(
        top_categories.selectExpr("sku", "category AS predicted_category"),
        "sku",
        "left",
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of `test_products` and the test set `accuracy`."""
    test_predictions = predictions.filter("data_split = 'test'")
    return test_predictions.selectExpr(
        "count(*) AS test_products",
        "avg(int(category <=> predicted_category)) AS accuracy",
    )


def _product_features() -> Column:
    """Extract a product's name tokens, brand and log-scale price bucket; each bucket spans an increase of about 65%."""
    name_tokens = regexp_extract_all(
        lower(coalesce("product_name", lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    attribute_features = expr(
        "array('brand:' || brand, 'price:' || floor(2 * log1p(abs(price))))"
    )
    return array_union(name_tokens, array_compact(attribute_features))


def _to_millionths(value: Column) -> Column:
    # Integer sums are order-independent, so identical products always get identical scores.
    return F.round(value * 1e6).cast("bigint")
