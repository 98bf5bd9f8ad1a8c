"""Customer analytics: lifetime value, cohort retention and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    desc,
    first,
    months_between,
)

from tillhouse.functions.numbers import money_sum
from tillhouse.functions.times import truncate_to_month
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import rank_descending, top_per_group
from tillhouse.plans.kpis import sales_amounts
from tillhouse.session import materialize


def filter_identified_customers(history: DataFrame) -> DataFrame:
    """Return the history lines with a non-null, non-empty `customer_id`."""
    return history.filter("customer_id <> ''")


def sales_summary(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's region, lifetime totals, top category by revenue, and revenue rank."""
    lines = filter_identified_customers(history)
    totals = lines.groupBy("customer_id").agg(
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"),
        count_distinct("order_id").alias("orders"),
        *sales_amounts(),
    )
    by_category = lines.dropna(subset="category").groupBy("customer_id", "category")
    by_category = by_category.agg(F.sum("revenue").alias("spent"))
    top_category = top_per_group(
        by_category, ["customer_id"], [desc("spent"), "category"], 1, "place"
    )
    summary = (
        totals.join(
            top_category.selectExpr("customer_id", "category AS top_category"),
            "customer_id",
            "left",
        )
        .join(customers.select("customer_id", "region"), "customer_id", "left")
        .select(
            "customer_id",
            "region",
            "first_day",
            "last_day",
            "orders",
            "revenue",
            "gross_margin",
            "top_category",
        )
    )
    return rank_descending(materialize(summary), "revenue", "revenue_rank")


def cohort_retention(history: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by month of first purchase.

    Lines are pre-aggregated by customer and month, so partitions of both windows have at most one row per month.
    """
    monthly = filter_identified_customers(history).groupBy(
        "customer_id", truncate_to_month("order_date").alias("month")
    )
    monthly = monthly.agg(F.sum("revenue").alias("revenue"))
    cohorts = (
        monthly.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"), money_sum("revenue").alias("revenue")
        )
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohorts.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "revenue",
        "active_customers / cohort_size AS retention",
    )


def identity_groups(transactions: DataFrame) -> DataFrame:
    """Group customer ids that are linked by shared email addresses, directly or transitively.

    `group_id` is the numerically smallest id in the connected component. Each id is linked only to the smallest
    id with the same address, so an address shared by n ids produces n - 1 edges rather than all pairs.
    """
    email_expr = "IF(contains(email, '@'), lower(trim(email)), NULL) AS address"
    customer_emails = transactions.selectExpr(
        "bigint(customer_id) AS customer_id", email_expr
    ).dropna(subset="customer_id")
    customer_emails = materialize(customer_emails.distinct())
    valid_emails = customer_emails.dropna(subset="address")
    email_stats = valid_emails.groupBy("address").agg(
        F.min("customer_id").alias("right"), count("*").alias("users")
    )
    edge_sources = valid_emails.withColumnRenamed("customer_id", "left")
    edges = lookup(
        edge_sources,
        email_stats.filter("users > 1"),
        "address",
        "inner",
        spread=["left"],
    )

    non_root_members = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = non_root_members.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    members = (
        customer_emails.select("customer_id")
        .distinct()
        .join(non_root_members, "customer_id", "left")
    )
    members = members.withColumn("group_id", coalesce("group_id", "customer_id"))
    return lookup(members, group_sizes, "group_id", spread=["customer_id"]).fillna(
        {"group_size": 1}
    )
