"""Demand forecasting and discount response models."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_add, datediff, expr, lit

# Weekly exponential decay factors for the demand level and the day-of-week seasonality.
_LEVEL_DECAY = 0.7
_PATTERN_DECAY = 0.98


def forecast_units(
    history: DataFrame, trained_until: date, horizon_weeks: int = 4
) -> DataFrame:
    """Forecast daily units per category for the weeks after `trained_until`, using order lines up to that date.

    The forecast is the category's recent weekly level times the weekday's long-run share of weekly units, both
    exponentially weighted. The output also includes `actual_units` and `baseline_units`, a seasonal naive
    baseline taken from the same weekday of the last training week.
    """
    days_ahead = datediff("order_date", lit(trained_until)).alias("ahead")
    daily_units = (
        history.dropna(subset="category")
        .groupBy("category", days_ahead)
        .agg(F.sum("quantity").alias("units"))
    )

    training = daily_units.filter("ahead <= 0").selectExpr(
        "*", "-ahead DIV 7 AS age", "pmod(ahead - 1, 7) + 1 AS weekday"
    )
    weekday_stats = training.groupBy("category", "weekday").agg(
        expr(f"sum(units * pow({_LEVEL_DECAY}, age)) AS recent"),
        expr(f"sum(units * pow({_PATTERN_DECAY}, age)) AS usual"),
        expr("sum(IF(age = 0, units, 0)) AS last_week"),
        expr("max(age) + 1 AS weeks"),
    )
    model = weekday_stats.groupBy("category").agg(
        expr(
            f"sum(recent) * (1 - {_LEVEL_DECAY}) / (1 - pow({_LEVEL_DECAY}, max(weeks))) AS level"
        ),
        expr("sum(usual) AS usual_week"),
        expr(
            "map_from_entries(collect_list(struct(weekday, struct(usual, last_week)))) AS weekdays"
        ),
    )
    forecast_days = model.selectExpr(
        "*", f"explode(sequence(1, {7 * horizon_weeks})) AS ahead"
    )
    forecast_days = forecast_days.withColumn(
        "weekday", expr("try_element_at(weekdays, pmod(ahead - 1, 7) + 1)")
    )
    return forecast_days.join(
        daily_units.filter("ahead > 0"), ["category", "ahead"], "left"
    ).select(
        "category",
        date_add(lit(trained_until), "ahead").alias("day"),
        expr("coalesce(units, 0) AS actual_units"),
        expr("coalesce(weekday.last_week, 0) AS baseline_units"),
        expr(
            "coalesce(level * try_divide(weekday.usual, usual_week), 0) AS forecast_units"
        ),
    )


def evaluate(forecast: DataFrame) -> DataFrame:
    """Return one row with total `actual_units` and the total absolute errors of the forecast and the baseline."""
    return forecast.selectExpr(
        "sum(abs(forecast_units - actual_units)) AS forecast_error",
        "sum(abs(baseline_units - actual_units)) AS baseline_error",
        "sum(actual_units) AS actual_units",
    )


def discount_response(history: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on discount per subcategory, and report its R-squared.

    The fit is null without at least two distinct discounts. This is detected by comparing the exact minimum and
    maximum, since floating-point error rarely leaves the variance of a constant column at exactly zero.
    """
    observations = history.selectExpr(
        "*", "ln(quantity) AS y", "double(discount_pct) AS x"
    )
    fits = observations.groupBy("category", "subcategory").agg(
        count("*").alias("line_count"),
        expr("min(discount_pct) < max(discount_pct) AS discounts_vary"),
        expr("min(quantity) < max(quantity) AS quantities_vary"),
        *(
            expr(f"regr_{stat}(y, x) AS {stat}")
            for stat in ("intercept", "slope", "r2")
        ),
    )
    return fits.selectExpr(
        "category",
        "subcategory",
        "line_count",
        "IF(discounts_vary, intercept, NULL) AS intercept",
        "IF(discounts_vary, IF(quantities_vary, slope, 0), NULL) AS slope",
        "IF(discounts_vary AND quantities_vary, r2, NULL) AS r_squared",
    )
