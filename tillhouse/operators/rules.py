"""Validate rows against named data quality rules and report violations.

Rules map a name to a SQL condition. A rule is violated when its condition evaluates to false or null.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, count_if, expr, when

from tillhouse.operators.frames import all_of, any_of

Rules = Mapping[str, str]


def valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule. Simple conditions are pushed down to the scan."""
    return df.filter(all_of(map(expr, rules.values())))


def passes_rules(rules: Rules) -> Column:
    """Return a non-null boolean column indicating whether a row passes every rule."""
    return ~any_of(map(_is_violated, rules.values()))


def invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that violate any rule, with those rules' names comma-separated in order in `failed_rules`."""
    failed_rules = concat_ws(
        ",", *(when(_is_violated(condition), name) for name, condition in rules.items())
    )
    return df.filter(~passes_rules(rules)).withColumn("failed_rules", failed_rules)


def count_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Count violations in a single pass, returning one row per `rule` with its `row_count`."""
    counts = df.agg(
        *(
            count_if(_is_violated(condition)).alias(name)
            for name, condition in rules.items()
        )
    )
    return counts.unpivot([], list(rules), "rule", "row_count")


def _is_violated(condition: str) -> Column:
    return expr(f"({condition}) IS NOT TRUE")
