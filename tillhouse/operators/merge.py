"""Upsert changes into a current-state table and identify the affected rows and days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, first, isnotnull, isnull, max_by, struct, when

from tillhouse.functions.times import truncate_to_day
from tillhouse.operators.frames import union_with_label, union_all
from tillhouse.schemas import ARRIVAL_ORDER

_IS_WRITTEN = "action IN ('inserted', 'updated')"


def upsert_newer_wins(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Upsert `changes` into `target`, returning one row per key found in either input.

    Only the latest change per key is considered. It overwrites every column, even with nulls, if its version
    (`version_cols`, nulls first) is strictly greater. No rows are deleted, and null keys are treated as equal.

    Two columns are added. `action` is inserted, updated, ignored (an older or equal version) or untouched.
    `replaced` holds the previous row for an updated key.

    This is a single aggregation over both inputs, so each task reduces a hot key's changes to one before the shuffle.
    """

    def get_version(side: str) -> Column:
        return when(
            isnotnull(side), struct(*(f"{side}.{name}" for name in version_cols))
        )

    row = struct(*target.columns)
    combined = union_all(
        [
            target.select(*keys, row.alias("_old")),
            changes.select(*keys, row.alias("_new")),
        ]
    )
    paired = combined.groupBy(*keys).agg(
        first("_old", ignorenulls=True).alias("_old"),
        max_by("_new", get_version("_new")).alias("_new"),
    )
    action = (
        when(isnull("_new"), "untouched")
        .when(isnull("_old"), "inserted")
        .when(get_version("_new") > get_version("_old"), "updated")
        .otherwise("ignored")
    )
    resolved = paired.withColumn("action", action).withColumn(
        "_kept", expr(f"IF({_IS_WRITTEN}, _new, _old)")
    )
    return resolved.selectExpr(
        "_kept.*", "action", "IF(action = 'updated', _old, NULL) AS replaced"
    )


def written_rows(merged: DataFrame) -> DataFrame:
    """Return the inserted and updated rows from an `upsert_newer_wins` result."""
    return merged.filter(_IS_WRITTEN)


def replaced_rows(merged: DataFrame) -> DataFrame:
    """Return the previous version of each updated row in an `upsert_newer_wins` result."""
    return merged.filter("action = 'updated'").select("replaced.*")


def affected_days(changes: DataFrame, merged: DataFrame, time_col: str) -> DataFrame:
    """Return the days whose aggregates a merge invalidates, as `day`, `incoming_rows` and `replaced_orders`.

    This includes the days of all changes, applied or not, and the previous days of the replaced rows. Without
    the latter, an order that moves to another day would still be counted on its original day.
    """
    day = truncate_to_day(time_col).alias("day")
    days_df = union_with_label(
        "side",
        {
            "incoming": changes.select(day),
            "replaced": replaced_rows(merged).select(day),
        },
    )
    return (
        days_df.filter("day IS NOT NULL")
        .groupBy("day")
        .agg(
            expr("count_if(side = 'incoming') AS incoming_rows"),
            expr("count_if(side = 'replaced') AS replaced_orders"),
        )
    )
