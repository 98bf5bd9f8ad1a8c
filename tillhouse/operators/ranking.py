"""Top-N per group, deduplication by key, and global ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    floor,
    log1p,
    signum,
)

from tillhouse.operators.joins import lookup
from tillhouse.schemas import ARRIVAL_ORDER

# Above `_VALUE_RESOLUTION`, a band's width is about 0.2% of its values. Scores from 0 to 1 therefore span thousands
# of bands, while even signed 38-digit numbers need fewer than 100,000.
_BANDS_PER_LOG_UNIT = 512
_VALUE_RESOLUTION = 1e-4


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first `limit` rows by `order_by`, numbered from 1 in `rank_col`.

    Filtering directly on the row number lets Spark reduce each group to `limit` rows per task
    before the shuffle, so a skewed group is never sent to a single task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Deduplicate on `keys`, keeping the latest row by `version_cols`. Null keys are treated as equal."""
    return top_per_group(
        df, keys, [desc(name) for name in version_cols], 1, "_position"
    ).drop("_position")


def rank_descending(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add `rank_col`: 1 plus the number of rows with a strictly greater `value_col`, or null for a null value.

    An unpartitioned rank window would sort the table in one task. Instead, rows are counted per distinct value and
    ranked within narrow logarithmic bands, so only the band totals pass through a single partition.
    """
    numeric_value = col(value_col).cast("double")
    band = floor(
        signum(numeric_value)
        * log1p(F.abs(numeric_value) / _VALUE_RESOLUTION)
        * _BANDS_PER_LOG_UNIT
    )
    value_counts = (
        df.filter(numeric_value.isNotNull())
        .groupBy(value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_band", band)
    )

    def count_preceding_rows(window) -> Column:
        return F.sum("_rows").over(window) - col("_rows")

    bands = value_counts.groupBy("_band").agg(F.sum("_rows").alias("_rows"))
    bands = bands.select(
        "_band",
        count_preceding_rows(Window.orderBy(desc("_band"))).alias("_ahead_of_band"),
    )
    local_offsets = value_counts.withColumn(
        "_ahead",
        count_preceding_rows(Window.partitionBy("_band").orderBy(desc(value_col))),
    )
    ranks = local_offsets.join(broadcast(bands), "_band").select(
        value_col, expr("_ahead_of_band + _ahead + 1").alias(rank_col)
    )
    return lookup(df, ranks, value_col)
