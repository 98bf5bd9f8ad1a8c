"""Number parsing and monetary aggregations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import DataType, DecimalType

from tillhouse.schemas import TOTAL_MONEY

PLAIN_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def round_and_cast(value: Column, data_type: DataType) -> Column:
    """Cast `value` to a decimal or integer type, rounding half away from zero. Return null on overflow.

    Integers are cast via a decimal, because a direct cast would truncate or reject a fraction.
    """
    if isinstance(data_type, DecimalType):
        return value.try_cast(data_type.simpleString())
    return value.try_cast("decimal(20,0)").try_cast(data_type.simpleString())


def parse_plain_number(text: Column, data_type: DataType) -> Column:
    """Parse `text` as a plain decimal, returning null if it is malformed or overflows `data_type`.

    Padding, exponents and decimal commas are all rejected, even though a cast would accept some of them.
    """
    return when(text.rlike(PLAIN_DECIMAL_PATTERN), round_and_cast(text, data_type))


def cast_to_money(amount: Column) -> Column:
    """Cast `amount` to the type used for all published totals."""
    return amount.cast(TOTAL_MONEY.simpleString())


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of `amount`, or null if there are no non-null values."""
    return cast_to_money(F.sum(amount))


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of `amount`, or 0 if there are no non-null values."""
    return cast_to_money(coalesce(F.sum(amount), lit(0)))
