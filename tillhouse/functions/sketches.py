"""Bounded-size sketches that can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_xor,
    hll_sketch_agg,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

# 2**14 registers: at most 16 KB per sketch, with a standard error of about 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's distinct non-null values into a HyperLogLog sketch.

    Values are hashed first, because the sketch supports few types natively and would skip empty strings.
    """
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _REGISTER_BITS)


def row_set_fingerprint(*columns: Column | str) -> Column:
    """Aggregate a group of distinct rows into an order-independent 128-bit fingerprint."""
    return struct(
        *(
            bit_xor(xxhash64(lit(salt), *columns)).alias(salt)
            for salt in ("first", "second")
        )
    )
