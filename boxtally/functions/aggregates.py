"""Aggregate expressions that let Spark use hash aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, rint, try_divide, when

# Maps each integer type to the size of its range and a wider type that can hold that size.
_PACKINGS = {"int": (2**32, "bigint"), "bigint": (2**64, "decimal(20,0)")}


def last_amount(amount: Column, sort_key: Column, int_type: str) -> Column:
    """Return the last non-null `amount` by the 32-bit `sort_key`, taking the largest on ties.

    Like `max(struct(sort_key, amount))`, but packs the pair into one number to allow hash
    aggregation. A struct would make Spark sort every input row by the grouping key.
    """
    range_size, wide_type = _PACKINGS[int_type]
    base, offset = (
        lit(str(number)).cast(wide_type) for number in (range_size, range_size // 2)
    )
    packed = F.max(sort_key * base + (amount + offset))
    return (pmod(packed, base) - offset).cast(int_type)


def sum_scores(score: Column) -> Column:
    """Sum scores with a bit-identical result regardless of row order.

    Ranking depends on this: two equal sets of scores must tie. A score is whole dollars times a
    32-bit multiplier, so its integer part and short fractional part each sum without rounding.
    """
    integer_part = rint(score)
    return F.sum(integer_part) + F.sum(score - integer_part)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return when(denominator > 0, try_divide(numerator, denominator))
