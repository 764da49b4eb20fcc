"""Exact integer arithmetic with no intermediate conversion to double."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    return int_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def ceil_div(dividend: Column, divisor: int) -> Column:
    return floor_div(dividend + (divisor - 1), divisor)


def bit_mask(position: Column) -> Column:
    """Return a BIGINT with only the bit at ``position`` modulo 64 set."""
    shift = position.bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), shift)
