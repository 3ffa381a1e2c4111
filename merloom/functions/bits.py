"""Bitwise operations on bigint columns."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def single_bit(position: Column) -> Column:
    """Return a bigint mask with only the bit at ``position`` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def low_bits(value: Column, n_bits: int) -> Column:
    """Return the ``n_bits`` least significant bits of ``value``."""
    return value.bitwiseAND(2**n_bits - 1)
