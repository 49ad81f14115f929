"""Bitsets that pack integers into 64-bit words, so that adjacent ids share one row."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright


def word_index(column: str) -> Column:
    """Return the index of the word containing a value. Supports any long, including negatives."""
    return shiftright(column, 6)


def bit_mask(column: str) -> Column:
    """Return the single-bit mask for a value within its word."""
    return expr(f"shiftleft(1L, int({column} & 63))")
