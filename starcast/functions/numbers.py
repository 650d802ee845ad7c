"""Parsing and validation of numeric strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's own cast also accepts "NaN", "Infinity", "1d" and hexadecimal floats.
_DECIMAL_CHARACTERS = "0123456789.+-eE "


def parse_finite_number(text: Column) -> Column:
    """Parse `text` as a double, returning null unless it is a finite decimal number.

    A sign, an exponent and leading or trailing spaces are allowed.
    """
    number = text.try_cast("double")
    is_decimal = F.ltrim(text, F.lit(_DECIMAL_CHARACTERS)) == ""
    return F.when(is_decimal & (F.abs(number) < math.inf), number)


def is_bad_number(text: Column) -> Column:
    """Check whether `text` is non-null but is not a finite decimal number."""
    return text.isNotNull() & parse_finite_number(text).isNull()


def sum_map_counts(counts: Column) -> Column:
    """Sum a map's string values, each truncated toward zero. Non-numeric values count as 0."""
    zero = F.lit(0).cast("bigint")

    def add(total: Column, text: Column) -> Column:
        return total + F.coalesce(parse_finite_number(text).try_cast("bigint"), zero)

    return F.coalesce(F.aggregate(F.map_values(counts), zero, add), zero)
