"""Strict parsing of numeric strings. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXPONENT_PATTERN = r"(?:[eE][+-]?\d++)?"
# Stricter than Spark's cast, which also accepts NaN, hexadecimal and suffixed forms such as 2d.
_NUMBER_PATTERN = rf"\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++){_EXPONENT_PATTERN}|(?i:inf(?:inity)?))\s*+\z"
_DIGITS_ONLY_PATTERN = r"\A\d++\z"
_ZERO_PATTERN = rf"\A\s*+[+-]?(?:0++\.?0*+|\.0++){_EXPONENT_PATTERN}\s*+\z"
_UP_TO_19_SIG_DIGITS_PATTERN = r"\A\s*+[+-]?[0.]*+(?:\d\.?){1,19}+[0.]*+(?!\d)"


def to_double(text: Column) -> Column:
    """Parse a decimal number to the nearest double or a signed infinity, ignoring surrounding ASCII whitespace."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def to_long(text: Column) -> Column:
    """Parse a number such as ``12``, ``12.0`` or ``1.2e1`` exactly, if it is an integer that fits in 64 bits.

    Such a number has at most 19 significant digits. Checking the digit count and magnitude first
    protects the decimal cast from precision loss and extreme exponents.
    """
    decimal_value = text.try_cast("decimal(38,19)")
    is_representable = text.rlike(_UP_TO_19_SIG_DIGITS_PATTERN) & F.abs(
        to_double(text)
    ).between(1.0, 2.0**63)
    return (
        F.when(text.rlike(_DIGITS_ONLY_PATTERN), text.try_cast("bigint"))
        .when(text.rlike(_ZERO_PATTERN), 0)
        .when(
            is_representable,
            F.when(decimal_value % 1 == 0, decimal_value.try_cast("bigint")),
        )
    )


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(value) < float("inf"), value)
