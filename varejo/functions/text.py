"""Text clean-up and lenient parsing of delivered values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from varejo.schema import NULL_TOKENS


def code(value: Column) -> Column:
    """Trimmed, upper-cased code ('pf ' equals 'PF'); null or empty is null."""
    cleaned = F.upper(F.trim(value))
    return F.when(cleaned != "", cleaned)


def is_null_token(value: Column) -> Column:
    """True when a raw cell is missing or one of the null tokens."""
    return value.isNull() | value.isin(NULL_TOKENS)


def _decimal(value: Column) -> Column:
    return value.try_cast("decimal(38,18)")


def lenient_integer(value: Column) -> Column:
    """An integer from text: '12', '12.0' and '1e3' are valid; '1.5', '1,5',
    'inf', 'abc' and the null tokens give null."""
    number = _decimal(F.when(~is_null_token(value), value))
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def is_valid_integer(value: Column) -> Column:
    number = _decimal(value)
    return number.isNotNull() & (number == F.floor(number)) & number.try_cast("bigint").isNotNull()


def lenient_measure(value: Column) -> Column:
    """A decimal(18,4) amount from text, rounded to 4 places; text that is not a
    finite '.'-decimal number (such as '1,5' or 'inf') gives null."""
    number = _decimal(F.when(~is_null_token(value), value))
    return F.round(number, 4).try_cast("decimal(18,4)")


def is_valid_measure(value: Column) -> Column:
    return F.round(_decimal(value), 4).try_cast("decimal(18,4)").isNotNull()


def null_if_token(value: Column) -> Column:
    """Text with the null tokens turned into null; other text keeps case and spaces."""
    return F.when(~is_null_token(value), value)
