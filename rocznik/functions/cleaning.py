"""Reading landed value text as numbers.

Counts keep only the digits 0-9, so ``1 234``, ``1,000`` and ``120.0`` give
1234, 1000 and 1200.  Decimals turn commas into dots, ignore outer blanks and
must then be a plain decimal number, rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number after commas became dots: sign, digits, fraction, exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Leading and trailing blanks, the no-break space included.
OUTER_BLANKS = " \t\n\x0b\f\r\u00a0"


def count_digits(value: Column) -> Column:
    """The digits 0-9 of the text, in order; every other character is deleted."""
    return F.regexp_replace(value, "[^0-9]", "")


def clean_count(value: Column) -> Column:
    """Whole number from the digits of the text; NULL when no digit is left or BIGINT cannot hold them."""
    return count_digits(value).try_cast("bigint")


def decimal_text(value: Column) -> Column:
    """The text with commas turned into dots and outer blanks removed."""
    return F.btrim(F.translate(value, ",", "."), F.lit(OUTER_BLANKS))


def clean_decimal(value: Column, precision: int = 18, scale: int = 2) -> Column:
    """Decimal with ``scale`` places, rounded half away from zero; NULL if not a number."""
    text = decimal_text(value)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(f"decimal({precision},{scale})"))


def _count_decimal(value: Column, precision: int, scale: int) -> Column:
    """The digits of a count text as a decimal; NULL when there is none or they don't fit."""
    return count_digits(value).try_cast(f"decimal({precision},{scale})")


def clean_value(value: Column, is_count: bool, precision: int = 38, scale: int = 2) -> Column:
    """Clean by kind into one decimal type, so counts and decimals share a column."""
    if is_count:
        return _count_decimal(value, precision, scale)
    return clean_decimal(value, precision, scale)


def clean_by_kind(value: Column, is_count: Column, precision: int = 38, scale: int = 2) -> Column:
    """As ``clean_value`` with the kind taken from a boolean column."""
    return F.when(is_count, _count_decimal(value, precision, scale)).otherwise(
        clean_decimal(value, precision, scale)
    )


def unreadable_count(value: Column) -> Column:
    """True when a count text is NULL or holds no digit 0-9."""
    return value.isNull() | ~value.rlike("[0-9]")


def year_int(year: Column) -> Column:
    """Integer year from text or number, such as ``2023`` or ``2023.0``; SMALLINT."""
    text = F.trim(year.cast("string"))
    return F.coalesce(text.try_cast("smallint"), text.try_cast("decimal(12,4)").try_cast("smallint"))
