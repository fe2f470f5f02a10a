"""Parse numbers and prices from noisy strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CURRENCY = "£"


def abs_or_null(number: Column) -> Column:
    """Return the absolute value, or null if the number has overflowed to infinity."""
    return F.nullif(F.abs(number), F.lit(float("inf")))


def _strip_non_numeric(text: Column) -> Column:
    return F.regexp_replace(text, r"[^\d.]", "")


def leading_sign(text: Column) -> Column:
    """Return -1 if the first character is a minus sign, otherwise 1."""
    return F.when(text.startswith("-"), -1).otherwise(1)


def extract_number(text: Column, keep_sign: bool = False) -> Column:
    """Parse a double after removing everything but digits and decimal points: 'J78' gives 78.

    Commas are stripped, so '1,299' gives 1299 and a decimal comma is lost. The minus sign is also
    dropped unless ``keep_sign`` is set.
    """
    number = abs_or_null(_strip_non_numeric(text).try_cast("double"))
    return number * leading_sign(text) if keep_sign else number


def extract_integer(text: Column) -> Column:
    """Parse the string's digits as a 32-bit integer; return null on a decimal point or overflow."""
    return _strip_non_numeric(text).try_cast("int")


def price_currency(price: Column) -> Column:
    """Return a price string's leading currency symbol, or ``DEFAULT_CURRENCY`` for a null price."""
    return F.coalesce(F.substring(price, 1, 1), F.lit(DEFAULT_CURRENCY))
