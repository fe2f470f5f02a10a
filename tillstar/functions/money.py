"""Monetary amounts whose sums are exact and independent of partitioning.

An amount is a struct whose ``exact`` field is a decimal. Prices of 10^24 or more overflow it and
are stored in the floating-point ``outsized`` field, so they are still included in totals. Both
fields are null for an unknown amount.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

# Leaves room to multiply by a 16-bit quantity and sum within Spark's 38-digit precision limit.
PRICE_TYPE = "decimal(28,4)"


def _make_amount(exact: Column, overflow: Column) -> Column:
    return F.struct(exact.alias("exact"), overflow.alias("outsized"))


def _parts(amount: Column | str) -> tuple[Column, Column]:
    column = F.col(amount) if isinstance(amount, str) else amount
    return column["exact"], column["outsized"]


def price_to_amount(price: Column) -> Column:
    """Convert a price to an amount struct with four decimal places."""
    exact = price.try_cast(PRICE_TYPE)
    return _make_amount(exact, F.when(exact.isNull(), price))


def multiply_amount(amount: Column | str, quantity: Column) -> Column:
    """Multiply an amount by a 16-bit quantity."""
    return _make_amount(*[part * quantity for part in _parts(amount)])


def negate_amount(amount: Column | str) -> Column:
    """Negate an amount."""
    return _make_amount(*[-part for part in _parts(amount)])


def total(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum the non-null amounts, as an aggregate or over a window."""
    return _make_amount(
        *[F.sum(part).over(over) if over else F.sum(part) for part in _parts(amount)]
    )


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimal places, with ties rounded away from zero."""
    exact, overflow = _parts(amount)
    return _make_amount(F.round(exact, 2), overflow)


def as_double(amount: Column | str) -> Column:
    """Convert an amount to a double, or null if it is unknown."""
    exact, overflow = _parts(amount)
    return F.coalesce(exact.cast("double") + F.zeroifnull(overflow), overflow)


def to_rounded_double(amount: Column | str) -> Column:
    """Round an amount to two decimal places and convert it to a double for reporting."""
    return as_double(round_to_cents(amount))
