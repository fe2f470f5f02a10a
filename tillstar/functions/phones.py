"""Phone numbers in the shape used in the United Kingdom."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.text import is_full_match, remove_characters

# Regex components of a UK number. A separator is one optional hyphen or whitespace character,
# and parentheses need not be balanced.
_SEPARATOR = r"[\s-]?"
_INTERNATIONAL_PREFIX = (
    rf"\(?(0(0|11)\)?{_SEPARATOR}\(?|\+)44\)?{_SEPARATOR}(\(?0\)?{_SEPARATOR})?"
)
_DOMESTIC_PREFIX = r"\(?0"
_NATIONAL_NUMBERS = (
    rf"\d{{5}}\)?{_SEPARATOR}\d{{4,5}}",
    rf"\d{{4}}\)?{_SEPARATOR}(\d{{5}}|\d{{3}}{_SEPARATOR}\d{{3}})",
    rf"\d{{3}}\)?{_SEPARATOR}\d{{3}}{_SEPARATOR}\d{{3,4}}",
    rf"\d{{2}}\)?{_SEPARATOR}\d{{4}}{_SEPARATOR}\d{{4}}",
)
_EXTENSION = rf"{_SEPARATOR}(x|ext\.?|#)\d{{3,4}}"

UK_PHONE_PATTERN = f"({_INTERNATIONAL_PREFIX}|{_DOMESTIC_PREFIX})({'|'.join(_NATIONAL_NUMBERS)})({_EXTENSION})?"


def is_uk_phone(text: Column) -> Column:
    """Check whether the entire string is a UK prefix, national number and optional extension."""
    return F.coalesce(is_full_match(text, UK_PHONE_PATTERN), F.lit(False))


def _to_domestic_format(text: Column) -> Column:
    return F.regexp_replace(text, r"\+440?", "0")


def _strip_punctuation(text: Column) -> Column:
    return remove_characters(text, "()- ")


def normalise_phone(text: Column, fix_trunk_prefix: bool = False) -> Column:
    """Normalise a UK number to domestic format without punctuation; return null for other input.

    By default the country code is replaced before punctuation is stripped, so '+44(0)20'
    becomes '0020'. With ``fix_trunk_prefix`` it becomes '020', which can be dialled.
    """
    normalised = (
        _to_domestic_format(_strip_punctuation(text))
        if fix_trunk_prefix
        else _strip_punctuation(_to_domestic_format(text))
    )
    return F.when(is_uk_phone(text), normalised)
