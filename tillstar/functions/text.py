"""String validation and cleaning functions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder strings that source systems use for missing values.
NULL_TOKENS = ("null", "none", "nan")

# Scanning artefacts found in card numbers and dates.
NOISE_CHARACTERS = "?."

UUID_PATTERN = "-".join(rf"\p{{XDigit}}{{{digits}}}" for digits in (8, 4, 4, 4, 12))
INTEGER_PATTERN = r"\s*[+-]?\d+\s*"
DECIMAL_PATTERN = r"[+-]?\d+\.\d+"


def whole(pattern: str) -> str:
    """Anchor a pattern at both ends. Unlike ``$``, this doesn't allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(whole(pattern))


def is_uuid(text: Column) -> Column:
    """Check whether the string is a UUID (8-4-4-4-12 hexadecimal digits), ignoring case."""
    return is_full_match(text, UUID_PATTERN)


def is_integer(text: Column) -> Column:
    """Check whether the string is an integer of any length, ignoring surrounding whitespace."""
    return is_full_match(text, INTEGER_PATTERN)


def is_decimal(text: Column) -> Column:
    """Check whether the string is a number with digits on both sides of a decimal point."""
    return is_full_match(text, DECIMAL_PATTERN)


def is_null_token(text: Column) -> Column:
    """Check whether the untrimmed string is one of ``NULL_TOKENS``, ignoring case."""
    # Check the length first to skip the case conversion for most values.
    is_short = F.octet_length(text) <= max(map(len, NULL_TOKENS))
    return is_short & F.lower(text).isin(*NULL_TOKENS)


def without_null_words(text: Column) -> Column:
    """Replace null tokens with null. Empty strings and 'N/A' are preserved."""
    return F.when(~is_null_token(text), text)


def remove_characters(text: Column, characters: str) -> Column:
    """Remove all occurrences of the given characters from the string."""
    # Several times faster than translate, which looks up each code point in a map.
    for character in characters:
        text = F.replace(text, F.lit(character))
    return text


def strip_noise(text: Column) -> Column:
    """Remove ``NOISE_CHARACTERS`` from the string."""
    return remove_characters(text, NOISE_CHARACTERS)


def remap(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``replacements``; leave others unchanged."""
    candidates = [F.when(text == old, new) for old, new in replacements.items()]
    return F.coalesce(*candidates, text)
