"""Parse dates and timezone-naive timestamps from strings."""

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.text import is_full_match, whole

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

ISO_FORMAT = "{year}-{month}-{day}"

# Other date formats seen in the extracts. Slash-separated dates put the month before the day.
OTHER_FORMATS = (
    "{year}/{month}/{day}",
    "{month}/{day}/{year}",
    "{year} {month_name} {day}",
    "{month_name} {year} {day}",
    "{day} {month_name} {year}",
    "{month_name} {day}, {year}",
    "{year}{month_padded}{day_padded}",
    "{year}-{month}-{day} {time}",
)

_MONTH_NAME_PATTERN = "|".join(f"{name}|{name[:3]}" for name in MONTH_NAMES)

# The valid year range, as bounds and as a regex. It excludes sentinel values such as 0001
# and 9999, and limits the size of every table that has a row per day or month.
FIRST_YEAR, LAST_YEAR = "1678", "2261"
_YEAR_PATTERN = r"167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01]"

# The regex for each format placeholder. Each has one capture group, except time, which has none.
_PLACEHOLDERS = {
    "year": f"({_YEAR_PATTERN})",
    "month": r"(\d{1,2})",
    "month_padded": r"(\d\d)",
    "month_name": rf"(?=(?:{_MONTH_NAME_PATTERN})(?![a-z]))([a-z]{{3}})[a-z]*",
    "day": r"(\d{1,2})",
    "day_padded": r"(\d\d)",
    "time": r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d",
}


def _build_iso_replacement(spellings: Sequence[str]) -> str:
    """Build the regex replacement that rewrites any of the given formats as year-month-day.

    It references the capture groups of every format; groups from unmatched formats are empty.
    """
    group_names = [
        placeholder
        for date_format in spellings
        for _, placeholder, _, _ in Formatter().parse(date_format)
        if placeholder not in (None, "time")
    ]
    return "-".join(
        "".join(
            f"${group}"
            for group, name in enumerate(group_names, 1)
            if name.startswith(part)
        )
        for part in ("year", "month", "day")
    )


def iso_date(text: Column) -> Column:
    """Parse a hyphenated year-month-day date, ignoring surrounding spaces; return null if invalid."""
    pattern = f" *{ISO_FORMAT} *".format(**_PLACEHOLDERS)
    return F.when(is_full_match(text, pattern), text.try_cast("date"))


def mixed_date(text: Column, spellings: Sequence[str] = OTHER_FORMATS) -> Column:
    """Parse a date in ISO or any of the given formats, ignoring case; return null if invalid.

    Each value is parsed independently, so the result never depends on row order.
    """
    normalised = F.lower(F.trim(text))
    pattern = whole(
        "|".join(date_format.format(**_PLACEHOLDERS) for date_format in spellings)
    )
    iso_text = F.regexp_replace(normalised, pattern, _build_iso_replacement(spellings))
    for month_number, name in enumerate(MONTH_NAMES, 1):
        iso_text = F.replace(iso_text, F.lit(name[:3]), F.lit(str(month_number)))
    return F.coalesce(
        iso_date(text), F.when(normalised.rlike(pattern), iso_text.try_cast("date"))
    )


def assemble_timestamp(
    year: Column, month: Column, day: Column, time: Column
) -> Column:
    """Build a ``timestamp_ntz`` from four strings; return null if any is missing or invalid."""
    text = F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), time)
    # The regex only checks the format. The cast then rejects out-of-range days and hours.
    pattern = r"\d{4}-\d{1,2}+-\d{1,2}+ \d{1,2}+:\d{1,2}+:\d{1,2}+"
    is_plausible = year.between(FIRST_YEAR, LAST_YEAR) & is_full_match(text, pattern)
    return F.when(is_plausible, text.try_cast("timestamp_ntz"))


def card_valid_until(expiry: Column) -> Column:
    """Return the last valid day for an MM/YY card expiry, or null for any other format."""
    pattern = whole(r"(0[1-9]|1[0-2])/(\d\d)")
    first_day = F.regexp_replace(expiry, pattern, "20$2-$1-01").try_cast("date")
    return F.when(expiry.rlike(pattern), F.last_day(first_day))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds between two timezone-naive timestamps."""
    # Avoid timestamp_diff, which shifts timestamps that fall in a DST gap of the session time zone.
    return (end - start).cast("bigint")


def year_and_month(timestamp: Column | str) -> list[Column]:
    """Extract ``year`` and ``month`` columns from a timestamp."""
    return [F.year(timestamp).alias("year"), F.month(timestamp).alias("month")]


def month_index(timestamp: Column | str) -> Column:
    """Return the number of calendar months since January of year 0, for month arithmetic."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1
