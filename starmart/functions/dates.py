"""Strict date parsing and month formatting."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"

# Date formats that branches are known to send, in priority order.
KNOWN_DATE_FORMATS = (
    ISO_DATE,
    "yyyy-MM-dd HH:mm:ss",
    "dd/MM/yyyy",
    "yyyyMMdd",
    "yyyy-M-d",
)

# Regex for each supported date format field.
_FIELD_PATTERNS = {
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "M": "(?<month>[0-9]{1,2})",
    "dd": "(?<day>[0-9]{2})",
    "d": "(?<day>[0-9]{1,2})",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "T": "T",
}


def try_date(text: Column, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse a date with the first of ``formats`` that matches the whole string, or return null.

    A format may contain ``yyyy``, ``MM``, ``M``, ``dd``, ``d``, ``HH``, ``mm``, ``ss``, the letter
    ``T`` and punctuation. Unlike ``try_to_date``, the result depends on neither the session's
    parser policy nor its time zone.
    """
    if not formats:
        raise ValueError("At least one date format is needed")
    return F.coalesce(
        *(_parse_with_format(text, date_format) for date_format in formats)
    )


def _parse_with_format(text: Column, date_format: str) -> Column:
    pattern = _format_to_regex(date_format)
    iso_text = text
    if date_format != ISO_DATE:
        iso_text = F.regexp_replace(text, pattern, "${year}-${month}-${day}")
    return F.when(text.rlike(pattern), iso_text.try_cast("date"))


def _format_to_regex(date_format: str) -> str:
    def get_field_pattern(field: re.Match) -> str:
        if field[0] not in _FIELD_PATTERNS:
            raise ValueError(
                f"Unsupported field {field[0]!r} in date format {date_format!r}"
            )
        return _FIELD_PATTERNS[field[0]]

    pattern = re.sub(r"([A-Za-z])\1*", get_field_pattern, re.escape(date_format))
    if any(pattern.count(f"<{part}>") != 1 for part in ("year", "month", "day")):
        raise ValueError(
            f"Date format {date_format!r} needs one year, one month and one day"
        )
    return rf"\A{pattern}\z"


def month_index(date_col: Column | str) -> Column:
    """Return months since January of year 0, a cheap key for grouping and month arithmetic."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def format_month_index(index: Column) -> Column:
    """Format a :func:`month_index` as ``yyyy-MM``."""
    first_day = F.make_date(F.floor(index / 12), F.pmod(index, 12) + 1, F.lit(1))
    return F.date_format(first_day, "yyyy-MM")


def format_year_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(F.trunc(date_col, "month"), "yyyy-MM")
