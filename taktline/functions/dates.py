"""Date and timestamp parsing for text cells, and arithmetic on timezone-naive timestamps.

Each cell is matched against each format, rewritten as an ISO string and cast. This avoids Spark's pattern
parser, which applies the session time zone and throws and catches an exception for every failed format.
"""

import re
from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

from taktline.config import MIXED_DATE_FORMATS
from taktline.functions.text import quote_literal, build_full_match_pattern

_FIELD_PATTERNS = {
    "yyyy": r"((?!0000)\d{4})",
    "yy": r"(\d\d)",
    "M": r"(1[0-2]|0?[1-9])",
    "d": r"(\d\d?)",
}
_OPTIONAL_TIME = r"( (?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _parse_format_sql(column: str, date_format: str, *, timed: bool) -> str:
    """Build SQL that parses ``column`` in one format, such as ``d/M/yyyy``, yielding null on a mismatch."""
    tokens = re.split("(yyyy|yy|M|d)", date_format)
    fields = [token for token in tokens if token in _FIELD_PATTERNS]
    if sorted(field[0] for field in fields) != ["M", "d", "y"]:
        raise ValueError(
            f"A date form needs d, M and yyyy or yy, once each: {date_format!r}"
        )
    group_refs = {
        field: f"${position}" for position, field in enumerate(fields, start=1)
    }
    year = group_refs["yyyy"] if "yyyy" in group_refs else "20" + group_refs["yy"]
    pattern = "".join(_FIELD_PATTERNS.get(token, re.escape(token)) for token in tokens)
    # The leading plus sign ensures every match changes the string, so one regex pass both validates and rewrites it.
    replacement = f"+{year}-{group_refs['M']}-{group_refs['d']}"
    if timed:
        pattern = pattern + _OPTIONAL_TIME
        replacement = replacement + "$4"
    iso_sql = f"nullif(regexp_replace({column}, {build_full_match_pattern(pattern)}, '{replacement}'), {column})"
    return f"try_cast({iso_sql} AS {'TIMESTAMP_NTZ' if timed else 'DATE'})"


def parse_strict_date(column: str, date_format: str = "d/M/yyyy") -> Column:
    """Parse a date in exactly ``date_format``. Return null if it is invalid or has a time component."""
    return expr(_parse_format_sql(column, date_format, timed=False))


def parse_mixed_timestamp(
    column: str, formats: Sequence[str] = MIXED_DATE_FORMATS
) -> Column:
    """Parse with the first format that yields a valid date, allowing an optional ``H:mm[:ss]``; null if none does."""
    return expr(
        f"coalesce({', '.join(_parse_format_sql(column, date_format, timed=True) for date_format in formats)})"
    )


def mixed_date(column: str, formats: Sequence[str] = MIXED_DATE_FORMATS) -> Column:
    """Return the date part of :func:`parse_mixed_timestamp`."""
    return parse_mixed_timestamp(column, formats).cast("date")


def detect_date_format(
    column: str, formats: Sequence[str] = MIXED_DATE_FORMATS
) -> Column:
    """Return the format that :func:`parse_mixed_timestamp` uses for the value, or null if none matches."""
    cases = (
        f"WHEN {_parse_format_sql(column, date_format, timed=True)} IS NOT NULL THEN {quote_literal(date_format)}"
        for date_format in formats
    )
    return expr(f"CASE {' '.join(cases)} END")


def to_epoch_seconds(time: str) -> Column:
    """Convert a timezone-naive timestamp to whole wall-clock seconds since 1970-01-01."""
    return expr(f"bigint({time} - {_EPOCH})")


def from_epoch_seconds(seconds: str) -> Column:
    """Convert epoch seconds to a timezone-naive timestamp; the inverse of :func:`to_epoch_seconds`."""
    return expr(f"{_EPOCH} + CAST({seconds} AS INTERVAL SECOND)")


def time_literal(time: datetime) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal for a wall-clock time. ``F.lit`` would shift it by the system time zone."""
    return f"TIMESTAMP_NTZ '{time.replace(tzinfo=None).isoformat(' ')}'"


def format_date_literals(days: Iterable[date]) -> str:
    """Format dates as a comma-separated list of SQL literals."""
    return ", ".join(f"DATE '{day}'" for day in days)
