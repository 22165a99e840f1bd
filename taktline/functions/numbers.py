"""Lenient numeric parsing of string cells, and rounding of durations to hours."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, lit, rint

from taktline.functions.text import WHITE_SPACE, quote_literal, build_full_match_pattern

# Stricter than Spark's cast, which also accepts "nan", "Infinity", "12d" and hexadecimal.
_NUMBER_PATTERN = build_full_match_pattern(
    r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
)
# Fast path: nearly every cell is a short digit string, which needs neither trimming nor a range check.
_PLAIN_DIGITS_PATTERN = r"r'^\d{1,15}\z'"


def _parse_number(cell: str, default: str) -> Column:
    # Modulo infinity leaves finite values unchanged and turns an overflow such as 1e999 into NaN.
    finite_sql = f"nanvl(double(btrim({cell}, {quote_literal(WHITE_SPACE)})) % double('inf'), {default})"
    return expr(f"""CASE WHEN {cell} RLIKE {_PLAIN_DIGITS_PATTERN} THEN double({cell})
                 WHEN {cell} RLIKE {_NUMBER_PATTERN} THEN {finite_sql}
                 ELSE {default} END""")


def number(cell: str) -> Column:
    """Parse the cell as a finite double, returning 0 for blank or malformed values such as ``1,5``."""
    return _parse_number(cell, "0D")


def comma_number(cell: str) -> Column:
    """Like :func:`number`, but also accept a comma as the decimal separator."""
    return _parse_number(f"replace({cell}, ',', '.')", "0D")


def try_parse_comma_number(cell: str) -> Column:
    """Like :func:`comma_number`, but return null instead of 0 if the cell cannot be parsed."""
    return _parse_number(f"replace({cell}, ',', '.')", "double(NULL)")


def to_rounded_hours(seconds: Column | str) -> Column:
    """Convert seconds to hours rounded to two decimals, returning 0 unless the input is positive.

    The scaled double is rounded half-even. Spark's ``round`` and ``bround`` operate on the decimal
    representation instead, which changes the last digit for some durations.
    """
    return rint(greatest(lit(0.0), seconds) / 3600 * 100) / 100
