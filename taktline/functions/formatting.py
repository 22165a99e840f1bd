"""Number and date formatting for the published sheets. Nulls are preserved.

Unlike ``format_string``, ``format_number`` with a pattern rounds the exact binary value half-even.
However, it is limited to about 17 significant digits, so larger values are expanded here. Adding
zero first normalizes negative zero.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The Spanish initials of Monday to Friday.
_WEEKDAY_INITIALS = "LMXJV"
_LIMB_BASE = 1_000_000_000


def _format_large_integer_sql(value: str) -> str:
    """Build SQL for the exact digits of a large integral double by repeatedly doubling its mantissa in nine-digit limbs."""
    exponent = f"greatest(int(log2({value})) - 55, 0)"
    initial_limbs = (
        f"concat(array(bigint({value} / pow(2, {exponent}))), array_repeat(0L, 35))"
    )
    # Step 0 only distributes the mantissa across the limbs, without doubling.
    scaled_limb = "limb * if(step = 0, 1, 2) + done.carry"
    doubled_limbs = f"""aggregate(limbs, (array_repeat(0L, 0) AS low, 0L AS carry),
        (done, limb) -> (array_append(done.low, ({scaled_limb}) % {_LIMB_BASE}) AS low, ({scaled_limb}) DIV {_LIMB_BASE} AS carry)).low"""
    final_limbs = f"reverse(aggregate(sequence(0, {exponent}), {initial_limbs}, (limbs, step) -> {doubled_limbs}))"
    return f"ltrim('0', array_join(transform({final_limbs}, limb -> lpad(limb, 9, '0')), ''))"


def _format_double_sql(value: str, decimals: bool) -> str:
    """Build SQL that formats a double with two decimal places or none.

    From 10^12 upward, a double has so few fractional bits that the hundredths are computed exactly.
    """
    magnitude = f"abs({value})"
    hundredths = f"int(rint({magnitude} % 1 * 100))"
    fraction = f"'.', lpad({hundredths} % 100, 2, '0')" if decimals else "''"
    large_value_sql = f"concat(if({value} < 0, '-', ''), {_format_large_integer_sql(f'({magnitude} - {magnitude} % 1 + {hundredths} DIV 100)')}, {fraction})"
    small_value_sql = f"format_number({value} + 0D, '{'0.00' if decimals else '0'}')"
    return f"if({magnitude} >= 1e12 AND {magnitude} < double('inf'), {large_value_sql}, {small_value_sql})"


def percent_text(ratio: str) -> Column:
    """Format a ratio as a percentage with two decimals, e.g. ``67.50%``."""
    return expr(f"concat({_format_double_sql(f'{ratio} * 100', decimals=True)}, '%')")


def hours_text(hours: str) -> Column:
    """Format hours with two decimals and no thousands separator, e.g. ``1234.50``."""
    return expr(_format_double_sql(hours, decimals=True))


def count_text(count: str) -> Column:
    """Format a quantity rounded to the nearest integer."""
    return expr(_format_double_sql(f"rint({count})", decimals=False))


def day_label(day: str) -> Column:
    """Format a date as a column header, e.g. ``5/01 (V)``."""
    weekday_initial = f"substr('{_WEEKDAY_INITIALS}', weekday({day}) + 1, 1)"
    return expr(
        f"concat(day({day}), '/', lpad(month({day}), 2, '0'), ' (', {weekday_initial}, ')')"
    )
