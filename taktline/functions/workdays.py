"""Business day arithmetic. Every Monday to Friday is a business day, including holidays."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_FIRST_MONDAY = "DATE '1970-01-05'"


def is_business_day(day: str) -> Column:
    """Return whether ``day`` falls on Monday to Friday."""
    return expr(f"weekday({day}) < 5")


def week_start(day: str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return expr(f"date_sub({day}, weekday({day}))")


def _business_day_number_sql(day: str) -> str:
    return (
        f"(floor(datediff({day}, {_FIRST_MONDAY}) / 7) * 5 + least(weekday({day}), 4))"
    )


def business_day_number(day: str) -> Column:
    """Return the sequential business day index of ``day``. Weekends map to the preceding Friday."""
    return expr(_business_day_number_sql(day))


def subtract_business_days(day: str, n_days: str) -> Column:
    """Subtract ``n_days`` business days from the last business day on or before ``day``."""
    target = f"({_business_day_number_sql(day)} - ({n_days}))"
    return expr(
        f"date_add({_FIRST_MONDAY}, int(floor({target} / 5) * 7 + pmod({target}, 5)))"
    )
