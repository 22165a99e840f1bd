"""Daily aggregation of sensor lots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from taktline.config import DEFAULT_CONFIG
from taktline.functions.dates import format_date_literals
from taktline.sources.tabs import LOT_MEASURES

FACT_GRAIN = ("day", "machine", "part_spelling")
# Measures used by reports. The other four are only passed through to the fact table.
OEE_MEASURES = ("qty", "net_s", "process_s")


def _aggregate_lots(
    lots: DataFrame, count_sql: str, by: Sequence[str], *more: Column
) -> DataFrame:
    sums = (
        expr(f"sum({measure}) AS {measure}")
        for measure in lots.columns
        if measure in LOT_MEASURES
    )
    return lots.groupBy(*by, *FACT_GRAIN).agg(
        expr(f"{count_sql} AS n_lots"), *sums, *more
    )


def aggregate_lots(lots: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count valid lots and sum the available measure columns by day, machine and part spelling."""
    return _aggregate_lots(lots, "count(*)", by)


def merge_lot_totals(
    totals: DataFrame, by: Sequence[str] = (), more: Sequence[Column] = ()
) -> DataFrame:
    """Merge :func:`aggregate_lots` results from disjoint sets of lots, with any extra aggregates in ``more``."""
    return _aggregate_lots(totals, "sum(n_lots)", by, *more)


def cap_process_time(
    totals: DataFrame, cap_s: float = DEFAULT_CONFIG.process_cap_s
) -> DataFrame:
    """Cap total process time at one shift, preserving the original value as ``uncapped_process_s``."""
    return totals.withColumns(
        {
            "process_s": expr(f"least(process_s, double({cap_s}))"),
            "uncapped_process_s": col("process_s"),
        }
    )


def collapse_other_days(lots: DataFrame, days: Sequence[date]) -> DataFrame:
    """Set the day to null and the part to an empty string for lots outside ``days``.

    Aggregating the result keeps full detail for ``days`` and one undated row per machine for the rest.
    This lets a short report identify every machine that has ever produced without shuffling its history.
    """
    in_window_sql = f"day IN ({format_date_literals(days)})"
    return lots.withColumns(
        {
            "day": expr(f"if({in_window_sql}, day, NULL)"),
            "part_spelling": expr(f"if({in_window_sql}, part_spelling, '')"),
        }
    )
