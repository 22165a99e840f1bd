"""Determine the business days a report covers from its run time."""

from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from taktline.config import DEFAULT_CONFIG, PlantConfig
from taktline.functions.dates import time_literal
from taktline.functions.formatting import day_label
from taktline.functions.text import quote_literal
from taktline.functions.workdays import subtract_business_days


class ReportWindow(NamedTuple):
    """The days covered by a report, oldest first, and their column headers."""

    days: list[date]
    labels: list[str]


def with_report_cutoff(
    runs: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add ``plant_time``, the local time of ``run_at`` (UTC), and ``cutoff``, the last reportable day.

    The cutoff is the previous business day until the plant closes, and the current day afterwards.
    """
    local_runs = runs.selectExpr(
        "*",
        f"convert_timezone('UTC', {quote_literal(config.time_zone)}, run_at) AS plant_time",
    )
    is_closed = expr(f"hour(plant_time) >= {config.close_hour}")
    previous_business_day = subtract_business_days("date_sub(date(plant_time), 1)", "0")
    return local_runs.withColumn(
        "cutoff",
        when(is_closed, expr("date(plant_time)")).otherwise(previous_business_day),
    )


def expand_business_window(runs: DataFrame, *lengths: int) -> DataFrame:
    """For each window length, explode runs into the last ``window_days`` business days up to ``cutoff``.

    ``day_pos`` is 1-based, starting at the oldest ``day``.
    """
    windows = runs.selectExpr(
        "*",
        f"explode(array({', '.join(map(str, sorted(set(lengths))))})) AS window_days",
    )
    positions = windows.selectExpr("*", "explode(sequence(1, window_days)) AS day_pos")
    return positions.withColumn(
        "day", subtract_business_days("cutoff", "window_days - day_pos")
    )


def with_day_labels(df: DataFrame, column: str = "day") -> DataFrame:
    """Add ``day_label``, the day's column header in published reports."""
    return df.withColumn("day_label", day_label(column))


def report_calendar(runs: DataFrame, config: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Return the labelled days in each run's daily and weekly windows."""
    cutoffs = with_report_cutoff(runs, config)
    return with_day_labels(
        expand_business_window(cutoffs, config.daily_window, config.weekly_window)
    )


def get_report_window(
    spark: SparkSession,
    run_at: datetime,
    length: int,
    config: PlantConfig = DEFAULT_CONFIG,
) -> ReportWindow:
    """Collect a single run's window to the driver for use in filters. A naive ``run_at`` is treated as UTC."""
    run_at_utc = run_at.astimezone(UTC) if run_at.tzinfo else run_at
    run_df = spark.sql(f"VALUES ({time_literal(run_at_utc)}) AS run(run_at)")
    window_df = with_day_labels(
        expand_business_window(with_report_cutoff(run_df, config), length)
    )
    rows = sorted(window_df.select("day", "day_label").collect())
    return ReportWindow([row.day for row in rows], [row.day_label for row in rows])
