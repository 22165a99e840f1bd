"""Jobs that compute the OEE reports, for one run time or over the full history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from taktline.config import DEFAULT_CONFIG, DEFAULT_PERIOD, DEFAULT_RUN_AT, PlantConfig
from taktline.functions.workdays import week_start
from taktline.operators import calendar, layout
from taktline.operators.layout import METRICS
from taktline.operators.reports import (
    compute_machine_activity,
    select_machine_observations,
)
from taktline.plant import Plant
from taktline.recent import RecentDays
from taktline.sources.tables import read_table

_WEEKDAY_COLUMNS = ("mon", "tue", "wed", "thu", "fri")
_REPORT_COLUMNS = ("machine", "day", "family", *METRICS)


def _open_recent_days(
    spark: SparkSession, folder: str, run_at: datetime, length: int, config: PlantConfig
) -> RecentDays:
    window = calendar.get_report_window(spark, run_at, length, config)
    return RecentDays(Plant.open(spark, folder, config), window.days)


def daily_sensor_oee(
    spark: SparkSession,
    folder: str,
    run_at: datetime = DEFAULT_RUN_AT,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the two-day OEE report for machines whose output is counted by sensors."""
    recent_days = _open_recent_days(spark, folder, run_at, config.daily_window, config)
    return recent_days.daily_report(["sensor"]).selectExpr(*_REPORT_COLUMNS)


def daily_injector_oee(
    spark: SparkSession,
    folder: str,
    run_at: datetime = DEFAULT_RUN_AT,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the two-day OEE report for injectors, using output from the log and times from the sensors."""
    recent_days = _open_recent_days(spark, folder, run_at, config.daily_window, config)
    return recent_days.daily_report(["log"]).selectExpr(*_REPORT_COLUMNS)


def weekly_oee_summary(
    spark: SparkSession,
    folder: str,
    run_at: datetime = DEFAULT_RUN_AT,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the five-business-day OEE summary for all machines. Days without running time have no metrics."""
    recent_days = _open_recent_days(spark, folder, run_at, config.weekly_window, config)
    return recent_days.summary().selectExpr(
        "machine", "day", "family", "report_pos", *METRICS
    )


def weekly_oee_summary_compat(
    spark: SparkSession,
    folder: str,
    run_at: datetime = DEFAULT_RUN_AT,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the five-day summary with availability and injector output set to zero, for migration reconciliation."""
    recent_days = _open_recent_days(spark, folder, run_at, config.weekly_window, config)
    return recent_days.summary_compat().selectExpr(*_REPORT_COLUMNS)


def machine_day_oee(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return OEE and the time breakdown for every roster machine on every business day with data."""
    machine_days_df = Plant.open(spark, folder, config).machine_days()
    return machine_days_df.selectExpr(
        "machine", "day", "family", "net_s", "process_s", "gph", "mul", *METRICS
    )


def report_calendar(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the cutoff and labelled business days of the daily and weekly windows for every report run."""
    calendar_df = calendar.report_calendar(
        read_table(spark, folder, "report_runs"), config
    )
    return calendar_df.selectExpr(
        "run_id", "window_days", "day_pos", "plant_time", "cutoff", "day", "day_label"
    )


def densify_machine_days(
    spark: SparkSession,
    folder: str,
    period: tuple[date, date] = DEFAULT_PERIOD,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return one row per roster machine and business day in a period, marked as having data, idle or never seen."""
    plant = Plant.open(spark, folder, config)
    observations_df = select_machine_observations(plant.lots, "sensor", "day").union(
        select_machine_observations(plant.log_totals, "log", "day")
    )
    return compute_machine_activity(observations_df, plant.roster, *period, config)


def format_metrics(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Format the nine metrics for the full history as strings, with the precision used in the published sheets."""
    formatted_df = layout.format_metrics(
        Plant.open(spark, folder, config).machine_days()
    )
    return calendar.with_day_labels(formatted_df).selectExpr(
        "machine", "day", "day_label", *METRICS
    )


def metric_matrix(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Pivot the full history into nine metric rows per machine and week, with one column per weekday."""
    running_days_df = (
        Plant.open(spark, folder, config)
        .running_days()
        .withColumn("week_start", week_start("day"))
    )
    weekdays = {name: str(index) for index, name in enumerate(_WEEKDAY_COLUMNS)}
    return layout.metric_matrix(
        running_days_df, ["machine", "week_start"], "weekday(day)", weekdays
    )
