"""Jobs that publish the fact table, the family reports and the five-day summary.

All jobs write under one ``output`` folder, so each can also refresh its own part of a full publication.
With ``file_format="csv"``, the sheets are written as CSV and the fact table is also exported to CSV.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from taktline.config import DEFAULT_CONFIG, DEFAULT_RUN_AT, PlantConfig
from taktline.execution import materialize, resolve_output_dir, run_concurrently
from taktline.functions.text import quote_literal
from taktline.operators.calendar import ReportWindow, get_report_window
from taktline.operators.downtime import TooManyReasonsError, list_reasons
from taktline.operators.facts import FACT_COLUMNS, attach_downtime_columns
from taktline.operators.layout import (
    BLOCK_ROWS,
    METRICS,
    MISSING_PLACEHOLDER,
    layout_report_blocks,
)
from taktline.operators.lots import FACT_GRAIN
from taktline.operators.reports import filter_to_days
from taktline.plant import Plant
from taktline.recent import RecentDays
from taktline.sinks import sheets, snapshot
from taktline.sources.tabs import TABS

FACTS_FOLDER = "facts"
FAMILIES_FOLDER = "family_reports"
SUMMARY_FOLDER = "weekly_summary"

# Display names used at the plant for the fact table and the summary.
FACTS_TITLE = "LOT_FAL"
SUMMARY_TITLE = "Resumen Semanal"


def _publish_facts(
    spark: SparkSession, plant: Plant, output: str, file_format: str
) -> DataFrame:
    # The reasons must be collected before the join is planned. The lots don't depend on them, so run both concurrently.
    join_inputs = plant.reason_totals, plant.facts(downtime=False)
    totals_df, facts_df = run_concurrently(
        spark, *(partial(materialize, df) for df in join_inputs)
    )
    wide_facts_df = attach_downtime_columns(
        facts_df, totals_df, list_reasons(totals_df)
    )
    snapshot.write_fact_snapshot(wide_facts_df, f"{output}/{FACTS_FOLDER}")
    stored_df = spark.read.parquet(f"{output}/{FACTS_FOLDER}")
    if file_format == "csv":
        snapshot.export_fact_snapshot(stored_df, f"{output}/{FACTS_FOLDER}.csv")
    return stored_df


def _publish_families(
    report: DataFrame,
    roster: DataFrame,
    window: ReportWindow,
    output: str,
    file_format: str,
) -> DataFrame:
    sheet_df = layout_report_blocks(report, roster, window, by_family=True)
    sheets.write_family_reports(sheet_df, f"{output}/{FAMILIES_FOLDER}", file_format)
    return sheets.read_sheets(
        sheet_df.sparkSession,
        f"{output}/{FAMILIES_FOLDER}",
        sheet_df.schema,
        file_format,
    )


def _publish_summary(
    report: DataFrame,
    roster: DataFrame,
    window: ReportWindow,
    output: str,
    file_format: str,
) -> DataFrame:
    sheet_df = layout_report_blocks(report, roster, window, by_family=False)
    sheets.write_weekly_summary(sheet_df, f"{output}/{SUMMARY_FOLDER}", file_format)
    return sheets.read_sheets(
        sheet_df.sparkSession,
        f"{output}/{SUMMARY_FOLDER}",
        sheet_df.schema,
        file_format,
    )


def write_fact_snapshot(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    file_format: str = "parquet",
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the fact table with one hours column per stop reason; return the positive reason hours, unpivoted."""
    plant = Plant.open(spark, folder, config)
    stored_df = _publish_facts(
        spark, plant, resolve_output_dir(spark, output, "published"), file_format
    )
    return snapshot.unpivot_reason_columns(stored_df, *FACT_GRAIN, "stop_h").select(
        *FACT_GRAIN, "reason", "reason_h", "stop_h"
    )


def write_family_reports(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    file_format: str = "parquet",
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the two-day reports as one formatted sheet per machine family."""
    plant = Plant.open(spark, folder, config)
    window = get_report_window(spark, run_at, config.daily_window, config)
    report = RecentDays(plant, window.days).daily_report()
    return _publish_families(
        report,
        plant.roster,
        window,
        resolve_output_dir(spark, output, "published"),
        file_format,
    )


def write_weekly_summary(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    file_format: str = "parquet",
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the five-day summary as one formatted sheet, with all machines in report order."""
    plant = Plant.open(spark, folder, config)
    window = get_report_window(spark, run_at, config.weekly_window, config)
    report = RecentDays(plant, window.days).running_days()
    return _publish_summary(
        report,
        plant.roster,
        window,
        resolve_output_dir(spark, output, "published"),
        file_format,
    )


def scheduled_full_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_at: datetime | None = None,
    file_format: str = "parquet",
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Reload all tabs, republish all three outputs, and return control totals for the stored data.

    ``run_at`` defaults to the latest entry of ``report_runs``. The inputs are validated before any
    output is written, and a failed write fails the run. Every output is fully overwritten, so rerun
    the job to recover. The reports are built from the stored facts. They don't depend on stop
    reasons, so they are still published if the run fails with ``TooManyReasonsError``.
    """
    plant = Plant.open(spark, folder, config)
    run_concurrently(
        spark,
        *(partial(plant.table, name) for name in (*TABS, "machine_aliases", "roster")),
    )
    run_at = run_at or _get_latest_run_time(plant)
    daily_window = get_report_window(spark, run_at, config.daily_window, config)
    weekly_window = get_report_window(spark, run_at, config.weekly_window, config)
    output = resolve_output_dir(spark, output, "published")

    def publish_reports(stored_facts_df: DataFrame | None) -> list[DataFrame]:
        recent_days = RecentDays(
            plant, sorted({*daily_window.days, *weekly_window.days}), stored_facts_df
        )
        report = materialize(
            recent_days.daily_report().select("machine", "day", *METRICS)
        )
        return run_concurrently(
            spark,
            partial(
                _publish_families,
                filter_to_days(report, daily_window.days),
                plant.roster,
                daily_window,
                output,
                file_format,
            ),
            partial(
                _publish_summary,
                report.filter("net_h > 0"),
                plant.roster,
                weekly_window,
                output,
                file_format,
            ),
        )

    try:
        facts_df = _publish_facts(spark, plant, output, file_format).selectExpr(
            *FACT_COLUMNS
        )
    except TooManyReasonsError as error:
        publish_reports(None)
        error.add_note(
            "Both reports were published; the fact table was left as it was."
        )
        raise
    families_df, summary_df = publish_reports(facts_df)

    current_families_df = families_df.join(
        plant.roster.select("family").distinct(), "family", "semi"
    )
    return (
        _summarize_fact_output(facts_df)
        .unionByName(
            _summarize_sheet_output(
                current_families_df, daily_window, "family", "family", by=["family"]
            )
        )
        .unionByName(
            _summarize_sheet_output(
                summary_df,
                weekly_window,
                "summary",
                quote_literal(SUMMARY_TITLE),
                by=[],
            )
        )
    )


def _get_latest_run_time(plant: Plant) -> datetime:
    latest_run_at = plant.table("report_runs").agg(F.max("run_at")).first()[0]
    if latest_run_at is None:
        raise ValueError("report_runs is empty; pass the run time as run_at.")
    return latest_run_at


def _summarize_fact_output(facts_df: DataFrame) -> DataFrame:
    return facts_df.selectExpr(
        "'facts' AS output_kind",
        f"{quote_literal(FACTS_TITLE)} AS output_name",
        "count(*) AS n_rows",
        "count(DISTINCT machine) AS n_machines",
        "min(day) AS first_day",
        "max(day) AS last_day",
        "nvl(sum(qty), 0D) AS total_qty",
        "0L AS n_dashes",
    )


def _summarize_sheet_output(
    sheet_df: DataFrame, window: ReportWindow, kind: str, name_expr: str, by: list[str]
) -> DataFrame:
    day_columns = [column for column in sheet_df.columns if column.startswith("day_")]
    qty_expr = " + ".join(
        f"double(if({column} = '{MISSING_PLACEHOLDER}', '0', {column}))"
        for column in day_columns
    )
    missing_count_expr = " + ".join(
        f"count_if({column} = '{MISSING_PLACEHOLDER}')" for column in day_columns
    )
    totals_df = sheet_df.groupBy(*by).agg(
        expr("count(*) AS n_rows"),
        expr(
            f"count(DISTINCT if(row_no % {BLOCK_ROWS} = 1, label, NULL)) AS n_machines"
        ),
        expr(
            f"nvl(sum(if(label = {quote_literal(METRICS['output_qty'].label)}, {qty_expr}, 0D)), 0D) AS total_qty"
        ),
        expr(f"{missing_count_expr} AS n_dashes"),
    )
    return totals_df.selectExpr(
        "*",
        f"'{kind}' AS output_kind",
        f"{name_expr} AS output_name",
        f"DATE '{window.days[0]}' AS first_day",
        f"DATE '{window.days[-1]}' AS last_day",
    ).drop(*by)
