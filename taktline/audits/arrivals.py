"""Audits of late-arriving rows and the restatements they cause in published metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from taktline.config import DEFAULT_CONFIG, PlantConfig
from taktline.execution import block_pushdown
from taktline.functions.dates import mixed_date, parse_strict_date
from taktline.operators.as_of import build_version_history, compute_machine_days_as_of
from taktline.operators.oee import keep_business_days
from taktline.operators.standards import STANDARD_VALUES
from taktline.plant import Plant

_MAX_TIMESTAMP = "TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'"
_RESTATEMENT_METRICS = ("output_qty", "net_h", "stop_h", "oee")


def compute_arrival_lags(
    lots: DataFrame,
    stops: DataFrame,
    log: DataFrame,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Count the rows of each raw tab by lag in days from event date to load date, skipping undated rows."""
    arrivals = (
        lots.select(
            lit("lots").alias("tab"),
            parse_strict_date("day_text").alias("day"),
            "loaded_at",
        )
        .union(
            stops.select(
                lit("stops"), mixed_date("started", config.date_forms), "loaded_at"
            )
        )
        .union(
            log.select(
                lit("injection_log"),
                mixed_date("day_text", config.date_forms),
                "loaded_at",
            )
        )
    )
    lag_counts = arrivals.groupBy(
        "tab", expr("datediff(date(loaded_at), day) AS lag_days")
    ).agg(count("*").alias("n_rows"))
    share_sql = "sum(n_rows) OVER (PARTITION BY tab ORDER BY lag_days) / sum(n_rows) OVER (PARTITION BY tab)"
    valid_lags = block_pushdown(lag_counts).filter("lag_days IS NOT NULL")
    return valid_lags.selectExpr("*", f"{share_sql} AS cumulative_share")


def find_restatements(plant: Plant, tolerance: float = 1e-6) -> DataFrame:
    """Return the machine-days that were added or revised after their daily close.

    The snapshot as of each daily close and the final snapshot share a single scan of the tabs.
    """
    close_offset = f"INTERVAL {plant.config.close_hour} HOURS"

    def build_close_time_sql(day: str) -> str:
        return f"CAST({day} AS TIMESTAMP_NTZ) + {close_offset}"

    first_close_sql = build_close_time_sql(
        f"date_add(date(loaded_at - {close_offset} - INTERVAL 1 MICROSECOND), 1)"
    )
    standards = build_version_history(
        plant.standard_rows, "standard_key", STANDARD_VALUES, expr(first_close_sql)
    )
    as_of_times = expr(f"array({build_close_time_sql('day')}, {_MAX_TIMESTAMP})")
    snapshots = compute_machine_days_as_of(
        plant.lots,
        plant.stops,
        plant.entries,
        standards,
        plant.roster,
        as_of_times,
        plant.config,
    )
    comparison = (
        keep_business_days(snapshots)
        .groupBy("machine", "day")
        .agg(
            *(
                expr(f"max(if(as_of = {_MAX_TIMESTAMP}, {metric}, NULL)) AS {metric}")
                for metric in _RESTATEMENT_METRICS
            ),
            *(
                expr(
                    f"max(if(as_of < {_MAX_TIMESTAMP}, {metric}, NULL)) AS closing_{metric}"
                )
                for metric in _RESTATEMENT_METRICS
            ),
        )
    )
    has_changed = " OR ".join(
        f"abs({metric} - closing_{metric}) > {tolerance}"
        for metric in _RESTATEMENT_METRICS
    )
    return comparison.filter(
        f"oee IS NOT NULL AND (closing_oee IS NULL OR {has_changed})"
    ).selectExpr(
        "machine",
        "day",
        "if(closing_oee IS NULL, 'added', 'revised') AS change",
        *_RESTATEMENT_METRICS,
        *(f"closing_{metric}" for metric in _RESTATEMENT_METRICS),
    )
