"""Dense reports with a row for every roster machine and day in a window, including days without data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, sort_array

from taktline.config import DEFAULT_CONFIG, PlantConfig
from taktline.functions.dates import format_date_literals
from taktline.operators.oee import reported_origin_expr, keep_business_days

# Defaults for a machine that has produced before but has no rows for the day. Other metrics stay null.
_IDLE_METRICS = {
    "oee": 0,
    "availability": 0,
    "quality": 1,
    "performance": 0,
    "rejects": 0,
}


def filter_to_days(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter to rows whose ``day`` is in ``days``, which should be a short list."""
    return df.filter(f"day IN ({format_date_literals(days)})")


def select_machine_observations(df: DataFrame, origin: str, *columns: str) -> DataFrame:
    """Select each row's machine and ``columns``, tagged with the origin it was observed in (``sensor`` or ``log``)."""
    return df.selectExpr(f"'{origin}' AS origin", "machine", *columns)


def build_machine_day_grid(roster: DataFrame, days: Sequence[date]) -> DataFrame:
    """Build the cross product of the roster and a short list of days."""
    return roster.selectExpr(
        "*", f"explode(array({format_date_literals(days)})) AS day"
    )


def join_metrics_to_grid(
    machine_days: DataFrame, grid: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join metrics onto the grid by machine and day, leaving nulls for unmatched rows."""
    return grid.join(
        machine_days.drop("origin", "family", "report_pos"),
        [*by, "machine", "day"],
        "left",
    )


def densify_machine_days(
    machine_days: DataFrame,
    grid: DataFrame,
    observations: DataFrame,
    config: PlantConfig = DEFAULT_CONFIG,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join metrics onto the grid, distinguishing idle machines from unknown ones.

    On a day without rows, a machine in ``observations`` (see :func:`select_machine_observations`) gets
    an OEE of 0. A machine that was never observed has null for every metric.
    """
    known_machines = observations.distinct().selectExpr("*", "true AS is_known")
    flagged_grid = grid.withColumn("origin", reported_origin_expr(config)).join(
        known_machines, [*by, "origin", "machine"], "left"
    )
    return join_metrics_to_grid(machine_days, flagged_grid, by).withColumns(
        {
            name: expr(f"nvl({name}, if(is_known, {value}D, NULL))")
            for name, value in _IDLE_METRICS.items()
        }
    )


def compute_machine_activity(
    observations: DataFrame,
    roster: DataFrame,
    start_date: date,
    end_date: date,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute each roster machine's status and latest date with data for every business day in a range.

    ``observations`` comes from :func:`select_machine_observations` and must include ``day``. Each observed
    day is forward-filled until the machine's next one, so the cost is linear in the size of the result.
    """
    days_by_machine = observations.groupBy("origin", "machine").agg(
        sort_array(collect_set("day")).alias("data_days")
    )
    joined = roster.withColumn("origin", reported_origin_expr(config)).join(
        days_by_machine, ["origin", "machine"], "left"
    )
    # The leading null represents the interval before the first observed day.
    intervals = joined.selectExpr(
        "machine",
        "family",
        "data_days IS NULL AS never_seen",
        f"""inline(zip_with(
                concat(array(date(NULL)), nvl(data_days, array())),
                nvl(data_days, array()),
                (this, next) -> struct(
                    this AS last_data_day,
                    greatest(this, DATE '{start_date}') AS from_day,
                    least(date_sub(next, 1), DATE '{end_date}') AS to_day)))""",
    )
    machine_days = intervals.filter("from_day <= to_day").selectExpr(
        "*", "explode(sequence(from_day, to_day)) AS day"
    )
    return keep_business_days(machine_days).selectExpr(
        "machine",
        "day",
        "family",
        "CASE WHEN never_seen THEN 'never_seen' WHEN day = last_data_day THEN 'data' ELSE 'idle' END AS status",
        "last_data_day",
        "datediff(day, last_data_day) AS days_since",
    )
