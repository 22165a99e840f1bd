"""Compute overall equipment effectiveness (OEE) per machine and day from the fact tables.

OEE is availability times performance times quality. Ratios are fractions and are never clamped: a
value above 1 indicates bad input, which clamping would mask.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from taktline.config import DEFAULT_CONFIG, PlantConfig
from taktline.execution import block_pushdown
from taktline.functions.text import quote_literal
from taktline.functions.workdays import is_business_day
from taktline.operators.cleaning import coerce_decimal_comma
from taktline.operators.injection import attach_sensor_facts

_SOURCE_LABELS = ("day", "machine", "part_spelling", "injection_key")
_SOURCE_MEASURES = ("qty", "log_qty", "net_s", "process_s", "stop_h", "gph", "mul")


def _select_oee_inputs(facts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the fact columns needed for OEE, parsing the rates if they are still strings."""
    dtypes = dict(facts.dtypes)
    inputs = facts.selectExpr(
        *(name for name in dtypes if name in (*by, *_SOURCE_LABELS, *_SOURCE_MEASURES))
    )
    return (
        coerce_decimal_comma(inputs, ["gph", "mul"])
        if dtypes["gph"] == "string"
        else inputs
    )


def _conform_source_rows(df: DataFrame, origin: str, by: Sequence[str]) -> DataFrame:
    columns = df.columns
    measures = (
        f"nvl({name if name in columns else 'NULL'}, 0D) AS {name}"
        for name in _SOURCE_MEASURES
    )
    return df.selectExpr(*by, f"'{origin}' AS origin", *_SOURCE_LABELS, *measures)


def union_fact_sources(
    facts: DataFrame,
    log: DataFrame | None = None,
    *,
    sensors: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """Union the source rows for the machine-day rollup, filling missing measures with 0.

    ``origin`` is ``sensor`` for each fact, and ``log`` for each consolidated log row joined to
    its facts. Omit ``log``, or pass ``sensors=False``, when only one kind of machine is reported.
    """
    sensor_facts = block_pushdown(_select_oee_inputs(facts, by))
    sources_by_origin = {"sensor": sensor_facts} if sensors else {}
    if log is not None:
        log_quantities = log.selectExpr(
            *by, "injection_key", "day", "machine", "log_qty"
        )
        sources_by_origin["log"] = attach_sensor_facts(log_quantities, sensor_facts, by)
    return reduce(
        DataFrame.unionByName,
        (
            _conform_source_rows(df, origin, by)
            for origin, df in sources_by_origin.items()
        ),
    )


def reported_origin_expr(config: PlantConfig = DEFAULT_CONFIG) -> Column:
    """Return an expression for the ``origin`` that reports use for a machine, based on its ``family``."""
    return expr(f"if(family = {quote_literal(config.logged_family)}, 'log', 'sensor')")


def mark_reported(
    sources: DataFrame, roster: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add ``family`` and an ``is_reported`` flag for source rows that any report would include."""
    has_reported_origin = col("family").isNotNull() & (
        col("origin") == reported_origin_expr(config)
    )
    joined = sources.join(roster.select("machine", "family"), "machine", "left")
    return joined.select(
        *sources.columns,
        "family",
        (has_reported_origin & is_business_day("day")).alias("is_reported"),
    )


def rollup_machine_day(sources: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate source rows by origin, machine and day.

    ``gph`` and ``mul`` are unweighted means in which a missing standard counts as 0; ``n_unrated``
    counts such rows. Downtime is summed in whole hundredths so the total is exact regardless of row order.
    """
    return sources.groupBy(*by, "origin", "machine", "day").agg(
        *(
            expr(f"sum({name}) AS {name}")
            for name in ("qty", "log_qty", "net_s", "process_s")
        ),
        expr("sum(rint(stop_h * 100)) / 100 AS summed_stop_h"),
        expr("avg(gph) AS gph"),
        expr("avg(mul) AS mul"),
        expr("count_if(gph <= 0 OR mul <= 0) AS n_unrated"),
    )


def restrict_to_roster(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Inner join to the roster on the exact machine name, adding ``family`` and ``report_pos``."""
    return df.join(roster, "machine")


def keep_business_days(df: DataFrame, column: str = "day") -> DataFrame:
    """Drop Saturdays and Sundays. Weekend output is not reassigned to another day."""
    return df.filter(is_business_day(column))


def with_shift_budget(
    machine_days: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Split the shift into ``net_h``, ``stop_h`` and ``remaining_h``, which may be negative."""
    stop_h_sql = "summed_stop_h"
    if config.seconds_above_h is not None:
        stop_h_sql = f"if(summed_stop_h > {config.seconds_above_h}, summed_stop_h / 3600, summed_stop_h)"
    return machine_days.selectExpr(
        "*",
        "net_s / 3600 AS net_h",
        f"{stop_h_sql} AS stop_h",
        f"{config.shift_h} - net_s / 3600 - {stop_h_sql} AS remaining_h",
    )


def with_output_quantity(
    machine_days: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add ``output_qty``: the logged quantity for the logged family, otherwise the sensor count."""
    return machine_days.selectExpr(
        "*",
        f"if(family = {quote_literal(config.logged_family)}, log_qty, qty) AS output_qty",
    )


def with_availability(machine_days: DataFrame) -> DataFrame:
    """Add ``availability``: run time divided by process time, or 0 if there is no process time."""
    return machine_days.selectExpr(
        "*", "if(process_s > 0, net_s / process_s, 0D) AS availability"
    )


def with_performance(machine_days: DataFrame) -> DataFrame:
    """Add ``performance``: the ratio of actual to rated cycles per running hour, or 0 if either is unknown."""
    return machine_days.selectExpr(
        "*",
        "if(mul > 0 AND net_h > 0 AND gph > 0, output_qty / mul / net_h / gph, 0D) AS performance",
    )


def with_oee(machine_days: DataFrame) -> DataFrame:
    """Add ``oee``. Reports fix ``quality`` at 1 and ``rejects`` at 0, regardless of logged rejects."""
    return machine_days.selectExpr(
        "*", "1D AS quality", "0D AS rejects", "availability * performance AS oee"
    )


def with_metrics(
    machine_days: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add all nine report metrics to aggregated machine-days. Requires a ``family`` column."""
    base_metrics = with_output_quantity(with_shift_budget(machine_days, config), config)
    return with_oee(with_performance(with_availability(base_metrics)))


def compute_machine_day_metrics(
    sources: DataFrame,
    roster: DataFrame,
    config: PlantConfig = DEFAULT_CONFIG,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute metrics for each roster machine and day that has source rows, including weekends.

    Each machine uses only the rows from its family's origin, so the two sources are never double-counted.
    """
    machine_days = restrict_to_roster(rollup_machine_day(sources, by), roster)
    return with_metrics(
        machine_days.filter(col("origin") == reported_origin_expr(config)), config
    )


def compute_machine_day_metrics_compat(
    facts: DataFrame, roster: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute machine-day metrics with the two bugs of the legacy spreadsheet summaries, for reconciliation.

    Process time is treated as 0, which zeroes availability and OEE, and the log is ignored, which
    zeroes the output of the logged family.
    """
    machine_days = restrict_to_roster(
        rollup_machine_day(union_fact_sources(facts)), roster
    )
    return with_metrics(machine_days.withColumn("process_s", lit(0.0)), config)
