"""Audits of facts and reports for dropped records, double counting and implausible values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, min_by

from taktline.analytics.timeline import compute_covered_seconds
from taktline.execution import block_pushdown, skew_safe_join
from taktline.functions.text import compacted
from taktline.operators.facts import attach_downtime, downtime_to_hours

_TOLERANCE = 1e-6
# Finding name -> (column to report, SQL predicate that flags a violation).
_PLAUSIBILITY_CHECKS = {
    "availability_over_one": ("availability", f"availability > {1 + _TOLERANCE}"),
    "performance_over_one": ("performance", f"performance > {1 + _TOLERANCE}"),
    "shift_overrun": ("remaining_h", f"remaining_h < {-_TOLERANCE}"),
    "negative_output": ("output_qty", "output_qty < 0"),
    "output_without_time": ("output_qty", "output_qty > 0 AND net_h = 0"),
    "downtime_rescaled": ("summed_stop_h", "stop_h != summed_stop_h"),
    "standard_gap": ("n_unrated", "n_unrated > 0"),
}


def orphan_downtime(stops: DataFrame, lots: DataFrame) -> DataFrame:
    """Return downtime missing from the facts because no productive lot matches its day, machine and part."""
    grain = ["production_key", "day", "machine_key"]
    production_keys = block_pushdown(lots.select(*grain).distinct())
    machine_days = (
        production_keys.select("day", "machine_key")
        .distinct()
        .selectExpr("*", "true AS ran_that_day")
    )
    machines = (
        production_keys.select("machine_key")
        .distinct()
        .selectExpr("*", "true AS ran_ever")
    )
    stop_totals = stops.groupBy(*grain, "part_key").agg(
        count("*").alias("n_stops"), F.sum("stop_s").alias("stop_s")
    )
    orphans = block_pushdown(stop_totals).join(
        production_keys, "production_key", "anti"
    )
    flagged_orphans = skew_safe_join(
        orphans, machine_days, ["day", "machine_key"], "left"
    )
    return skew_safe_join(flagged_orphans, machines, "machine_key", "left").selectExpr(
        "day",
        "machine_key",
        "part_key",
        "n_stops",
        "stop_s",
        """CASE WHEN ran_that_day THEN 'other_part'
                WHEN ran_ever THEN 'no_production'
                ELSE 'unknown_machine' END AS cause""",
    )


def unexplained_downtime(lots: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute how much idle time the stop messages explain, for each machine-day that has lots.

    ``covered_s`` counts each second once, even if messages are duplicated or overlap. Coverage
    beyond the idle time is reported as ``excess_s``. When ``explained_share`` is far below 1, a
    ranking of stop reasons says little about why availability was lost.
    """
    idle_time = lots.groupBy("machine_key", "day").agg(
        expr("sum(greatest(process_s - net_s, 0D)) AS idle_s")
    )
    machine_days = idle_time.join(
        compute_covered_seconds(stops), ["machine_key", "day"], "left"
    ).fillna(0, ["covered_s"])
    return machine_days.selectExpr(
        "*",
        "greatest(idle_s - covered_s, 0D) AS unexplained_s",
        "greatest(covered_s - idle_s, 0D) AS excess_s",
        "try_divide(least(covered_s, idle_s), idle_s) AS explained_share",
    )


def find_spelling_double_counts(
    lot_totals: DataFrame, downtime: DataFrame
) -> DataFrame:
    """Return production keys with multiple spellings, where the join repeats the full downtime for each."""
    duplicate_keys = (
        lot_totals.groupBy("production_key")
        .agg(
            count("*").alias("n_spellings"),
            F.sum("qty").alias("qty"),
            expr("min(struct(-qty, machine, part_spelling)) AS main"),
        )
        .filter("n_spellings > 1")
    )
    return downtime_to_hours(attach_downtime(duplicate_keys, downtime)).selectExpr(
        "production_key",
        "n_spellings",
        "qty",
        "stop_h",
        "stop_h * (n_spellings - 1) AS extra_stop_h",
        "main.machine AS main_machine",
        "main.part_spelling AS main_spelling",
    )


def find_off_roster_machines(
    lots: DataFrame, entries: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return production excluded from reports because its machine name has no exact match in the roster.

    ``suggested_machine`` is the roster machine that matches when case and spaces are ignored.
    """
    production = lots.selectExpr(
        "'lots' AS tab", "machine", "day", "qty AS pieces"
    ).union(entries.selectExpr("'injection_log'", "machine", "day", "log_qty"))
    machine_totals = production.groupBy("tab", "machine").agg(
        count("*").alias("n_rows"),
        F.sum("pieces").alias("pieces"),
        count_distinct("day").alias("n_days"),
    )
    suggestions = roster.groupBy(compacted("machine").alias("bare_name")).agg(
        min_by("machine", "report_pos").alias("suggested_machine")
    )
    unmatched = (
        block_pushdown(machine_totals)
        .join(roster, "machine", "anti")
        .withColumn("bare_name", compacted("machine"))
    )
    return unmatched.join(suggestions, "bare_name", "left").select(
        *machine_totals.columns, "suggested_machine"
    )


def find_implausible_machine_days(machine_days: DataFrame) -> DataFrame:
    """Return one row per machine-day and failed check, covering physical limits and known distortions."""
    checks_sql = ", ".join(
        f"struct('{finding}' AS finding, double({column}) AS observed, {predicate} AS applies)"
        for finding, (column, predicate) in _PLAUSIBILITY_CHECKS.items()
    )
    return (
        machine_days.selectExpr("machine", "day", f"inline(array({checks_sql}))")
        .filter("applies")
        .drop("applies")
    )
