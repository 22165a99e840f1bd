"""Analysis of stops as time intervals. Stop durations are rounded up to whole seconds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by

from taktline.algorithms.spans import (
    DAY_S,
    sessionize_spans,
    sessionize_spans_across_days,
    split_spans,
)
from taktline.analytics.downtime import filter_stops_with_machine, with_family
from taktline.functions.dates import to_epoch_seconds, from_epoch_seconds


def _to_spans(stops: DataFrame) -> DataFrame:
    return stops.filter("stop_s > 0").selectExpr("*", "start_s + ceil(stop_s) AS end_s")


def merge_stops_into_episodes(stops: DataFrame) -> DataFrame:
    """Merge each machine's overlapping or adjacent stops into continuous downtime episodes.

    ``main_reason`` is the reason for the episode's longest stop, with ties broken by source row order.
    """
    spans = (
        _to_spans(filter_stops_with_machine(stops))
        .groupBy("machine_key", "day", "start_s")
        .agg(
            F.max("end_s").alias("end_s"),
            count("*").alias("n_stops"),
            F.sum("stop_s").alias("reported_s"),
            expr("min(struct(-stop_s, row_seq, reason)) AS longest"),
        )
    )
    episodes = (
        sessionize_spans_across_days(spans, "machine_key")
        .groupBy("machine_key", "run_start_s")
        .agg(
            F.max("end_s").alias("end_s"),
            F.sum("n_stops").alias("n_stops"),
            F.sum("reported_s").alias("reported_s"),
            expr("min(longest).reason AS main_reason"),
        )
    )
    return episodes.select(
        "machine_key",
        from_epoch_seconds("run_start_s").alias("started_at"),
        from_epoch_seconds("end_s").alias("ended_at"),
        expr("end_s - run_start_s AS episode_s"),
        "n_stops",
        "reported_s",
        "main_reason",
    )


def compute_covered_seconds(stops: DataFrame) -> DataFrame:
    """Count the seconds covered by at least one stop, per machine and day. Stops are split at midnight."""
    daily_spans = split_spans(
        _to_spans(stops.withColumn("start_s", to_epoch_seconds("started_at"))), DAY_S
    )
    day = expr(f"date_from_unix_date(int(period_start_s DIV {DAY_S})) AS day")
    deduped = daily_spans.groupBy(
        "machine_key", day, col("from_s").alias("start_s")
    ).agg(F.max("to_s").alias("end_s"))
    covered_seconds = expr(
        "sum(greatest(end_s - greatest(start_s, reach_s), 0)) AS covered_s"
    )
    return (
        sessionize_spans(deduped, ["machine_key", "day"])
        .groupBy("machine_key", "day")
        .agg(covered_seconds)
    )


def aggregate_downtime_by_hour(stops: DataFrame, roster: DataFrame) -> DataFrame:
    """Split stops at hour boundaries and aggregate downtime per family and hour."""
    per_machine = (
        split_spans(
            _to_spans(stops.withColumn("start_s", to_epoch_seconds("started_at"))), 3600
        )
        .groupBy("machine_key", "period_start_s")
        .agg(
            expr("sum(to_s - from_s) AS stopped_s"),
            count("*").alias("n_stops"),
            expr("count_if(from_s = start_s) AS n_started"),
        )
    )
    return (
        with_family(per_machine, roster)
        .groupBy("family", from_epoch_seconds("period_start_s").alias("hour_start"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("stopped_s", "n_stops", "n_started")
            ),
            count("*").alias("n_machines"),
        )
    )


def compute_peak_concurrency(stops: DataFrame) -> DataFrame:
    """Compute each day's peak number of machines down at once, when it was first reached and its total duration.

    Stops are split at midnight, so days are independent. Start and end events are netted per second before
    the sweep-line pass, which therefore processes at most 86,401 rows per day regardless of factory size.
    """
    daily_spans = (
        split_spans(_to_spans(filter_stops_with_machine(stops)), DAY_S)
        .groupBy("machine_key", "period_start_s", col("from_s").alias("start_s"))
        .agg(F.max("to_s").alias("end_s"))
    )
    # Count only the part of each stop that does not overlap an earlier stop on the same machine.
    events_expr = "array(struct(greatest(start_s, reach_s) AS at_s, 1 AS step), struct(end_s AS at_s, -1 AS step))"
    deltas = (
        sessionize_spans(daily_spans, ["machine_key", "period_start_s"])
        .filter("reach_s IS NULL OR reach_s < end_s")
        .selectExpr("period_start_s", f"inline({events_expr})")
        .groupBy("period_start_s", "at_s")
        .agg(F.sum("step").alias("step"))
    )
    window = "OVER (PARTITION BY period_start_s ORDER BY at_s)"
    concurrency_levels = (
        deltas.selectExpr(
            "*",
            f"sum(step) {window} AS n_down",
            f"nvl(lead(at_s) {window} - at_s, 0) AS held_s",
        )
        .groupBy("period_start_s", "n_down")
        .agg(F.min("at_s").alias("first_s"), F.sum("held_s").alias("held_s"))
    )
    daily_peaks = concurrency_levels.groupBy("period_start_s").agg(
        from_epoch_seconds("period_start_s").cast("date").alias("day"),
        F.max("n_down").alias("peak_machines"),
        from_epoch_seconds("max_by(first_s, n_down)").alias("peak_at"),
        max_by("held_s", "n_down").alias("peak_s"),
        expr("sum(n_down * held_s) AS down_machine_s"),
    )
    return daily_peaks.drop("period_start_s")
