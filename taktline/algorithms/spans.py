"""Sessionization of time spans.

A span has ``start_s`` and ``end_s`` in epoch seconds. It belongs to the current session if it starts at
most ``gap_s`` after the maximum preceding end time. A session is identified by its start, ``run_start_s``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.execution import block_pushdown

DAY_S = 86_400


def sessionize_spans(
    spans: DataFrame, keys: Sequence[str], gap_s: int = 0
) -> DataFrame:
    """Add the session start, ``run_start_s``, and the maximum end of the group's preceding spans, ``reach_s``.

    Each group is sorted in a single task, so the caller must ensure that groups are small.
    """
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY start_s ROWS BETWEEN UNBOUNDED PRECEDING AND"
    with_max_end = spans.selectExpr(
        "*", f"max(end_s) OVER ({window_prefix} 1 PRECEDING) AS reach_s"
    )
    session_start = f"if(start_s <= reach_s + {gap_s}, NULL, start_s)"
    return with_max_end.selectExpr(
        "*", f"max({session_start}) OVER ({window_prefix} CURRENT ROW) AS run_start_s"
    )


def sessionize_spans_across_days(spans: DataFrame, key: str) -> DataFrame:
    """Sessionize overlapping or adjacent spans by adding ``run_start_s``, with no limit on rows per key.

    Spans must have a ``day`` column holding their start date and be unique per key and ``start_s``, which
    limits each key to 86,400 rows per day. Sessions are first computed within each day. Only a day's last
    session can extend past midnight, so merging those (one row per day) determines which session is still
    open at the start of each day and when it ends.
    """
    within_day = sessionize_spans(block_pushdown(spans), [key, "day"]).drop("reach_s")
    within_day = block_pushdown(
        within_day, *(name for name in within_day.columns if name not in (key, "day"))
    )
    last_sessions = within_day.groupBy(key, "day").agg(
        F.max("run_start_s").alias("start_s"), F.max("end_s").alias("end_s")
    )
    previous_sessions = sessionize_spans(last_sessions, [key]).selectExpr(
        key,
        "day",
        "reach_s",
        f"lag(run_start_s) OVER (PARTITION BY {key} ORDER BY start_s) AS open_start_s",
    )
    open_sessions = previous_sessions.filter(
        f"reach_s >= bigint(unix_date(day)) * {DAY_S}"
    )
    return within_day.join(open_sessions, [key, "day"], "left").selectExpr(
        *spans.columns,
        "if(run_start_s <= reach_s, open_start_s, run_start_s) AS run_start_s",
    )


def split_spans(spans: DataFrame, period_s: int) -> DataFrame:
    """Split spans at fixed period boundaries, such as hours or days.

    Returns one row per span and overlapping period, with the start of the period
    (``period_start_s``) and the overlap, from ``from_s`` (inclusive) to ``to_s`` (exclusive).
    """
    period_starts = (
        f"sequence(start_s - pmod(start_s, {period_s}), end_s - 1, {period_s})"
    )
    return spans.selectExpr(
        "*", f"explode({period_starts}) AS period_start_s"
    ).selectExpr(
        "*",
        "greatest(start_s, period_start_s) AS from_s",
        f"least(end_s, period_start_s + {period_s}) AS to_s",
    )
