"""Aggregate stop seconds per day, machine and part, in total and by reason."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from taktline.execution import block_pushdown, skew_safe_join, repartition_by_size
from taktline.functions.numbers import number, to_rounded_hours

REASON_COLUMN_PREFIX = "parada_"

# Estimated pivot memory per input row: a fixed overhead plus a cost for each pivot column.
_PIVOT_ROW_BYTES, _PIVOT_CELL_BYTES = 500, 16


class TooManyReasonsError(ValueError):
    """Raised when the number of distinct stop reasons exceeds the pivot column limit."""


def aggregate_downtime(stops: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``stop_s`` per production key. Can be reapplied to its own output to merge partial sums."""
    return (
        block_pushdown(stops, "production_key")
        .groupBy(*by, "production_key")
        .agg(F.sum("stop_s").alias("stop_s"))
    )


def aggregate_downtime_by_reason(stops: DataFrame) -> DataFrame:
    """Count and sum stops per production key and reason, and add the key's total as ``key_s``."""
    by_reason = stops.groupBy("production_key", "reason")
    totals = block_pushdown(
        by_reason.agg(count("*").alias("n_stops"), F.sum("stop_s").alias("reason_s"))
    )
    return skew_safe_join(
        totals,
        totals.groupBy("production_key").agg(F.sum("reason_s").alias("key_s")),
        "production_key",
    )


def reason_totals(stops: DataFrame) -> DataFrame:
    """Sum the reason's seconds (``reason_s``) and stop seconds (``stop_s``) per production key and reason.

    The two differ when a sheet has pre-pivoted columns: a ``parada_<reason>`` cell in ``further`` adds to
    ``reason_s`` only. Stops from a sheet with no reason column (``has_reason``) get a null reason rather than an
    empty one. Undated stops are kept under a null key, because their reasons also need columns.
    """
    stop_exprs = (
        "if(has_reason, reason, NULL) AS reason",
        "stop_s",
        "string(NULL) AS cell",
    )
    if "further" in stops.columns:
        unpivot_sql = f"""transform(filter(further, c -> startswith(c.header, '{REASON_COLUMN_PREFIX}')),
            c -> (substr(c.header, {len(REASON_COLUMN_PREFIX) + 1}) AS reason, 0D AS stop_s, c.cell AS cell))"""
        long_df = stops.selectExpr(
            "production_key",
            f"inline(concat(array(struct({', '.join(stop_exprs)})), {unpivot_sql}))",
        )
    else:
        long_df = stops.selectExpr("production_key", *stop_exprs)
    reason_s = F.sum(col("stop_s") + number("cell")).alias("reason_s")
    return long_df.groupBy("production_key", "reason").agg(
        reason_s, F.sum("stop_s").alias("stop_s")
    )


def list_reasons(totals: DataFrame) -> list[str]:
    """Return the distinct reasons in the output of :func:`reason_totals`, in code-point order.

    Each becomes a pivot column, so more than ``spark.sql.pivotMaxValues`` raises :class:`TooManyReasonsError`.
    """
    limit = int(totals.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = totals.select("reason").dropna().distinct().take(limit + 1)
    if len(rows) > limit:
        raise TooManyReasonsError(
            f"More than {limit} stop reasons cannot each have a column. "
            "Raise spark.sql.pivotMaxValues, or use the long form of aggregate_downtime."
        )
    return sorted(row.reason for row in rows)


def build_reason_column_names(
    reasons: Iterable[str], *, punctuation: bool = True
) -> dict[str, str]:
    """Map each reason to a column name. If ``punctuation`` is false, replace spaces and punctuation with ``_``.

    Spark column names are case-insensitive, so on a collision the first reason in code-point
    order keeps the base name and the others get the suffixes ``__2``, ``__3`` and so on.
    """
    base_names = {
        reason: REASON_COLUMN_PREFIX
        + (reason if punctuation else re.sub(r"\W+", "_", reason))
        for reason in sorted(reasons)
    }
    reason_by_name: dict[str, str] = {}
    for reason, name in base_names.items():
        reason_by_name.setdefault(name.upper().lower(), reason)
    column_names = {}
    for reason, name in base_names.items():
        suffix = 1
        while reason_by_name.setdefault(name.upper().lower(), reason) != reason:
            suffix += 1
            name = f"{base_names[reason]}__{suffix}"
        column_names[reason] = name
    return column_names


def build_reason_columns(column_names: Mapping[str, str]) -> list[Column]:
    """Alias and zero-fill the indexed pivot columns, storing each original reason in the column metadata."""
    return [
        expr(f"coalesce(cell_{index}, 0D)").alias(name, metadata={"reason": reason})
        for index, (reason, name) in enumerate(sorted(column_names.items()))
    ]


def with_key_totals(totals: DataFrame) -> DataFrame:
    """Unpivot the dated :func:`reason_totals` into ``seconds``; null-reason rows sum to the key's total."""
    stack_sql = "stack(2, true, reason, reason_s, false, NULL, stop_s) AS (by_reason, reason, seconds)"
    stacked = totals.filter("production_key IS NOT NULL").selectExpr(
        "production_key", stack_sql
    )
    return stacked.filter("by_reason = (reason IS NOT NULL)").drop("by_reason")


def _pivot_by_reason_index(
    long_df: DataFrame, reasons: Sequence[str | None], agg_expr: Column
) -> DataFrame:
    """Pivot into indexed columns, because reasons that differ only in case would collide as column names.

    Rows are shuffled by key while still narrow, into enough partitions for the wide result. Sizing the partitions
    triggers a count, so the input should be materialized.
    """
    n_bytes = long_df.count() * (_PIVOT_ROW_BYTES + _PIVOT_CELL_BYTES * len(reasons))
    wide_df = (
        repartition_by_size(long_df, n_bytes, "production_key")
        .groupBy("production_key")
        .pivot("reason", list(reasons))
        .agg(agg_expr)
    )
    return wide_df.toDF(
        "production_key", *(f"cell_{index}" for index in range(len(reasons)))
    )


def pivot_downtime_reasons(totals: DataFrame, reasons: Sequence[str]) -> DataFrame:
    """Pivot :func:`reason_totals` to one row per production key, with a zero-filled column of seconds per reason."""
    wide_df = _pivot_by_reason_index(
        totals.filter("production_key IS NOT NULL"), sorted(reasons), F.sum("reason_s")
    )
    return wide_df.select(
        "production_key",
        *build_reason_columns(build_reason_column_names(reasons, punctuation=False)),
    )


def pivot_downtime_hours(totals: DataFrame, reasons: Sequence[str]) -> DataFrame:
    """Pivot to ``stop_h`` and rounded hours per reason for each production key, for :func:`build_reason_columns`."""
    wide_df = _pivot_by_reason_index(
        with_key_totals(totals),
        [*sorted(reasons), None],
        to_rounded_hours(F.sum("seconds")),
    )
    return wide_df.withColumnRenamed(f"cell_{len(reasons)}", "stop_h")
