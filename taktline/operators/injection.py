"""Aggregate the manual injection log to one row per day, machine and part name, and join it to sensor facts.

"First" always means the lowest ``row_seq``, so results do not depend on partitioning or arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, expr, min_by, when

from taktline.sources.tabs import LOG_COUNTERS

# Never null in valid entries, so all three come from the key's first entry.
_IDENTITY_COLUMNS = ("day", "machine", "part_name")
# Nullable; each takes its first non-null value. An empty string counts as a value.
_ATTRIBUTE_COLUMNS = ("shift", "notes")


def _to_partial_aggregates(entries: DataFrame) -> DataFrame:
    """Convert each entry to a partial aggregate. Merging these is commutative and associative."""
    seq_exprs = (
        f"if({name} IS NULL, NULL, row_seq) AS {name}_seq"
        for name in _ATTRIBUTE_COLUMNS
    )
    return entries.selectExpr("*", "1L AS n_entries", *seq_exprs)


def _sum_exprs() -> list[Column]:
    return [expr(f"sum({name}) AS {name}") for name in ("n_entries", *LOG_COUNTERS)]


def _first_value_exprs() -> list[Column]:
    seq_columns = dict.fromkeys(_IDENTITY_COLUMNS, "row_seq") | {
        name: f"{name}_seq" for name in _ATTRIBUTE_COLUMNS
    }
    return [
        expr(f"min_by({name}, {seq_column}) AS {name}")
        for name, seq_column in seq_columns.items()
    ]


def _operator_ids_expr() -> Column:
    return expr(
        "sort_array(collect_list(struct(row_seq, operator_id))).operator_id AS operator_ids"
    )


def merge_operator_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per injection key and operator."""
    seq_columns = ("row_seq", *(f"{name}_seq" for name in _ATTRIBUTE_COLUMNS))
    min_seq_exprs = (
        expr(f"min({seq_column}) AS {seq_column}") for seq_column in seq_columns
    )
    return summaries.groupBy("injection_key", "operator_id").agg(
        *_first_value_exprs(), *min_seq_exprs, *_sum_exprs()
    )


def summarize_by_operator(entries: DataFrame) -> DataFrame:
    """Reduce valid entries to one partial aggregate per injection key and operator."""
    return merge_operator_summaries(_to_partial_aggregates(entries))


def consolidate_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up per-operator summaries to one row per injection key.

    The collected list is bounded by the key's distinct operators, regardless of its entry count.
    """
    return summaries.groupBy("injection_key").agg(
        *_first_value_exprs(), *_sum_exprs(), _operator_ids_expr()
    )


def consolidate_log(entries: DataFrame) -> DataFrame:
    """Return one row per injection key with its first attributes, summed counters and ``operator_ids`` array."""
    return consolidate_summaries(summarize_by_operator(entries))


def consolidate_log_without_operators(entries: DataFrame) -> DataFrame:
    """Like :func:`consolidate_log`, but omit the operators to save a shuffle."""
    return (
        _to_partial_aggregates(entries)
        .groupBy("injection_key")
        .agg(*_first_value_exprs(), *_sum_exprs())
    )


def aggregate_logged_output(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the columns reports need for each injection key: ``day``, ``machine`` and summed ``log_qty``."""
    first_exprs = (
        expr(f"min_by({name}, row_seq) AS {name}") for name in ("day", "machine")
    )
    return entries.groupBy(*by, "injection_key").agg(
        *first_exprs, expr("sum(log_qty) AS log_qty")
    )


def sum_log_counters(entries: DataFrame) -> DataFrame:
    """Count the entries per injection key and sum all five counters, including cavities."""
    return consolidate_log_without_operators(entries).select(
        "injection_key", "n_entries", *LOG_COUNTERS
    )


def first_log_attributes(
    entries: DataFrame, columns: Sequence[str] = _IDENTITY_COLUMNS + _ATTRIBUTE_COLUMNS
) -> DataFrame:
    """Return the first non-null value of each of ``columns`` per injection key, selected independently."""
    first_exprs = (
        min_by(name, when(col(name).isNotNull(), col("row_seq"))).alias(name)
        for name in columns
    )
    return entries.groupBy("injection_key").agg(*first_exprs)


def collect_extra_log_attributes(entries: DataFrame) -> DataFrame:
    """Build an ``attributes`` map of header to first non-null value for each injection key with ``further`` cells."""
    by_header = entries.selectExpr(
        "injection_key", "row_seq", "inline(further)"
    ).groupBy("injection_key", "header")
    by_key = by_header.agg(
        expr("min_by(cell, if(cell IS NULL, NULL, row_seq)) AS cell")
    ).groupBy("injection_key")
    return by_key.agg(
        expr(
            "map_from_entries(sort_array(collect_list(struct(header, cell)))) AS attributes"
        )
    )


def collect_operators(entries: DataFrame) -> DataFrame:
    """Return the distinct operators per injection key, untrimmed, in order of first appearance."""
    return consolidate_log(entries).select("injection_key", "operator_ids")


def with_operator_text(log: DataFrame) -> DataFrame:
    """Concatenate ``operator_ids`` with ``|`` for flat outputs, and add their count as ``n_operators``."""
    return log.withColumns(
        {
            "operator_ids": array_join("operator_ids", "|"),
            "n_operators": expr("bigint(size(operator_ids))"),
        }
    )


def attach_sensor_facts(
    log: DataFrame, facts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join the consolidated log to the facts on the injection key.

    Unmatched rows are kept with nulls. Several part codes can share a name, in which case the join
    fans out to one row per code. Fact columns that collide with log columns get the suffix ``_lot``.
    """
    join_keys = [*by, "injection_key"]
    log_columns = set(log.columns).difference(join_keys)
    fact_exprs = (
        f"{name} AS {name}_lot" if name in log_columns else name
        for name in facts.columns
        if name != "day"
    )
    return log.join(facts.selectExpr(*fact_exprs), join_keys, "left")
