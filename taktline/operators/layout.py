"""Format and reshape typed machine-day metrics into rows for the published sheets."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from taktline.algorithms.ordering import CHUNK_ROWS, with_preceding
from taktline.functions.formatting import count_text, hours_text, percent_text
from taktline.functions.text import quote_literal
from taktline.operators.calendar import ReportWindow


class Metric(NamedTuple):
    """Display label and formatter for a published metric."""

    label: str
    text: Callable[[str], Column]


# The nine metrics in report order, with their display labels.
METRICS = {
    "oee": Metric("OEE", percent_text),
    "availability": Metric("Disponibilidad", percent_text),
    "quality": Metric("Calidad", percent_text),
    "performance": Metric("Rendimiento", percent_text),
    "rejects": Metric("CANT. NO CONFORMES", count_text),
    "output_qty": Metric("CANT. REAL", count_text),
    "net_h": Metric("Tiempo Neto [h]", hours_text),
    "stop_h": Metric("Tiempo de parada [h]", hours_text),
    "remaining_h": Metric("Tiempo restante [h]", hours_text),
}
HEADER_LABEL = "Métrica"
MISSING_PLACEHOLDER = "-"

_METRIC_LABELS_SQL = ", ".join(
    quote_literal(metric.label) for metric in METRICS.values()
)

# Each machine block has a title, a header, the metrics and two blank rows. Line indexes are zero-based.
BLOCK_ROWS = 13
_HEADER_LINE = 1
_METRIC_LINES = range(2, 11)


def format_metrics(machine_days: DataFrame) -> DataFrame:
    """Format the nine metrics as display strings, filling nulls with ``-``."""
    formatted = machine_days.withColumns(
        {name: metric.text(name) for name, metric in METRICS.items()}
    )
    return formatted.fillna(MISSING_PLACEHOLDER, list(METRICS))


def _collect_metric_texts(
    machine_days: DataFrame, keys: Sequence[str], pivot_sql: str
) -> DataFrame:
    """Collect a small ``texts`` map per key, from each pivot value to that day's nine formatted metrics."""
    entry_sql = f"struct({pivot_sql}, array({', '.join(METRICS)}))"
    return (
        format_metrics(machine_days)
        .groupBy(*keys)
        .agg(expr(f"map_from_entries(collect_list({entry_sql})) AS texts"))
    )


def metric_matrix(
    machine_days: DataFrame,
    keys: Sequence[str],
    pivot_sql: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot metrics into nine formatted rows per key, with one column per day.

    ``pivot_sql`` is a SQL expression that identifies each of the few days within a key. ``columns`` maps
    each output column name to its pivot value, also as SQL. Missing days are filled with ``-``.
    """
    rows = _collect_metric_texts(machine_days, keys, pivot_sql).selectExpr(
        "*", f"posexplode(array({_METRIC_LABELS_SQL})) AS (line, metric)"
    )
    day_exprs = (
        f"nvl(texts[{pivot_value}][line], '{MISSING_PLACEHOLDER}') AS {name}"
        for name, pivot_value in columns.items()
    )
    return rows.selectExpr(*keys, "line + 1 AS metric_pos", "metric", *day_exprs)


def _compute_block_offsets(roster: DataFrame, sheet_sql: str) -> DataFrame:
    """Compute each machine's ``sheet`` and block offset (``rows_above``). Roster positions may have gaps."""
    chunk_sql = f"report_pos DIV {CHUNK_ROWS // BLOCK_ROWS}"
    chunked = roster.selectExpr(
        "machine", "report_pos", f"{sheet_sql} AS sheet", f"{chunk_sql} AS chunk"
    )
    return with_preceding(
        chunked,
        ["sheet"],
        order="report_pos, machine",
        sums={"rows_above": str(BLOCK_ROWS)},
    )


def layout_report_blocks(
    report: DataFrame, roster: DataFrame, window: ReportWindow, *, by_family: bool
) -> DataFrame:
    """Lay out one block per machine in roster order, on a single sheet or one sheet per family.

    The result has ``row_no`` (1-based within each sheet), ``label``, and ``day_1`` onwards. Machine-days
    missing from ``report`` are filled with ``-``, and blank cells are empty strings.
    """
    labels_sql = f"array(concat('--- ', machine, ' ---'), {quote_literal(HEADER_LABEL)}, {_METRIC_LABELS_SQL}, '', '')"
    day_exprs = (
        f"""CASE WHEN line = {_HEADER_LINE} THEN {quote_literal(heading)}
                 WHEN line BETWEEN {_METRIC_LINES[0]} AND {_METRIC_LINES[-1]}
                     THEN nvl(texts[DATE '{day}'][line - {_METRIC_LINES[0]}], '{MISSING_PLACEHOLDER}')
                 ELSE '' END AS day_{position}"""
        for position, (day, heading) in enumerate(
            zip(window.days, window.labels, strict=True), start=1
        )
    )
    rows = (
        _compute_block_offsets(roster, "family" if by_family else "''")
        .join(_collect_metric_texts(report, ["machine"], "day"), "machine", "left")
        .selectExpr("*", f"posexplode({labels_sql}) AS (line, label)")
        .selectExpr(
            "sheet AS family", "rows_above + line + 1 AS row_no", "label", *day_exprs
        )
    )
    return rows if by_family else rows.drop("family")
