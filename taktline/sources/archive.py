"""Parse archived sheet grids: many sheets across the four tabs, each with its own header row.

Headers are resolved once per sheet in a DataFrame, which is then joined to the lines. This scales to
any number of sheets and never collects a very long sheet into a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, size, struct, when

from taktline.execution import block_pushdown, skew_safe_join
from taktline.sources.headers import field_cells, locate_fields, missing_fields
from taktline.sources.tabs import TABS, Tab


def _resolve_sheet_headers(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``headers`` and the resolved ``fields`` to each sheet. ``fields`` is null for an unknown tab."""
    headers = lines.filter("line_no = 1").selectExpr("sheet_id", "cells AS headers")
    field_exprs = [
        when(col("tab") == name, locate_fields("headers", tab))
        for name, tab in TABS.items()
    ]
    resolved_df = sheets.join(headers, "sheet_id", "left").withColumn(
        "fields", coalesce(*field_exprs)
    )
    return block_pushdown(resolved_df, "fields")


def resolve_columns(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per sheet and field, with the matched header and whether the sheet has all required fields."""
    resolved_df = _resolve_sheet_headers(sheets, lines).withColumn(
        "sheet_ok", size(missing_fields("fields")) == 0
    )
    return resolved_df.selectExpr("*", "inline(fields)").selectExpr(
        "sheet_id",
        "field",
        "tab",
        "is_required",
        "cell_pos",
        "try_element_at(headers, cell_pos) AS header",
        "sheet_ok",
    )


def route_lines(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each data line to its sheet's ``tab``, field ``positions`` and ``missing_fields``.

    ``headed`` lists the sheet's non-empty headers with their positions, keeping the leftmost of any duplicates.
    A line is ``accepted`` if its sheet is known, belongs to one of the four tabs and has every
    required field.
    """
    distinct_headers_sql = "filter(array_distinct(headers), header -> header != '')"
    layouts = _resolve_sheet_headers(sheets, lines).select(
        "sheet_id",
        "tab",
        col("fields.cell_pos").alias("positions"),
        missing_fields("fields").alias("missing_fields"),
        expr(
            f"transform({distinct_headers_sql}, header -> (header, int(array_position(headers, header)) AS pos)) AS headed"
        ),
    )
    routed_df = skew_safe_join(
        block_pushdown(lines.filter("line_no > 1")), layouts, "sheet_id", "left"
    )
    return routed_df.selectExpr("*", "array_size(missing_fields) <=> 0 AS accepted")


def select_accepted_lines(routed_df: DataFrame, tab: Tab) -> DataFrame:
    """Return a tab's accepted lines with ``sheet_id``, ``line_no`` and one string column per field."""
    accepted_df = routed_df.filter(col("accepted") & (col("tab") == tab.name))
    return accepted_df.select(
        "sheet_id", "line_no", *field_cells(tab, "cells", "positions")
    )


def select_rejected_lines(routed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw cells and the reason their sheet was rejected."""
    return routed_df.filter("NOT accepted").selectExpr(
        "sheet_id",
        "line_no",
        "tab",
        """CASE WHEN tab IS NULL THEN 'unknown_sheet'
                WHEN missing_fields IS NULL THEN 'unknown_tab'
                ELSE 'missing_fields' END AS problem""",
        "missing_fields",
        "cells",
    )


def build_archived_tab(
    routed_df: DataFrame, tab: Tab, *extra_columns: Column
) -> DataFrame:
    """Combine a tab's accepted sheets into one table whose ``row_seq`` sorts by sheet, then by line."""
    accepted_df = routed_df.filter(col("accepted") & (col("tab") == tab.name))
    row_seq = struct("sheet_id", "line_no").alias("row_seq")
    return accepted_df.select(
        row_seq, *field_cells(tab, "cells", "positions"), *extra_columns
    )


def has_field(tab: Tab, field: str) -> Column:
    """Return a boolean column indicating whether a routed line's sheet contains ``field``."""
    return get("positions", tab.field_names.index(field)).isNotNull()


def extra_cells_expr(tab: Tab, but: Sequence[str] = ()) -> Column:
    """Build a routed line's ``further`` array of (``header``, ``cell``) structs, excluding the fields in ``but``.

    Null cells stay null, while cells past the end of the line become empty strings.
    """
    filter_sql = " AND ".join(
        [
            "true",
            *(
                f"NOT c.pos <=> positions[{tab.field_names.index(field)}]"
                for field in but
            ),
        ]
    )
    cell_sql = "if(c.pos <= size(cells), element_at(cells, c.pos), '')"
    return expr(
        f"transform(filter(headed, c -> {filter_sql}), c -> (c.header AS header, {cell_sql} AS cell)) AS further"
    )
