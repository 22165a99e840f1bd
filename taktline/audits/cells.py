"""Data quality profiling of raw cells: numbers coerced to 0, date formats and duplicate rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from taktline.config import MIXED_DATE_FORMATS
from taktline.execution import block_pushdown
from taktline.functions.dates import detect_date_format, parse_mixed_timestamp
from taktline.functions.numbers import number, try_parse_comma_number
from taktline.operators.cleaning import trim_text_columns
from taktline.sources.tabs import LOG_COUNTERS, LOT_MEASURES, STANDARD_RATES, TABS

MEASURES = {
    "lots": LOT_MEASURES,
    "stops": ("stop_s",),
    "standards": STANDARD_RATES,
    "injection_log": LOG_COUNTERS,
}
MIXED_DATE_COLUMNS = {"stops": "started", "injection_log": "day_text"}
# The measure in each tab that duplicate rows inflate.
MAIN_MEASURE = {"lots": "qty", "stops": "stop_s", "injection_log": "log_qty"}


def profile_measure_parsing(tabs: Mapping[str, DataFrame]) -> DataFrame:
    """Count each measure's blank, valid, comma-only and malformed cells, and sum the parseable ones.

    Cells are pre-aggregated by value, so each distinct string is parsed once.
    """
    spark = next(iter(tabs.values())).sparkSession
    unpivoted_dfs = (
        df.unpivot([], list(MEASURES[name]), "field", "cell").selectExpr(
            f"'{name}' AS tab", "*", "1 AS n"
        )
        for name, df in tabs.items()
    )
    # Add a zero-count placeholder row per field so the fields of an empty tab still appear in the result.
    placeholder_rows = ", ".join(
        f"('{name}', '{field}', '', 0)" for name in tabs for field in MEASURES[name]
    )
    cells = reduce(DataFrame.union, unpivoted_dfs).union(
        spark.sql(f"VALUES {placeholder_rows}")
    )
    value_counts = trim_text_columns(
        cells.groupBy("tab", "field", "cell").agg(F.sum("n").alias("n")), ["cell"]
    )
    parsed = value_counts.withColumn(
        "value", try_parse_comma_number("cell")
    ).selectExpr("*", "value IS NOT NULL AND NOT contains(cell, ',') AS is_valid")
    return parsed.groupBy("tab", "field").agg(
        expr("sum(if(cell = '', n, 0)) AS n_blank"),
        expr("sum(if(is_valid, n, 0)) AS n_valid"),
        expr("sum(if(value IS NOT NULL AND NOT is_valid, n, 0)) AS n_comma_only"),
        expr("sum(if(value IS NULL AND cell != '', n, 0)) AS n_malformed"),
        expr("sum(if(is_valid AND value < 0, n, 0)) AS n_negative"),
        expr("sum(if(is_valid, n * value, 0D)) AS total"),
        expr("sum(n * nvl(value, 0D)) AS total_with_commas"),
    )


def count_date_formats_by_day(
    tabs: Mapping[str, DataFrame], formats: Sequence[str] = MIXED_DATE_FORMATS
) -> DataFrame:
    """Count rows by tab, detected date format and parsed day, to expose swapped days and months."""
    date_dfs = (
        df.selectExpr(f"'{name}' AS tab", f"{MIXED_DATE_COLUMNS[name]} AS cell")
        for name, df in tabs.items()
    )
    parsed = reduce(DataFrame.union, date_dfs).select(
        "tab",
        coalesce(detect_date_format("cell", formats), lit("unreadable")).alias(
            "date_form"
        ),
        parse_mixed_timestamp("cell", formats).alias("parsed_at"),
    )
    return (
        block_pushdown(parsed)
        .groupBy("tab", "date_form", expr("date(parsed_at) AS day"))
        .agg(
            count("*").alias("n_rows"),
            F.min("parsed_at").alias("first_at"),
            F.max("parsed_at").alias("last_at"),
        )
    )


def find_duplicate_rows(tabs: Mapping[str, DataFrame]) -> DataFrame:
    """Find groups of rows that are identical after trimming, and how much they inflate the main measure."""

    def find_tab_duplicates(name: str, df: DataFrame) -> DataFrame:
        fields = TABS[name].field_names
        groups = (
            trim_text_columns(df, fields)
            .groupBy(*fields)
            .agg(
                F.min("row_seq").alias("first_seq"),
                F.max("row_seq").alias("last_seq"),
                count("*").alias("n_copies"),
                expr("bigint(max(loaded_at) - min(loaded_at)) AS span_s"),
            )
        )
        excess = (col("n_copies") - 1) * number(MAIN_MEASURE[name])
        return groups.filter("n_copies > 1").select(
            lit(name).alias("tab"),
            "first_seq",
            "last_seq",
            "n_copies",
            "span_s",
            excess.alias("excess"),
        )

    return reduce(
        DataFrame.union, (find_tab_duplicates(name, df) for name, df in tabs.items())
    )
