"""Deduplicate and version the standards, which hold the rated speed for each machine and part."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from taktline.algorithms.ordering import sort_into_chunks, with_preceding
from taktline.config import DEFAULT_CONFIG, PlantConfig
from taktline.execution import block_pushdown
from taktline.operators.cleaning import coerce_decimal_comma, trim_text_columns
from taktline.operators.keys import with_standard_key
from taktline.sources.tabs import STANDARD_RATES, STANDARDS

# Columns joined onto each fact from its standard.
STANDARD_VALUES = (*STANDARD_RATES, "part_name")


def add_standard_keys(
    standards: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add ``standard_key`` to raw standards. Values remain untrimmed strings, and nulls become empty strings."""
    return with_standard_key(
        standards.fillna("", STANDARDS.field_names), config.standard_key_separator
    )


def dedupe_standards(standards: DataFrame, order_col: str = "row_seq") -> DataFrame:
    """Deduplicate to the first row per key, ignoring later revisions. ``n_rows`` counts all rows for the key."""
    first_values = (
        expr(f"min_by({name}, {order_col}) AS {name}") for name in STANDARDS.field_names
    )
    return standards.groupBy("standard_key").agg(
        F.min(order_col).alias(order_col), *first_values, count("*").alias("n_rows")
    )


def parse_rates(standards: DataFrame) -> DataFrame:
    """Parse the rates as numbers and add a ``usable`` flag for rows that are valid for computing performance."""
    parsed = block_pushdown(
        coerce_decimal_comma(standards, STANDARD_RATES), "gph", "mul"
    )
    return parsed.selectExpr("*", "gph > 0 AND mul > 0 AS usable")


def select_standard_revisions(standards: DataFrame) -> DataFrame:
    """Select the key, load order and change-detection columns (trimmed part name and numeric rates)."""
    parsed = coerce_decimal_comma(
        trim_text_columns(standards, ["part_name"]), STANDARD_RATES
    )
    return parsed.select(
        "standard_key", "loaded_at", "row_seq", "part_name", *STANDARD_RATES
    )


def standard_versions(revisions: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 versions with validity intervals. Requires all revisions of each input key.

    In arrival order, a row starts a new version if its values differ from the previous row's.
    Duplicate rows therefore have no effect.
    """
    values_sql = f"struct({', '.join(STANDARD_VALUES)})"
    ordered = sort_into_chunks(revisions, "standard_key", "loaded_at", "row_seq")
    lagged = with_preceding(
        ordered,
        ["standard_key"],
        maxima={"previous": f"struct(sort_id, {values_sql} AS cells)"},
    )
    version_starts = lagged.filter(f"NOT previous.cells <=> {values_sql}").drop(
        "previous"
    )
    versions = block_pushdown(
        with_preceding(
            version_starts, ["standard_key"], sums={"n_earlier": "1"}
        ).selectExpr(
            "standard_key",
            "int(n_earlier + 1) AS version_no",
            "row_seq",
            "part_name",
            *STANDARD_RATES,
            "loaded_at AS valid_from",
        )
    )
    version_ends = versions.filter("version_no > 1").selectExpr(
        "standard_key", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(
        version_ends, ["standard_key", "version_no"], "left"
    ).selectExpr("*", "valid_to IS NULL AS is_current")
