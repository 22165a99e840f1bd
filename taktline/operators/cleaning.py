"""Parsing and validation of the raw, string-typed tabs.

``parse_*`` casts columns and keeps every row, ``parse_and_filter_*`` returns only the rows used in
metrics, and ``validate_*`` instead adds a ``status`` that marks each row as kept or gives its rejection reason.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from taktline.config import DEFAULT_CONFIG, MIXED_DATE_FORMATS, PlantConfig
from taktline.execution import block_pushdown
from taktline.functions.dates import (
    mixed_date,
    parse_mixed_timestamp,
    parse_strict_date,
)
from taktline.functions.numbers import comma_number, number
from taktline.functions.text import quote_identifier, trimmed
from taktline.operators.keys import (
    with_injection_key,
    with_production_key,
    with_standard_key,
)
from taktline.sources.tabs import LOG_COUNTERS, LOT_MEASURES


def trim_text_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim whitespace from the given columns (default: all string columns). Nulls become empty strings."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: trimmed(quote_identifier(name)) for name in columns})


def coerce_measures(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast string columns to double. Blank or malformed values, including ``1,5``, become 0."""
    return df.withColumns({name: number(quote_identifier(name)) for name in columns})


def coerce_decimal_comma(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Like :func:`coerce_measures`, but accept a decimal comma, so ``1,5`` becomes 1.5."""
    return df.withColumns(
        {name: comma_number(quote_identifier(name)) for name in columns}
    )


def parse_lot_dates(df: DataFrame, column: str = "day_text") -> DataFrame:
    """Add ``day``, parsed strictly as day/month/year. Any other format yields null."""
    return df.withColumn("day", parse_strict_date(quote_identifier(column)))


def parse_mixed_dates(
    df: DataFrame, column: str, formats: Sequence[str] = MIXED_DATE_FORMATS
) -> DataFrame:
    """Add ``started_at`` and its ``day``, parsed from a column whose format may vary by row."""
    parsed = df.withColumn(
        "started_at", parse_mixed_timestamp(quote_identifier(column), formats)
    )
    return block_pushdown(
        parsed.selectExpr("*", "date(started_at) AS day"), "started_at", "day"
    )


def normalize_log_dates(
    df: DataFrame,
    formats: Sequence[str] = MIXED_DATE_FORMATS,
    key_formats: Sequence[str] | None = None,
) -> DataFrame:
    """Add a log entry's reporting date, ``day``, and the date used in its join key, ``key_day``.

    The two are equal unless ``key_formats`` specifies different formats, such as month-first.
    """
    parsed = block_pushdown(
        df.withColumn("day", mixed_date("day_text", formats)), "day"
    )
    return parsed.withColumn(
        "key_day", mixed_date("day_text", key_formats) if key_formats else col("day")
    )


def canonicalize_machines(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Trim ``machine`` and map exact ``log_name`` matches in ``aliases`` to their canonical name, non-recursively."""
    alias_lookup = aliases.selectExpr("log_name", "machine AS canonical_name")
    return (
        df.withColumn("log_name", trimmed("machine"))
        .join(alias_lookup, "log_name", "left")
        .withColumn("machine", expr("coalesce(canonical_name, log_name)"))
        .drop("log_name", "canonical_name")
    )


def filter_productive_lots(
    lots: DataFrame, min_net_s: float = DEFAULT_CONFIG.min_net_s
) -> DataFrame:
    """Keep lots with a positive quantity and a net time above ``min_net_s``."""
    return lots.filter(f"qty > 0 AND net_s > {min_net_s}")


def filter_long_stops(
    stops: DataFrame, max_stop_s: float = DEFAULT_CONFIG.max_stop_s
) -> DataFrame:
    """Drop, rather than clip, stops lasting ``max_stop_s`` or longer."""
    return stops.filter(f"stop_s < {max_stop_s}")


def drop_undated(df: DataFrame, column: str = "day") -> DataFrame:
    """Drop rows whose date could not be parsed."""
    return df.filter(f"{quote_identifier(column)} IS NOT NULL")


def parse_lots(lots: DataFrame) -> DataFrame:
    """Parse raw lots: add ``day``, trim ``machine`` and ``part_spelling``, and cast the measures."""
    trimmed_lots = trim_text_columns(
        lots.withColumnRenamed("part_code", "part_spelling"),
        ["machine", "part_spelling"],
    )
    return block_pushdown(
        parse_lot_dates(coerce_measures(trimmed_lots, LOT_MEASURES)),
        "day",
        "qty",
        "net_s",
    )


def with_lot_keys(lots: DataFrame, config: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the production and standard keys to parsed lots or lot totals."""
    keyed_lots = with_production_key(lots, "part_spelling")
    return with_standard_key(keyed_lots, config.standard_key_separator, "part_spelling")


def parse_and_filter_lots(
    lots: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Parse raw lots and keep the productive ones with a valid date."""
    return drop_undated(filter_productive_lots(parse_lots(lots), config.min_net_s))


def validate_lots(lots: DataFrame, config: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Parse raw lots and add their keys and validation ``status``."""
    return with_lot_keys(parse_lots(lots), config).selectExpr(
        "*",
        f"""CASE WHEN qty <= 0 THEN 'no_quantity'
                 WHEN net_s <= {config.min_net_s} THEN 'no_net_time'
                 WHEN day IS NULL THEN 'undated'
                 ELSE 'kept' END AS status""",
    )


def parse_stops(stops: DataFrame, config: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Parse raw stops: add the start time, day and keys, trim ``reason``, and cast ``stop_s``."""
    coerced = block_pushdown(coerce_measures(stops, ["stop_s"]), "stop_s")
    parsed = parse_mixed_dates(coerced, "started", config.date_forms)
    return with_production_key(trim_text_columns(parsed, ["reason"]))


def parse_and_filter_stops(
    stops: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Parse raw stops and keep those with a valid date that are short enough to count as downtime."""
    return drop_undated(
        filter_long_stops(parse_stops(stops, config), config.max_stop_s)
    )


def validate_stops(stops: DataFrame, config: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Parse raw stops and add their validation ``status``."""
    return parse_stops(stops, config).selectExpr(
        "*",
        f"""CASE WHEN stop_s >= {config.max_stop_s} THEN 'too_long'
                 WHEN day IS NULL THEN 'undated'
                 ELSE 'kept' END AS status""",
    )


def parse_log_entries(
    log: DataFrame, aliases: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Parse raw log entries: add the day and key, canonicalize the machine, and cast the counters."""
    with_dates = normalize_log_dates(log, config.date_forms, config.log_key_date_forms)
    canonicalized = canonicalize_machines(
        with_dates.fillna("", ["part_name", "operator_id"]), aliases
    )
    return coerce_measures(with_injection_key(canonicalized, "key_day"), LOG_COUNTERS)


def parse_and_filter_log_entries(
    log: DataFrame, aliases: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Parse raw log entries and keep those with valid dates."""
    return parse_log_entries(log, aliases, config).filter(
        "day IS NOT NULL AND key_day IS NOT NULL"
    )


def validate_log_entries(
    log: DataFrame, aliases: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Parse raw log entries and add their validation ``status``."""
    parsed = parse_log_entries(log, aliases, config)
    return parsed.selectExpr(
        "*", "if(day IS NULL OR key_day IS NULL, 'undated', 'kept') AS status"
    )
