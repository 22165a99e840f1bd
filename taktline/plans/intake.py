"""Ingestion jobs for CSV exports, archived sheets, and typed and validated source tabs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, explode_outer, expr, lit

from taktline.config import DEFAULT_CONFIG, PlantConfig
from taktline.execution import cached, materialize, resolve_output_dir, run_concurrently
from taktline.functions.numbers import to_rounded_hours
from taktline.operators import downtime, injection
from taktline.operators.cleaning import (
    validate_log_entries,
    validate_lots,
    validate_stops,
    parse_and_filter_log_entries,
    parse_and_filter_stops,
)
from taktline.operators.lots import FACT_GRAIN
from taktline.plant import Plant
from taktline.sinks.quarantine import (
    TYPED_COLUMNS,
    read_stores,
    get_stores_folder,
    with_raw_cells,
    write_stores,
)
from taktline.sources import archive, exports
from taktline.sources.tables import read_table
from taktline.sources.tabs import (
    INJECTION_LOG,
    LOG_COUNTERS,
    LOT_MEASURES,
    LOTS,
    STOPS,
    TABS,
    Tab,
)


def _store_validated_rows(
    validated_df: DataFrame, tab: Tab, output: str | None
) -> DataFrame:
    spark = validated_df.sparkSession
    output = get_stores_folder(resolve_output_dir(spark, output, "intake"), tab)
    write_stores(validated_df, output, tab)
    return read_stores(spark, output, tab).selectExpr(*TYPED_COLUMNS[tab.name])


def clean_lots(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Parse the sensor lots and quarantine rows excluded from the fact table, with the rejection reason."""
    validated_df = validate_lots(
        with_raw_cells(read_table(spark, folder, "lots"), LOTS), config
    )
    return _store_validated_rows(validated_df, LOTS, output)


def clean_stops(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Parse the stop messages and quarantine rows excluded from the fact table, with the rejection reason."""
    validated_df = validate_stops(
        with_raw_cells(read_table(spark, folder, "stops"), STOPS), config
    )
    return _store_validated_rows(validated_df, STOPS, output)


def clean_injection_log(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Parse the injection log, resolve its machine aliases, and quarantine entries without a valid date."""
    log_df = with_raw_cells(read_table(spark, folder, "injection_log"), INJECTION_LOG)
    validated_df = validate_log_entries(
        log_df, read_table(spark, folder, "machine_aliases"), config
    )
    return _store_validated_rows(validated_df, INJECTION_LOG, output)


def read_raw_table(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tab: str = "injection_log",
) -> DataFrame:
    """Export a tab to the new folder ``<output>/<tab>.csv`` and read it back as strings, in source order."""
    output = f"{resolve_output_dir(spark, output, 'exports')}/{tab}.csv"
    exports.export_csv(read_table(spark, folder, tab), TABS[tab], output)
    return exports.read_raw_table(spark, output, TABS[tab])


def _read_archive_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "sheets"), read_table(spark, folder, "sheet_lines")


def resolve_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the column position of each expected field in every archived sheet, handling header drift."""
    return archive.resolve_columns(*_read_archive_tables(spark, folder))


def ingest_archive_sheets(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the archived sheets into one table per tab plus a quarantine table, under ``<output>/archive``.

    A rerun overwrites all five tables. The result has one row per stored line, with the fields of
    accepted lines joined by ``|``.
    """
    output = f"{resolve_output_dir(spark, output, 'intake')}/archive"

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{output}/{name}")
        return spark.read.schema(df.schema).parquet(f"{output}/{name}")

    with cached(archive.route_lines(*_read_archive_tables(spark, folder))) as routed_df:
        quarantine_df = write_and_reload(
            "quarantine", archive.select_rejected_lines(routed_df)
        )
        tables = run_concurrently(
            spark,
            *(
                partial(
                    write_and_reload,
                    name,
                    archive.select_accepted_lines(routed_df, tab),
                )
                for name, tab in TABS.items()
            ),
        )
    accepted_dfs = (
        table.select(
            "sheet_id",
            "line_no",
            lit(tab.name),
            lit(True),
            concat_ws("|", *tab.field_names),
        )
        for table, tab in zip(tables, TABS.values(), strict=True)
    )
    rejected_df = quarantine_df.selectExpr(
        "sheet_id",
        "line_no",
        "tab",
        "false AS accepted",
        "string(NULL) AS field_values",
    )
    return reduce(DataFrame.union, accepted_dfs, rejected_df)


def archive_production_facts(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the fact table directly from the archived sheets, for days that predate the live tabs."""
    routed_df = archive.route_lines(*_read_archive_tables(spark, folder)).filter(
        "accepted AND tab != 'injection_log'"
    )
    routed_df = materialize(routed_df.drop("headed", "missing_fields"))
    archive_plant = Plant(
        lambda name: archive.build_archived_tab(routed_df, TABS[name]), config
    )
    return archive_plant.facts().selectExpr(
        *FACT_GRAIN, *LOT_MEASURES, "stop_h", "gph", "mul", "part_name"
    )


def archive_log_attributes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Consolidate the archived injection log, keeping all sheet columns, including those not in the schema.

    The log is written to ``<output>/archive/consolidated_log``. Attributes are stored in a map, so headers can contain
    any characters. The result has one row per injection key and attribute, and one row for each key without attributes.
    """
    path = f"{resolve_output_dir(spark, output, 'intake')}/archive/consolidated_log"
    excluded_fields = ("day_text", "machine", "part_name", "operator_id", *LOG_COUNTERS)
    extra_cells = archive.extra_cells_expr(INJECTION_LOG, but=excluded_fields)
    lines_df = archive.build_archived_tab(
        archive.route_lines(*_read_archive_tables(spark, folder)),
        INJECTION_LOG,
        extra_cells,
    )
    with cached(
        parse_and_filter_log_entries(
            lines_df, read_table(spark, folder, "machine_aliases"), config
        )
    ) as entries_df:
        log_df = injection.consolidate_log(entries_df).drop("shift", "notes")
        log_df = log_df.join(
            injection.collect_extra_log_attributes(entries_df), "injection_key", "left"
        )
        log_df.write.mode("overwrite").parquet(path)
    stored_df = spark.read.schema(log_df.schema).parquet(path)
    attributes = explode_outer("attributes").alias("header", "first_cell")
    return stored_df.select("injection_key", attributes, "n_entries", "log_qty")


def archive_downtime_reasons(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Aggregate downtime by reason from the archived stop sheets.

    A sheet may have a reason column, pre-pivoted ``parada_`` columns or neither. The hours are written as a wide table
    to ``<output>/archive/downtime``. The result is the same data in long format: per production key, the ``total`` and
    each ``parada_<reason>`` that at least one line contributes to.
    """
    extra_columns = archive.extra_cells_expr(STOPS), archive.has_field(
        STOPS, "reason"
    ).alias("has_reason")
    stops_df = parse_and_filter_stops(
        archive.build_archived_tab(
            archive.route_lines(*_read_archive_tables(spark, folder)),
            STOPS,
            *extra_columns,
        ),
        config,
    )
    totals_df = materialize(downtime.reason_totals(stops_df))
    reasons = downtime.list_reasons(totals_df)
    reason_columns = downtime.build_reason_columns(
        downtime.build_reason_column_names(reasons)
    )
    wide_df = downtime.pivot_downtime_hours(totals_df, reasons).select(
        "production_key", expr("stop_h AS total"), *reason_columns
    )
    wide_df.write.mode("overwrite").parquet(
        f"{resolve_output_dir(spark, output, 'intake')}/archive/downtime"
    )
    measure = expr(
        f"nvl(concat('{downtime.REASON_COLUMN_PREFIX}', reason), 'total') AS measure"
    )
    long_df = (
        downtime.with_key_totals(totals_df)
        .groupBy("production_key", measure)
        .agg(F.sum("seconds").alias("seconds"))
    )
    return long_df.withColumn("hours", to_rounded_hours("seconds"))
