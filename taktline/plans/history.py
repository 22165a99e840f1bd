"""Jobs for incremental merges, compaction and point-in-time report backfills."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from taktline.config import DEFAULT_CONFIG, DEFAULT_SPLIT_DAY, PlantConfig
from taktline.execution import resolve_output_dir, run_concurrently
from taktline.incremental.backfill import ReportArchive
from taktline.incremental.compaction import CleanedRowStore
from taktline.incremental.facts import FactStore
from taktline.incremental.standard_history import StandardHistory
from taktline.operators.cleaning import (
    validate_log_entries,
    validate_lots,
    validate_stops,
)
from taktline.plant import Plant
from taktline.sources.tables import read_table
from taktline.sources.tabs import INJECTION_LOG, LOTS, STOPS, Tab


def _loaded_since_sql(since: date) -> str:
    return f"loaded_at >= TIMESTAMP_NTZ '{since}'"


def upsert_production_facts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    since: date = DEFAULT_SPLIT_DAY,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Upsert rows loaded on or after ``since`` into the stored fact table and return the changes.

    If the table does not exist, it is first bootstrapped from the earlier rows. For an existing table,
    ``since`` must be no later than the last merge; overlapping with previous merges is safe.
    """
    readers = (
        partial(read_table, spark, folder, name, timed=True)
        for name in ("lots", "stops", "standards")
    )
    tables = run_concurrently(spark, *readers)
    store = FactStore(spark, resolve_output_dir(spark, output, "fact-store"), config)
    if store.is_empty():
        store.merge(*(df.filter(f"NOT {_loaded_since_sql(since)}") for df in tables))
    store.merge(*(df.filter(_loaded_since_sql(since)) for df in tables))
    return store.changes()


def merge_standard_history(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    since: date = DEFAULT_SPLIT_DAY,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Merge standards loaded on or after ``since`` into the stored SCD Type 2 history.

    If the history does not exist, it is first bootstrapped from the earlier rows.
    """
    standards = read_table(spark, folder, "standards", timed=True)
    history = StandardHistory(
        spark, resolve_output_dir(spark, output, "standard-history"), config
    )
    if history.is_empty():
        history.merge(standards.filter(f"NOT {_loaded_since_sql(since)}"))
    history.merge(standards.filter(_loaded_since_sql(since)))
    return history.read()


def backfill_reports(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Backfill the two-day report for every past run, using only the rows loaded as of that run.

    Runs already in ``output`` are skipped, so an interrupted backfill can be resumed.
    """
    plant = Plant.open(spark, folder, config, timed=True)
    archive = ReportArchive(spark, resolve_output_dir(spark, output, "report-archive"))
    archive.complete(plant, plant.table("report_runs"))
    return archive.read()


def compact_deliveries(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    since: date = DEFAULT_SPLIT_DAY,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compact cleaned rows loaded on or after ``since`` into tables by production day, and return daily stats.

    Missing tables are first bootstrapped from the earlier rows. A day is ``untouched``, ``new`` or ``extended``
    depending on whether none, all or some of its rows were loaded on or after ``since``.
    """
    plant, output = Plant.open(spark, folder, config, timed=True), resolve_output_dir(
        spark, output, "compacted"
    )
    is_new_sql = _loaded_since_sql(since)

    def compact_table(tab: Tab, validated: DataFrame, measure: str) -> DataFrame:
        store = CleanedRowStore(spark, output, tab)
        for batch_filter in (
            [f"NOT {is_new_sql}", is_new_sql] if store.is_empty() else [is_new_sql]
        ):
            store.deliver(validated.filter(batch_filter))
            store.compact()
        return (
            store.read()
            .groupBy(lit(tab.name).alias("tab"), "day")
            .agg(
                count("*").alias("n_rows"),
                expr("count(DISTINCT date(loaded_at)) AS n_deliveries"),
                F.sum(measure).alias("total"),
                F.min("row_seq").alias("first_seq"),
                F.max("row_seq").alias("last_seq"),
                expr(
                    f"if(every({is_new_sql}), 'new', if(any({is_new_sql}), 'extended', 'untouched')) AS change"
                ),
            )
        )

    entries = validate_log_entries(
        plant.table("injection_log"), plant.table("machine_aliases"), config
    )
    daily_stats = run_concurrently(
        spark,
        partial(compact_table, LOTS, validate_lots(plant.table("lots"), config), "qty"),
        partial(
            compact_table, STOPS, validate_stops(plant.table("stops"), config), "stop_s"
        ),
        partial(compact_table, INJECTION_LOG, entries, "log_qty"),
    )
    return reduce(DataFrame.union, daily_stats)
