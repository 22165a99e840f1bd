"""Jobs that run a streaming query over the available files and return the stored result.

When rerun with the same ``output``, a job processes only new files. ``files_per_batch`` splits a
large backlog into several micro-batches. To keep a stream running, start it with a trigger interval
through :mod:`taktline.streaming`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from taktline.config import DEFAULT_CONFIG, PlantConfig
from taktline.execution import resolve_output_dir
from taktline.incremental.facts import FactStore
from taktline.operators.cleaning import parse_and_filter_stops
from taktline.operators.lots import FACT_GRAIN
from taktline.plant import Plant
from taktline.sinks.quarantine import read_stores
from taktline.sources.tables import read_table, stream_table
from taktline.sources.tabs import LOTS
from taktline.streaming import production, stops


def stream_ingest_lots(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Validate incoming lots into a typed table and a quarantine table; summarize both by status and day."""
    output = resolve_output_dir(spark, output, "lot-intake")
    lots_stream = stream_table(spark, folder, "lots", files_per_batch)
    production.start_lot_intake(lots_stream, output, config=config).awaitTermination()
    return (
        read_stores(spark, f"{output}/lots", LOTS)
        .groupBy("status", "day")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("machine").alias("n_machines"),
            F.sum("qty").alias("qty"),
            F.sum("net_s").alias("net_s"),
            F.min("row_seq").alias("first_seq"),
            F.max("row_seq").alias("last_seq"),
        )
    )


def stream_production_facts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Incrementally update the fact table from the independent lot and stop streams."""
    output = resolve_output_dir(spark, output, "live-facts")
    streams = (
        stream_table(spark, folder, name, files_per_batch) for name in ("lots", "stops")
    )
    standards_df = Plant.open(spark, folder, config).standards
    production.start_facts(
        *streams, standards_df, output, config=config
    ).awaitTermination()
    value_columns = (
        "production_key",
        "qty",
        "net_s",
        "process_s",
        "stop_h",
        "gph",
        "mul",
        "part_name",
    )
    return FactStore(spark, output, config).read().select(*FACT_GRAIN, *value_columns)


def stream_machine_day_oee(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Update the live OEE board for sensor-counted machines as lots arrive."""
    output = resolve_output_dir(spark, output, "oee-board")
    plant = Plant.open(spark, folder, config)
    lots_stream = stream_table(spark, folder, "lots", files_per_batch)
    production.start_oee_board(
        lots_stream, plant.standards, plant.roster, output, config=config
    ).awaitTermination()
    return production.get_oee_board_table(spark, output).read()


def stream_log_consolidation(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Incrementally consolidate the injection log as operators add entries, preserving sheet order."""
    output = resolve_output_dir(spark, output, "live-log")
    log_stream = stream_table(spark, folder, "injection_log", files_per_batch)
    aliases_df = read_table(spark, folder, "machine_aliases")
    production.start_log_consolidation(
        log_stream, aliases_df, output, config=config
    ).awaitTermination()
    return production.get_consolidated_log_table(spark, output).read().drop("notes")


def stream_dedupe_stops(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Deduplicate stop messages, regardless of how often or how late the sensor resends them."""
    output = resolve_output_dir(spark, output, "stop-messages")
    valid_stops_stream = parse_and_filter_stops(
        stream_table(spark, folder, "stops", files_per_batch), config
    )
    stops.start_deduplication(
        valid_stops_stream, output, config=config
    ).awaitTermination()
    return stops.get_distinct_messages_table(spark, output).read()


def stream_downtime_windows(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Aggregate plant-wide downtime per reason in one-hour windows that slide every 15 minutes."""
    output = resolve_output_dir(spark, output, "downtime-windows")
    valid_stops_stream = parse_and_filter_stops(
        stream_table(spark, folder, "stops", files_per_batch), config
    )
    stops.start_windows(valid_stops_stream, output, config=config).awaitTermination()
    return stops.get_downtime_windows_table(spark, output).read()


def stream_stop_bursts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Detect bursts of stop messages per machine, which indicate a jam or a chattering sensor."""
    output = resolve_output_dir(spark, output, "stop-bursts")
    valid_stops_stream = parse_and_filter_stops(
        stream_table(spark, folder, "stops", files_per_batch), config
    )
    stops.start_bursts(valid_stops_stream, output, config=config).awaitTermination()
    return stops.read_bursts(spark, output)


def stream_downtime_alerts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Emit one alert when a machine's downtime for a day reaches two hours."""
    output = resolve_output_dir(spark, output, "downtime-alerts")
    valid_stops_stream = parse_and_filter_stops(
        stream_table(spark, folder, "stops", files_per_batch, timed=True), config
    )
    stops.start_alerts(valid_stops_stream, output, config=config).awaitTermination()
    return stops.read_alerts(spark, output)
