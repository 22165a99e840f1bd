"""Jobs that aggregate the source tables and join them into fact tables, over the full history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from taktline.config import DEFAULT_CONFIG, PlantConfig
from taktline.execution import materialize, use_small_splits
from taktline.operators import downtime, injection, oee
from taktline.operators.cleaning import parse_and_filter_log_entries
from taktline.operators.facts import FACT_COLUMNS, conform_fact_columns
from taktline.operators.lots import FACT_GRAIN
from taktline.plant import Plant
from taktline.sources.tables import list_extra_columns
from taktline.sources.tabs import LOG_COUNTERS, LOT_MEASURES, STANDARD_RATES, STANDARDS

_LOG_IDENTITY_COLUMNS = ("injection_key", "day", "machine", "part_name", "shift")


def aggregate_lots(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate productive lots by day, machine and part, with both capped and uncapped process time."""
    totals = conform_fact_columns(Plant.open(spark, folder, config).lot_totals, config)
    return totals.selectExpr(
        *FACT_GRAIN, "production_key", "n_lots", *LOT_MEASURES, "uncapped_process_s"
    )


def aggregate_downtime(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sum stop seconds by day, machine and part, broken down by reason."""
    return downtime.aggregate_downtime_by_reason(
        Plant.open(spark, folder, config).stops
    )


def pivot_downtime_reasons(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Pivot downtime to one row per production key and one column of seconds per reason."""
    with use_small_splits(spark):
        totals = materialize(Plant.open(spark, folder, config).reason_totals)
    return downtime.pivot_downtime_reasons(totals, downtime.list_reasons(totals))


def dedupe_standards(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one typed standard per machine and part, keeping the first in sheet order."""
    typed_standards = Plant.open(spark, folder, config).typed_standards
    return typed_standards.selectExpr(
        "standard_key", "row_seq", *STANDARDS.field_names, "usable", "n_rows"
    )


def _select_with_extra_columns(
    plant: Plant, log: DataFrame, *columns: str
) -> DataFrame:
    """Select ``columns``, followed by the first value of each log column that is not in the declared schema.

    Extra columns get the suffix ``_log`` if their name collides with one of ``columns``.
    """
    if extra_columns := list_extra_columns(
        plant.stored("injection_log"), "injection_log"
    ):
        entries = parse_and_filter_log_entries(
            plant.table("injection_log", further=True),
            plant.table("machine_aliases"),
            plant.config,
        )
        log = log.join(
            injection.collect_extra_log_attributes(entries), "injection_key", "left"
        )

    def extract_attribute(name: str) -> Column:
        return col("attributes")[name].alias(
            f"{name}_log" if name.lower() in columns else name
        )

    return log.select(*columns, *map(extract_attribute, extra_columns))


def consolidate_log(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate the injection log to one row per day, machine and part name, with totals and operators."""
    plant = Plant.open(spark, folder, config)
    log = injection.with_operator_text(injection.consolidate_log(plant.entries))
    columns = (
        *_LOG_IDENTITY_COLUMNS,
        "notes",
        "n_entries",
        *LOG_COUNTERS,
        "operator_ids",
        "n_operators",
    )
    return _select_with_extra_columns(plant, log, *columns)


def production_facts(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the fact table of production, downtime and rated speed per day, machine and part."""
    return Plant.open(spark, folder, config).facts().selectExpr(*FACT_COLUMNS)


def injection_facts(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join each consolidated log entry to the sensor times and standards for its day, machine and part."""
    plant = Plant.open(spark, folder, config)
    log = injection.with_operator_text(injection.consolidate_log(plant.entries))
    sensor_columns = (
        "machine_lot",
        "part_spelling",
        "part_name_lot",
        "qty",
        "net_s",
        "process_s",
        "stop_h",
    )
    joined = injection.attach_sensor_facts(log, plant.facts())
    columns = (
        *_LOG_IDENTITY_COLUMNS,
        *LOG_COUNTERS,
        "operator_ids",
        *sensor_columns,
        *STANDARD_RATES,
    )
    return _select_with_extra_columns(plant, joined, *columns)


def union_fact_sources(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Union the injection and sensor facts into one typed table, flagging the rows included in reports."""
    plant = Plant.open(spark, folder, config)
    return oee.mark_reported(
        oee.union_fact_sources(plant.facts(), plant.log_totals), plant.roster, config
    )
