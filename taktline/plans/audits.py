"""Data quality audit jobs for validating the data behind the reported metrics."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from taktline.audits import arrivals, cells, facts, lineage, log, standards
from taktline.config import DEFAULT_CONFIG, PlantConfig
from taktline.operators.cleaning import with_lot_keys
from taktline.plant import Plant
from taktline.sources.tables import read_table


def _read_raw_tabs(
    spark: SparkSession, folder: str, names: Iterable[str], timed: bool = False
) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name, timed) for name in names}


def coerce_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values in each measure column that lenient parsing silently coerces to 0."""
    return cells.profile_measure_parsing(_read_raw_tabs(spark, folder, cells.MEASURES))


def parse_mixed_dates(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the date formats used for each day in the stops and the injection log."""
    return cells.count_date_formats_by_day(
        _read_raw_tabs(spark, folder, cells.MIXED_DATE_COLUMNS), config.date_forms
    )


def repeated_rows_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate rows and measure how much they inflate the totals."""
    return cells.find_duplicate_rows(
        _read_raw_tabs(spark, folder, cells.MAIN_MEASURE, timed=True)
    )


def arrival_lag_profile(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Profile the arrival lag in days for each source table, to size the refresh lookback window."""
    tables = _read_raw_tabs(
        spark, folder, ["lots", "stops", "injection_log"], timed=True
    )
    return arrivals.compute_arrival_lags(*tables.values(), config)


def late_data_restatements(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find machine-days whose metrics changed after the daily close because of late-arriving rows."""
    return arrivals.find_restatements(Plant.open(spark, folder, config, timed=True))


def missing_standards(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find machine and part pairs that have production but no usable standard."""
    plant = Plant.open(spark, folder, config)
    return standards.find_missing_standards(plant.keyed_lots, plant.standard_rows)


def standard_conflicts(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Classify each duplicate standard key as a repeat, a conflict or a key collision between machines."""
    return standards.find_standard_conflicts(
        Plant.open(spark, folder, config).standard_rows
    )


def facts_with_standard_in_force(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Evaluate each fact against both the standard in effect on its day and the one that reports use."""
    plant = Plant.open(spark, folder, config, timed=True)
    return standards.compare_effective_standards(
        with_lot_keys(plant.lot_totals, config), plant.standard_rows
    )


def orphan_downtime(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find downtime dropped from the facts because no productive lot matches it, and report the cause."""
    plant = Plant.open(spark, folder, config)
    return facts.orphan_downtime(plant.stops, plant.keyed_lots)


def unexplained_downtime(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the non-running time per machine-day that no stop event accounts for."""
    plant = Plant.open(spark, folder, config)
    return facts.unexplained_downtime(plant.keyed_lots, plant.stops)


def spelling_double_counts(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find downtime that is double-counted in the facts because a name has multiple spellings."""
    plant = Plant.open(spark, folder, config)
    return facts.find_spelling_double_counts(
        with_lot_keys(plant.lot_totals, config), plant.stop_totals
    )


def off_roster_machines(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find production under machine names missing from the roster, and suggest the most likely match."""
    plant = Plant.open(spark, folder, config)
    return facts.find_off_roster_machines(plant.lots, plant.entries, plant.roster)


def implausible_machine_days(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find machine-days that violate a physical limit or are skewed by a known issue."""
    return facts.find_implausible_machine_days(
        Plant.open(spark, folder, config).machine_days()
    )


def log_sensor_reconciliation(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reconcile operator-logged quantities with injection machine sensor counts, in both directions."""
    plant = Plant.open(spark, folder, config)
    return log.reconcile_with_sensors(
        plant.log_totals, plant.facts(downtime=False), plant.table("machine_aliases")
    )


def log_counter_mismatches(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find likely typos: log entries whose quantity is inconsistent with their shots, cavities and rejects."""
    return log.find_counter_mismatches(Plant.open(spark, folder, config).entries)


def ambiguous_log_dates(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find log entries that month-first parsing would shift or drop, and which date the sensor data supports."""
    plant = Plant.open(spark, folder, config)
    raw_log = plant.table("injection_log")
    aliases = plant.table("machine_aliases")
    return log.find_ambiguous_dates(raw_log, aliases, plant.facts(downtime=False))


def part_name_suggestions(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Suggest the most likely match for each logged part name that is missing from the machine's standards."""
    plant = Plant.open(spark, folder, config)
    return log.suggest_part_names(plant.entries, plant.table("standards"))


def trace_report_lineage(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Trace each reported machine-day to its raw rows, and give the exclusion reason for every other raw row."""
    return lineage.build_report_lineage(Plant.open(spark, folder, config))
