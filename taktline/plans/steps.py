"""Jobs that expose intermediate steps of the pipeline from tabs to reports, for tracing a value's lineage.

Each job is named after its operator and returns that operator's input and output side by side.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import convert_timezone, lit

from taktline.config import DEFAULT_CONFIG, DEFAULT_RUN_AT, PlantConfig
from taktline.operators import (
    calendar,
    cleaning,
    facts,
    injection,
    keys,
    layout,
    lots,
    oee,
)
from taktline.operators.lots import FACT_GRAIN
from taktline.operators.standards import STANDARD_VALUES
from taktline.plant import Plant
from taktline.recent import RecentDays
from taktline.sources.tables import read_table
from taktline.sources.tabs import STANDARD_RATES


def trim_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw lots with every cell trimmed."""
    return cleaning.trim_text_columns(read_table(spark, folder, "lots"))


def coerce_decimal_comma(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the rates of every standards row as numbers, accepting decimal commas."""
    rates_df = read_table(spark, folder, "standards").select("row_seq", *STANDARD_RATES)
    return cleaning.coerce_decimal_comma(rates_df, STANDARD_RATES)


def parse_lot_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lot's raw date string and parsed date."""
    return cleaning.parse_lot_dates(
        read_table(spark, folder, "lots").select("row_seq", "day_text")
    )


def normalize_log_dates(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each log entry's raw date string, reporting date and join key date."""
    raw_dates_df = read_table(spark, folder, "injection_log").select(
        "row_seq", "day_text"
    )
    return cleaning.normalize_log_dates(
        raw_dates_df, config.date_forms, config.log_key_date_forms
    )


def canonicalize_machines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each log entry's raw and canonical machine name."""
    machines_df = read_table(spark, folder, "injection_log").selectExpr(
        "row_seq", "machine AS typed_machine", "machine"
    )
    return cleaning.canonicalize_machines(
        machines_df, read_table(spark, folder, "machine_aliases")
    )


def with_production_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key that joins each lot to its stops."""
    lots_df = cleaning.parse_lot_dates(read_table(spark, folder, "lots"))
    return keys.with_production_key(lots_df).select(
        "row_seq", "day", "machine", "part_code", "production_key"
    )


def with_standard_key(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the lookup key of each standards row."""
    standards_df = read_table(spark, folder, "standards").select(
        "row_seq", "machine", "part_code"
    )
    return keys.with_standard_key(standards_df, config.standard_key_separator)


def with_injection_key(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the key that joins each dated log entry to the sensor facts."""
    return Plant.open(spark, folder, config).entries.select(
        "row_seq", "day", "machine", "part_name", "injection_key"
    )


def filter_productive_lots(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the lots with both output and running time, including undated lots."""
    parsed_df = cleaning.parse_lots(read_table(spark, folder, "lots"))
    return cleaning.filter_productive_lots(parsed_df, config.min_net_s).select(
        "row_seq", *FACT_GRAIN, "qty", "net_s"
    )


def filter_long_stops(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the stops short enough to count as downtime, including undated stops."""
    parsed_df = cleaning.parse_stops(read_table(spark, folder, "stops"), config)
    return cleaning.filter_long_stops(parsed_df, config.max_stop_s).select(
        "row_seq", "production_key", "reason", "stop_s"
    )


def drop_undated(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lots with a parseable date, including unproductive lots."""
    parsed_df = cleaning.parse_lots(read_table(spark, folder, "lots"))
    return cleaning.drop_undated(parsed_df).select(
        "row_seq", *FACT_GRAIN, "qty", "net_s"
    )


def keep_business_days(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the lot totals for Monday through Friday."""
    return oee.keep_business_days(Plant.open(spark, folder, config).lot_totals).select(
        *FACT_GRAIN, "qty", "net_s"
    )


def cap_process_time(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the process time of each lot total before and after capping."""
    capped_df = lots.cap_process_time(
        Plant.open(spark, folder, config).lot_totals, config.process_cap_s
    )
    return capped_df.select(*FACT_GRAIN, "uncapped_process_s", "process_s")


def conform_fact_columns(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the part code and join keys of each lot total."""
    conformed_df = facts.conform_fact_columns(
        Plant.open(spark, folder, config).lot_totals, config
    )
    return conformed_df.select(
        *FACT_GRAIN, "part_code", "production_key", "standard_key"
    )


def attach_downtime(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the stop seconds joined to each fact row."""
    downtime_df = Plant.open(spark, folder, config).stop_totals
    joined_df = facts.attach_downtime(
        conform_fact_columns(spark, folder, config), downtime_df
    )
    return joined_df.select(*FACT_GRAIN, "production_key", "stop_s")


def downtime_to_hours(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each fact row's downtime in seconds and in rounded hours."""
    return facts.downtime_to_hours(attach_downtime(spark, folder, config))


def attach_standards(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the standard rates and part name joined to each fact row."""
    standards_df = Plant.open(spark, folder, config).standards
    joined_df = facts.attach_standards(
        conform_fact_columns(spark, folder, config), standards_df
    )
    return joined_df.select(*FACT_GRAIN, "standard_key", *STANDARD_VALUES)


def sum_log_counters(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sum the five log counters per injection key."""
    return injection.sum_log_counters(Plant.open(spark, folder, config).entries)


def first_log_attributes(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the name spellings, shift and notes from the first entries of each injection key."""
    return injection.first_log_attributes(Plant.open(spark, folder, config).entries)


def collect_operators(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Collect the operators of each injection key, in order of first appearance."""
    return injection.with_operator_text(
        injection.collect_operators(Plant.open(spark, folder, config).entries)
    )


def attach_sensor_facts(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each consolidated log row joined to its sensor facts, with the quantities from both sides."""
    plant = Plant.open(spark, folder, config)
    joined_df = injection.attach_sensor_facts(
        plant.log_totals, plant.facts(downtime=False)
    )
    return joined_df.select(
        "injection_key", "log_qty", "machine_lot", "part_spelling", "qty"
    )


def restrict_to_roster(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the lot totals of roster machines, with their family and report position."""
    plant = Plant.open(spark, folder, config)
    return oee.restrict_to_roster(plant.lot_totals, plant.roster).select(
        *FACT_GRAIN, "qty", "family", "report_pos"
    )


def rollup_machine_day(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return daily sums and mean rates for every machine name in either source, including those not on the roster."""
    plant = Plant.open(spark, folder, config)
    return oee.rollup_machine_day(
        oee.union_fact_sources(plant.facts(), plant.log_totals)
    )


def with_shift_budget(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each machine-day's shift broken down into running, stopped and remaining hours."""
    machine_days_df = Plant.open(spark, folder, config).machine_days()
    return machine_days_df.select(
        "machine", "day", "net_s", "summed_stop_h", "net_h", "stop_h", "remaining_h"
    )


def with_output_quantity(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each machine-day's sensor quantity, logged quantity and resulting output quantity."""
    machine_days_df = Plant.open(spark, folder, config).machine_days(downtime=False)
    return machine_days_df.select(
        "machine", "day", "family", "qty", "log_qty", "output_qty"
    )


def with_availability(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each machine-day's availability and the net and process times used to compute it."""
    machine_days_df = Plant.open(spark, folder, config).machine_days(downtime=False)
    return machine_days_df.select(
        "machine", "day", "net_s", "process_s", "availability"
    )


def with_performance(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each machine-day's performance and the output, hours and rates used to compute it."""
    machine_days_df = Plant.open(spark, folder, config).machine_days(downtime=False)
    return machine_days_df.select(
        "machine", "day", "output_qty", "net_h", "gph", "mul", "performance"
    )


def with_oee(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each machine-day's OEE and its three factors."""
    machine_days_df = Plant.open(spark, folder, config).machine_days(downtime=False)
    return machine_days_df.select(
        "machine", "day", "availability", "performance", "quality", "rejects", "oee"
    )


def with_report_cutoff(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the report cutoff (the last day a report would include) as of each lot's load time."""
    loaded_at_utc = convert_timezone(lit(config.time_zone), lit("UTC"), "loaded_at")
    lots_df = Plant.open(spark, folder, config, timed=True).lots
    cutoffs_df = calendar.with_report_cutoff(
        lots_df.withColumn("run_at", loaded_at_utc), config
    )
    return cutoffs_df.select("row_seq", "day", "loaded_at", "cutoff")


def expand_business_window(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the summary window's business days for each machine and day with lots, using that day as the cutoff."""
    cutoffs_df = (
        Plant.open(spark, folder, config)
        .lots.selectExpr("machine", "day AS cutoff")
        .distinct()
    )
    return calendar.expand_business_window(cutoffs_df, config.weekly_window).drop(
        "window_days"
    )


def with_day_labels(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the business-day lot totals with the day labels used as report headings."""
    return calendar.with_day_labels(keep_business_days(spark, folder, config))


def layout_report_blocks(
    spark: SparkSession,
    folder: str,
    run_at: datetime = DEFAULT_RUN_AT,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Preview the rows of the family sheets without writing them."""
    plant = Plant.open(spark, folder, config)
    window = calendar.get_report_window(spark, run_at, config.daily_window, config)
    report_df = RecentDays(plant, window.days).daily_report()
    return layout.layout_report_blocks(report_df, plant.roster, window, by_family=True)
