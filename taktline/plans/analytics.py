"""Jobs that analyse OEE, downtime, parts and operators over the full history."""

from pyspark.sql import DataFrame, SparkSession

from taktline.analytics import crew, downtime, oee, parts, profiles, timeline
from taktline.config import DEFAULT_CONFIG, PlantConfig
from taktline.execution import block_pushdown
from taktline.operators.oee import (
    keep_business_days,
    compute_machine_day_metrics,
    union_fact_sources,
)
from taktline.plant import Plant
from taktline.sources.tables import read_table


def oee_with_real_quality(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute injection machine OEE with quality derived from logged rejects instead of a constant 100%."""
    plant = Plant.open(spark, folder, config)
    log = block_pushdown(
        plant.log_totals.select(
            "injection_key", "day", "machine", "log_qty", "log_rejects"
        )
    )
    sources = union_fact_sources(
        plant.facts(downtime=False), keep_business_days(log), sensors=False
    )
    return oee.with_logged_quality(
        compute_machine_day_metrics(sources, plant.roster, config), log
    )


def oee_loss_waterfall(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Break down each machine's monthly process time into availability loss, speed loss and ideal time."""
    plant = Plant.open(spark, folder, config)
    return oee.compute_loss_waterfall(plant.facts(downtime=False), plant.roster)


def family_week_rollup(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Roll up OEE by family and calendar week, with subtotals and a plant-wide total."""
    return oee.family_week_rollup(Plant.open(spark, folder, config).running_days())


def rolling_five_day_oee(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute rolling OEE using the weekly summary's window size, comparing each window with the previous one."""
    return oee.compute_rolling_oee(
        Plant.open(spark, folder, config).running_days(downtime=False),
        config.weekly_window,
    )


def worst_machines_per_family(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the five machines with the lowest OEE in each family and week."""
    return oee.rank_worst_machines(
        Plant.open(spark, folder, config).running_days(downtime=False)
    )


def low_oee_streaks(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find streaks of three or more running days in which a machine's OEE stayed below 60%."""
    return oee.find_low_oee_streaks(
        Plant.open(spark, folder, config).running_days(downtime=False)
    )


def oee_drift_alarms(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Detect sustained drops in a machine's OEE using a cumulative score that resets after each alarm."""
    return oee.detect_oee_drift(
        Plant.open(spark, folder, config).running_days(downtime=False)
    )


def downtime_pareto(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank each family's stop reasons by lost hours, flagging the top reasons that account for 80%."""
    plant = Plant.open(spark, folder, config)
    return downtime.compute_downtime_pareto(plant.stops, plant.roster)


def downtime_lost_output(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the pieces lost per stop reason and part, at the rated speed."""
    plant = Plant.open(spark, folder, config)
    return downtime.estimate_lost_output(
        plant.stops, plant.usable_standards, config.standard_key_separator
    )


def machine_reliability(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute mean time between failures (MTBF) and mean time to repair (MTTR) for each machine."""
    plant = Plant.open(spark, folder, config)
    return downtime.compute_reliability_metrics(plant.stops, plant.keyed_lots)


def stop_reason_transitions(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count transitions between stop reasons that occur within 30 minutes on the same machine."""
    return downtime.count_reason_transitions(Plant.open(spark, folder, config).stops)


def changeover_downtime(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the downtime in the first hour after each recipe changeover, per pair of parts."""
    return downtime.compute_changeover_costs(Plant.open(spark, folder, config).stops)


def stop_episodes(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Merge each machine's overlapping stop events into continuous downtime episodes."""
    return timeline.merge_stops_into_episodes(Plant.open(spark, folder, config).stops)


def downtime_by_clock_hour(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate downtime by family and clock hour, splitting each stop across the hours it spans."""
    plant = Plant.open(spark, folder, config)
    return timeline.aggregate_downtime_by_hour(plant.stops, plant.roster)


def peak_concurrent_stops(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find when the number of concurrently stopped machines peaked each day, to detect plant-wide outages."""
    return timeline.compute_peak_concurrency(Plant.open(spark, folder, config).stops)


def standard_rate_review(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare each rated speed with the observed speed to find outdated standards."""
    plant = Plant.open(spark, folder, config)
    return parts.validate_standard_rates(plant.keyed_lots, plant.usable_standards)


def best_machines_per_part(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the three fastest machines for each part, to guide scheduling."""
    return parts.rank_fastest_machines(Plant.open(spark, folder, config).keyed_lots)


def machine_part_effects(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit a speed factor for each machine and each part, to distinguish slow machines from difficult parts."""
    plant = Plant.open(spark, folder, config)
    return parts.fit_speed_effects(plant.keyed_lots, plant.usable_standards)


def part_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster part codes that are connected by shared names and are therefore ambiguous in the log."""
    return parts.cluster_part_codes(read_table(spark, folder, "standards"))


def operator_scorecard(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare each injection operator's output and rejects with the baseline for the same parts."""
    return crew.build_operator_scorecard(Plant.open(spark, folder, config).entries)


def approx_stop_quantiles(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the median and tail quantiles of stop duration per reason, to evaluate the duration limit."""
    return profiles.stop_quantiles(read_table(spark, folder, "stops"), config)


def approx_distinct_activity(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate distinct counts of active machines, parts and machine-part pairs per day, per week and overall."""
    return profiles.distinct_activity(Plant.open(spark, folder, config).keyed_lots)


def frequent_stop_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent machine and reason pairs in the stop log."""
    return profiles.frequent_sources(read_table(spark, folder, "stops"))
