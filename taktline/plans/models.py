"""Model training and scoring jobs. Jobs that take a ``split_day`` train only on earlier days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from taktline.config import DEFAULT_CONFIG, DEFAULT_SPLIT_DAY, PlantConfig
from taktline.models import long_stops
from taktline.models.anomalies import score_machine_day_anomalies
from taktline.models.downtime_profiles import cluster_machines
from taktline.models.oee_forecast import forecast_oee
from taktline.models.rated_speed import estimate_rates
from taktline.models.reject_rate import predict_reject_rates
from taktline.models.stop_reasons import classify_reasons
from taktline.plant import Plant


def classify_blank_stop_reasons(
    spark: SparkSession,
    folder: str,
    split_day: date = DEFAULT_SPLIT_DAY,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Train a classifier on labelled stops and predict a reason for each unlabelled stop."""
    return classify_reasons(Plant.open(spark, folder, config).stops, split_day)


def forecast_machine_oee(
    spark: SparkSession,
    folder: str,
    split_day: date = DEFAULT_SPLIT_DAY,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Forecast each machine's OEE for its next running day from its history."""
    return forecast_oee(
        Plant.open(spark, folder, config).running_days(downtime=False), split_day
    )


def predict_long_stops(
    spark: SparkSession,
    folder: str,
    split_day: date = DEFAULT_SPLIT_DAY,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Score each machine's risk of a stop of an hour or more, as of the start of each day."""
    return long_stops.predict_long_stops(
        Plant.open(spark, folder, config).stops, split_day
    )


def reject_rate_model(
    spark: SparkSession,
    folder: str,
    split_day: date = DEFAULT_SPLIT_DAY,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Predict the reject rate of log entries from part, machine, cavities, shift and operator."""
    return predict_reject_rates(Plant.open(spark, folder, config).entries, split_day)


def cluster_downtime_profiles(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Cluster machines with similar stop reasons, so that corrective action can target a whole cluster."""
    return cluster_machines(Plant.open(spark, folder, config).stops)


def estimate_missing_standards(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate a rated speed for each machine and part that lacks a usable standard."""
    plant = Plant.open(spark, folder, config)
    return estimate_rates(plant.keyed_lots, plant.usable_standards)


def unusual_machine_days(
    spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Flag days on which a machine's speed, availability, output or stop reasons deviate from its baseline."""
    plant = Plant.open(spark, folder, config)
    return score_machine_day_anomalies(plant.machine_days(downtime=False), plant.stops)
