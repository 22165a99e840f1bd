"""Row-level lineage from raw rows to reported machine-days, with exclusion reasons for unreported rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from taktline.execution import skew_safe_join, materialize
from taktline.functions.workdays import is_business_day
from taktline.operators.cleaning import (
    validate_log_entries,
    validate_lots,
    validate_stops,
)
from taktline.operators.facts import production_facts
from taktline.operators.injection import aggregate_logged_output
from taktline.operators.lots import FACT_GRAIN, OEE_MEASURES, aggregate_lots
from taktline.operators.oee import reported_origin_expr, keep_business_days
from taktline.plant import Plant

_FACT_KEYS = (*FACT_GRAIN, "production_key", "standard_key")


def _build_source_keys(plant: Plant, lots: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per source row of a reported machine-day, with the join keys of its fact and log entries."""
    facts = production_facts(aggregate_lots(lots), None, plant.standards, plant.config)
    facts = facts.select(*_FACT_KEYS, "injection_key")
    report_columns = ("machine AS shown_machine", "day AS shown_day")
    sensor_keys = facts.selectExpr("'sensor' AS origin", *report_columns, *_FACT_KEYS)
    log_keys = aggregate_logged_output(entries).selectExpr(
        "'log' AS origin", *report_columns, "injection_key"
    )
    source_keys = log_keys.join(facts, "injection_key", "left").unionByName(
        sensor_keys, allowMissingColumns=True
    )
    reported_origins = plant.roster.select(
        col("machine").alias("shown_machine"),
        reported_origin_expr(plant.config).alias("origin"),
    )
    return keep_business_days(source_keys, "shown_day").join(
        reported_origins, ["shown_machine", "origin"]
    )


def _trace_tab_lineage(
    tab: str,
    df: DataFrame,
    amount_sql: str,
    source_keys: DataFrame,
    join_keys: Sequence[str],
) -> DataFrame:
    usage_counts = (
        source_keys.groupBy(*join_keys, "shown_machine", "shown_day")
        .count()
        .withColumn("status", lit("kept"))
    )
    outcome = (
        when(col("count") > 0, "reported")
        .when(col("status") != "kept", col("status"))
        .when(~is_business_day("day"), "weekend")
        .otherwise("unmatched")
    )
    return skew_safe_join(df, usage_counts, [*join_keys, "status"], "left").select(
        lit(tab).alias("tab"),
        "row_seq",
        col("shown_machine").alias("machine"),
        col("shown_day").alias("day"),
        expr("nvl(count, 0) AS n_uses"),
        outcome.alias("fate"),
        expr(f"double({amount_sql}) AS amount"),
    )


def build_report_lineage(plant: Plant) -> DataFrame:
    """Map each raw row to the machine-days that use it, with the usage count in ``n_uses``.

    Unused rows appear once, with the exclusion reason in ``fate``.
    """
    config = plant.config
    lots = materialize(
        validate_lots(plant.table("lots"), config).select(
            "row_seq", "status", *_FACT_KEYS, *OEE_MEASURES
        )
    )
    entries = validate_log_entries(
        plant.table("injection_log"), plant.table("machine_aliases"), config
    )
    entries = materialize(
        entries.select(
            "row_seq", "status", "injection_key", "day", "machine", "log_qty"
        )
    )
    first_standards = plant.standards.selectExpr("standard_key", "row_seq AS first_seq")
    standards = skew_safe_join(
        plant.standard_rows, first_standards, "standard_key"
    ).selectExpr(
        "row_seq",
        "standard_key",
        "if(row_seq = first_seq, 'kept', 'shadowed') AS status",
        "date(NULL) AS day",
    )
    source_keys = materialize(
        _build_source_keys(
            plant, lots.filter("status = 'kept'"), entries.filter("status = 'kept'")
        )
    )
    lineage_dfs = (
        _trace_tab_lineage("lots", lots, "qty", source_keys, FACT_GRAIN),
        _trace_tab_lineage(
            "stops",
            validate_stops(plant.table("stops"), config),
            "stop_s",
            source_keys,
            ["production_key"],
        ),
        _trace_tab_lineage(
            "standards", standards, "NULL", source_keys, ["standard_key"]
        ),
        _trace_tab_lineage(
            "injection_log", entries, "log_qty", source_keys, ["injection_key"]
        ),
    )
    return reduce(DataFrame.union, lineage_dfs)
