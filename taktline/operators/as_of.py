"""Point-in-time metrics, computed from only the rows that had been loaded by each time.

All snapshots are computed in one pass. Each row is exploded into one copy per ``as_of`` time that
covers its day and at which it was already loaded. ``as_of`` is then part of every grouping and join key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, min_by, size

from taktline.config import DEFAULT_CONFIG, PlantConfig
from taktline.execution import block_pushdown
from taktline.operators.downtime import aggregate_downtime
from taktline.operators.facts import (
    attach_downtime,
    conform_fact_columns,
    downtime_to_hours,
)
from taktline.operators.injection import aggregate_logged_output
from taktline.operators.keys import with_injection_key, with_production_key
from taktline.operators.lots import OEE_MEASURES, aggregate_lots
from taktline.operators.oee import compute_machine_day_metrics, union_fact_sources
from taktline.operators.standards import parse_rates


def build_version_history(
    df: DataFrame, key: str, value_columns: Sequence[str], first_seen: Column
) -> DataFrame:
    """Build an SCD Type 2 history (``valid_from``, ``valid_to``) of each key's lowest ``row_seq`` row so far.

    ``first_seen`` is the earliest snapshot time at which a row is visible, or null if there is
    none. Rows are aggregated to one per key and snapshot time before sorting, so a heavily skewed
    key costs no more than a key with one row per snapshot.
    """
    over_clause = f"OVER (PARTITION BY {key} ORDER BY valid_from)"
    return (
        df.groupBy(key, first_seen.alias("valid_from"))
        .agg(
            F.min("row_seq").alias("row_seq"),
            *(min_by(name, "row_seq").alias(name) for name in value_columns),
        )
        .filter("valid_from IS NOT NULL")
        .selectExpr("*", f"row_seq = min(row_seq) {over_clause} AS takes_over")
        .filter("takes_over")
        .selectExpr(
            key,
            *value_columns,
            "valid_from",
            f"lead(valid_from) {over_clause} AS valid_to",
        )
    )


def attach_version(
    df: DataFrame, versions: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Left join each row to the version of its key that was valid at ``time_column``."""
    condition = expr(
        f"{key} = version_key AND valid_from <= {time_column} AND ({time_column} < valid_to OR valid_to IS NULL)"
    )
    joined = df.join(versions.withColumnRenamed(key, "version_key"), condition, "left")
    return joined.drop("version_key", "valid_from", "valid_to")


def compute_machine_days_as_of(
    lots: DataFrame,
    stops: DataFrame,
    entries: DataFrame,
    standard_versions: DataFrame,
    roster: DataFrame,
    as_of_times: Column,
    config: PlantConfig = DEFAULT_CONFIG,
    repartition_fn: Callable[[DataFrame, str], DataFrame] = lambda df, key: df,
) -> DataFrame:
    """Compute machine-day metrics for each ``as_of`` time.

    ``as_of_times`` is the array of snapshot times at which to evaluate a row's ``day``, and
    ``standard_versions`` is the history of the standards, from :func:`build_version_history`.

    If the tabs are pre-aggregated, so that no key is skewed, ``repartition_fn`` may repartition them by the given
    key. Rows are then shuffled before they are exploded per snapshot rather than after.
    """
    config.require_same_day_log_keys()
    by = ["as_of"]

    def explode_snapshots(df: DataFrame, key: str, *columns: str) -> DataFrame:
        parsed = block_pushdown(df.select("day", "loaded_at", key, *columns)).filter(
            size(as_of_times) > 0
        )
        return (
            repartition_fn(parsed, key)
            .withColumn("as_of", explode(as_of_times))
            .filter("loaded_at <= as_of")
        )

    lots = with_production_key(lots, "part_spelling")
    lots = explode_snapshots(
        lots, "production_key", "machine", "part_spelling", *OEE_MEASURES
    )
    # aggregate_downtime blocks pushdown on the production key, so also group by a copy to let Spark track partitioning.
    stops = explode_snapshots(stops, "production_key", "stop_s").withColumn(
        "key", col("production_key")
    )
    downtime = aggregate_downtime(stops, [*by, "key"]).selectExpr(
        *by, "key AS production_key", "stop_s"
    )
    log = aggregate_logged_output(
        explode_snapshots(entries, "injection_key", "row_seq", "machine", "log_qty"), by
    )
    lot_totals = downtime_to_hours(
        attach_downtime(aggregate_lots(lots, [*by, "production_key"]), downtime, by)
    )
    facts = attach_version(
        conform_fact_columns(lot_totals, config),
        parse_rates(standard_versions),
        "standard_key",
        "as_of",
    )
    sources = union_fact_sources(with_injection_key(facts), log, by=by)
    return compute_machine_day_metrics(
        repartition_fn(sources, "machine"), roster, config, by
    )
