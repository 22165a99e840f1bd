"""The fact table: production, downtime and rated speed per day, machine and part."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from taktline.config import DEFAULT_CONFIG, PlantConfig
from taktline.functions.numbers import to_rounded_hours
from taktline.functions.text import squeezed
from taktline.operators.cleaning import with_lot_keys
from taktline.operators.downtime import (
    pivot_downtime_hours,
    build_reason_column_names,
    build_reason_columns,
)
from taktline.operators.keys import with_injection_key
from taktline.operators.lots import FACT_GRAIN, cap_process_time
from taktline.operators.standards import STANDARD_VALUES
from taktline.sources.tabs import LOT_MEASURES

FACT_COLUMNS = (
    *FACT_GRAIN,
    "part_code",
    "production_key",
    *LOT_MEASURES,
    "stop_h",
    "standard_key",
    *STANDARD_VALUES,
    "injection_key",
)


def conform_fact_columns(
    lot_totals: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Prepare fully aggregated lot totals for joining.

    Caps the process time, adds the join keys and ``part_code`` with spaces removed, and drops any
    columns from a previously joined standard.
    """
    capped = cap_process_time(lot_totals.drop(*STANDARD_VALUES), config.process_cap_s)
    return with_lot_keys(capped, config).withColumn(
        "part_code", squeezed("part_spelling")
    )


def attach_downtime(
    facts: DataFrame, downtime: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join ``stop_s`` to facts on the production key, defaulting to 0.

    Part spellings that share a key each get the full total. Stops with no matching lot are dropped.
    """
    return facts.join(downtime, [*by, "production_key"], "left").fillna(0.0, ["stop_s"])


def downtime_to_hours(facts: DataFrame) -> DataFrame:
    """Add ``stop_h``: the fact's downtime in hours, rounded to two decimals and never negative."""
    return facts.withColumn("stop_h", to_rounded_hours("stop_s"))


def attach_standards(facts: DataFrame, standards: DataFrame) -> DataFrame:
    """Left join the rates and part name from the standards; they are null if no standard matches.

    The standards table grows with the plant, so Spark decides whether to broadcast it.
    """
    return facts.join(
        standards.select("standard_key", *STANDARD_VALUES), "standard_key", "left"
    )


def production_facts(
    lot_totals: DataFrame,
    downtime: DataFrame | None,
    standards: DataFrame,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build facts by joining lot totals, downtime per production key and one standard per key.

    No ratio depends on downtime. If ``downtime`` is None, ``stop_h`` is omitted, which avoids
    reading the stops, the largest tab.
    """
    facts = with_injection_key(
        attach_standards(conform_fact_columns(lot_totals, config), standards)
    )
    return (
        facts
        if downtime is None
        else downtime_to_hours(attach_downtime(facts, downtime))
    )


def attach_downtime_columns(
    facts: DataFrame, reason_totals: DataFrame, reasons: Sequence[str]
) -> DataFrame:
    """Add ``stop_h`` and one column of hours per reason to facts built without downtime.

    Each value is rounded independently, so the reason columns may not sum to ``stop_h``.
    """
    joined = facts.join(
        pivot_downtime_hours(reason_totals, reasons), "production_key", "left"
    )
    return joined.fillna(0.0, ["stop_h"]).select(
        *FACT_COLUMNS, *build_reason_columns(build_reason_column_names(reasons))
    )
