"""A single plant's input tables and the derived datasets shared by most jobs."""

from collections.abc import Callable
from functools import cache, cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from taktline.config import DEFAULT_CONFIG, PlantConfig
from taktline.operators.cleaning import (
    filter_long_stops,
    parse_and_filter_log_entries,
    parse_and_filter_lots,
    parse_and_filter_stops,
    parse_stops,
    with_lot_keys,
)
from taktline.operators.downtime import aggregate_downtime, reason_totals
from taktline.operators.facts import production_facts
from taktline.operators.injection import (
    aggregate_logged_output,
    consolidate_log_without_operators,
)
from taktline.operators.lots import aggregate_lots
from taktline.operators.oee import (
    keep_business_days,
    compute_machine_day_metrics,
    union_fact_sources,
)
from taktline.operators.standards import (
    dedupe_standards,
    add_standard_keys,
    parse_rates,
)
from taktline.sinks.quarantine import read_kept
from taktline.sources.tables import conform_table, list_extra_columns, read_stored
from taktline.sources.tabs import LOTS, STOPS, Tab


class Plant:
    """Composes the operators into datasets, each exposed as a lazy DataFrame.

    Tables are loaded and validated on first use. ``table_loader`` maps a table name to its raw
    DataFrame, so ``Plant(spark.table)`` reads from a catalog just as :meth:`open` reads from a folder.
    ``cleaned_loader``, if given, supplies lots and stops that are already validated and typed. Set
    ``timed`` for jobs that depend on ingestion time; a tab without ``loaded_at`` is then rejected.
    """

    def __init__(
        self,
        table_loader: Callable[[str], DataFrame],
        config: PlantConfig = DEFAULT_CONFIG,
        cleaned_loader: Callable[[Tab], DataFrame] | None = None,
        timed: bool = False,
    ):
        self.stored = cache(table_loader)
        self.table = cache(
            lambda name, further=False: conform_table(
                self.stored(name), name, timed, further
            )
        )
        self.config = config
        self._cleaned = cleaned_loader

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        config: PlantConfig = DEFAULT_CONFIG,
        timed: bool = False,
    ) -> Self:
        """Create a plant that reads its tables from ``<folder>/<name>.parquet``."""
        cleaned_loader = (
            partial(read_kept, spark, config.cleaned_in) if config.cleaned_in else None
        )
        return cls(
            partial(read_stored, spark, folder, timed=timed),
            config,
            cleaned_loader,
            timed,
        )

    @property
    def roster(self) -> DataFrame:
        """The machines included in reports."""
        return self.table("roster")

    @cached_property
    def lots(self) -> DataFrame:
        """Parsed lots, filtered to productive lots with a valid date."""
        return (
            self._cleaned(LOTS)
            if self._cleaned
            else parse_and_filter_lots(self.table("lots"), self.config)
        )

    @cached_property
    def keyed_lots(self) -> DataFrame:
        """:attr:`lots` with join keys added. The fact table derives its keys after aggregation, on fewer rows."""
        return with_lot_keys(self.lots, self.config)

    @cached_property
    def stops(self) -> DataFrame:
        """Parsed stops with join keys, filtered to those with a valid date and short enough to count as downtime."""
        return (
            self._cleaned(STOPS)
            if self._cleaned
            else parse_and_filter_stops(self.table("stops"), self.config)
        )

    @cached_property
    def entries(self) -> DataFrame:
        """Parsed injection log entries with join keys, filtered to those with a valid date."""
        return parse_and_filter_log_entries(
            self.table("injection_log"), self.table("machine_aliases"), self.config
        )

    @cached_property
    def standard_rows(self) -> DataFrame:
        """All standards rows, unparsed, with the standard key added."""
        return add_standard_keys(self.table("standards"), self.config)

    @cached_property
    def standards(self) -> DataFrame:
        """Unparsed standards, deduplicated to the first row per standard key."""
        return dedupe_standards(self.standard_rows)

    @cached_property
    def typed_standards(self) -> DataFrame:
        """:attr:`standards` with the rates parsed as numbers."""
        return parse_rates(self.standards)

    @cached_property
    def usable_standards(self) -> DataFrame:
        """Numeric ``gph`` and ``mul`` for the standard keys where both are positive."""
        return self.typed_standards.filter("usable").select(
            "standard_key", "gph", "mul"
        )

    @cached_property
    def lot_totals(self) -> DataFrame:
        """Uncapped lot totals per day, machine and part spelling."""
        return aggregate_lots(self.lots)

    @cached_property
    def log_totals(self) -> DataFrame:
        """The log aggregated by injection key, with the first value of each attribute and summed counters."""
        return consolidate_log_without_operators(self.entries)

    @cached_property
    def stop_totals(self) -> DataFrame:
        """Total stop seconds per production key."""
        return aggregate_downtime(self.stops)

    @cached_property
    def reason_totals(self) -> DataFrame:
        """Total stop seconds per production key and reason, from the raw tab including its existing reason columns."""
        stored_df = self.stored("stops")
        raw_df = self.table(
            "stops", further=bool(list_extra_columns(stored_df, "stops"))
        )
        stops = filter_long_stops(
            parse_stops(raw_df, self.config), self.config.max_stop_s
        )
        return reason_totals(
            stops.withColumn("has_reason", lit("reason" in stored_df.columns))
        )

    def facts(self, *, downtime: bool = True) -> DataFrame:
        """Build the fact table. With ``downtime=False``, ``stop_h`` is omitted and the stops are not read."""
        return production_facts(
            self.lot_totals,
            self.stop_totals if downtime else None,
            self.standards,
            self.config,
        )

    def machine_days(self, *, downtime: bool = True) -> DataFrame:
        """Compute metrics for each roster machine on each business day with data."""
        stop_totals = self.stop_totals if downtime else None
        facts = production_facts(
            self.lot_totals, stop_totals, self.typed_standards, self.config
        )
        sources = union_fact_sources(facts, aggregate_logged_output(self.entries))
        metrics_df = compute_machine_day_metrics(
            keep_business_days(sources), self.roster, self.config
        )
        return (
            metrics_df
            if downtime
            else metrics_df.drop("summed_stop_h", "stop_h", "remaining_h")
        )

    def running_days(self, *, downtime: bool = True) -> DataFrame:
        """Return the :meth:`machine_days` rows with positive running time."""
        return self.machine_days(downtime=downtime).filter("net_h > 0")
