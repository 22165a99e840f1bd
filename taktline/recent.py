"""Reports on recent business days, whose cost scales with the reporting window rather than the full history."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame

from taktline.execution import block_pushdown
from taktline.operators.downtime import aggregate_downtime
from taktline.operators.facts import production_facts
from taktline.operators.injection import aggregate_logged_output
from taktline.operators.lots import (
    FACT_GRAIN,
    OEE_MEASURES,
    aggregate_lots,
    collapse_other_days,
)
from taktline.operators.oee import (
    reported_origin_expr,
    compute_machine_day_metrics,
    compute_machine_day_metrics_compat,
    union_fact_sources,
)
from taktline.operators.reports import (
    densify_machine_days,
    join_metrics_to_grid,
    build_machine_day_grid,
    filter_to_days,
    select_machine_observations,
)
from taktline.plant import Plant


class RecentDays:
    """A view of a plant restricted to the given ``days``.

    Raw dates are strings, so the raw tabs need a full scan, but lots and stops outside the window are
    never shuffled. If ``stored_facts`` is given, the lots, stops and standards are not read at all.
    """

    def __init__(
        self, plant: Plant, days: Sequence[date], stored_facts: DataFrame | None = None
    ):
        self._plant = plant
        self._config = plant.config
        self._days = days
        self._stored_facts = stored_facts

    def daily_report(self, origins: Sequence[str] = ("sensor", "log")) -> DataFrame:
        """Return one row per machine and day, with an OEE of 0 on idle days for machines that have any history.

        If ``origins`` contains only ``sensor`` or only ``log``, the report covers just the machines
        reported from that origin and reads only the inputs they need.
        """
        roster = self._plant.roster.filter(
            reported_origin_expr(self._config).isin(*origins)
        )
        log_output = self._log if "log" in origins else None
        # Finding the machines with sensor history requires scanning all lots, so reuse that scan for the window's totals.
        lot_totals = (
            filter_to_days(self._sensor_history, self._days)
            if "sensor" in origins
            else None
        )
        machine_days = self._rate(
            self._facts(lot_totals), log_output, sensors="sensor" in origins
        )
        observation_dfs = (
            select_machine_observations(
                self._log if origin == "log" else self._sensor_history, origin
            )
            for origin in origins
        )
        observations_df = reduce(DataFrame.union, observation_dfs)
        return densify_machine_days(
            machine_days,
            build_machine_day_grid(roster, self._days),
            observations_df,
            self._config,
        )

    def running_days(self) -> DataFrame:
        """Return metrics for the machine-days with positive running time."""
        # Unless a key can span days, log entries outside the window are irrelevant and can be dropped before aggregation.
        entries = (
            self._plant.entries
            if self._config.log_key_date_forms
            else filter_to_days(self._plant.entries, self._days)
        )
        return self._rate(self._facts(), aggregate_logged_output(entries)).filter(
            "net_h > 0"
        )

    def summary(self) -> DataFrame:
        """Return one row per machine and day, with metrics populated only where the machine ran."""
        return join_metrics_to_grid(
            self.running_days(), build_machine_day_grid(self._plant.roster, self._days)
        )

    def summary_compat(self) -> DataFrame:
        """Return :meth:`summary` with the known defects of :func:`compute_machine_day_metrics_compat`."""
        machine_days = compute_machine_day_metrics_compat(
            self._facts(), self._plant.roster, self._config
        )
        return join_metrics_to_grid(
            machine_days, build_machine_day_grid(self._plant.roster, self._days)
        )

    def _rate(
        self, facts: DataFrame, log_output: DataFrame | None, *, sensors: bool = True
    ) -> DataFrame:
        recent_log = (
            None if log_output is None else filter_to_days(log_output, self._days)
        )
        sources = filter_to_days(
            union_fact_sources(facts, recent_log, sensors=sensors), self._days
        )
        return compute_machine_day_metrics(sources, self._plant.roster, self._config)

    @cached_property
    def _log(self) -> DataFrame:
        return block_pushdown(aggregate_logged_output(self._plant.entries))

    @cached_property
    def _sensor_history(self) -> DataFrame:
        if self._stored_facts is not None:
            return self._stored_facts
        lots = self._plant.lots.select(*FACT_GRAIN, *OEE_MEASURES)
        return block_pushdown(aggregate_lots(collapse_other_days(lots, self._days)))

    def _facts(self, lot_totals: DataFrame | None = None) -> DataFrame:
        """Return the window's facts, or all facts if log keys use their own date formats and can match any day."""
        plant = self._plant
        needs_all_days = self._config.log_key_date_forms
        if self._stored_facts is not None:
            return (
                self._stored_facts
                if needs_all_days
                else filter_to_days(self._stored_facts, self._days)
            )
        if needs_all_days:
            return plant.facts()
        if lot_totals is None:
            lot_totals = aggregate_lots(filter_to_days(plant.lots, self._days))
        downtime = aggregate_downtime(filter_to_days(plant.stops, self._days))
        return production_facts(lot_totals, downtime, plant.standards, self._config)
