"""Point-in-time backfill of the two-day reports, using only the rows that had been loaded at each run."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, explode, expr, to_date

from taktline import files
from taktline.execution import (
    COMPRESSION,
    configured,
    materialize,
    run_concurrently,
    scratch,
    repartition_by_size,
)
from taktline.functions.dates import time_literal
from taktline.operators.as_of import build_version_history, compute_machine_days_as_of
from taktline.operators.calendar import expand_business_window, with_report_cutoff
from taktline.operators.downtime import aggregate_downtime
from taktline.operators.layout import METRICS
from taktline.operators.lots import FACT_GRAIN, OEE_MEASURES, aggregate_lots
from taktline.operators.reports import densify_machine_days, select_machine_observations
from taktline.operators.standards import STANDARD_VALUES
from taktline.plant import Plant

_REPORT_SCHEMA = "run_id bigint, machine string, day date, " + ", ".join(
    f"{name} double" for name in METRICS
)
_REPORT_COLUMNS = ("run_id", "machine", "day", *METRICS)
_MAX_BROADCAST_RUNS = 1_000_000
# Estimated working memory per run for one aggregate row or machine-day.
_VIEW_BYTES = 400


class ReportRun(NamedTuple):
    """A historical report run."""

    run_id: int
    plant_time: datetime
    days: Sequence[date]


class ArrivalAggregates(NamedTuple):
    """The tabs, aggregated by key and interval between runs. Each aggregate is visible to a run in full or not at all."""

    lots: DataFrame
    stops: DataFrame
    entries: DataFrame
    standards: DataFrame


def aggregate_arrivals(plant: Plant, run_times: DataFrame) -> ArrivalAggregates:
    """Pre-aggregate each tab in one scan, rounding ``loaded_at`` up to that day's next ``plant_time`` or to midnight."""
    times_by_date = run_times.groupBy(expr("date(plant_time) AS arrived")).agg(
        expr("collect_set(plant_time) AS times")
    )
    times_by_date = materialize(times_by_date)
    # The lookup has at most one entry per run, so the run count bounds the broadcast size.
    times_by_date = (
        broadcast(times_by_date)
        if run_times.count() <= _MAX_BROADCAST_RUNS
        else times_by_date
    )
    next_cutoff = expr(
        "nvl(array_min(filter(times, time -> loaded_at <= time)), CAST(arrived + 1 AS TIMESTAMP_NTZ))"
    )

    def round_up_loaded_at(df: DataFrame, *columns: str) -> DataFrame:
        joined = df.withColumn("arrived", to_date("loaded_at")).join(
            times_by_date, "arrived", "left"
        )
        return joined.select(next_cutoff.alias("loaded_at"), *columns)

    entries = round_up_loaded_at(
        plant.entries, "day", "injection_key", "row_seq", "machine", "log_qty"
    )
    aggregates = (
        aggregate_lots(
            round_up_loaded_at(plant.lots, *FACT_GRAIN, *OEE_MEASURES), by=["loaded_at"]
        ),
        aggregate_downtime(
            round_up_loaded_at(plant.stops, "day", "production_key", "stop_s"),
            by=["loaded_at", "day"],
        ),
        entries.groupBy("loaded_at", "day", "injection_key").agg(
            *map(
                expr,
                (
                    "min(row_seq) AS row_seq",
                    "min_by(machine, row_seq) AS machine",
                    "sum(log_qty) AS log_qty",
                ),
            )
        ),
        plant.standard_rows,
    )
    return ArrivalAggregates(
        *run_concurrently(
            run_times.sparkSession, *(partial(materialize, df) for df in aggregates)
        )
    )


def _timestamp_array_sql(times: Iterable[datetime]) -> str:
    return f"array({', '.join(map(time_literal, sorted(set(times))))})"


def _first_visible_time(times_sql: str) -> Column:
    """Return the first timestamp in the sorted array ``times_sql`` at or after ``loaded_at``, or null."""
    return expr(f"get(filter({times_sql}, time -> loaded_at <= time), 0)")


def _get_machines_as_of(
    aggregates: ArrivalAggregates,
    times_sql: str,
    repartition: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Return the machines known at each ``as_of`` time, across all production days.

    A machine name can also disappear from the log: a late-arriving entry with a lower ``row_seq``
    overrides the spelling for its key.
    """
    first_lots = aggregates.lots.groupBy("machine").agg(
        F.min("loaded_at").alias("valid_from")
    )
    name_history = build_version_history(
        aggregates.entries, "injection_key", ["machine"], _first_visible_time(times_sql)
    )
    validity_periods = select_machine_observations(
        first_lots, "sensor", "valid_from", "NULL AS valid_to"
    ).union(
        select_machine_observations(
            name_history, "log", "valid_from", "valid_to"
        ).distinct()
    )
    valid_times_sql = f"filter({times_sql}, time -> valid_from <= time AND (time < valid_to OR valid_to IS NULL))"
    return repartition(validity_periods, "machine").selectExpr(
        "origin", "machine", f"explode({valid_times_sql}) AS as_of"
    )


def _run_times_for_day(runs: Sequence[ReportRun]) -> Column:
    """Return the timestamps of the runs whose report window includes the row's ``day``."""
    times_by_day = defaultdict(list)
    for run in runs:
        for day in run.days:
            times_by_day[day].append(run.plant_time)
    map_entries = ", ".join(
        f"DATE '{day}', {_timestamp_array_sql(times)}"
        for day, times in times_by_day.items()
    )
    return expr(f"map({map_entries})[day]")


def build_reports_as_of(
    plant: Plant, aggregates: ArrivalAggregates, runs: Sequence[ReportRun]
) -> DataFrame:
    """Build the reports for a batch of runs together. Runs with the same timestamp share their computation.

    Shuffle keys exclude the run, and rows are shuffled before being exploded per run where possible.
    """
    times_sql = _timestamp_array_sql(run.plant_time for run in runs)
    times_for_day = _run_times_for_day(runs)
    days = (
        aggregates.lots.select("day")
        .union(aggregates.stops.select("day"))
        .union(aggregates.entries.select("day"))
    )
    n_exploded_rows = days.select(
        explode(times_for_day)
    ).count() + plant.roster.count() * sum(len(run.days) for run in runs)

    def repartition(df: DataFrame, key: str) -> DataFrame:
        return repartition_by_size(df, n_exploded_rows * _VIEW_BYTES, key)

    standards = build_version_history(
        aggregates.standards,
        "standard_key",
        STANDARD_VALUES,
        _first_visible_time(times_sql),
    )
    machine_days = compute_machine_days_as_of(
        aggregates.lots,
        aggregates.stops,
        aggregates.entries,
        standards,
        plant.roster,
        times_for_day,
        plant.config,
        repartition,
    )
    run_days_sql = ", ".join(
        f"struct({run.run_id}L AS run_id, {time_literal(run.plant_time)} AS as_of, DATE '{day}' AS day)"
        for run in runs
        for day in run.days
    )
    grid = repartition(plant.roster, "machine").selectExpr(
        "*", f"inline(array({run_days_sql}))"
    )
    reports = densify_machine_days(
        machine_days,
        grid,
        _get_machines_as_of(aggregates, times_sql, repartition),
        plant.config,
        by=["as_of"],
    )
    return reports.selectExpr(*_REPORT_COLUMNS)


class ReportArchive:
    """Stores one report per run in ``<folder>/reports/run_id=<id>``, with a checkpoint of the finished runs.

    Runs are backfilled in batches of ``runs_per_batch``. A batch is checkpointed only after its reports
    are written, so a restart reprocesses at most one batch and overwrites its partial output.
    """

    def __init__(self, spark: SparkSession, folder: str, runs_per_batch: int = 128):
        self._spark = spark
        self._reports = f"{folder}/reports"
        self._finished = f"{folder}/finished_runs"
        self._runs_per_batch = runs_per_batch

    def complete(self, plant: Plant, runs: DataFrame) -> None:
        """Backfill the ``runs`` (``run_id``, ``run_at``) whose reports were never finished or have been deleted."""
        if self._has_reports():
            finished_runs = self._spark.read.parquet(self._finished)
            stored_run_ids = self.read().select("run_id").distinct()
            runs = runs.join(
                finished_runs.join(stored_run_ids, "run_id"), "run_id", "anti"
            )
        self.replace(plant, runs)

    def replace(self, plant: Plant, runs: DataFrame) -> None:
        """Rebuild and overwrite the reports for ``runs``, leaving other runs unchanged."""
        windows = expand_business_window(
            with_report_cutoff(runs, plant.config), plant.config.daily_window
        )
        pending_runs = windows.groupBy("run_id", "plant_time").agg(
            collect_list("day").alias("days")
        )
        if not (batch := self._next_batch(pending_runs)):
            return
        # Avoid another shuffle when both sides of a join are already partitioned by one of the join keys.
        with scratch(), configured(
            self._spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
        ):
            aggregates = aggregate_arrivals(plant, pending_runs)
            while batch:
                self._store(build_reports_as_of(plant, aggregates, batch), batch)
                batch = self._next_batch(
                    pending_runs.filter(f"run_id > {batch[-1].run_id}")
                )

    def read(self) -> DataFrame:
        """Return all stored reports."""
        if not self._has_reports():
            return self._spark.createDataFrame([], _REPORT_SCHEMA)
        return (
            self._spark.read.schema(_REPORT_SCHEMA)
            .parquet(self._reports)
            .selectExpr(*_REPORT_COLUMNS)
        )

    def _store(self, reports: DataFrame, runs: Sequence[ReportRun]) -> None:
        writer = (
            reports.hint("rebalance", "run_id")
            .write.partitionBy("run_id")
            .option("compression", COMPRESSION)
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._reports
        )
        run_ids = ", ".join(f"({run.run_id}L)" for run in runs)
        self._spark.sql(f"VALUES {run_ids} AS runs(run_id)").coalesce(1).write.mode(
            "append"
        ).parquet(self._finished)

    def _has_reports(self) -> bool:
        return bool(files.find(self._spark, f"{self._finished}/*.parquet"))

    def _next_batch(self, pending_runs: DataFrame) -> list[ReportRun]:
        return [
            ReportRun(*row)
            for row in pending_runs.orderBy("run_id").take(self._runs_per_batch)
        ]
