"""Streaming deduplication, sliding windows, bursts and alerts for stop messages. All queries expect valid stops."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, window
from pyspark.sql.streaming import StreamingQuery

from taktline.algorithms.ordering import sort_into_chunks, with_preceding
from taktline.algorithms.spans import DAY_S, sessionize_spans
from taktline.analytics.downtime import filter_stops_with_machine
from taktline.config import DEFAULT_CONFIG, PlantConfig
from taktline.execution import cached, skew_safe_join, materialize, scratch
from taktline.functions.dates import from_epoch_seconds
from taktline.incremental.tables import MergedTable
from taktline.streaming.running import merge_into, start

MESSAGE_COLUMNS = ("machine_key", "part_key", "started_at", "stop_s", "reason")

_BURST_SUM_COLUMNS = ("n_stops", "n_short", "stop_s")
_MACHINE_DAY_KEYS = ["machine_key", "day"]
_NANOS_PER_SECOND = 1_000_000_000


def get_distinct_messages_table(
    spark: SparkSession, output: str, config: PlantConfig = DEFAULT_CONFIG
) -> MergedTable:
    """Return the target table of :func:`start_deduplication`."""
    schema = "machine_key string, part_key string, started_at timestamp_ntz, stop_s double, reason string"
    return MergedTable(
        spark, f"{output}/messages", schema, "machine_key", "date(started_at)", config
    )


def start_deduplication(
    stops: DataFrame,
    output: str,
    interval: str | None = None,
    config: PlantConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Start a query that inserts each distinct message once, regardless of how late its duplicates arrive.

    Duplicates can arrive at any time, so ``dropDuplicates`` would need unbounded state. Each batch is
    deduplicated against the target table instead, reading only the partitions that the batch touches.
    """
    table = get_distinct_messages_table(stops.sparkSession, output, config)

    def insert_new_messages(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as messages, scratch():
            new_messages = materialize(table.unstored(messages, list(MESSAGE_COLUMNS)))
            table.merge(new_messages, new_messages.unionByName, batch_id)

    return start(
        stops.select(*MESSAGE_COLUMNS).writeStream.foreachBatch(insert_new_messages),
        output,
        interval,
    )


def get_downtime_windows_table(
    spark: SparkSession, output: str, config: PlantConfig = DEFAULT_CONFIG
) -> MergedTable:
    """Return the target table of :func:`start_windows`. It grows with time, not plant size, so it has one bucket."""
    schema = """window_start timestamp_ntz, reason string, window_end timestamp_ntz,
                n_stops bigint, stop_s double, max_stop_s double"""
    return MergedTable(
        spark, f"{output}/windows", schema, "0", "date(window_start)", config
    )


def start_windows(
    stops: DataFrame,
    output: str,
    interval: str | None = None,
    length: str = "1 hour",
    slide: str = "15 minutes",
    config: PlantConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Start a query that aggregates plant downtime by reason and sliding window. The stored totals are its only state."""

    def aggregate_windows(windows: DataFrame) -> DataFrame:
        return windows.groupBy("window_start", "window_end", "reason").agg(
            F.sum("n_stops").alias("n_stops"),
            F.sum("stop_s").alias("stop_s"),
            F.max("max_stop_s").alias("max_stop_s"),
        )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        windowed = batch.select(window("started_at", length, slide), "reason", "stop_s")
        bounds = ("window.start AS window_start", "window.end AS window_end")
        return aggregate_windows(
            windowed.selectExpr(
                *bounds, "reason", "1L AS n_stops", "stop_s", "stop_s AS max_stop_s"
            )
        )

    merge_batch = merge_into(
        get_downtime_windows_table(stops.sparkSession, output, config),
        aggregate_batch,
        aggregate_windows,
    )
    return start(
        stops.select("started_at", "reason", "stop_s").writeStream.foreachBatch(
            merge_batch
        ),
        output,
        interval,
    )


def _get_daily_bursts_table(
    spark: SparkSession, output: str, config: PlantConfig = DEFAULT_CONFIG
) -> MergedTable:
    schema = "machine_key string, day date, start_s bigint, end_s bigint, n_stops bigint, n_short bigint, stop_s double"
    return MergedTable(
        spark, f"{output}/daily_bursts", schema, "machine_key", config=config
    )


def _merge_bursts(partial_bursts: DataFrame, keys: list[str], gap_s: int) -> DataFrame:
    return (
        sessionize_spans(partial_bursts, keys, gap_s)
        .groupBy(*keys, col("run_start_s").alias("start_s"))
        .agg(
            F.max("end_s").alias("end_s"),
            *(F.sum(name).alias(name) for name in _BURST_SUM_COLUMNS),
        )
    )


def start_bursts(
    stops: DataFrame,
    output: str,
    interval: str | None = None,
    gap_s: int = 300,
    short_s: float = 30,
    config: PlantConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Start a query that sessionizes each machine's stops into bursts, with at most ``gap_s`` between start times.

    ``session_window`` requires a watermark and sorts each machine in a single task. Bursts are stored per
    day instead, so a late stop updates only its own day; :func:`read_bursts` merges them across midnight.
    """

    def aggregate_by_second(batch: DataFrame) -> DataFrame:
        return batch.groupBy(
            "machine_key", "day", "start_s", col("start_s").alias("end_s")
        ).agg(
            count("*").alias("n_stops"),
            expr(f"count_if(stop_s < {short_s}) AS n_short"),
            F.sum("stop_s").alias("stop_s"),
        )

    def merge_daily_bursts(partial_bursts: DataFrame) -> DataFrame:
        return _merge_bursts(partial_bursts, ["machine_key", "day"], gap_s)

    merge_batch = merge_into(
        _get_daily_bursts_table(stops.sparkSession, output, config),
        aggregate_by_second,
        merge_daily_bursts,
    )
    machine_stops = filter_stops_with_machine(stops).select(
        "machine_key", "day", "start_s", "stop_s"
    )
    return start(machine_stops.writeStream.foreachBatch(merge_batch), output, interval)


def read_bursts(
    spark: SparkSession, output: str, gap_s: int = 300, min_stops: int = 3
) -> DataFrame:
    """Return bursts with at least ``min_stops`` stops. ``gap_s`` must match the value passed to :func:`start_bursts`."""
    daily_bursts = _get_daily_bursts_table(spark, output).read().drop("day")
    # Only the first and last burst of a machine-day can cross a day boundary.
    near_midnight = (
        f"(pmod(start_s, {DAY_S}) < {gap_s} OR pmod(end_s, {DAY_S}) >= {DAY_S - gap_s})"
    )
    merged_bursts = _merge_bursts(
        daily_bursts.filter(near_midnight), ["machine_key"], gap_s
    )
    bursts = (
        daily_bursts.filter(f"NOT {near_midnight}")
        .unionByName(merged_bursts)
        .filter(f"n_stops >= {min_stops}")
    )
    return bursts.select(
        "machine_key",
        from_epoch_seconds("start_s").alias("first_at"),
        from_epoch_seconds("end_s").alias("last_at"),
        *_BURST_SUM_COLUMNS,
    )


def _get_daily_totals_table(
    spark: SparkSession, output: str, config: PlantConfig = DEFAULT_CONFIG
) -> MergedTable:
    schema = """machine_key string, day date, n_carried bigint, carried_ns double,
                alert struct<row_seq bigint, reason string, alerted_at timestamp_ntz, n_stops bigint, total_s double>"""
    return MergedTable(spark, f"{output}/alerts", schema, "machine_key", config=config)


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return the alerts raised by :func:`start_alerts`."""
    return (
        _get_daily_totals_table(spark, output)
        .read()
        .filter("alert IS NOT NULL")
        .select(*_MACHINE_DAY_KEYS, "alert.*")
    )


def _find_threshold_crossings(
    batch: DataFrame, crossing_days: DataFrame, limit_ns: float
) -> DataFrame:
    """Return the stop at which each of ``crossing_days`` reaches the limit. Only those machine-days are sorted."""
    sorted_stops = sort_into_chunks(
        skew_safe_join(batch, crossing_days, _MACHINE_DAY_KEYS),
        *_MACHINE_DAY_KEYS,
        "loaded_at",
        "row_seq",
    )
    running_totals = with_preceding(
        sorted_stops,
        _MACHINE_DAY_KEYS,
        sums={"n_earlier": "1", "earlier_ns": "stop_ns"},
    )
    before_ns = "carried_ns + earlier_ns"
    return running_totals.filter(
        f"{before_ns} < {limit_ns} AND {before_ns} + stop_ns >= {limit_ns}"
    ).selectExpr(
        *_MACHINE_DAY_KEYS,
        f"""struct(row_seq, reason, loaded_at AS alerted_at, n_carried + n_earlier + 1 AS n_stops,
                   ({before_ns} + stop_ns) / {_NANOS_PER_SECOND} AS total_s) AS raised""",
    )


def _update_daily_totals(
    batch: DataFrame, limit_ns: float, stored: DataFrame
) -> DataFrame:
    """Add a batch to the stored daily totals. Each alert shares a row with its total, so both commit atomically."""
    batch_totals = batch.groupBy(*_MACHINE_DAY_KEYS).agg(
        count("*").alias("n_new"), F.sum("stop_ns").alias("new_ns")
    )
    daily_totals = stored.join(batch_totals, _MACHINE_DAY_KEYS, "full").fillna(0)
    crossing_days = daily_totals.filter(
        f"carried_ns < {limit_ns} AND carried_ns + new_ns >= {limit_ns}"
    ).drop("alert")
    return daily_totals.join(
        _find_threshold_crossings(batch, crossing_days, limit_ns),
        _MACHINE_DAY_KEYS,
        "left",
    ).selectExpr(
        *_MACHINE_DAY_KEYS,
        "n_carried + n_new AS n_carried",
        "carried_ns + new_ns AS carried_ns",
        "nvl(alert, raised) AS alert",
    )


def start_alerts(
    stops: DataFrame,
    output: str,
    interval: str | None = None,
    limit_s: float = 7200,
    config: PlantConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Start a query that raises one alert when a machine's daily downtime reaches ``limit_s``.

    Within a batch, stops are ordered by ``loaded_at``, then ``row_seq``. Durations are summed in whole
    nanoseconds, which is exact, so micro-batch boundaries cannot shift, duplicate or drop an alert.
    """
    table = _get_daily_totals_table(stops.sparkSession, output, config)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch), scratch():
            table.merge(
                batch,
                partial(_update_daily_totals, batch, limit_s * _NANOS_PER_SECOND),
                batch_id,
            )

    machine_stops = filter_stops_with_machine(stops.filter("stop_s > 0")).selectExpr(
        *_MACHINE_DAY_KEYS,
        "loaded_at",
        "row_seq",
        "reason",
        f"rint(stop_s * {_NANOS_PER_SECOND}) AS stop_ns",
    )
    return start(machine_stops.writeStream.foreachBatch(merge_batch), output, interval)
