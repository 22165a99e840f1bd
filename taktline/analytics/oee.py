"""OEE trends and breakdowns.

Most functions take *running days*: one row per machine and business day on which it ran. A machine has
at most one row per date, so per-machine window partitions stay small regardless of production volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, count, count_distinct, expr

from taktline.algorithms.ordering import exact_quantiles, sort_into_chunks
from taktline.functions.workdays import business_day_number, week_start
from taktline.operators.standards import parse_rates

# OEE is rounded to this many decimals before it is compared or ranked, so that floating-point
# summation order cannot affect the result.
_DECIMALS = 9


def with_logged_quality(injector_days: DataFrame, log: DataFrame) -> DataFrame:
    """Recompute OEE for injector machine-days, deriving quality from logged rejects instead of assuming 100%."""
    log_totals = log.groupBy("machine", "day").agg(
        F.sum("log_rejects").alias("rejects"), F.sum("log_qty").alias("logged_qty")
    )
    quality_expr = "if(logged_qty > 0, least(greatest((logged_qty - rejects) / logged_qty, 0D), 1D), 1D)"
    return (
        injector_days.selectExpr("machine", "day", "oee AS reported_oee")
        .join(log_totals, ["machine", "day"])
        .selectExpr(
            "machine",
            "day",
            "rejects",
            "logged_qty",
            f"{quality_expr} AS quality",
            "reported_oee",
        )
        .selectExpr("*", "reported_oee * quality AS oee")
    )


def compute_loss_waterfall(facts: DataFrame, roster: DataFrame) -> DataFrame:
    """Split each roster machine's monthly process time into availability loss, speed loss and ideal time.

    Each part is rated against its own standard rather than the daily mean. Time on parts without a usable
    standard is reported separately as ``unrated_h``.
    """
    monthly_totals = (
        parse_rates(facts)
        .groupBy("machine", expr("trunc(day, 'month') AS month_start"))
        .agg(
            expr("sum(if(usable, process_s, 0D)) AS process_s"),
            expr("sum(if(usable, net_s, 0D)) AS net_s"),
            expr("sum(if(usable, qty / mul / gph, 0D)) AS ideal_h"),
            expr("sum(if(usable, 0D, process_s)) / 3600 AS unrated_h"),
        )
    )
    return monthly_totals.join(roster, "machine").selectExpr(
        "machine",
        "month_start",
        "process_s / 3600 AS process_h",
        "net_s / 3600 AS net_h",
        "ideal_h",
        "(process_s - net_s) / 3600 AS availability_loss_h",
        "net_s / 3600 - ideal_h AS speed_loss_h",
        "unrated_h",
        "if(process_s / 3600 > 0, ideal_h / (process_s / 3600), NULL) AS weighted_oee",
    )


def family_week_rollup(running_days: DataFrame) -> DataFrame:
    """Aggregate running days by family and week, with subtotals for each and a factory-wide total.

    Medians are exact. One distributed sort serves all four grains, whereas Spark's built-in median would
    hold every value for the grand total in a single task.
    """
    sum_cols = ("output_qty", "net_h", "stop_h")
    projected = running_days.select(
        "machine", "day", "family", "oee", "net_s", "process_s", *sum_cols
    )
    sorted_days = sort_into_chunks(projected, "oee", "machine", "day").withColumn(
        "week_start", week_start("day")
    )
    grains_expr = """stack(4,
        'family_week', family, week_start,
        'family', family, NULL,
        'week', NULL, week_start,
        'total', NULL, NULL)"""
    expanded = sorted_days.selectExpr(
        "* EXCEPT (family, week_start)", f"{grains_expr} AS (grain, family, week_start)"
    )
    totals = expanded.groupBy("grain", "family", "week_start").agg(
        count("*").alias("n_days"),
        count_distinct("machine").alias("n_machines"),
        *(F.sum(name).alias(name) for name in sum_cols),
        expr(
            "if(sum(process_s) > 0, sum(net_s) / sum(process_s), NULL) AS availability"
        ),
        avg("oee").alias("mean_oee"),
    )
    # Use a composite join key that is never null, since the grouping columns can be.
    join_key = expr("concat_ws('|', grain, string(week_start), family)")
    medians = exact_quantiles(
        expanded.withColumn("cell", join_key), ["cell"], "oee", {"median_oee": 0.5}
    )
    return (
        totals.withColumn("cell", join_key)
        .join(medians, "cell")
        .select(*totals.columns, "median_oee")
    )


def compute_rolling_oee(running_days: DataFrame, window_days: int) -> DataFrame:
    """Compute each machine's mean OEE over the trailing ``window_days`` business days and the preceding window."""
    window_prefix = "PARTITION BY machine ORDER BY day_number RANGE BETWEEN"
    current_window = (
        f"OVER ({window_prefix} {window_days - 1} PRECEDING AND CURRENT ROW)"
    )
    previous_window = f"OVER ({window_prefix} {2 * window_days - 1} PRECEDING AND {window_days} PRECEDING)"
    return running_days.withColumn("day_number", business_day_number("day")).selectExpr(
        "machine",
        "day",
        "oee",
        f"count(*) {current_window} AS n_days",
        f"avg(oee) {current_window} AS mean_oee",
        f"sum(output_qty) {current_window} AS window_qty",
        f"avg(oee) {previous_window} AS previous_mean_oee",
    )


def rank_worst_machines(
    running_days: DataFrame, top_n: int = 5, min_days: int = 3
) -> DataFrame:
    """Return the ``top_n`` machines with the lowest mean OEE per family and week, using only days with a standard."""
    metric_cols = ("oee", "availability", "performance")
    weekly_means = (
        running_days.filter("gph > 0 AND mul > 0")
        .groupBy(
            "family", week_start("day").alias("week_start"), "machine", "report_pos"
        )
        .agg(
            count("*").alias("n_days"),
            *(avg(name).alias(f"mean_{name}") for name in metric_cols),
        )
        .filter(f"n_days >= {min_days}")
    )
    # Spark also applies the row_number limit before the shuffle, so no task receives an entire family.
    order_by = f"round(mean_oee, {_DECIMALS}), report_pos, machine"
    rank_expr = (
        f"row_number() OVER (PARTITION BY family, week_start ORDER BY {order_by})"
    )
    ranked = weekly_means.selectExpr(
        "family",
        "week_start",
        f"{rank_expr} AS place",
        "machine",
        "n_days",
        *(f"mean_{name}" for name in metric_cols),
    )
    return ranked.filter(f"place <= {top_n}")


def find_low_oee_streaks(
    running_days: DataFrame, threshold: float = 0.6, min_days: int = 3
) -> DataFrame:
    """Find consecutive running days with OEE below ``threshold``. Idle days neither break nor extend a streak."""
    window = "OVER (PARTITION BY machine ORDER BY day)"
    flagged = running_days.selectExpr(
        "machine", "day", "oee", f"round(oee, {_DECIMALS}) < {threshold} AS is_low"
    )
    return (
        flagged.selectExpr(
            "*",
            f"count_if(NOT is_low) {window} AS streak",
            f"lead(day) {window} IS NULL AS is_latest",
        )
        .filter("is_low")
        .groupBy("machine", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("n_days"),
            avg("oee").alias("mean_oee"),
            F.min("oee").alias("min_oee"),
            bool_or("is_latest").alias("is_open"),
        )
        .filter(f"n_days >= {min_days}")
        .drop("streak")
    )


def detect_oee_drift(
    running_days: DataFrame,
    baseline_days: int = 10,
    slack: float = 0.05,
    alarm_threshold: float = 0.5,
) -> DataFrame:
    """Detect OEE drift per machine with a one-sided CUSUM chart that resets after each alarm.

    The score accumulates each day's shortfall from the mean of the machine's first ``baseline_days``, minus
    ``slack``. The reset makes each score depend on the previous one, which a window function cannot express,
    so each machine's days are processed in order in the JVM with the ``aggregate`` higher-order function.
    """
    history = (
        running_days.filter("gph > 0 AND mul > 0")
        .groupBy("machine")
        .agg(
            expr(
                "sort_array(collect_list(struct(day, least(greatest(oee, 0D), 1D) AS capped_oee))) AS days"
            )
        )
        .filter(f"size(days) > {baseline_days}")
        .selectExpr(
            "machine",
            f"""aggregate(slice(days, 1, {baseline_days}), 0D, (total, d) -> total + d.capped_oee)
                / {baseline_days} AS baseline""",
            f"slice(days, {baseline_days + 1}, size(days)) AS watched",
        )
    )
    prev_score = "nvl(try_element_at(scores, -1), 0D)"
    score_after_reset = f"if({prev_score} > {alarm_threshold}, 0D, {prev_score})"
    scores = f"""aggregate(watched, CAST(array() AS array<double>), (scores, d) ->
        concat(scores, array(greatest(0D, {score_after_reset} + baseline - d.capped_oee - {slack}))))"""
    scored = history.selectExpr(
        "machine",
        "baseline",
        f"inline(zip_with(watched, {scores}, (d, s) -> struct(d.day, d.capped_oee, s AS score)))",
    )
    return scored.selectExpr(
        "machine",
        "day",
        "capped_oee",
        "baseline",
        "score",
        f"score > {alarm_threshold} AS alarm",
        f"count_if(score > {alarm_threshold}) OVER (PARTITION BY machine ORDER BY day) AS n_alarms",
    )
