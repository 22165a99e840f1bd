"""Downtime cause and frequency analysis. All functions expect stops that have already been filtered.

A chattering sensor can heavily skew stops toward one machine, so no function sorts all of a machine's
stops in a single task. Stops are first aggregated to one row per machine and second, or split into chunks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, min_by, upper

from taktline.algorithms.ordering import sort_into_chunks, with_preceding
from taktline.algorithms.spans import DAY_S
from taktline.execution import block_pushdown, skew_safe_join, materialize
from taktline.functions.dates import to_epoch_seconds
from taktline.functions.text import folded
from taktline.operators.keys import with_standard_key


def with_family(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``family`` by looking up ``machine_key`` in the roster, defaulting to ``unlisted``."""
    families = roster.groupBy(folded("machine").alias("machine_key")).agg(
        min_by("family", "report_pos").alias("family")
    )
    return df.join(families, "machine_key", "left").fillna("unlisted", ["family"])


def filter_stops_with_machine(stops: DataFrame) -> DataFrame:
    """Keep stops with a non-empty ``machine_key`` and add ``start_s``, the start time in epoch seconds."""
    return (
        block_pushdown(stops, "machine_key")
        .filter("machine_key != ''")
        .withColumn("start_s", to_epoch_seconds("started_at"))
    )


def compute_downtime_pareto(
    stops: DataFrame, roster: DataFrame, cutoff_percent: int = 80
) -> DataFrame:
    """Rank each family's stop reasons by downtime and flag those needed to reach ``cutoff_percent`` of the total."""
    sum_exprs = (F.sum("n_stops").alias("n_stops"), F.sum("stop_s").alias("stop_s"))
    per_machine = (
        stops.filter("stop_s > 0")
        .selectExpr(
            "machine_key", "upper(reason) AS reason_key", "1L AS n_stops", "stop_s"
        )
        .groupBy("machine_key", "reason_key")
        .agg(*sum_exprs)
    )
    reason_totals = (
        with_family(per_machine, roster).groupBy("family", "reason_key").agg(*sum_exprs)
    )
    # Reasons are free text, so their cardinality can be high even within one family.
    ranked = sort_into_chunks(
        reason_totals.selectExpr("*", "-stop_s AS falling"),
        "family",
        "falling",
        "reason_key",
    )
    cumulative = with_preceding(
        ranked, ["family"], sums={"n_earlier": "1", "earlier_s": "stop_s"}
    )
    return skew_safe_join(
        cumulative,
        ranked.groupBy("family").agg(F.sum("stop_s").alias("family_s")),
        "family",
    ).selectExpr(
        "family",
        "reason_key",
        "n_stops",
        "stop_s / 3600 AS stop_h",
        "int(n_earlier + 1) AS place",
        "stop_s / family_s AS share",
        "(earlier_s + stop_s) / family_s AS cumulative_share",
        f"100 * earlier_s < {cutoff_percent} * family_s AS is_vital",
    )


def estimate_lost_output(
    stops: DataFrame, usable_standards: DataFrame, key_separator: str = ""
) -> DataFrame:
    """Estimate the pieces lost per part and stop reason, assuming production at rated speed.

    Downtime on machines with no usable standard for the part is reported separately as ``unrated_h``.
    """
    totals = (
        stops.filter("stop_s > 0")
        .groupBy(
            col("machine_key").alias("machine"),
            "part_key",
            upper("reason").alias("reason_key"),
        )
        .agg(count("*").alias("n_stops"), expr("sum(stop_s) / 3600 AS stop_h"))
    )
    return (
        with_standard_key(totals, key_separator, "part_key")
        .join(usable_standards, "standard_key", "left")
        .groupBy("part_key", "reason_key")
        .agg(
            F.sum("n_stops").alias("n_stops"),
            F.sum("stop_h").alias("stop_h"),
            expr("sum(if(gph IS NULL, stop_h, 0D)) AS unrated_h"),
            expr("sum(nvl(stop_h * gph * mul, 0D)) AS lost_pieces"),
        )
    )


def compute_reliability_metrics(
    stops: DataFrame, lots: DataFrame, min_failure_s: float = 300
) -> DataFrame:
    """Compute mean time between failures (MTBF) and mean time to repair (MTTR) per machine.

    A failure is a stop of at least ``min_failure_s``. Stops with the same start time count as one failure.
    """
    failures = (
        filter_stops_with_machine(stops.filter(f"stop_s >= {min_failure_s}"))
        .groupBy("machine_key", "day", "start_s")
        .agg(F.max("stop_s").alias("stop_s"))
    )
    lagged = with_preceding(
        failures,
        ["machine_key"],
        chunk="day",
        order="start_s",
        maxima={"previous_s": "start_s"},
    )
    # The median aggregate stores a count per distinct gap. Gaps are whole seconds that sum to the length
    # of the history, so ten years of data have at most about 25,000 distinct values.
    failure_stats = lagged.groupBy("machine_key").agg(
        count("*").alias("n_failures"),
        expr("avg(stop_s) / 3600 AS mttr_h"),
        expr("max(stop_s) / 3600 AS longest_h"),
        expr("median(start_s - previous_s) / 3600 AS median_gap_h"),
    )
    running_hours = lots.groupBy("machine_key").agg(
        expr("sum(net_s) / 3600 AS running_h")
    )
    machine_hours = block_pushdown(running_hours).filter("machine_key != ''")
    return machine_hours.join(failure_stats, "machine_key", "full").selectExpr(
        "machine_key",
        "nvl(running_h, 0D) AS net_h",
        "nvl(n_failures, 0) AS n_failures",
        "nvl(running_h, 0D) / n_failures AS mtbf_h",
        "mttr_h",
        "longest_h",
        "median_gap_h",
    )


def count_reason_transitions(stops: DataFrame, within_s: int = 1800) -> DataFrame:
    """Count reason transitions between a machine's consecutive stops at most ``within_s`` apart, with their lift.

    Each machine's stops are sorted in time buckets. Stops near the end of a bucket are also
    replicated into the next one, where they serve only as predecessors.
    """
    bucket_s = max(DAY_S, within_s)
    deduped_stops = (
        filter_stops_with_machine(stops)
        .groupBy("machine_key", "start_s")
        .agg(expr("upper(min_by(reason, row_seq)) AS to_reason"))
    )
    start_bucket = f"floor(start_s / {bucket_s})"
    end_bucket = f"floor((start_s + {within_s}) / {bucket_s})"
    window = "OVER (PARTITION BY machine_key, stretch ORDER BY start_s)"
    transitions = block_pushdown(
        deduped_stops.selectExpr(
            "*", f"explode(sequence({start_bucket}, {end_bucket})) AS stretch"
        )
        .selectExpr(
            "*",
            f"lag(to_reason) {window} AS from_reason",
            f"start_s - lag(start_s) {window} AS gap_s",
        )
        .filter(f"stretch = {start_bucket} AND gap_s <= {within_s}")
        .groupBy("from_reason", "to_reason")
        .agg(
            count("*").alias("n_transitions"),
            count_distinct("machine_key").alias("n_machines"),
            avg("gap_s").alias("mean_gap_s"),
        )
    )
    with_totals = transitions.withColumn(
        "n_all", transitions.agg(F.sum("n_transitions")).scalar()
    )
    for side in ("from", "to"):
        reason_totals = transitions.groupBy(f"{side}_reason").agg(
            F.sum("n_transitions").alias(f"n_{side}")
        )
        with_totals = skew_safe_join(with_totals, reason_totals, f"{side}_reason")
    probabilities = with_totals.selectExpr(
        *transitions.columns,
        "n_transitions / n_from AS probability",
        "n_to / n_all AS usual_share",
    )
    return probabilities.selectExpr(
        *transitions.columns, "probability", "probability / usual_share AS lift"
    )


def compute_changeover_costs(stops: DataFrame, within_s: int = 3600) -> DataFrame:
    """Aggregate the downtime of stops starting within ``within_s`` of a recipe change, per pair of parts.

    A changeover's window ends early if the recipe changes again.
    """
    stops_with_part = block_pushdown(
        filter_stops_with_machine(stops), "part_key"
    ).filter("part_key != ''")
    # The sort scans its input twice; materializing these columns is cheaper than parsing twice.
    parsed = materialize(
        stops_with_part.select(
            "machine_key", "start_s", "row_seq", "part_key", "stop_s"
        )
    )
    ordered = sort_into_chunks(parsed, "machine_key", "start_s", "row_seq")
    lagged = with_preceding(
        ordered, ["machine_key"], maxima={"previous": "struct(sort_id, part_key)"}
    )
    changeover_expr = (
        "struct(sort_id, start_s, previous.part_key AS from_part, part_key AS to_part)"
    )
    with_changeovers = lagged.selectExpr(
        "* EXCEPT (row_seq, part_key, previous)",
        f"if(part_key != previous.part_key, {changeover_expr}, NULL) AS own",
    )
    costs = (
        with_preceding(with_changeovers, ["machine_key"], maxima={"earlier": "own"})
        .selectExpr(
            "machine_key", "start_s", "stop_s", "coalesce(own, earlier) AS change"
        )
        .filter(f"start_s - change.start_s < {within_s}")
        .groupBy("machine_key", "change.sort_id", "change.from_part", "change.to_part")
        .agg(expr("sum(greatest(stop_s, 0D)) AS cost_s"))
    )
    return costs.groupBy("from_part", "to_part").agg(
        count("*").alias("n_changeovers"),
        count_distinct("machine_key").alias("n_machines"),
        F.sum("cost_s").alias("total_s"),
        avg("cost_s").alias("mean_s"),
        F.max("cost_s").alias("max_s"),
    )
