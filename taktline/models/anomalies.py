"""Detect days on which a machine deviates from its own baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, upper

from taktline.execution import block_pushdown
from taktline.functions.text import folded

# Signal name -> (SQL expression, minimum scale of its z-score). Without that floor, a machine with
# very low variance would be flagged for negligible deviations.
_SIGNALS = {
    # Missing standards distort performance even though the machine's actual speed is unchanged.
    "speed": ("if(n_unrated = 0, performance, NULL)", 0.05),
    "availability": ("if(process_s > 0, availability, NULL)", 0.05),
    "output": ("log1p(greatest(output_qty, 0))", 0.25),
    "stop_mix": ("sqrt(nvl(mix_deviance, 0))", 0.5),
}
# Converts the median absolute deviation to the standard deviation for normally distributed data.
_MAD_TO_SIGMA = 1.4826


def _compute_reason_mix_deviance(stops: DataFrame) -> DataFrame:
    """Compute a G statistic comparing each day's stop reason distribution with the machine's other days."""
    counts = block_pushdown(
        stops.groupBy("machine_key", "day", upper("reason").alias("reason")).agg(
            count("*").alias("n")
        )
    )
    reason_totals = counts.groupBy("machine_key", "reason").agg(
        F.sum("n").alias("n_reason")
    )
    # Add a pseudocount of 0.5 to the other days so that an unseen reason has a small, nonzero probability.
    daily_stats = (
        counts.join(reason_totals, ["machine_key", "reason"])
        .groupBy("machine_key", "day")
        .agg(
            F.sum("n").alias("n_day"),
            F.expr("sum(n * ln(n / (n_reason - n + 0.5))) AS log_ratio"),
        )
    )
    other_days_total = "sum(n_day) OVER (PARTITION BY machine_key) - n_day + 0.5D"
    return daily_stats.selectExpr(
        "machine_key",
        "day",
        f"greatest(2 * (log_ratio + n_day * ln(({other_days_total}) / n_day)), 0D) AS mix_deviance",
    )


def score_machine_day_anomalies(
    machine_days: DataFrame, stops: DataFrame, threshold: float = 5, min_days: int = 10
) -> DataFrame:
    """Score each machine-day by its deviation from the machine's own baseline.

    Each signal is converted to a robust z-score using the machine's median and median absolute
    deviation, which are insensitive to a few outlier days. ``score`` is the largest absolute z-score
    and ``main_signal`` names its signal; a signal that is missing on a day scores 0. Machines with
    fewer than ``min_days`` days are scored but never flagged.
    """
    over_machine = "OVER (PARTITION BY machine)"
    passthrough_cols = (
        "machine",
        "day",
        "family",
        "performance",
        "availability",
        "output_qty",
    )
    deviations = (
        f"{expr} - median({expr}) {over_machine} AS {name}_offset"
        for name, (expr, _) in _SIGNALS.items()
    )
    z_scores = (
        f"{name}_offset / greatest({_MAD_TO_SIGMA} * median(abs({name}_offset)) {over_machine}, {min_scale}) AS {name}_z"
        for name, (_, min_scale) in _SIGNALS.items()
    )
    scores = (
        machine_days.withColumn("machine_key", folded("machine"))
        .join(_compute_reason_mix_deviance(stops), ["machine_key", "day"], "left")
        .selectExpr(
            *passthrough_cols, f"count(*) {over_machine} AS n_days", *deviations
        )
        .selectExpr(*passthrough_cols, "n_days", *z_scores)
        .fillna(0.0, [f"{name}_z" for name in _SIGNALS])
        # The stop mix score is one-sided: closely matching the usual stop reasons is not an anomaly.
        .withColumn("stop_mix_z", F.expr("greatest(stop_mix_z, 0D)"))
    )
    top_signal = (
        "greatest("
        + ", ".join(
            f"struct(abs({name}_z) AS size, '{name}' AS name)" for name in _SIGNALS
        )
        + ")"
    )
    return scores.selectExpr(
        "*",
        f"{top_signal}.size AS score",
        f"{top_signal}.name AS main_signal",
        f"n_days >= {min_days} AND {top_signal}.size > {threshold} AS is_unusual",
    )
