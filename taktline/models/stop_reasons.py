"""A naive Bayes classifier that predicts a stop's reason from its duration and machine.

For a reason r, a machine m and a duration bin b, the posterior is proportional to

    P(r | b) * (stops of m with r / P(r) + smoothing)

A reason never observed on the machine scores ``smoothing * P(r | b)``, so it cannot outscore the
bin's most likely reason. Only that reason and the machine's observed reasons need to be scored, and
the result is still exact over all reasons.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from taktline.execution import block_pushdown, skew_safe_join, materialize

# Bin 0 holds non-positive durations; the other bins are log-spaced, growing by a factor of about 1.6.
_NUM_DURATION_BINS = 22
_DURATION_BIN_SQL = f"int(if(stop_s > 0, least(1 + floor(2 * log1p(stop_s)), {_NUM_DURATION_BINS - 1}), 0))"


def _compute_bin_likelihoods(counts: DataFrame) -> DataFrame:
    """Return the label's ``prior`` and smoothed ``share`` of the bin for each label and duration bin."""
    label_bin_counts = counts.groupBy("label", "band").agg(F.sum("n").alias("n"))
    label_bin_grid = (
        label_bin_counts.groupBy("label")
        .agg(
            F.sum("n").alias("n_label"),
            expr("map_from_entries(collect_list(struct(band, n))) AS by_band"),
        )
        .withColumn("prior", col("n_label") / counts.agg(F.sum("n")).scalar())
        .selectExpr("*", f"explode(sequence(0, {_NUM_DURATION_BINS - 1})) AS band")
    )
    bin_totals = counts.groupBy("band").agg(F.sum("n").alias("n_band"))
    return label_bin_grid.join(bin_totals, "band", "left").selectExpr(
        "label",
        "band",
        "prior",
        "(nvl(by_band[band], 0) + prior) / (nvl(n_band, 0) + 1) AS share",
    )


def classify_reasons(
    stops: DataFrame, split_day: date, smoothing: float = 20
) -> DataFrame:
    """Train on the labelled stops before ``split_day`` and predict a reason for every other stop.

    Later labelled stops are returned as the ``test`` subset so that accuracy can be measured.
    ``smoothing`` is the pseudo-count, in stops, that weights the plant-wide reason distribution against the machine's.
    """
    samples = block_pushdown(stops, "reason").selectExpr(
        "row_seq",
        "machine_key",
        f"{_DURATION_BIN_SQL} AS band",
        "upper(reason) AS label",
        f"reason != '' AND day < DATE '{split_day}' AS is_training",
    )
    samples = materialize(samples)
    train_df = samples.filter("is_training")
    counts = materialize(
        train_df.groupBy("machine_key", "band", "label").agg(count("*").alias("n"))
    )
    likelihoods = materialize(_compute_bin_likelihoods(counts))
    # One row per bin, so it is safe to broadcast.
    best_by_bin = likelihoods.groupBy("band").agg(
        expr(f"max(struct({smoothing} * share AS score, label)) AS band_best")
    )
    best_by_machine = (
        counts.groupBy("machine_key", "label")
        .agg(F.sum("n").alias("n"))
        .join(likelihoods, "label")
        .groupBy("machine_key", "band")
        .agg(
            expr(
                f"max(struct(share * (n / prior + {smoothing}) AS score, label)) AS machine_best"
            ),
            expr("sum(share * n / prior) AS machine_mass"),
        )
    )
    return (
        skew_safe_join(
            samples.filter("NOT is_training"),
            best_by_machine,
            ["machine_key", "band"],
            "left",
        )
        .join(broadcast(best_by_bin), "band", "left")
        .selectExpr("*", "greatest(machine_best, band_best) AS best")
        .selectExpr(
            "row_seq",
            "if(label = '', 'blank', 'test') AS subset",
            "nullif(label, '') AS actual",
            "best.label AS predicted",
            f"round(best.score / (nvl(machine_mass, 0) + {smoothing}), 12) AS confidence",
        )
    )
