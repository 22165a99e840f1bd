"""A multiplicative model of the reject rate of injection entries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from taktline.analytics.crew import filter_valid_entries
from taktline.execution import skew_safe_join, materialize
from taktline.functions.text import folded

# Ordered from most to fewest observations per value; each factor is fitted on the residual of the previous ones.
_FACTOR_KEYS = (
    ("cavities", "shift_key"),
    ("operator_key",),
    ("part_key",),
    ("machine_key",),
)


def predict_reject_rates(
    entries: DataFrame, split_day: date, shrinkage: float = 30
) -> DataFrame:
    """Train on the entries before ``split_day`` and predict the reject rate of the remaining ones.

    The prediction is the overall rate times one factor each for cavities and shift, operator, part
    and machine. Each factor is the ratio of observed to expected rejects, with ``shrinkage`` added
    to both (a gamma-Poisson estimate), so rare or unseen values get a factor near 1.
    """
    group_keys = [key for factor_keys in _FACTOR_KEYS for key in factor_keys]
    is_training = f"day < DATE '{split_day}'"
    samples = filter_valid_entries(entries).withColumn("shift_key", folded("shift"))
    group_stats = materialize(
        samples.groupBy(*group_keys).agg(
            expr(f"sum(if({is_training}, log_qty, 0D)) AS pieces"),
            expr(f"sum(if({is_training}, log_rejects, 0D)) AS rejects"),
        )
    )
    baseline = group_stats.selectExpr("try_divide(sum(rejects), sum(pieces))").first()[
        0
    ]
    group_stats = group_stats.withColumn("rate", lit(baseline or 0.0))
    for factor_keys in _FACTOR_KEYS:
        ratios = group_stats.groupBy(*factor_keys).agg(
            expr(
                f"(sum(rejects) + {shrinkage}) / (sum(rate * pieces) + {shrinkage}) AS ratio"
            )
        )
        scaled = skew_safe_join(group_stats, ratios, list(factor_keys)).withColumn(
            "rate", expr("least(rate * ratio, 1D)")
        )
        group_stats = materialize(scaled.drop("ratio"))
    return (
        samples.filter(f"NOT {is_training}")
        .join(group_stats, group_keys)
        .select(
            "row_seq",
            "log_qty",
            "log_rejects",
            lit(baseline).cast("double").alias("baseline_rate"),
            col("rate").alias("predicted_rate"),
        )
    )
