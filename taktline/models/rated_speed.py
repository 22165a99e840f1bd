"""Estimate rated speeds for machine and part pairs that have no usable standard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, percentile_approx

from taktline.execution import skew_safe_join, materialize

# Labelled keys whose lot count is a multiple of this value are held out as the test set.
_HOLD_OUT_EVERY = 5
# Log-scale residuals are clipped to this bound to limit the influence of outdated standards.
_MAX_RESIDUAL = 0.25
# Number of standards at which a machine's correction gets half weight.
_SHRINKAGE = 2
# Largest exponent for which exp() safely returns a finite double.
_MAX_LOG = 700


def estimate_rates(lots: DataFrame, usable_standards: DataFrame) -> DataFrame:
    """Estimate pieces per hour for each unrated standard key and for a holdout set of rated keys.

    The estimate is the median speed of the key's lots, scaled by the median ratio of rated to
    observed speed and by a per-machine correction learned from the machine's other parts.
    """
    observed_speeds = lots.groupBy("standard_key").agg(
        count("*").alias("n_lots"),
        F.min("machine_key").alias("machine_key"),
        expr(
            "percentile_approx(ln(qty) - ln(net_s) + ln(3600), 0.5, 1000) AS log_speed"
        ),
    )
    samples = materialize(
        observed_speeds.join(usable_standards, "standard_key", "left").selectExpr(
            *observed_speeds.columns,
            "gph * mul AS rated_per_h",
            "ln(gph) + ln(mul) - log_speed AS gap",
            f"""CASE WHEN gph IS NULL THEN 'missing'
                     WHEN n_lots % {_HOLD_OUT_EVERY} = 0 THEN 'test'
                     ELSE 'training' END AS subset""",
        )
    )
    train_df = samples.filter("subset = 'training'")
    median_gap = train_df.agg(percentile_approx("gap", 0.5)).first()[0] or 0.0
    residual_sql = (
        f"least(greatest(gap - {median_gap}D, -{_MAX_RESIDUAL}), {_MAX_RESIDUAL})"
    )
    machine_effects = train_df.groupBy("machine_key").agg(
        expr(f"sum({residual_sql}) / (count(*) + {_SHRINKAGE}) AS own_gap")
    )
    log_rate_sql = f"log_speed + {median_gap}D + nvl(own_gap, 0)"
    return skew_safe_join(
        samples.filter("subset != 'training'"), machine_effects, "machine_key", "left"
    ).selectExpr(
        "standard_key",
        "subset",
        "n_lots",
        "rated_per_h",
        f"exp(least(greatest({log_rate_sql}, -{_MAX_LOG}), {_MAX_LOG})) AS predicted_per_h",
    )
