"""Forecast each machine's OEE for its next running day."""

from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from taktline.algorithms.ordering import exact_quantiles, sort_into_chunks
from taktline.execution import materialize

# Window sizes, in running days, for the long-term (``level``) and short-term (``form``) trailing medians.
_LONG_WINDOW_DAYS = 20
_SHORT_WINDOW_DAYS = 5
# Candidate (long-term, short-term) weights. The remaining weight goes to the plant-wide median.
_BLEND_WEIGHT_GRID = [
    (long / 10, short / 10)
    for long, short in product(range(11), repeat=2)
    if long + short <= 10
]
_DEFAULT_BLEND_WEIGHTS = (1.0, 0.0)
_DEFAULT_MEDIAN = 0.5


def _compute_exact_median(train_df: DataFrame) -> float | None:
    sorted_df = sort_into_chunks(
        train_df.select("is_training", "actual", "machine", "day"),
        "actual",
        "machine",
        "day",
    )
    row = exact_quantiles(sorted_df, ["is_training"], "actual", {"median": 0.5}).first()
    return row.median if row else None


def _blend_sql(median: float, long_weight: str, short_weight: str) -> str:
    long_deviation, short_deviation = (
        f"nvl({name} - {median}D, 0D)" for name in ("level", "form")
    )
    return f"{median}D + {long_weight} * {long_deviation} + {short_weight} * {short_deviation}"


def _select_best_blend_weights(
    train_df: DataFrame, median: float
) -> tuple[float, float]:
    """Return the weights with the lowest mean absolute error, evaluating the whole grid in one pass."""
    grid_sql = ", ".join(
        f"struct({long}D AS level_weight, {short}D AS form_weight)"
        for long, short in _BLEND_WEIGHT_GRID
    )
    errors = (
        train_df.selectExpr("actual", "level", "form", f"inline(array({grid_sql}))")
        .groupBy("level_weight", "form_weight")
        .agg(
            expr(
                f"round(avg(abs({_blend_sql(median, 'level_weight', 'form_weight')} - actual)), 9) AS error"
            )
        )
    )
    return errors.orderBy("error", "level_weight", "form_weight").first()[:2]


def forecast_oee(running_days: DataFrame, split_day: date) -> DataFrame:
    """Forecast OEE, clipped to 0..1, for every running day on or after ``split_day``.

    The forecast blends two trailing medians of the machine's prior days with the plant-wide median,
    ``baseline``. Medians are used because a day without a standard has an OEE of 0, an outlier with
    no predictive value. The weights are fitted on the days before ``split_day``.
    """

    def trailing_median_sql(days: int) -> str:
        window_spec = f"PARTITION BY machine ORDER BY day ROWS BETWEEN {days} PRECEDING AND 1 PRECEDING"
        return f"percentile(actual, 0.5) OVER ({window_spec})"

    samples = materialize(
        running_days.selectExpr(
            "machine", "day", "least(greatest(oee, 0D), 1D) AS actual"
        ).selectExpr(
            "*",
            f"day < DATE '{split_day}' AS is_training",
            f"{trailing_median_sql(_LONG_WINDOW_DAYS)} AS level",
            f"{trailing_median_sql(_SHORT_WINDOW_DAYS)} AS form",
        )
    )
    train_df = samples.filter("is_training")
    baseline = _compute_exact_median(train_df)
    median = _DEFAULT_MEDIAN if baseline is None else baseline
    long_weight, short_weight = (
        _DEFAULT_BLEND_WEIGHTS
        if baseline is None
        else _select_best_blend_weights(train_df, baseline)
    )
    forecast_sql = _blend_sql(median, f"{long_weight}D", f"{short_weight}D")
    return samples.filter("NOT is_training").select(
        "machine",
        "day",
        "actual",
        lit(baseline).cast("double").alias("baseline"),
        expr(f"least(greatest({forecast_sql}, 0D), 1D) AS forecast"),
    )
