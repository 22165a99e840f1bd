"""Predict the daily probability of a long stop from each machine's stop history."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from taktline.analytics.downtime import filter_stops_with_machine
from taktline.execution import materialize

_MACHINE_WINDOW_SPEC = "PARTITION BY machine_key ORDER BY day"
_OVER_PRIOR_DAYS = (
    f"OVER ({_MACHINE_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_SHORT_STOP_S = 30


def _log_smoothed_mean_sql(count_expr: str) -> str:
    """Return SQL for the log of a count's mean over prior days, smoothed for machines with little history."""
    return f"ln((nvl(sum({count_expr}) {_OVER_PRIOR_DAYS}, 0) + 1) / (count(*) {_OVER_PRIOR_DAYS} + 10))"


def _log_lag_sql(count_expr: str) -> str:
    return f"log1p(lag({count_expr}, 1, 0) OVER ({_MACHINE_WINDOW_SPEC}))"


# The features capture how failure-prone a machine is and whether it stopped more than usual on its previous day.
_COUNT_EXPRS = ("int(had_long_stop)", "n_stops", "n_short")
_FEATURES_SQL = ", ".join(
    f"{_log_smoothed_mean_sql(expr)}, {_log_lag_sql(expr)}" for expr in _COUNT_EXPRS
)


def predict_long_stops(
    stops: DataFrame, split_day: date, long_stop_s: float = 3600
) -> DataFrame:
    """Train a logistic regression on machine-days with stops before ``split_day`` and score the rest.

    If the training set is empty or contains only one class, every row gets the same risk.
    """
    daily_stats = (
        filter_stops_with_machine(stops)
        .groupBy("machine_key", "day")
        .agg(
            F.expr(f"max(stop_s) >= {long_stop_s} AS had_long_stop"),
            count("*").alias("n_stops"),
            F.expr(f"count_if(stop_s < {_SHORT_STOP_S}) AS n_short"),
        )
    )
    features_df = materialize(
        daily_stats.selectExpr(
            "machine_key", "day", "had_long_stop", f"array({_FEATURES_SQL}) AS inputs"
        )
    )
    samples = features_df.withColumns(
        {
            "features": array_to_vector(col("inputs")),
            "label": F.expr("double(had_long_stop)"),
        }
    )
    train_df = samples.filter(f"day < DATE '{split_day}'")
    test_df = samples.filter(f"day >= DATE '{split_day}'")

    n_samples, n_positive = train_df.selectExpr(
        "count(*)", "count_if(had_long_stop)"
    ).first()
    if 0 < n_positive < n_samples:
        model = LogisticRegression(regParam=1e-3, tol=1e-4, family="binomial").fit(
            train_df
        )
        test_df = model.transform(test_df)
        risk = vector_to_array(col("probability"))[1]
    else:
        risk = lit((n_positive + 1) / (n_samples + 2))
    return test_df.select("machine_key", "day", "had_long_stop", risk.alias("risk"))
