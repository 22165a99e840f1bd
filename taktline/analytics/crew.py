"""Output and reject metrics for injector operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from taktline.execution import block_pushdown, skew_safe_join
from taktline.functions.text import folded


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    """Keep log entries with a positive quantity and rejects between 0 and that quantity, and add normalized keys."""
    valid_df = block_pushdown(entries, "log_qty", "log_rejects").filter(
        "log_qty > 0 AND log_rejects BETWEEN 0 AND log_qty"
    )
    return valid_df.withColumns(
        {
            "operator_key": folded("operator_id"),
            "part_key": folded("part_name"),
            "machine_key": folded("machine"),
        }
    )


def build_operator_scorecard(entries: DataFrame) -> DataFrame:
    """Compare each operator's rejects with the number expected from the average reject rate of each part.

    A ``reject_index`` above 1 means more rejects than expected for the operator's part mix.
    """
    sum_exprs = (
        F.sum("log_qty").alias("log_qty"),
        F.sum("log_rejects").alias("log_rejects"),
    )
    daily_totals = block_pushdown(
        filter_valid_entries(entries)
        .groupBy("operator_key", "part_key", "machine_key", "day")
        .agg(count("*").alias("n_entries"), *sum_exprs)
    )
    part_reject_rates = daily_totals.groupBy("part_key").agg(
        expr("sum(log_rejects) / sum(log_qty) AS usual_rate")
    )
    return (
        skew_safe_join(daily_totals, part_reject_rates, "part_key")
        .groupBy("operator_key")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            count_distinct("day").alias("n_days"),
            count_distinct("machine_key").alias("n_machines"),
            *sum_exprs,
            expr("sum(log_rejects) / sum(log_qty) AS reject_rate"),
            expr("sum(log_qty * usual_rate) AS expected_rejects"),
        )
        .selectExpr("*", "try_divide(log_rejects, expected_rejects) AS reject_index")
    )
