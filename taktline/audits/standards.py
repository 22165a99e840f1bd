"""Audits of missing and conflicting standards and their effect on the performance metric."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, min_by

from taktline.execution import block_pushdown
from taktline.functions.text import compacted, squeezed
from taktline.operators.as_of import attach_version
from taktline.operators.lots import FACT_GRAIN
from taktline.operators.standards import parse_rates


def find_missing_standards(lots: DataFrame, standard_rows: DataFrame) -> DataFrame:
    """Return production totals for the machine and part pairs that have no usable standard.

    ``usable_seq`` identifies a usable row that is shadowed by an unusable first row.
    """
    production_totals = lots.groupBy("standard_key").agg(
        count("*").alias("n_lots"),
        F.sum("qty").alias("qty"),
        expr("sum(net_s) / 3600 AS net_h"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    standard_seqs = (
        parse_rates(standard_rows)
        .groupBy("standard_key")
        .agg(
            F.min("row_seq").alias("first_seq"),
            expr("min(row_seq) FILTER (WHERE usable) AS usable_seq"),
        )
    )
    unrated = production_totals.join(standard_seqs, "standard_key", "left").filter(
        "(first_seq = usable_seq) IS NOT TRUE"
    )
    problem_sql = "if(first_seq IS NULL, 'absent', 'unusable') AS problem"
    return unrated.selectExpr(
        "standard_key",
        problem_sql,
        "n_lots",
        "qty",
        "net_h",
        "first_day",
        "last_day",
        "usable_seq",
    )


def find_standard_conflicts(standard_rows: DataFrame) -> DataFrame:
    """Classify each duplicate key as a repeat, a conflicting revision or a key collision between machines."""
    normalized = parse_rates(standard_rows).withColumns(
        {"machine": compacted("machine"), "part_name": squeezed("part_name")}
    )
    key_stats = normalized.groupBy("standard_key").agg(
        count("*").alias("n_rows"),
        count_distinct("machine").alias("n_machines"),
        count_distinct("part_name", "gph", "mul", "divisor").alias("n_variants"),
        F.min("row_seq").alias("kept_seq"),
        min_by("gph", "row_seq").alias("kept_gph"),
        F.min("gph").alias("min_gph"),
        F.max("gph").alias("max_gph"),
    )
    kind_sql = "CASE WHEN n_machines > 1 THEN 'collision' WHEN n_variants > 1 THEN 'conflict' ELSE 'repeat' END AS kind"
    return key_stats.filter("n_rows > 1").selectExpr(
        "standard_key", kind_sql, "* EXCEPT (standard_key)"
    )


def compare_effective_standards(
    lot_totals: DataFrame, standard_rows: DataFrame
) -> DataFrame:
    """Compute the performance of keyed lot totals under both the first-listed and the effective standard.

    The effective standard is the latest one loaded by the end of the lot's day. Standards are first
    reduced to one row per key and load date, which bounds the versions each fact is compared with.
    """
    daily_standards = block_pushdown(
        parse_rates(standard_rows)
        .groupBy("standard_key", expr("date(loaded_at) AS valid_from"))
        .agg(
            expr("min(struct(row_seq, usable, gph, mul)) AS listed_first"),
            expr("max(struct(loaded_at, row_seq, usable, gph, mul)) AS in_force"),
        )
    )
    first_standards = daily_standards.groupBy("standard_key").agg(
        F.min("listed_first").alias("listed_first")
    )
    versions = daily_standards.selectExpr(
        "standard_key",
        "in_force",
        "valid_from",
        "lead(valid_from) OVER (PARTITION BY standard_key ORDER BY valid_from) AS valid_to",
    )

    def build_performance_sql(standard: str) -> str:
        return f"if({standard}.usable, try_divide(qty / {standard}.mul, net_s / 3600) / {standard}.gph, NULL)"

    with_standards = attach_version(
        lot_totals.join(first_standards, "standard_key", "left"),
        versions,
        "standard_key",
        "day",
    )
    return with_standards.selectExpr(
        *FACT_GRAIN,
        "listed_first.row_seq AS first_seq",
        "in_force.row_seq AS in_force_seq",
        f"{build_performance_sql('listed_first')} AS performance_first",
        f"{build_performance_sql('in_force')} AS performance_in_force",
    )
