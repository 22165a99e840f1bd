"""Actual production rates by part and machine, and clustering of related part codes."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, exp, expr, lit

from taktline.algorithms.components import connected_components
from taktline.algorithms.effects import fit_two_way_effects
from taktline.algorithms.ordering import exact_quantiles, sort_into_chunks
from taktline.execution import block_pushdown, skew_safe_join, materialize
from taktline.functions.text import folded


def validate_standard_rates(
    lots: DataFrame,
    usable_standards: DataFrame,
    min_lots: int = 5,
    ratio_bounds: tuple[float, float] = (0.7, 1.05),
) -> DataFrame:
    """Compare each standard rate with the exact quartiles of the speeds observed in its lots.

    A standard is ``too_high`` or ``too_low`` if the ratio of median to rated speed is outside ``ratio_bounds``.
    """
    # The sort scans its input twice; materializing these three columns is cheaper than parsing twice.
    speeds = materialize(
        lots.selectExpr(
            "standard_key", "try_divide(qty, net_s / 3600) AS pieces_per_h", "row_seq"
        )
    )
    ordered = sort_into_chunks(speeds, "standard_key", "pieces_per_h", "row_seq")
    quartiles = {"p25_gph": 0.25, "median_gph": 0.5, "p75_gph": 0.75}
    return (
        exact_quantiles(ordered, ["standard_key"], "pieces_per_h", quartiles)
        .filter(f"group_size >= {min_lots}")
        .join(usable_standards, "standard_key")
        .selectExpr(
            "standard_key",
            "group_size AS n_lots",
            "gph",
            *(f"{name} / mul AS {name}" for name in quartiles),
        )
        .selectExpr("*", "median_gph / gph AS ratio")
        .selectExpr(
            "*",
            f"""CASE WHEN round(ratio, 9) < {ratio_bounds[0]} THEN 'too_high'
                     WHEN round(ratio, 9) > {ratio_bounds[1]} THEN 'too_low'
                     ELSE 'plausible' END AS verdict""",
        )
    )


def _aggregate_by_machine_part(lots: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum quantity and running time per machine and part, excluding lots where either key is empty."""
    totals = lots.groupBy("machine_key", "part_key", *extra_keys).agg(
        F.sum("qty").alias("qty"), F.sum("net_s").alias("net_s")
    )
    return block_pushdown(totals).filter("machine_key != '' AND part_key != ''")


def rank_fastest_machines(
    lots: DataFrame, top_n: int = 3, min_net_s: float = 3600
) -> DataFrame:
    """Return the ``top_n`` fastest machines for each part that two or more machines ran for at least ``min_net_s``."""
    eligible = (
        _aggregate_by_machine_part(lots)
        .filter(f"net_s >= {min_net_s}")
        .selectExpr("*", "qty * 3600 / net_s AS pieces_per_h")
    )
    multi_machine_parts = (
        eligible.groupBy("part_key")
        .agg(count("*").alias("n_machines"))
        .filter("n_machines > 1")
    )
    # Spark also applies the row_number limit before the shuffle, so no task receives all rows for a part.
    rank_expr = "row_number() OVER (PARTITION BY part_key ORDER BY pieces_per_h DESC, machine_key)"
    ranked = eligible.selectExpr(
        "part_key",
        f"{rank_expr} AS place",
        "machine_key",
        "qty",
        "net_s",
        "pieces_per_h",
    )
    return ranked.filter(f"place <= {top_n}").join(multi_machine_parts, "part_key")


def fit_speed_effects(
    lots: DataFrame, usable_standards: DataFrame, max_error: float = 5e-4
) -> DataFrame:
    """Separate machine and part effects on speed by modeling performance as baseline * machine factor * part factor.

    The log factors are fitted by ridge regression, to within ``max_error``.
    """
    pairs = materialize(
        _aggregate_by_machine_part(lots, "standard_key")
        .join(usable_standards, "standard_key")
        .selectExpr(
            "machine_key AS row_key",
            "part_key AS column_key",
            "ln(qty / mul / gph / (net_s / 3600)) AS y",
        )
    )
    log_baseline = pairs.agg(avg("y")).first()[0] or 0.0
    effects = fit_two_way_effects(
        pairs.withColumn("y", col("y") - log_baseline), max_error
    )
    return effects.select(
        expr("if(is_row, 'machine', 'part') AS kind"),
        col("key").alias("entity_key"),
        "n_pairs",
        exp("effect").alias("factor"),
        lit(math.exp(log_baseline)).alias("baseline"),
    )


def cluster_part_codes(standards: DataFrame) -> DataFrame:
    """Cluster part codes that are linked by shared names, directly or transitively.

    The log identifies parts only by name, so codes within a cluster can be confused. Each code is linked to
    the smallest code with the same name, so a name with many codes produces a star graph instead of all pairs.
    """
    normalized = standards.select(
        folded("part_code").alias("part_key"), folded("part_name").alias("name")
    )
    pairs = materialize(block_pushdown(normalized.distinct()).filter("part_key != ''"))
    anchors = (
        pairs.filter("name != ''")
        .groupBy("name")
        .agg(F.min("part_key").alias("anchor"))
    )
    edges = skew_safe_join(pairs, anchors, "name").selectExpr(
        "part_key AS source", "anchor AS target"
    )
    components = connected_components(edges).withColumnRenamed("node", "part_key")

    # Attribute each name to its anchor (smallest code) so that it is counted once per cluster.
    name_counts = pairs.selectExpr(
        "part_key", "int(name != '') AS own", "0 AS anchored"
    ).union(anchors.selectExpr("anchor", "0", "1"))
    codes = block_pushdown(
        name_counts.groupBy("part_key")
        .agg(F.sum("own").alias("own_names"), F.sum("anchored").alias("anchored_names"))
        .join(components, "part_key", "left")
        .withColumn("component", coalesce("component", "part_key"))
    )
    clusters = codes.groupBy("component").agg(
        F.min("part_key").alias("cluster_key"),
        count("*").alias("n_codes"),
        F.sum("anchored_names").alias("n_names"),
    )
    return skew_safe_join(codes, clusters, "component").select(
        "part_key", "cluster_key", "n_codes", "n_names", "own_names"
    )
