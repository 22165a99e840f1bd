"""An exact set-similarity self-join using recursive Voronoi partitioning.

A region too large for one task is split around pivots across all executors, one level at a time.
A region that fits is split further within its task (Silva and Reed, "Exploiting MapReduce-based
similarity joins", 2012). See :mod:`taktline.llm.metric_space` for the partitioning geometry.

Pivots cannot split a large, dense cluster of near-duplicates. In that case, the sets close to its center form
a *core* that is linked by the triangle inequality without pairwise comparisons, and the remaining sets are
compared in tiles of bounded size. Pairs are never shuffled: each task returns one row per set.
"""

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number, xxhash64

from taktline.execution import skew_safe_join, materialize, get_shuffle_partitions
from taktline.llm.findings import prepare_join_side
from taktline.llm.metric_space import (
    MAX_LEVELS,
    MAX_REMAINING_PAIR_RATIO,
    EPSILON,
    PER_SET_OVERHEAD,
    JoinSettings,
    choose_pivots,
    compute_consensus_set,
    compute_jaccard_distances,
    iter_leaf_regions,
    place,
    build_region,
    summarize_links,
)

_MEMBER_COLUMNS = ("region", "id", "weight", "windows", "elements")
_SUMMARY_SCHEMA = "id bigint, root bigint, n_links bigint"


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` with a fixed partition count, since AQE coalesces by byte size, a poor proxy for cost here."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _num_slices_sql(settings: JoinSettings, condition: str = "true") -> str:
    """Return a SQL aggregate for the number of tasks needed by a region's sets that match ``condition``."""
    return f"ceil(sum(if({condition}, size(elements) + {PER_SET_OVERHEAD}, 0)) / {settings.task_load})"


def _join_small_regions(
    members: DataFrame, level: int, settings: JoinSettings
) -> DataFrame:
    def join_region(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        return summarize_links(
            table,
            (
                (leaf, leaf)
                for leaf in iter_leaf_regions(build_region(table), level, settings)
            ),
            settings,
        )

    return _repartition_and_group(members, "region").applyInArrow(
        join_region, _SUMMARY_SCHEMA
    )


def _assign_cells(
    members: DataFrame, level: int, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Assign each set in the large regions to its cells and flag whether it is in its region's ``core``.

    Sets within half the radius of a common point are all linked to each other. If links are not counted, they only
    need to link to the central pivot. Window copies are excluded from the core, as their links are counted elsewhere.
    """
    sample_rank = row_number().over(
        Window.partitionBy("region").orderBy(xxhash64("id", lit(level)), "id")
    )
    candidates = members.withColumn("drawn", sample_rank).filter(
        col("drawn") <= settings.pivots
    )
    candidates = candidates.selectExpr(
        *_MEMBER_COLUMNS, "drawn", "explode(sequence(0L, n_slices - 1)) AS slice"
    )
    sliced = members.selectExpr(
        *_MEMBER_COLUMNS, "0 AS drawn", "pmod(xxhash64(id), n_slices) AS slice"
    )

    def assign_slice(table: pa.Table) -> pa.Table:
        table = table.sort_by("drawn")
        sets = build_region(table)
        sample = build_region(table.filter(pc.field("drawn") > 0))
        pivots = choose_pivots(sample)
        member_idx, cell_idx, in_window = place(
            compute_jaccard_distances(sets, pivots), settings.radius
        )
        center = (
            compute_consensus_set(sample, pivots[:1]) if count_links else pivots[:1]
        )
        in_core = (
            compute_jaccard_distances(sets, center)[member_idx, 0]
            < settings.radius / (2 if count_links else 1) - EPSILON
        )
        passthrough_columns = {
            name: table[name].take(member_idx) for name in ("region", "id", "drawn")
        }
        return pa.table(
            passthrough_columns
            | {
                "cell": cell_idx,
                "in_window": in_window,
                "core": in_core & (sets.windows[member_idx] == 0),
            }
        )

    schema = "region bigint, id bigint, drawn int, cell bigint, in_window bigint, core boolean"
    return (
        _repartition_and_group(sliced.union(candidates), "region", "slice")
        .applyInArrow(assign_slice, schema)
        .filter("drawn = 0")
    )


def _join_dense_regions(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Self-join regions that do not benefit from splitting. ``core`` marks sets already known to be connected."""
    region_stats = members.groupBy("region").agg(
        expr(_num_slices_sql(settings, "NOT core")).alias("n_loose"),
        expr(_num_slices_sql(settings, "core")).alias("n_core"),
        expr("min(id) FILTER (WHERE core)").alias("root"),
        expr("sum(weight) FILTER (WHERE core)").alias("core_weight"),
    )
    members = members.join(prepare_join_side(region_stats), "region")
    core_links = members.filter("core").selectExpr(
        "id", "root", "core_weight - weight AS n_links"
    )

    # Non-core slices are numbered first and paired with every slice. Core slices are paired only with non-core ones.
    tiled = members.selectExpr(
        *_MEMBER_COLUMNS,
        "if(core, n_loose + pmod(xxhash64(id), n_core), pmod(xxhash64(id), n_loose)) AS slice",
        "explode(sequence(-1L, n_loose + if(core, 0, n_core) - 1)) AS partner",
    ).filter("partner >= 0")
    tiled = tiled.selectExpr(
        *_MEMBER_COLUMNS,
        "slice",
        "least(slice, partner) AS low",
        "greatest(slice, partner) AS high",
    )

    def join_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        tile = build_region(table)
        is_left = table["slice"].to_numpy() == table["low"].to_numpy()
        sides = tile.take(np.flatnonzero(is_left)), tile.take(np.flatnonzero(~is_left))
        return summarize_links(
            table,
            [(tile, tile) if table["low"][0] == table["high"][0] else sides],
            settings,
        )

    return core_links.union(
        _repartition_and_group(tiled, "region", "low", "high").applyInArrow(
            join_tile, _SUMMARY_SCHEMA
        )
    )


def _iter_link_summaries(
    members: DataFrame, settings: JoinSettings, count_links: bool
) -> Iterator[DataFrame]:
    for level in itertools.count():
        region_sizes = members.groupBy("region").agg(
            count("*").alias("n_sets"),
            expr(_num_slices_sql(settings)).alias("n_slices"),
        )
        large_regions = prepare_join_side(
            region_sizes.filter("n_slices > 1 AND n_sets > 2")
        )
        if large_regions.isEmpty():
            yield _join_small_regions(members, level, settings)
            return
        yield _join_small_regions(
            members.join(large_regions, "region", "left_anti"), level, settings
        )

        members = members.join(large_regions, "region")
        assignments = materialize(_assign_cells(members, level, settings, count_links))
        cell_sizes = assignments.groupBy("region", "cell").count().groupBy("region")
        split_stats = cell_sizes.agg(
            F.sum("count").alias("n_placed"), F.sum(F.pow("count", 2)).alias("n_pairs")
        )
        should_split = expr(
            f"n_placed <= 2 * n_sets AND n_pairs <= {MAX_REMAINING_PAIR_RATIO} * pow(n_sets, 2) AND {level < MAX_LEVELS}"
        )
        assignments = (
            skew_safe_join(assignments, split_stats, "region")
            .join(large_regions, "region")
            .filter(should_split | (col("in_window") == 0))
        )
        assignments = assignments.select(
            "region", "id", "cell", "in_window", "core", should_split.alias("split")
        )
        members = materialize(
            members.select(*_MEMBER_COLUMNS).join(assignments, ["region", "id"])
        )

        if not (dense_members := members.filter("NOT split")).isEmpty():
            yield _join_dense_regions(dense_members, settings)
        members = members.filter("split").withColumns(
            {
                "region": xxhash64("region", "cell"),
                "windows": expr(f"windows | shiftleft(in_window, {level})"),
            }
        )
        members = members.select(*_MEMBER_COLUMNS)
        if members.isEmpty():
            return


def metric_join(
    sets: DataFrame, settings: JoinSettings = JoinSettings(), count_links: bool = True
) -> DataFrame:
    """Find all links (pairs that meet the similarity threshold) among ``sets``.

    Each input row needs a unique ``id``, a ``weight``, a non-empty array of distinct ``elements`` and an initial
    ``region``. Only sets in the same region are compared. The result has a few rows per linked set, with its ``id``,
    a ``root`` it is connected to, and ``n_links``. The id-to-root edges have the same connected components as the
    links, and the ``n_links`` values of an id sum to the total weight of its neighbors.

    If ``count_links`` is false, ``n_links`` is omitted and dense clusters of near-duplicates need fewer comparisons.
    """
    members = sets.withColumn("windows", lit(0).cast("long")).select(*_MEMBER_COLUMNS)
    summaries = reduce(
        DataFrame.union, _iter_link_summaries(members, settings, count_links)
    )
    return materialize(summaries if count_links else summaries.drop("n_links"))
