"""Pivot-based partitioning and in-memory joins for sets under the Jaccard distance.

Each set's primary cell is that of its nearest pivot. If two linked sets have different primary cells, the triangle
inequality implies that each is at most ``2 * radius`` farther from the other's pivot than from its own. A set is
therefore also replicated into the *window* of every lower-numbered pivot within that margin, so each link is
contained in exactly one region, with at most one endpoint in the window.

Sets far from all pivots would be replicated into every window. They are assigned to a final virtual pivot at
distance 0.5 from every set. Since no distance exceeds 1, the triangle inequality still holds for this pivot.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa

from taktline.algorithms.components import update_component_roots
from taktline.llm.arrays import (
    from_list_array,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    chunk_by_size,
    concat_ranges,
    count_values,
    to_list_array,
)

# Fixed cost per set on top of its element count, so that a load limit also limits the number of sets.
PER_SET_OVERHEAD = 256
# A split is accepted if it leaves at most this fraction of the pairs and at most doubles the row count.
MAX_REMAINING_PAIR_RATIO = 0.9
# Each split level uses one bit of ``windows``.
MAX_LEVELS = 48
# Tolerance for distance bounds, applied in the direction that can add work but cannot change the result.
EPSILON = 1e-9

_OUTER_DISTANCE = 0.5
_BLOCK_LOAD = 1 << 18


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold and tuning parameters for the join.

    Two sets are linked if ``100 * intersection >= min_percent * union``. The other settings only affect performance.
    A region is split around at most ``pivots`` pivots until it has at most ``leaf_size`` sets. One task handles a
    region with a load of up to ``task_load``, counted as 1 per element plus ``PER_SET_OVERHEAD`` per set.
    """

    min_percent: int = 80
    pivots: int = 32
    leaf_size: int = 8
    task_load: int = 1 << 21

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or min(self.pivots, self.leaf_size, self.task_load) < 1
        ):
            raise ValueError(
                "min_percent must be from 1 to 100, and the other settings positive."
            )

    @property
    def radius(self) -> float:
        return 1 - self.min_percent / 100


@dataclass(frozen=True)
class Region:
    """Sets and their row indices in the task input. Bit ``n`` of ``windows`` marks a window copy at level ``n``."""

    rows: np.ndarray
    windows: np.ndarray
    elements: pa.ListArray

    def __len__(self) -> int:
        return len(self.rows)

    def take(self, members: np.ndarray) -> Self:
        return type(self)(
            self.rows[members], self.windows[members], self.elements.take(members)
        )

    def blocks(self) -> list[Self]:
        loads = self.elements.value_lengths().to_numpy() + PER_SET_OVERHEAD
        return [
            type(self)(self.rows[chunk], self.windows[chunk], self.elements[chunk])
            for chunk in chunk_by_size(loads, _BLOCK_LOAD)
        ]


def compute_overlap_sizes(
    left: pa.ListArray, right: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for every pair of a left set and a right set.

    Elements shared by many pairs are counted with a matrix product, and the rest with an inverted index.
    """
    (left_values, left_sizes), (right_values, right_sizes) = from_list_array(
        left
    ), from_list_array(right)
    encoded = pa.array(np.concatenate([left_values, right_values])).dictionary_encode()
    left_codes, right_codes = np.split(encoded.indices.to_numpy(), [len(left_values)])
    left_set_ids = counts_to_segment_ids(left_sizes)
    right_set_ids = counts_to_segment_ids(right_sizes)
    n_pairs = len(left) * len(right)
    right_counts = np.bincount(right_codes, minlength=len(encoded.dictionary))
    is_frequent = np.bincount(
        left_codes, minlength=len(right_counts)
    ) * right_counts > max(n_pairs // 512, 4)

    intersection = np.zeros((len(left), len(right)), np.int64)
    postings = right_set_ids[np.argsort(right_codes)]
    posting_offsets = counts_to_offsets(right_counts)
    match_counts = (right_counts * ~is_frequent)[left_codes]
    for chunk in chunk_by_size(match_counts, 1 << 21):
        pair_ids = np.repeat(left_set_ids[chunk] * len(right), match_counts[chunk])
        pair_ids += postings[
            concat_ranges(posting_offsets[left_codes[chunk]], match_counts[chunk])
        ]
        intersection += np.bincount(pair_ids, minlength=n_pairs).reshape(
            intersection.shape
        )

    def build_incidence_matrix(
        set_ids: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        matrix = np.zeros(shape, np.float32)
        in_bounds = (columns >= 0) & (columns < shape[1])
        matrix[set_ids[in_bounds], columns[in_bounds]] = 1
        return matrix

    code_to_column = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
    n_columns = int(is_frequent.sum())
    for start in range(0, n_columns, step := (1 << 22) // (len(left) + len(right))):
        width = min(step, n_columns - start)
        left_matrix = build_incidence_matrix(
            left_set_ids, code_to_column[left_codes] - start, (len(left), width)
        )
        right_matrix = build_incidence_matrix(
            right_set_ids, code_to_column[right_codes] - start, (len(right), width)
        )
        intersection += (left_matrix @ right_matrix.T).astype(np.int64)
    return intersection, left_sizes[:, None] + right_sizes - intersection


def compute_jaccard_distances(region: Region, pivots: pa.ListArray) -> np.ndarray:
    """Return the Jaccard distance from each set to each pivot."""
    return np.vstack(
        [
            1 - np.divide(*compute_overlap_sizes(block.elements, pivots))
            for block in region.blocks()
        ]
    )


def choose_pivots(candidates: Region) -> pa.ListArray:
    """Greedily select pivots, most central first, skipping candidates within ``_OUTER_DISTANCE`` of a selected one."""
    distances = compute_jaccard_distances(candidates, candidates.elements)
    selected = []
    for candidate in np.argsort(distances.sum(axis=1), kind="stable"):
        if (distances[candidate, selected] > _OUTER_DISTANCE).all():
            selected.append(candidate)
    return candidates.elements.take(selected)


def compute_consensus_set(candidates: Region, pivot: pa.ListArray) -> pa.ListArray:
    """Return the elements found in a majority of the candidates near ``pivot``, or the pivot if there are none.

    For a cluster of near-duplicates this recovers the original, which is half as far from each as they are from each other.
    """
    neighbors = candidates.elements.filter(
        compute_jaccard_distances(candidates, pivot)[:, 0] <= _OUTER_DISTANCE
    )
    elements, counts = count_values(from_list_array(neighbors)[0])
    majority = elements[2 * counts > len(neighbors)]
    return (
        to_list_array(majority, np.array([len(majority)])) if len(majority) else pivot
    )


def place(
    pivot_distances: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign sets to cells. Return the set index, cell index and window flag (1 for a window copy) per assignment."""
    cell_distances = np.column_stack(
        [pivot_distances, np.full(len(pivot_distances), _OUTER_DISTANCE)]
    )
    primary_cell = cell_distances.argmin(axis=1)
    max_distance = (
        np.minimum(cell_distances.min(axis=1) + 2 * radius, _OUTER_DISTANCE + radius)
        + EPSILON
    )
    member_idx, cell_idx = np.nonzero(
        (cell_distances <= max_distance[:, None])
        & (np.arange(cell_distances.shape[1]) <= primary_cell[:, None])
    )
    return member_idx, cell_idx, (cell_idx != primary_cell[member_idx]).astype(np.int64)


def iter_leaf_regions(
    region: Region, level: int, settings: JoinSettings
) -> Iterator[Region]:
    """Recursively split a region and yield subregions that are small enough or do not benefit from splitting."""
    if len(region) > settings.leaf_size and level < MAX_LEVELS:
        sample_idx = np.argsort(mix64((region.rows + (level << 32)).view(np.uint64)))[
            : settings.pivots
        ]
        member_idx, cell_idx, in_window = place(
            compute_jaccard_distances(region, choose_pivots(region.take(sample_idx))),
            settings.radius,
        )
        cell_sizes = np.bincount(cell_idx)
        if (
            cell_sizes.sum() <= 2 * len(region)
            and (cell_sizes**2).sum() <= MAX_REMAINING_PAIR_RATIO * len(region) ** 2
        ):
            for cell in np.flatnonzero(cell_sizes > 1):
                subregion = region.take(member_idx[cell_idx == cell])
                subregion = replace(
                    subregion,
                    windows=subregion.windows | in_window[cell_idx == cell] << level,
                )
                yield from iter_leaf_regions(subregion, level + 1, settings)
            return
    yield region


def iter_link_blocks(
    left: Region, right: Region
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of left rows, right rows and their similarities as integer percentages.

    Pairs that are counted elsewhere get a similarity of 0. If ``left is right``, each pair appears only once.
    """
    right_blocks = right.blocks()
    for block_idx, left_block in enumerate(
        right_blocks if left is right else left.blocks()
    ):
        for right_block in right_blocks[block_idx if left is right else 0 :]:
            pair_mask = (left_block.windows[:, None] & right_block.windows) == 0
            if left_block is right_block:
                pair_mask = np.triu(pair_mask, 1)
            if pair_mask.any():
                intersection, union = compute_overlap_sizes(
                    left_block.elements, right_block.elements
                )
                yield left_block.rows, right_block.rows, 100 * intersection * pair_mask // union


def summarize_links(
    members: pa.Table, pairs: Iterable[tuple[Region, Region]], settings: JoinSettings
) -> pa.Table:
    """Join pairs of regions and return one row per linked member, regardless of the number of links.

    ``root`` is a member of the same connected component, and ``n_links`` is the total ``weight`` of its neighbors.
    """
    ids = members["id"].to_numpy()
    weights = members["weight"].to_numpy()
    roots = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    for pair in pairs:
        for left_rows, right_rows, similarity in iter_link_blocks(*pair):
            is_linked = similarity >= settings.min_percent
            n_links[left_rows] += is_linked @ weights[right_rows]
            n_links[right_rows] += weights[left_rows] @ is_linked
            source, target = np.nonzero(
                is_linked & (roots[left_rows, None] != roots[right_rows])
            )
            roots = update_component_roots(roots, left_rows[source], right_rows[target])
    return pa.table({"id": ids, "root": ids[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def build_region(members: pa.Table) -> Region:
    """Build a single region from all rows of a task's input."""
    return Region(
        np.arange(len(members)),
        members["windows"].to_numpy(),
        members["elements"].combine_chunks(),
    )
