"""Fuzzy-match benchmark passages in documents using q-gram filtering and banded alignment.

If a passage of ``m`` characters occurs with at most ``k`` edits, at least ``m + 1 - q * (k + 1)`` of
its q-grams occur unchanged, all within ``k + 1`` neighbouring diagonals (the q-gram lemma; Rasmussen,
Stoye and Myers, "Efficient q-gram filters", 2006). Shared q-grams are counted in a sliding window of ``m``
characters along each such band of diagonals, and only windows that reach this threshold are aligned.
The filter therefore has no false negatives, regardless of where a passage starts within its item.

Before comparison, texts are lowercased and each run of non-alphanumeric characters is collapsed to a
single space. The benchmark is broadcast to avoid shuffling the documents.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from taktline.execution import materialize
from taktline.llm.arrays import (
    changes,
    decode_code_points,
    from_binary_array,
    map_code_points,
    counts_to_offsets,
    counts_to_segment_ids,
    chunk_by_size,
    concat_ranges,
    count_values,
    to_list_array,
    rolling_hash,
)
from taktline.llm.findings import prepare_join_side
from taktline.llm.frames import (
    Columns,
    text_column,
    compute_text_columns,
    get_unique_column_name,
)

_MATCHES_SCHEMA = (
    "matches array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint>>"
)
_HITS_AT_ONCE = 1 << 20
_PASSAGE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a document to a benchmark item.

    A passage is any ``passage_chars`` consecutive characters of an item, or the whole item if it is shorter.
    One matching passage is sufficient. Up to ``error_rate`` edits per character are allowed, capped so that at
    least one q-gram stays intact. Items shorter than ``min_chars`` are insufficient evidence and never match.
    """

    passage_chars: int = 100
    min_chars: int = 20
    error_rate: float = 0.1
    q: int = 8

    def __post_init__(self) -> None:
        if (
            not 1 <= self.q <= self.min_chars <= self.passage_chars <= 10_000
            or not 0 <= self.error_rate < 1
        ):
            raise ValueError(
                "Need 1 <= q <= min_chars <= passage_chars <= 10000 and 0 <= error_rate < 1."
            )

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        return np.minimum(
            np.floor(length * self.error_rate + 1e-9).astype(np.int64),
            length // self.q - 1,
        )

    def surviving_grams(self, length: np.ndarray) -> np.ndarray:
        return length + 1 - self.q * (self.edit_budget(length) + 1)


@dataclass(frozen=True)
class PassageIndex:
    """An inverted q-gram index of benchmark rows, which ``starts`` and ``sizes`` locate in ``characters``.

    The q-grams in hash slot ``s`` are ``grams[slots[s]:slots[s + 1]]``, each encoded as ``row << 32`` minus its offset
    in the row. Adding a text position gives the row and the diagonal. ``lengths`` holds each row's passage length.
    """

    rule: MatchRule
    item_ids: pa.Array
    items: np.ndarray
    characters: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray
    slots: np.ndarray
    grams: np.ndarray


def _normalize_character(character: str) -> int:
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LMN" else " "
    )


def normalize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized characters, the text offsets into them, and each character's position in its source text."""
    data, byte_offsets = from_binary_array(texts)
    code_points, char_starts = decode_code_points(data)
    offsets = np.searchsorted(char_starts, byte_offsets)
    normalized = map_code_points(code_points, _normalize_character, np.uint32)
    is_word_char = normalized != ord(" ")
    follows_word_char = np.append(False, is_word_char)
    follows_word_char[offsets] = False
    kept_indices = np.flatnonzero(is_word_char | follows_word_char[:-1])
    bounds = np.searchsorted(kept_indices, offsets)
    return (
        normalized[kept_indices],
        bounds,
        kept_indices - np.repeat(offsets[:-1], np.diff(bounds)),
    )


def _hash_qgrams_to_slots(characters: np.ndarray, q: int, n_slots: int) -> np.ndarray:
    return (
        rolling_hash(characters, q) * 0x85EBCA6B >> 33 - n_slots.bit_length()
    ).astype(np.intp)


def index_passages(
    item_ids: pa.Array, texts: pa.Array, rule: MatchRule
) -> PassageIndex:
    """Build a q-gram index of benchmark items. Overlapping passages share a single entry per q-gram."""
    characters, bounds, _ = normalize(texts)
    sizes = np.diff(bounds)
    sizes[sizes > 0] -= characters[bounds[1:][sizes > 0] - 1] == ord(" ")
    eligible_rows = np.flatnonzero(sizes >= rule.min_chars)
    starts = bounds[eligible_rows]
    sizes = sizes[eligible_rows]

    n_grams = sizes - rule.q + 1
    n_slots = 1 << min(max(16 * int(n_grams.sum()), 1).bit_length(), 22)
    slots = _hash_qgrams_to_slots(characters, rule.q, n_slots)[
        concat_ranges(starts, n_grams)
    ]
    encoded_ids = item_ids.dictionary_encode(null_encoding="encode")
    return PassageIndex(
        rule,
        item_ids=encoded_ids.dictionary,
        items=encoded_ids.indices.to_numpy()[eligible_rows],
        characters=characters,
        starts=starts,
        sizes=sizes,
        lengths=np.minimum(sizes, rule.passage_chars),
        slots=counts_to_offsets(np.bincount(slots, minlength=n_slots)).astype(np.int32),
        grams=((counts_to_segment_ids(n_grams) << 32) - concat_ranges(0, n_grams))[
            np.argsort(slots)
        ],
    )


def _encode_band_hits(
    hits: np.ndarray, grams: np.ndarray, bands: np.ndarray, width: int
) -> np.ndarray:
    """Encode the hits on each band's first ``width`` diagonals as ``band << 32`` plus their offset in the row."""
    start, stop = np.searchsorted(hits, [bands, bands + width])
    return (counts_to_segment_ids(stop - start) << 32) + (
        -grams[concat_ranges(start, stop - start)] & 0xFFFFFFFF
    )


def _find_candidate_runs(
    bands: np.ndarray, band_hits: np.ndarray, index: PassageIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and passage count of each run of passages that reach the q-gram threshold in a band.

    ``band_hits`` must be sorted in ascending order. The returned starts use the same encoding.
    """
    band = band_hits >> 32
    row = bands[band] >> 32
    lengths = index.lengths[row]
    # Assign each passage to its first hit. It contains n hits if it also covers the hit n - 1 entries later.
    last_hit_idx = np.arange(len(band_hits)) + index.rule.surviving_grams(lengths) - 1
    run_starts = (
        np.append(band_hits, len(bands) << 32).take(last_hit_idx, mode="clip")
        + index.rule.q
        - lengths
    )
    run_starts = np.maximum(
        run_starts, np.maximum(np.append(0, band_hits + 1)[:-1], band << 32)
    )
    counts = (
        np.minimum(band_hits, (band << 32) + index.sizes[row] - lengths)
        + 1
        - run_starts
    )
    return run_starts[counts > 0], counts[counts > 0]


def find_candidate_passages(
    characters: np.ndarray, index: PassageIndex
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of the row, offset in the row and band of every passage that reaches the q-gram threshold.

    A band is identified by its first diagonal, quantized in steps of the maximum band width.
    """
    rule = index.rule
    edit_budgets = rule.edit_budget(index.lengths)
    min_hits = rule.surviving_grams(index.lengths)
    step = int(rule.edit_budget(rule.passage_chars)) + 1
    overlap = rule.passage_chars + step
    slots = _hash_qgrams_to_slots(characters, rule.q, len(index.slots) - 1)
    slot_starts = index.slots.take(slots)
    counts = index.slots[1:].take(slots) - slot_starts
    positions = np.flatnonzero(counts > 0)
    slot_starts = slot_starts[positions]
    counts = counts[positions]
    hit_offsets, start = counts_to_offsets(counts), 0
    while start < len(positions):
        # Consecutive blocks overlap by the length of one occurrence, so every band is counted in full.
        origin = positions[start] - index.sizes.max()
        end = max(
            np.searchsorted(hit_offsets, hit_offsets[start] + _HITS_AT_ONCE),
            start + overlap,
        )
        block = slice(start, end + overlap)
        grams = index.grams[concat_ranges(slot_starts[block], counts[block])]
        hits = grams + np.repeat(positions[block] - origin, counts[block])
        order = np.argsort(hits)
        hits, grams = hits[order], grams[order]
        # A band can start at any hit. It contains n hits if it also covers the hit n - 1 entries later.
        lookahead = int(min_hits.min()) - 1
        candidates = np.flatnonzero(
            hits[lookahead:] - hits[: max(len(hits) - lookahead, 0)] < step
        )
        candidates = candidates[
            candidates + min_hits[hits[candidates] >> 32] <= len(hits)
        ]
        row = hits[candidates] >> 32
        band_starts = hits[
            candidates[
                hits[candidates + min_hits[row] - 1] - hits[candidates]
                <= edit_budgets[row]
            ]
        ]
        bands, _ = count_values(band_starts - (band_starts & 0xFFFFFFFF) % step)
        # Repetitive text hits the same item q-gram on many diagonals. An alignment can only succeed if the
        # distinct q-grams on the diagonals available to it also reach the threshold.
        distinct_hits, _ = count_values(
            _encode_band_hits(hits, grams, bands - step + 1, 3 * step - 2)
        )
        bands = bands[
            np.unique(_find_candidate_runs(bands, distinct_hits, index)[0] >> 32)
        ]
        run_starts, n_passages = _find_candidate_runs(
            bands, np.sort(_encode_band_hits(hits, grams, bands, 2 * step - 1)), index
        )
        for chunk in chunk_by_size(n_passages, _PASSAGE_BATCH_SIZE):
            passages = concat_ranges(run_starts[chunk], n_passages[chunk])
            band = bands[passages >> 32]
            yield band >> 32, passages & 0xFFFFFFFF, (band & 0xFFFFFFFF) + origin
        start = end


def compute_banded_edit_distances(
    passages: np.ndarray, lengths: np.ndarray, regions: np.ndarray
) -> np.ndarray:
    """Return the minimum edit distance from each passage to a substring of its region, per ending diagonal.

    Character ``i`` of a passage can only align with characters ``i`` to ``i + width - 1`` of its
    region, which is ``width - 1`` characters longer than the rows of ``passages``.
    """
    width = regions.shape[1] - passages.shape[1] + 1
    passages = passages.T.copy()
    regions = regions.T.copy()
    costs, distances = np.zeros(
        (2, width, len(lengths)), np.min_scalar_type(len(regions))
    )
    # Any insertion run length is a sum of powers of two, and one pass per power is much faster than a running minimum.
    run_lengths = [1 << bit for bit in range((width - 1).bit_length())]
    distinct_lengths = set(lengths.tolist())
    for pos in range(max(distinct_lengths, default=0)):
        deletion_costs = costs[1:] + 1
        costs += (regions[pos : pos + width] != passages[pos]).view(np.uint8)
        np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
        for run_length in run_lengths:
            np.minimum(
                costs[run_length:],
                costs[:-run_length] + run_length,
                out=costs[run_length:],
            )
        if pos + 1 in distinct_lengths:
            np.copyto(distances, costs, where=lengths == pos + 1)
    return distances.T


def _find_occurrences(
    characters: np.ndarray, bounds: np.ndarray, index: PassageIndex
) -> Iterator[np.ndarray]:
    """Yield arrays with one column per verified occurrence: text, item, edit count, first and last position."""
    rule = index.rule
    max_edits = int(rule.edit_budget(rule.passage_chars))
    region_length = rule.passage_chars + 3 * max_edits
    for row, offset, diagonal in find_candidate_passages(characters, index):
        region_start = diagonal + offset - max_edits
        # A region can span several texts. Align against each text separately, with the others masked out.
        region_bounds = np.clip(
            [region_start, region_start + region_length], 0, len(characters) - 1
        )
        first_text, last_text = np.searchsorted(bounds, region_bounds, "right") - 1
        n_texts = last_text - first_text + 1
        text_idx, (row, offset, region_start) = concat_ranges(
            first_text, n_texts
        ), np.repeat([row, offset, region_start], n_texts, axis=1)
        positions = region_start[:, None] + np.arange(region_length)
        in_text = (positions >= bounds[text_idx, None]) & (
            positions < bounds[text_idx + 1, None]
        )
        lengths = index.lengths[row]
        passage_starts = index.starts[row] + offset
        passages = index.characters.take(
            passage_starts[:, None] + np.arange(rule.passage_chars), mode="clip"
        )
        costs = compute_banded_edit_distances(
            passages, lengths, characters.take(positions, mode="clip") * in_text
        )
        edits = costs.min(axis=1)
        start = region_start + costs.argmin(axis=1)
        span = np.clip(
            [start, start + lengths - 1], bounds[text_idx], bounds[text_idx + 1] - 1
        )
        yield np.stack([text_idx, index.items[row], edits, *span])[
            :, edits <= rule.edit_budget(lengths)
        ]


def _aggregate_by_item(found: np.ndarray) -> np.ndarray:
    """Aggregate occurrences by text and item, keeping the minimum edit count and the overall span."""
    found = found[:, np.lexsort(found[1::-1])]
    group_starts = np.flatnonzero(changes(found[0]) | changes(found[1]))
    return np.vstack(
        [
            np.minimum.reduceat(found[:4], group_starts, axis=1),
            np.maximum.reduceat(found[4], group_starts),
        ]
    )


def find_matches(texts: pa.Array, index: PassageIndex) -> Columns:
    """Compute the ``matches`` column for a batch of texts."""
    characters, bounds, source_positions = normalize(texts)
    occurrences = (
        map(_aggregate_by_item, _find_occurrences(characters, bounds, index))
        if len(index.lengths)
        else ()
    )
    text_idx, item_idx, edits, first, last = _aggregate_by_item(
        np.hstack([np.zeros((5, 0), np.int64), *occurrences])
    )
    fields = {
        "item_id": index.item_ids.take(item_idx),
        "start": source_positions[first],
        "end": source_positions[last] + 1,
        "edits": edits,
    }
    return {
        "matches": to_list_array(
            pa.record_batch(fields).to_struct_array(),
            np.bincount(text_idx, minlength=len(texts)),
        )
    }


def _match_shard(items: DataFrame, rule: MatchRule) -> Column:
    table = items.toArrow()
    index = index_passages(
        table["item_id"].combine_chunks(), table["text"].combine_chunks(), rule
    )
    return compute_text_columns(
        lambda texts: find_matches(texts, index), _MATCHES_SCHEMA
    )["matches"]


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    shard_chars: int = 1_000_000,
    column: str = "matches",
) -> DataFrame:
    """Add ``matches``: the ``benchmark`` items (``item_id``, ``text``) found in each text, sorted by ``item_id``.

    Each match has the ``item_id``, the minimum ``edits`` over its passages, and ``start`` and ``end`` code point
    offsets spanning its first to last matched passage, accurate to within their edit counts. Benchmark rows that
    share an id, including null, form one item. Null or empty texts and an empty benchmark produce no matches.

    The benchmark size is computed first, and it is indexed in shards of about ``shard_chars`` characters so that
    only one shard is broadcast at a time. Each shard requires one pass over the documents.
    """
    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"), text_column()
    )
    # Drop items too short to match, which would add rows to a shard without adding to its measured size.
    items = items.filter(F.length("text") >= rule.min_chars).distinct()
    n_shards = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / shard_chars
    )
    if n_shards == 1:
        return docs.withColumn(column, sort_array(_match_shard(items, rule)))

    digest = sha2(text_column(), 256)
    all_matches = None
    for shard in range(n_shards):
        matches = _match_shard(
            items.filter(pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard),
            rule,
        )
        shard_matches = materialize(
            docs.select(digest.alias("digest"), inline(matches))
        )
        all_matches = (
            shard_matches if all_matches is None else all_matches.union(shard_matches)
        )
    match = struct(
        "item_id",
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
    )
    join_key = get_unique_column_name(docs, f"{column}_digest")
    matches_col = get_unique_column_name(docs, f"{column}_found")
    by_digest = (
        all_matches.groupBy("digest", "item_id")
        .agg(match.alias("match"))
        .groupBy(col("digest").alias(join_key))
    )
    by_digest = prepare_join_side(
        by_digest.agg(sort_array(collect_list("match")).alias(matches_col)),
        size(matches_col) + 2,
    )
    joined = docs.join(by_digest, digest == col(join_key), "left")
    return joined.withColumn(column, coalesce(matches_col, array())).drop(
        join_key, matches_col
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows that match any ``benchmark`` item, leaving the remaining rows unchanged."""
    column = get_unique_column_name(docs, "matches")
    return (
        with_benchmark_matches(docs, benchmark, rule, column=column)
        .filter(size(column) == 0)
        .drop(column)
    )
