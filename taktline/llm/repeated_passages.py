"""Remove passages that already occur in an earlier document, using suffix automata built over reference shards.

Text is streamed through the automaton of a shard of earlier text. The matching statistics give the maximal
spans of words that also occur in the shard in a document with a smaller id, and the long ones are removed.

Matching every document against every shard would be quadratic in the corpus size. Instead, documents are split
into overlapping chunks ("pieces" in column and setting names), and fingerprints determine which chunks are
candidates, which serve as references, and which shards each chunk must probe. Fingerprints are only used for
routing; the automata determine what is removed.

The automata of the most frequently probed shards are broadcast, so that a passage repeated in a third of the
corpus does not cause task skew. The number of broadcast shards is capped; the rest are co-located with their
probe chunks by a shuffle. Words and windows are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    collect_set,
    desc,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from taktline.execution import skew_safe_join, materialize, get_shuffle_partitions
from taktline.llm.arrays import (
    changes,
    from_list_array,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    chunk_by_size,
    concat_ranges,
    count_values,
    to_binary_array,
    to_list_array,
    rolling_hash,
    rolling_min,
)
from taktline.llm.findings import DocumentSideTable, prepare_join_side
from taktline.llm.frames import (
    Columns,
    flat_map_texts,
    select_texts_with_id,
    text_column,
    compute_text_columns,
    get_unique_column_name,
)
from taktline.llm.suffix_automaton import AUTOMATON_SCHEMA, SuffixAutomaton
from taktline.llm.words import split_words

_SPANS_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, end bigint"
_CLEANED_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class RepeatSettings:
    """Passage deduplication settings. ``min_words`` is the minimum match length; the rest only affect performance.

    A chunk holds ``piece_windows`` windows of that length, and a shard holds about ``shard_pieces`` chunks. Its
    automaton takes roughly 50 bytes per word. At most ``broadcast_shards`` automata are broadcast, 40 MB by
    default. Every other shard's automaton is built once per ``visitors_per_task`` chunks that probe it.
    """

    min_words: int = 50
    piece_windows: int = 150
    shard_pieces: int = 512
    broadcast_shards: int = 8
    visitors_per_task: int = 8192

    def __post_init__(self) -> None:
        if (
            min(
                self.min_words,
                self.piece_windows,
                self.shard_pieces,
                self.visitors_per_task,
            )
            < 1
        ):
            raise ValueError("All settings but broadcast_shards must be positive.")


def _find_window_starts(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and start position of every window that fits within a single sequence."""
    n_windows = np.maximum(np.diff(offsets) - width + 1, 0)
    return counts_to_segment_ids(n_windows), concat_ranges(offsets[:-1], n_windows)


def _merge_spans(
    group_ids: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per group. Spans must be sorted, with positions global across groups."""
    is_new_span = changes(group_ids)
    is_new_span[1:] |= start[1:] > np.maximum.accumulate(end)[:-1]
    return (
        group_ids[is_new_span],
        start[is_new_span],
        np.maximum.reduceat(end, np.flatnonzero(is_new_span)),
    )


def _find_candidate_chunks(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return each document's chunk indices (``pieces``) that may share a window with another document.

    A window's fingerprint (``anchor``) is the minimum hash of its n-grams. Equal windows have equal fingerprints and
    adjacent windows usually share one, so a few fingerprints cover all windows (Schleimer et al., "Winnowing", 2003).
    """
    ngram_size = -(-settings.min_words // 3)

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        text_idx, start = _find_window_starts(words.bounds, settings.min_words)
        min_hashes = rolling_min(
            mix64(rolling_hash(words.hashes(), ngram_size)),
            settings.min_words - ngram_size + 1,
        )[start]
        chunk_idx = (start - words.bounds[text_idx]) // settings.piece_windows
        run_starts = np.flatnonzero(
            changes(min_hashes) | changes(chunk_idx) | changes(text_idx)
        )
        return {
            "anchor": min_hashes[run_starts].view(np.int64),
            "doc_id": batch["doc_id"].take(text_idx[run_starts]),
            "piece": chunk_idx[run_starts],
        }

    fingerprints = materialize(
        flat_map_texts(
            texts, compute_fingerprints, "anchor bigint, doc_id bigint, piece bigint"
        )
    )
    shared_fingerprints = (
        fingerprints.groupBy("anchor")
        .agg((F.min("doc_id") < F.max("doc_id")).alias("shared"))
        .filter("shared")
    )
    return (
        skew_safe_join(fingerprints, shared_fingerprints, "anchor")
        .groupBy("doc_id")
        .agg(collect_set("piece").alias("pieces"))
    )


def _build_hashed_chunks(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return the candidate chunks with their hashed ``words`` and a unique ``piece_id``."""

    def extract_chunks(batch: pa.RecordBatch) -> Columns:
        words, (chunk_idx, n_chunks) = split_words(batch["text"]), from_list_array(
            batch["pieces"]
        )
        text_idx = counts_to_segment_ids(n_chunks)
        start = chunk_idx * settings.piece_windows
        sizes = np.clip(
            words.counts[text_idx] - start,
            0,
            settings.piece_windows + settings.min_words - 1,
        )
        hashes = to_list_array(
            words.hashes().view(np.int64)[
                concat_ranges(words.bounds[text_idx] + start, sizes)
            ],
            sizes,
        )
        return {
            name: batch[name].take(text_idx) for name in ("doc_id", "text_hash")
        } | {"start": start, "words": hashes}

    candidate_docs = DocumentSideTable(
        _find_candidate_chunks(texts, settings), entries=size("pieces") + 1
    ).meet(texts)
    schema = "doc_id bigint, text_hash bigint, start bigint, words array<bigint>"
    chunks = flat_map_texts(
        candidate_docs.withColumn("text_hash", xxhash64("text")), extract_chunks, schema
    )
    return materialize(chunks.withColumn("piece_id", monotonically_increasing_id()))


def _route_batch(chunks: pa.RecordBatch, min_words: int) -> Iterator[pa.RecordBatch]:
    """Route duplicate windows within a batch locally, and emit the remaining occurrences with a null ``source``.

    The remaining occurrences are the chunks of each window's earliest document in the batch. They still need a
    route if another batch has the window in an earlier document.
    """
    chunks = chunks.sort_by("doc_id")
    (words, counts), chunk_ids, doc_ids = (
        from_list_array(chunks["words"]),
        chunks["piece_id"],
        chunks["doc_id"].to_numpy(),
    )
    chunk_idx, start = _find_window_starts(counts_to_offsets(counts), min_words)
    windows = pa.array(
        rolling_hash(words.view(np.uint64), min_words)[start].view(np.int64)
    ).dictionary_encode()
    window_codes = windows.indices.to_numpy()
    # Dictionary codes are assigned in order of first appearance.
    first_chunk_idx = chunk_idx[changes(np.maximum.accumulate(window_codes))][
        window_codes
    ]
    is_routed = doc_ids[chunk_idx] > doc_ids[first_chunk_idx]
    pairs, _ = count_values((chunk_idx * len(chunks) + first_chunk_idx)[is_routed])
    routed_idx, source_idx = np.divmod(pairs, len(chunks))
    pairs, _ = count_values(
        (window_codes.astype(np.int64) * len(chunks) + chunk_idx)[~is_routed]
    )
    unrouted_codes, unrouted_idx = np.divmod(pairs, len(chunks))
    for rows, key, source in (
        (
            unrouted_idx,
            windows.dictionary.take(unrouted_codes),
            pa.nulls(len(unrouted_idx), pa.int64()),
        ),
        (routed_idx, chunk_ids.take(routed_idx), chunk_ids.take(source_idx)),
    ):
        id_columns = {"piece_id": chunk_ids.take(rows), "doc_id": doc_ids[rows]}
        yield pa.record_batch({"key": key, **id_columns, "source": source})


def _build_routes(chunks: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Map each ``piece_id`` to a ``source`` chunk in an earlier document for every window it shares with one.

    Within a batch, only one document's chunks add a given window to the shuffle, however many documents contain it.
    """

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_by_size(
                batch["words"].value_lengths().to_numpy(), 1 << 18
            ):
                yield from _route_batch(batch[row_slice], settings.min_words)

    schema = "key bigint, piece_id bigint, doc_id bigint, source bigint"
    occurrences = chunks.select("piece_id", "doc_id", "words").mapInArrow(
        route_partition, schema
    )
    over_clause = "OVER (PARTITION BY key ORDER BY doc_id ROWS UNBOUNDED PRECEDING)"
    source_expr = f"coalesce(source, if(doc_id > first(doc_id) {over_clause}, first(piece_id) {over_clause}, NULL)) AS source"
    return occurrences.selectExpr("piece_id", source_expr).dropna().distinct()


def _find_maximal_spans(
    automaton: SuffixAutomaton, probes: pa.Table, min_words: int
) -> pa.Table:
    """Return the maximal spans of the probe chunks covered by automaton matches of at least ``min_words`` words."""
    words, counts = from_list_array(probes["words"])
    lengths = automaton.matching_statistics(words, counts, probes["doc_id"].to_numpy())
    match_ends = np.flatnonzero(lengths >= min_words)
    chunk_idx, start, end = _merge_spans(
        counts_to_segment_ids(counts)[match_ends],
        match_ends + 1 - lengths[match_ends],
        match_ends + 1,
    )
    shift = (probes["start"].to_numpy() - counts_to_offsets(counts)[:-1])[chunk_idx]
    spans = {
        name: probes[name].to_numpy()[chunk_idx] for name in ("doc_id", "text_hash")
    }
    return pa.table(spans | {"start": start + shift, "end": end + shift})


def _match_broadcast(
    references: DataFrame, probes: DataFrame, min_words: int
) -> DataFrame:
    """Build the shards' automata on the executors, broadcast them, and match the probe chunks without a shuffle."""
    spark = references.sparkSession

    def build_automaton(shard: pa.Table) -> pa.Table:
        return pa.table(
            {"shard": shard["shard"][:1]} | SuffixAutomaton.build(shard).to_row()
        )

    shards = references.repartition(get_shuffle_partitions(spark), "shard").groupBy(
        "shard"
    )
    automata = spark.sparkContext.broadcast(
        shards.applyInArrow(
            build_automaton, f"shard bigint, {AUTOMATON_SCHEMA}"
        ).toArrow()
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["shard"].unique():
                automaton = SuffixAutomaton.from_row(
                    automata.value, automata.value["shard"].index(shard).as_py()
                )
                shard_probes = pa.table(batch.filter(pc.equal(batch["shard"], shard)))
                yield from _find_maximal_spans(
                    automaton, shard_probes, min_words
                ).to_batches()

    return probes.mapInArrow(match_partition, _SPANS_SCHEMA)


def _match_shuffled(
    references: DataFrame, probes: DataFrame, min_words: int
) -> DataFrame:
    """Salt each shard's probe chunks across ``n_tasks`` groups, replicate the shard to each, and match by cogroup."""

    def match_group(shard: pa.Table, shard_probes: pa.Table) -> pa.Table:
        return _find_maximal_spans(
            SuffixAutomaton.build(shard), shard_probes, min_words
        )

    references = references.selectExpr(
        "shard", "explode(sequence(0L, n_tasks - 1)) AS task", "doc_id", "words"
    )
    probes = probes.selectExpr("*", "pmod(xxhash64(piece_id, shard), n_tasks) AS task")
    # Both sides derive from the same DataFrame, so re-alias their columns to keep the cogroup unambiguous.
    sides = (side.toDF(*side.columns) for side in (references, probes))
    n_partitions = get_shuffle_partitions(references.sparkSession)
    reference_groups, probe_groups = (
        side.repartition(n_partitions, "shard", "task").groupBy("shard", "task")
        for side in sides
    )
    return reference_groups.cogroup(probe_groups).applyInArrow(
        match_group, _SPANS_SCHEMA
    )


def find_repeated_spans(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return the word spans ``[start, end)`` that also occur in a document with a smaller ``doc_id``.

    The spans cover every repeated window and may overlap. ``text_hash`` distinguishes rows that share an id.
    """
    chunks = _build_hashed_chunks(select_texts_with_id(docs), settings)
    routes = materialize(_build_routes(chunks, settings))
    n_shards = math.ceil(
        max(routes.agg(approx_count_distinct("source")).first()[0], 1)
        / settings.shard_pieces
    )
    assignments = routes.selectExpr(
        f"pmod(xxhash64(source), {n_shards}) AS shard",
        "stack(2, source, false, piece_id, true) AS (piece_id, visits)",
    )
    assignments = prepare_join_side(assignments.distinct())
    probe_counts = prepare_join_side(
        assignments.filter("visits").groupBy("shard").count()
    )
    hot_shards = [
        row.shard
        for row in probe_counts.orderBy(desc("count"), "shard").take(
            settings.broadcast_shards
        )
    ]

    sharded_chunks = chunks.join(assignments, "piece_id")
    hot_chunks = sharded_chunks.filter(col("shard").isin(hot_shards))
    spans = _match_broadcast(
        hot_chunks.filter("NOT visits"), hot_chunks.filter("visits"), settings.min_words
    )
    if n_shards <= settings.broadcast_shards:
        return spans
    cold_chunks = sharded_chunks.filter(~col("shard").isin(hot_shards)).join(
        probe_counts, "shard"
    )
    cold_chunks = cold_chunks.withColumn(
        "n_tasks", ceil(col("count") / settings.visitors_per_task)
    )
    return spans.union(
        _match_shuffled(
            cold_chunks.filter("NOT visits"),
            cold_chunks.filter("visits"),
            settings.min_words,
        )
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> Columns:
    words = split_words(texts)
    text_idx, offsets = pc.list_parent_indices(spans).to_numpy(), counts_to_offsets(
        pc.binary_length(texts).to_numpy()
    )
    text_idx, start, end = _merge_spans(
        text_idx,
        *(
            bound.to_numpy() + words.bounds[text_idx]
            for bound in spans.flatten().flatten()
        ),
    )
    byte_ends = np.where(
        end < words.bounds[text_idx + 1],
        np.append(words.starts, 0)[end],
        offsets[text_idx + 1],
    )
    removed_byte_idx = concat_ranges(
        words.starts[start], byte_ends - words.starts[start]
    )
    removed_spans = pa.record_batch(
        {"start": start - words.bounds[text_idx], "end": end - words.bounds[text_idx]}
    )
    return {
        "text": to_binary_array(
            np.delete(words.data, removed_byte_idx),
            offsets - np.searchsorted(removed_byte_idx, offsets),
        ),
        "n_words": words.counts,
        "n_removed": np.bincount(text_idx, end - start, len(texts)).astype(np.int64),
        "removed": to_list_array(
            removed_spans.to_struct_array(), np.bincount(text_idx, minlength=len(texts))
        ),
    }


def remove_repeated_passages(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings(), report: bool = True
) -> DataFrame:
    """Remove from ``text`` every word in a window of ``min_words`` words that also occurs under a smaller ``doc_id``.

    Windows are matched against the original input, and repeats within a single document are kept. Each span is
    removed with its trailing whitespace; all other characters are preserved. With ``report``, the result also has
    ``n_words`` (before removal), ``n_removed``, and ``removed`` (the maximal spans, as zero-based word offsets).

    Null texts stay null. Rows with a null id are left unchanged and are never used as references, and rows
    with the same id are not deduplicated against each other.
    """
    doc_id_col, text_hash_col, spans_col = (
        get_unique_column_name(docs, f"span_{name}")
        for name in ("doc_id", "text_hash", "list")
    )
    spans = find_repeated_spans(docs, settings).groupBy(
        col("doc_id").alias(doc_id_col), col("text_hash").alias(text_hash_col)
    )
    spans = spans.agg(sort_array(collect_set(struct("start", "end"))).alias(spans_col))
    join_condition = (col("doc_id") == col(doc_id_col)) & (
        xxhash64(text_column()) == col(text_hash_col)
    )
    docs_with_spans = DocumentSideTable(spans, doc_id_col, size(spans_col) + 1).meet(
        docs, join_condition, "left"
    )
    cleaned_columns = compute_text_columns(
        _remove_spans, _CLEANED_SCHEMA, col(spans_col)
    )
    cleaned_text = {"text": when(col("text").isNotNull(), cleaned_columns["text"])}
    return docs_with_spans.withColumns(
        cleaned_columns | cleaned_text if report else cleaned_text
    ).drop(doc_id_col, text_hash_col, spans_col)
