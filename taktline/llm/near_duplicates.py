"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

Similar pairs (links) are found by the metric-space join in :mod:`taktline.llm.metric_join`. Pivots alone
partition a full corpus poorly, because almost all document pairs are at the maximum distance of 1 and are
therefore equidistant from any pivot. The initial regions are built in three steps, none of which can miss a link:

1. Documents with identical shingle sets are collapsed into one weighted point.
2. A point is pruned if it has too many exclusive shingles for any other point to reach the threshold.
3. Prefix filtering partitions the rest into regions that share none of their rarest shingles.

Shingles are compared by a 64-bit hash, and whole sets by a 128-bit hash.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    row_number,
    struct,
    xxhash64,
)

from taktline.algorithms.components import connected_components
from taktline.execution import skew_safe_join, materialize
from taktline.llm.arrays import (
    changes,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    to_list_array,
    rolling_hash,
)
from taktline.llm.findings import (
    ONE_OF_SEVERAL,
    DocumentSideTable,
    join_for_reuse,
    prepare_join_side,
)
from taktline.llm.frames import (
    Columns,
    flat_map_texts,
    select_texts_with_id,
    get_unique_column_name,
)
from taktline.llm.metric_join import metric_join
from taktline.llm.metric_space import JoinSettings
from taktline.llm.words import split_words


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated into one array, and the count per text."""
    words = split_words(texts).lower()
    counts = np.minimum(words.counts, np.maximum(words.counts - shingle_words + 1, 1))
    # Zero-pad each text so that one shorter than a shingle yields a single shingle of all its words.
    text_starts = words.bounds[:-1] + (shingle_words - 1) * np.arange(len(texts))
    padded = np.zeros(words.bounds[-1] + (shingle_words - 1) * len(texts), np.uint64)
    padded[concat_ranges(text_starts, words.counts)] = words.hashes()
    shingles = mix64(
        rolling_hash(padded, shingle_words)[concat_ranges(text_starts, counts)]
    ).view(np.int64)
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_idx = np.flatnonzero(
        changes(shingles) | changes(counts_to_segment_ids(counts))
    )
    return shingles[distinct_idx], np.diff(np.searchsorted(distinct_idx, offsets))


def _with_shingle_sets(
    texts: DataFrame, shingle_words: int, with_elements: bool = False
) -> DataFrame:
    """Replace ``text`` with its shingle set's ``digest``, ``size`` and optionally ``elements``, keeping other columns."""
    passthrough_dtypes = dict(texts.drop("text").dtypes)

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingles, counts = compute_shingle_sets(batch["text"], shingle_words)
        digests = [
            hashlib.blake2b(shingle_set, digest_size=16).digest()
            for shingle_set in np.split(shingles, np.cumsum(counts)[:-1])
        ]
        set_columns = {
            "digest": digests,
            "size": counts,
            "elements": to_list_array(shingles, counts),
        }
        return {name: batch[name] for name in passthrough_dtypes} | set_columns

    schema = (
        ", ".join(f"{name} {dtype}" for name, dtype in passthrough_dtypes.items())
        + ", digest binary, size bigint"
    )
    return flat_map_texts(
        texts,
        shingle_batch,
        schema + (", elements array<bigint>" if with_elements else ""),
    )


def _max_missing_shingles(size: Column, settings: JoinSettings) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a set linked to it."""
    return floor(size * (100 - settings.min_percent) / 100)


def _count_exclusive_shingles(
    texts: DataFrame, shingle_words: int, settings: JoinSettings
) -> DataFrame:
    """Compute ``n_own``, a lower bound on the number of each document's shingles that occur in no other document.

    The count is exact within a sampled hash range that is just wide enough to prune a typical document.
    Partial aggregation shuffles one row per shingle per task, regardless of how many documents contain it.
    """
    max_hash = min(2**64 * (100 - settings.min_percent) * 3 // 200, 2**64 - 1)

    def sample_postings(batch: pa.RecordBatch) -> Columns:
        shingles, counts = compute_shingle_sets(batch["text"], shingle_words)
        sample_idx = np.flatnonzero(shingles.view(np.uint64) <= max_hash)
        return {
            "shingle": shingles[sample_idx],
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), counts)[sample_idx],
        }

    postings_by_shingle = flat_map_texts(
        texts, sample_postings, "shingle bigint, doc_id bigint"
    ).groupBy("shingle")
    exclusive_shingles = postings_by_shingle.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n_holders")
    ).filter("n_holders = 1")
    return exclusive_shingles.groupBy("doc_id").agg(count("*").alias("n_own"))


def _assign_candidate_regions(points: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign a ``region`` to each ``id`` that may have a link, so that linked points share a region.

    Uses prefix filtering: with shingles ordered from rare to frequent, linked sets share one of their first
    ``_max_missing_shingles + 1``, and the smaller set has it in an even shorter prefix (Xiao et al., "Efficient
    similarity joins", 2008). Shingles with the same frequency and minimum id share one key to keep the graph small.
    """
    postings = points.select("id", "size", explode("elements").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("frequency"), F.min("id").alias("holder")
    )
    shared_postings = skew_safe_join(
        postings, shingle_stats.filter("frequency > 1"), "shingle"
    )
    shared_postings = shared_postings.groupBy(
        "id", "size", "frequency", "holder"
    ).count()
    suffix_size = F.sum("count").over(
        Window.partitionBy("id").orderBy(desc("frequency"), desc("holder"))
    )
    prefixes = shared_postings.withColumn("n_before", col("size") - suffix_size)
    prefixes = prefixes.filter(
        col("n_before") <= _max_missing_shingles(col("size"), settings)
    )
    in_index_prefix = expr(
        f"n_before * {100 + settings.min_percent} <= size * {100 - settings.min_percent} AS early"
    )
    prefixes = materialize(
        prefixes.select(
            "id", xxhash64("frequency", "holder").alias("kind"), in_index_prefix
        )
    )
    edges = skew_safe_join(
        prefixes,
        prefixes.filter("early").groupBy("kind").agg(F.min("id").alias("target")),
        "kind",
    )
    return connected_components(
        edges.selectExpr("id AS source", "target").distinct()
    ).toDF("id", "region")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    settings: JoinSettings = JoinSettings(),
    count_links: bool = True,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id``, ``n_rows`` and optionally ``n_links``.

    A document's set holds the distinct ``shingle_words``-word n-grams of its ASCII-lowercased text. A shorter text
    has its whole word sequence as a single shingle; a text without words has no shingles and is never linked.
    ``component_id`` is the smallest id in the document's connected component. ``n_links``, included if
    ``count_links`` is true, is the number of documents directly linked to it, including exact duplicates.

    Rows with a null id are dropped. The ``n_rows`` rows that share an id are treated as one document; if their
    texts differ, the one whose shingle set has the lowest digest is used.
    """
    texts = select_texts_with_id(docs)
    entries = lit(ONE_OF_SEVERAL)
    documents = _with_shingle_sets(texts, shingle_words).groupBy("doc_id")
    documents = documents.agg(
        F.min(struct("digest", "size")).alias("set"), count("*").alias("n_rows")
    )
    documents = materialize(documents.select("doc_id", "set.*", "n_rows"))
    digest_groups = documents.filter("size > 0").groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("doc_id").alias("id"), count("*").alias("weight")
    )
    documents = documents.join(
        prepare_join_side(digest_groups.filter("weight > 1"), entries), "digest", "left"
    )
    documents = documents.withColumns(
        {"id": coalesce("id", "doc_id"), "weight": coalesce("weight", lit(1))}
    )

    exact_duplicates = DocumentSideTable(
        documents.filter("id != doc_id").select("doc_id"), entries=entries
    )
    distinct_texts = exact_duplicates.meet(texts, how="left_anti")
    candidates = documents.filter("id = doc_id AND size > 0")
    candidates = candidates.join(
        _count_exclusive_shingles(distinct_texts, shingle_words, settings),
        "doc_id",
        "left",
    )
    # Don't prune ids with multiple rows: their exclusive shingles may come from a text that was not selected.
    candidates = candidates.filter(
        expr("if(n_rows = 1, nvl(n_own, 0), 0)")
        <= _max_missing_shingles(col("size"), settings)
    )
    candidates = DocumentSideTable(
        candidates.selectExpr("doc_id", "digest AS chosen", "weight", "n_rows"),
        entries=entries,
    )
    points = _with_shingle_sets(
        candidates.meet(texts), shingle_words, with_elements=True
    ).filter("digest = chosen")
    points = materialize(
        points.selectExpr("doc_id AS id", "weight", "size", "elements", "n_rows")
    )
    if not candidates.table.filter("n_rows > 1").isEmpty():
        points = points.filter("n_rows = 1").union(
            points.filter("n_rows > 1").dropDuplicates(["id"])
        )

    links = metric_join(
        join_for_reuse(
            points, _assign_candidate_regions(points, settings), "id", entries
        ),
        settings,
        count_links,
    )
    labels = connected_components(
        links.selectExpr("id AS source", "root AS target")
    ).toDF("id", "label")
    labels = skew_safe_join(
        labels, labels.groupBy("label").agg(F.min("id").alias("smallest")), "label"
    )
    columns = [
        "doc_id",
        "size AS n_shingles",
        "coalesce(smallest, id) AS component_id",
        "n_rows",
    ]
    if count_links:
        labels = labels.join(
            links.groupBy("id").agg(F.sum("n_links").alias("n_others")), "id"
        )
        columns.append("coalesce(n_others, 0) + weight - 1 AS n_links")
    return skew_safe_join(documents, labels, "id", "left").selectExpr(*columns)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each near-duplicate group unchanged.

    Rows with a null id and documents without words are kept. Among rows sharing an id, the first by ``text`` is kept.
    """
    groups = find_near_duplicate_groups(
        docs, shingle_words, settings, count_links=False
    )
    key_col = get_unique_column_name(docs, "listed_id")
    keep_col = get_unique_column_name(docs, "stays")
    duplicates = groups.filter("doc_id != component_id OR n_rows > 1")
    entries = lit(ONE_OF_SEVERAL)
    duplicates = DocumentSideTable(
        duplicates.selectExpr(
            f"doc_id AS {key_col}", f"doc_id = component_id AS {keep_col}"
        ),
        key_col,
        entries,
    )
    unique_docs = duplicates.meet(docs, col("doc_id") == col(key_col), "left_anti")
    if duplicates.table.filter(keep_col).isEmpty():
        return unique_docs
    multi_row_docs = DocumentSideTable(
        duplicates.table.filter(keep_col), key_col, entries
    ).meet(docs, col("doc_id") == col(key_col), "left_semi")
    multi_row_docs = multi_row_docs.withColumn(
        key_col, row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    return unique_docs.union(multi_row_docs.filter(col(key_col) == 1).drop(key_col))
