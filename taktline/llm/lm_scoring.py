"""Train the language model in :mod:`taktline.llm.maxent` on a full corpus and score documents with it.

Token counts grow with the corpus, so they stay in a DataFrame. Only two fixed-size structures are collected and
broadcast: the weights and the counts of the most frequent tokens. Counts for rarer tokens are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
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
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from taktline.execution import skew_safe_join, materialize
from taktline.llm.arrays import counts_to_segment_ids, count_values, to_list_array
from taktline.llm.frames import (
    Columns,
    flat_map_texts,
    text_column,
    compute_text_columns,
    iter_text_chunks,
)
from taktline.llm.maxent import (
    FREQUENT_TOKENS,
    RARE_GROUPS,
    SOFTMAX_WIDTH,
    Lexicon,
    build_softmax_batch,
    run_sgd_epoch,
    log10_probabilities,
    tokenize,
)

# Target tokens per weight row for each task. A task emits a delta for every weight, however small its input is.
_TOKENS_PER_ROW = 16
_BLOCK_ROWS = 256
_BLOCKS_SCHEMA = "first_row bigint, n_tokens bigint, change binary"
_PARTIAL_SCORES_SCHEMA = (
    "n_tokens bigint, log_counts double, log_model double, unlisted array<bigint>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` has ``n_distinct`` rows of ``token`` and ``count``, whose counts sum to ``n_tokens``."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    weights: np.ndarray


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        return dict(
            zip(
                ("token", "count"),
                count_values(tokenize(batch["text"])[0]),
                strict=True,
            )
        )

    partial_counts = flat_map_texts(texts, count_batch, "token bigint, count bigint")
    return materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )


def _build_lexicon(counts: DataFrame, histogram: np.ndarray, size: int) -> Lexicon:
    """Build a lexicon of the ``size`` most frequent tokens.

    Each ``histogram`` row holds a rare group, a log2 count bucket, and their total and distinct token counts.
    It gives a minimum count to filter on first, so that not every partition contributes its own top ``size`` rows.
    """
    groups, buckets, n_tokens, n_distinct = histogram.T
    min_bucket = max(
        (
            bucket
            for bucket in np.unique(buckets)
            if n_distinct[buckets >= bucket].sum() >= size
        ),
        default=0,
    )
    top_tokens = (
        counts.where(col("count") >= 2 ** int(min_bucket))
        .orderBy(desc("count"), "token")
        .limit(size)
        .toArrow()
    )
    tokens = top_tokens["token"].to_numpy()
    token_counts = top_tokens["count"].to_numpy()
    frequent = slice(FREQUENT_TOKENS)
    total_mass = np.bincount(groups, n_tokens + n_distinct, RARE_GROUPS)
    frequent_mass = np.bincount(
        tokens[frequent] % RARE_GROUPS, token_counts[frequent] + 1, RARE_GROUPS
    )
    # Reserve one pseudocount per rare group for unseen tokens.
    return Lexicon(pd.Index(tokens), token_counts, total_mass - frequent_mass + 1)


def _compute_mean_weight_delta(
    texts: DataFrame, lexicon: Lexicon, weights: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Run SGD from ``weights`` on each partition and return the mean delta, weighted by token count.

    Deltas are shuffled in half precision and averaged block by block on the executors.
    """
    broadcast_weights = texts.sparkSession.sparkContext.broadcast(weights)
    n_rows = len(weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights = broadcast_weights.value.copy()
        n_tokens = 0
        for chunk in iter_text_chunks(batches):
            hashes, last_bytes, counts = tokenize(chunk["text"])
            run_sgd_epoch(
                local_weights,
                lexicon,
                build_softmax_batch(
                    hashes,
                    lexicon.tokens.get_indexer(hashes),
                    last_bytes,
                    counts,
                    n_rows,
                ),
                learning_rate,
            )
            n_tokens += len(hashes)
        if n_tokens:
            delta = (local_weights - broadcast_weights.value).astype(np.float16)
            block_starts = range(0, n_rows, _BLOCK_ROWS)
            blocks = [
                delta[start : start + _BLOCK_ROWS].tobytes() for start in block_starts
            ]
            yield pa.record_batch(
                {
                    "first_row": block_starts,
                    "n_tokens": [n_tokens] * len(block_starts),
                    "change": blocks,
                }
            )

    def average_deltas(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        weighted_sum, n_tokens = 0.0, 0
        for block in (row for batch in batches for row in batch.to_pylist()):
            weighted_sum += (
                np.frombuffer(block["change"], np.float16).astype(np.float64)
                * block["n_tokens"]
            )
            n_tokens += block["n_tokens"]
        mean = (weighted_sum / n_tokens).astype(np.float16).tobytes()
        yield pa.record_batch(
            {"first_row": [key[0].as_py()], "n_tokens": [n_tokens], "change": [mean]}
        )

    mean_delta = np.zeros_like(weights)
    for block in (
        texts.mapInArrow(train_partition, _BLOCKS_SCHEMA)
        .groupBy("first_row")
        .applyInArrow(average_deltas, _BLOCKS_SCHEMA)
        .collect()
    ):
        mean_delta[block.first_row :][:_BLOCK_ROWS] = np.frombuffer(
            block.change, np.float16
        ).reshape(-1, SOFTMAX_WIDTH)
    broadcast_weights.destroy()
    return mean_delta


def fit_language_model(
    docs: DataFrame,
    weight_rows: int = 1 << 16,
    listed_tokens: int = 1 << 18,
    n_updates: int = 2,
    learning_rate: float = 0.1,
) -> LanguageModel:
    """Fit token counts and weights on every token of every ``text``. A null text is a single EOS token.

    Texts are hashed into ``n_updates`` shards. For each shard in turn, all tasks run SGD in parallel and their
    weight deltas are averaged (McDonald, Hall and Mann, "Distributed training strategies", 2010). Counts are
    therefore exact, while weights vary slightly with the partitioning. ``listed_tokens`` limits how many counts
    are broadcast and does not affect scores. Empty input produces a model with an empty vocabulary.

    Small partitions are coalesced as long as no core is left idle. The volume of shuffled deltas therefore
    scales with the number of tokens, not with the number of files or partitions.
    """
    texts = docs.select(text_column())
    counts = _count_tokens(texts)
    histogram = counts.groupBy(pmod("token", lit(RARE_GROUPS)), floor(log2("count")))
    histogram = np.array(
        histogram.agg(F.sum("count"), count("*")).collect(), np.int64
    ).reshape(-1, 4)
    lexicon = _build_lexicon(counts, histogram, max(listed_tokens, FREQUENT_TOKENS))
    n_tokens, n_distinct = histogram[:, 2:].sum(axis=0).tolist()
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        math.ceil(n_tokens / max(n_updates * weight_rows * _TOKENS_PER_ROW, 1)), n_cores
    )
    weights = np.zeros((weight_rows, SOFTMAX_WIDTH), np.float32)
    for shard in range(n_updates):
        shard_texts = texts.where(pmod(xxhash64("text"), lit(n_updates)) == shard)
        weights += _compute_mean_weight_delta(
            shard_texts.coalesce(n_tasks), lexicon, weights, learning_rate
        )
    return LanguageModel(counts, n_tokens, n_distinct, lexicon, weights)


def _compute_partial_scores(
    texts: pa.Array, lexicon: Lexicon, weights: np.ndarray
) -> Columns:
    """Compute both log10 sums per text, using a count of 0 for tokens missing from the lexicon (``unlisted``)."""
    hashes, last_bytes, counts = tokenize(texts)
    ranks = lexicon.tokens.get_indexer(hashes)
    text_ids = counts_to_segment_ids(counts)
    batch = build_softmax_batch(hashes, ranks, last_bytes, counts, len(weights))
    log_counts = np.log10(np.append(lexicon.counts, 0)[ranks] + 1)
    is_rare = (ranks < 0) | (ranks >= FREQUENT_TOKENS)
    is_unlisted = ranks < 0
    within_group_log_probs = (
        log_counts - np.log10(lexicon.rare_mass)[hashes & RARE_GROUPS - 1]
    ) * is_rare
    softmax_log_probs = np.bincount(
        text_ids[batch.tokens], log10_probabilities(weights, lexicon, batch)
    )
    return {
        "n_tokens": counts,
        "log_counts": np.bincount(text_ids, log_counts),
        "log_model": softmax_log_probs + np.bincount(text_ids, within_group_log_probs),
        "unlisted": to_list_array(
            hashes[is_unlisted],
            np.bincount(text_ids[is_unlisted], minlength=len(texts)),
        ),
    }


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each input row.

    Tokens are the ASCII-lowercased words plus one EOS token; a null or empty text has only the EOS token. ``n_known``
    counts the tokens seen in training. ``score`` is the model's log10 probability of the text, and ``base_score``
    is the same under an add-one smoothed unigram baseline. Null and duplicate ids are passed through.
    """
    lexicon = model.lexicon
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    score_columns = compute_text_columns(
        lambda texts: _compute_partial_scores(texts, lexicon, broadcast_weights.value),
        _PARTIAL_SCORES_SCHEMA,
    )
    partial_scores = docs.select(
        "doc_id", *(column.alias(name) for name, column in score_columns.items())
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )

    unlisted_counts = skew_safe_join(
        partial_scores.select("row", explode("unlisted").alias("token")),
        model.counts,
        "token",
    )
    unlisted_counts = unlisted_counts.groupBy("row").agg(
        expr("count(*) AS n_found"), expr("sum(log10(count + 1)) AS log_found")
    )
    scored = partial_scores.withColumn(
        "n_listed", col("n_tokens") - F.size("unlisted")
    ).join(unlisted_counts, "row", "left")
    log_found = coalesce("log_found", lit(0.0))
    log_mass = math.log10(model.n_tokens + model.n_distinct + 1)
    return scored.select(
        "doc_id",
        "n_tokens",
        (col("n_listed") + coalesce("n_found", lit(0))).alias("n_known"),
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        (col("log_counts") + log_found - col("n_tokens") * log_mass).alias(
            "base_score"
        ),
        (col("log_model") + log_found).alias("score"),
    )
