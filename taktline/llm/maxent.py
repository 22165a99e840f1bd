"""A maximum-entropy language model with hashed features and a class-factored softmax.

A token's probability is factored as P(class) * P(token | class) (Goodman, "Classes for fast maximum entropy
training", 2001). The most frequent tokens are assigned by rank to classes of ``SOFTMAX_WIDTH`` tokens each. Both
factors are a softmax over ``SOFTMAX_WIDTH`` outcomes, whose logits are the log of the outcomes' corpus counts plus
one weight row per feature. Rows are selected by feature hashing (Mikolov et al., 2011).

All other tokens are assigned to rare classes by their first two bytes. For these, the second softmax is over
``SOFTMAX_WIDTH`` hash buckets, called groups. Within its group, a token has its add-one smoothed relative frequency,
so the vocabulary can be unbounded. In context features, every token is identified by its own hash, however rare.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from taktline.llm.arrays import HASH_MULTIPLIER, mix64, counts_to_offsets, concat_ranges
from taktline.llm.words import split_words

SOFTMAX_WIDTH = 64
RARE_CLASSES = 32
RARE_GROUPS = RARE_CLASSES * SOFTMAX_WIDTH
FREQUENT_CLASSES = SOFTMAX_WIDTH - RARE_CLASSES
FREQUENT_TOKENS = FREQUENT_CLASSES * SOFTMAX_WIDTH
# Lags of the context tokens in each feature: a bigram, a trigram and two skip-bigrams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_EOS_HASH = 0
_MINIBATCH_SIZE = 256
_MAX_LOGIT = np.float32(30)


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each text into lowercased words followed by an end-of-sequence (EOS) token.

    Return the token hashes, the last byte of each token and the token count per text. For a rare token,
    the hash modulo ``RARE_CLASSES`` gives its class and the hash modulo ``RARE_GROUPS`` gives its group.
    """
    words = split_words(texts).lower()
    first_bytes = words.data[words.starts]
    second_bytes = words.data[np.minimum(words.starts + 1, words.ends - 1)]
    prefixes = first_bytes.astype(np.uint64) << 8 | second_bytes
    hashes = (
        words.hashes() * RARE_CLASSES + (mix64(prefixes) & RARE_CLASSES - 1)
    ).view(np.int64)
    text_ends = words.bounds[1:]
    return (
        np.insert(hashes, text_ends, _EOS_HASH),
        np.insert(words.data[words.ends - 1], text_ends, 0),
        words.counts + 1,
    )


@dataclass(frozen=True)
class Lexicon:
    """The most frequent training tokens in rank order, with counts. ``rare_mass`` sums count + 1 per rare group."""

    tokens: pd.Index
    counts: np.ndarray
    rare_mass: np.ndarray

    @cached_property
    def log_priors(self) -> np.ndarray:
        """Log priors of the classes in row 0, and of the tokens or groups of class ``c`` in row ``c + 1``."""
        mass = np.zeros((SOFTMAX_WIDTH + 1, SOFTMAX_WIDTH))
        frequent_counts = self.counts[:FREQUENT_TOKENS]
        mass[1:].flat[: len(frequent_counts)] = frequent_counts + 1
        mass[1 + FREQUENT_CLASSES :] = self.rare_mass.reshape(
            SOFTMAX_WIDTH, RARE_CLASSES
        ).T
        mass[0] = mass[1:].sum(axis=1)
        with np.errstate(divide="ignore"):
            return np.log(mass / np.maximum(mass.sum(axis=1, keepdims=True), 1)).astype(
                np.float32
            )


@dataclass(frozen=True)
class SoftmaxBatch:
    """A sparse batch of softmax examples. Example ``i`` belongs to ``tokens[i]`` and uses weight rows ``rows[:, i]``."""

    tokens: np.ndarray
    rows: np.ndarray
    priors: np.ndarray
    outcomes: np.ndarray


def build_softmax_batch(
    hashes: np.ndarray,
    ranks: np.ndarray,
    last_bytes: np.ndarray,
    counts: np.ndarray,
    n_rows: int,
) -> SoftmaxBatch:
    """Build two examples per token: one predicts its class, the other the token (or rare group) within that class."""
    is_frequent = (ranks >= 0) & (ranks < FREQUENT_TOKENS)
    groups = hashes & RARE_GROUPS - 1
    classes = np.where(
        is_frequent,
        ranks // SOFTMAX_WIDTH,
        FREQUENT_CLASSES + (groups & RARE_CLASSES - 1),
    )
    index_in_class = np.where(
        is_frequent, ranks & SOFTMAX_WIDTH - 1, groups // RARE_CLASSES
    )
    # Add the previous token's class and last byte as a feature, which is informative even if that token is unseen.
    word_shapes = (1 + 256 * classes + last_bytes).view(np.uint64)
    features = [(hashes.view(np.uint64), lags) for lags in FEATURES] + [
        (word_shapes, (1,))
    ]
    text_starts = counts_to_offsets(counts)[:-1]
    prior_rows = np.stack([np.zeros_like(classes), classes + 1])
    rows = np.empty((len(features), prior_rows.size), np.int64)
    salts = prior_rows.view(np.uint64) * HASH_MULTIPLIER
    for feature_idx, (symbols, lags) in enumerate(features):
        context_hash = np.array([feature_idx + 1], np.uint64)
        for lag in lags:
            # Pad positions before the start of a text with symbol 0.
            lagged = np.roll(symbols, lag)
            lagged[concat_ranges(text_starts, np.minimum(counts, lag))] = 0
            context_hash = mix64(context_hash * HASH_MULTIPLIER + lagged)
        rows[feature_idx] = ((context_hash + salts >> 32) * n_rows >> 32).ravel()
    return SoftmaxBatch(
        np.tile(np.arange(len(hashes)), 2),
        rows,
        prior_rows.ravel(),
        np.concatenate([classes, index_in_class]),
    )


def _compute_unnormalized_probs(
    feature_weights: np.ndarray, log_priors: np.ndarray
) -> np.ndarray:
    logits = np.add.reduce(feature_weights)
    logits += log_priors
    return np.exp(np.minimum(logits, _MAX_LOGIT, out=logits), out=logits)


def log10_probabilities(
    weights: np.ndarray, lexicon: Lexicon, batch: SoftmaxBatch
) -> np.ndarray:
    """Return the log10 probability of each example's observed outcome."""
    probs = np.empty(len(batch.outcomes))
    ones = np.ones(SOFTMAX_WIDTH, np.float32)
    for start in range(0, len(probs), 2 * _MINIBATCH_SIZE):
        chunk = slice(start, start + 2 * _MINIBATCH_SIZE)
        unnormalized = _compute_unnormalized_probs(
            weights.take(batch.rows[:, chunk], axis=0),
            lexicon.log_priors.take(batch.priors[chunk], axis=0),
        )
        probs[chunk] = unnormalized[
            np.arange(len(unnormalized)), batch.outcomes[chunk]
        ] / (unnormalized @ ones)
    return np.log10(probs)


def run_sgd_epoch(
    weights: np.ndarray, lexicon: Lexicon, batch: SoftmaxBatch, rate: float
) -> None:
    """Update ``weights`` in place with one SGD pass over ``batch``, using minibatches strided across the texts.

    When two examples in a minibatch share a weight row, one update overwrites the other, as in lock-free SGD
    (Niu et al., "Hogwild!", 2011). This mostly affects the most frequent features and dampens their updates.
    """
    n_minibatches = -(-len(batch.outcomes) // _MINIBATCH_SIZE)
    ones = np.ones(SOFTMAX_WIDTH, np.float32)
    row_view = weights.view(f"V{weights[0].nbytes}")
    for offset in range(n_minibatches):
        minibatch = slice(offset, None, n_minibatches)
        rows = np.ascontiguousarray(batch.rows[:, minibatch])
        active_weights = weights.take(rows, axis=0)
        update = _compute_unnormalized_probs(
            active_weights, lexicon.log_priors.take(batch.priors[minibatch], axis=0)
        )
        update *= (rate / (update @ ones))[:, None]
        update[np.arange(len(update)), batch.outcomes[minibatch]] -= rate
        active_weights -= update
        row_view.put(rows, active_weights.view(row_view.dtype))
