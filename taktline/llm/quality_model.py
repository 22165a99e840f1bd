"""Grade documents with an ordinal cumulative-link regression on hashed text features.

A single weight vector maps a text to a latent score ``m``, and increasing thresholds ``t`` split it into grades:
``P(grade > k) = sigmoid(m - t[k])`` (McCullagh, "Regression models for ordinal data", 1980). Because all grades
share the weights, the cumulative probabilities are always monotonic.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, size, xxhash64

from taktline.execution import materialize
from taktline.llm.arrays import (
    changes,
    from_list_array,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    count_values,
    to_list_array,
)
from taktline.llm.frames import Columns, text_column, compute_text_columns
from taktline.llm.optimizer import minimize_with_adam
from taktline.llm.words import split_words

FEATURE_BITS = 20
STEM_BYTES = 5

_MINIBATCH_SIZE = 512
# Word shape features map lowercase letters to "a", uppercase letters to "A" and digits to "0".
_BYTE_SHAPE_TABLE = np.arange(256, dtype=np.uint64).clip(max=128)
(
    _BYTE_SHAPE_TABLE[ord("a") : ord("z") + 1],
    _BYTE_SHAPE_TABLE[ord("A") : ord("Z") + 1],
    _BYTE_SHAPE_TABLE[ord("0") : ord("9") + 1],
) = b"aA0"


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened feature indices and values of all texts, and the number of features per text.

    Each word yields three features: its lowercase form, its stem and its shape (first and last character class,
    length, and whether it repeats the previous word). A value is the square root of the feature's relative frequency.
    """
    words = split_words(texts)
    lowercased = words.lower()
    text_idx = counts_to_segment_ids(words.counts)
    word_hashes = lowercased.hashes()
    stem_hashes = replace(
        lowercased, ends=np.minimum(words.ends, words.starts + STEM_BYTES)
    ).hashes()
    edge_classes = (
        _BYTE_SHAPE_TABLE[words.data[words.starts]] << 8
        | _BYTE_SHAPE_TABLE[words.data[words.ends - 1]]
    )
    shapes = (
        edge_classes << 8
        | np.minimum(words.ends - words.starts, 12).view(np.uint64) << 1
        | changes(word_hashes)
        | changes(text_idx)
    )
    indices = (
        np.stack([word_hashes, stem_hashes, mix64(shapes)]) >> 64 - FEATURE_BITS
    ).view(np.int64)
    keys, counts = count_values((text_idx << FEATURE_BITS | indices).ravel())
    values = np.sqrt(counts / words.counts[keys >> FEATURE_BITS]).astype(np.float32)
    n_features = np.bincount(keys >> FEATURE_BITS, minlength=len(texts))
    return (keys % (1 << FEATURE_BITS)).astype(np.int32), values, n_features


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal regression model. ``cuts`` holds the lowest threshold, then log gaps, which keeps thresholds ordered."""

    grades: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    @property
    def thresholds(self) -> np.ndarray:
        return np.cumsum(np.concatenate([self.cuts[:1], np.exp(self.cuts[1:])]))

    def at_least(
        self, indices: np.ndarray, values: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return ``P(grade >= g)`` for each text and grade ``g``, with a trailing column of zeros."""
        scores = np.bincount(
            counts_to_segment_ids(counts), self.weights[indices] * values, len(counts)
        )
        return _sigmoid(
            scores[:, None] - np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        )

    def gradients(
        self,
        indices: np.ndarray,
        values: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
    ) -> list:
        """Return the mean negative log-likelihood gradients for ``weights`` and ``cuts``. Labels are zero-based."""
        tail_probs = self.at_least(indices, values, counts)
        rows = np.arange(len(labels))
        p_at_least = tail_probs[rows, labels]
        p_above = tail_probs[rows, labels + 1]
        scale = len(labels) * np.maximum(p_at_least - p_above, 1e-12)
        lower_grad = p_at_least * (1 - p_at_least) / scale
        upper_grad = -p_above * (1 - p_above) / scale
        weight_grad = np.bincount(
            indices,
            values * np.repeat(-lower_grad - upper_grad, counts),
            len(self.weights),
        )
        lower_sums, upper_sums = (
            np.bincount(labels, grad, len(self.grades))
            for grad in (lower_grad, upper_grad)
        )
        # Each cut shifts its own threshold and all higher ones, hence the reverse cumulative sum.
        cut_grad = np.cumsum((lower_sums[1:] + upper_sums[:-1])[::-1])[::-1]
        cut_grad[1:] *= np.exp(self.cuts[1:])
        return [weight_grad.astype(self.weights.dtype), cut_grad]


def _fit(
    indices: np.ndarray,
    values: np.ndarray,
    counts: np.ndarray,
    ratings: np.ndarray,
    penalty: float,
    steps: int,
) -> OrdinalModel:
    grades, labels = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(
            grades, np.zeros(1 << FEATURE_BITS, np.float32), np.zeros(0)
        )
    # Features seen in only one or two texts would overfit, so they share one column whose weight stays at 0.
    is_frequent = np.bincount(indices, minlength=1 << FEATURE_BITS) > 2
    feature_to_column = (np.cumsum(is_frequent) * is_frequent).astype(np.int32)
    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    logits = np.log(label_cdf / (1 - label_cdf))
    cuts = np.concatenate([logits[:1], np.log(np.diff(logits))])
    model = OrdinalModel(grades, np.zeros(is_frequent.sum() + 1, np.float32), cuts)
    rng = np.random.default_rng(0)
    offsets = counts_to_offsets(counts)

    def compute_minibatch_gradients() -> list[np.ndarray]:
        rows = rng.choice(len(labels), min(_MINIBATCH_SIZE, len(labels)), replace=False)
        entries = concat_ranges(offsets[rows], counts[rows])
        weight_grad, cut_grad = model.gradients(
            feature_to_column[indices[entries]],
            values[entries],
            counts[rows],
            labels[rows],
        )
        weight_grad[0] = 0
        return [weight_grad + penalty / len(labels) * np.sign(model.weights), cut_grad]

    minimize_with_adam(
        [model.weights, model.cuts],
        compute_minibatch_gradients,
        steps,
        rates=[1.0, 0.05],
    )
    return replace(model, weights=model.weights[feature_to_column])


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    sample_size: int = 20_000,
    max_total_features: int = 8_000_000,
    penalty: float = 0.1,
    steps: int = 400,
) -> OrdinalModel:
    """Fit the model to ``ratings`` (``doc_id`` and a numeric ``grade``), with an L1 ``penalty`` on the weights.

    Training uses a deterministic sample of the distinct ratings with the lowest hashes, joined to their full texts
    and capped at ``sample_size`` ratings and ``max_total_features`` features. Ratings with nulls or without a
    matching document are dropped. The model only covers grades that appear in the sample.
    """

    def featurize(texts: pa.Array) -> Columns:
        indices, values, counts = extract_hashed_features(texts)
        return {
            "slots": to_list_array(indices, counts),
            "values": to_list_array(values, counts),
        }

    ratings = (
        ratings.select("doc_id", col("grade").cast("double").alias("grade"))
        .dropna()
        .distinct()
    )
    ratings = ratings.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_ratings = materialize(
        ratings.orderBy(xxhash64("doc_id", "grade")).limit(sample_size)
    )
    rated_docs = (
        docs.select("doc_id", text_column())
        .join(broadcast(sampled_ratings), "doc_id")
        .distinct()
    )
    rated_docs = rated_docs.withColumns(
        compute_text_columns(featurize, "slots array<int>, values array<float>")
    )
    rated_docs = materialize(
        rated_docs.select(
            xxhash64("doc_id", "grade", "text").alias("draw"),
            "grade",
            "slots",
            "values",
        )
    )
    running_totals = rated_docs.select(
        "draw",
        F.sum(size("slots") + 1).over(Window.orderBy("draw")).alias("n_features"),
    )
    cutoff_hash = (
        running_totals.filter(col("n_features") <= max_total_features)
        .agg(F.max("draw"))
        .first()[0]
    )
    sample = (
        rated_docs.filter(col("draw") <= lit(cutoff_hash)).toArrow().sort_by("draw")
    )
    (indices, counts), (values, _) = from_list_array(sample["slots"]), from_list_array(
        sample["values"]
    )
    return _fit(indices, values, counts, sample["grade"].to_numpy(), penalty, steps)


def with_grades(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and ``kept``, without a shuffle.

    A document is kept if its tail probability is at least ``min_probability``. A text without words has no features
    and is graded by the thresholds alone. A model with no grades predicts nulls and keeps every document.
    """

    def predict(texts: pa.Array) -> Columns:
        if not len(model.grades):
            return dict.fromkeys(
                ("expected_grade", "tail_probability"), [None] * len(texts)
            )
        tail_probs = model.at_least(*extract_hashed_features(texts))
        min_grade_prob = tail_probs[:, np.searchsorted(model.grades, min_grade)]
        return {
            "expected_grade": -np.diff(tail_probs) @ model.grades,
            "tail_probability": min_grade_prob,
        }

    predictions = compute_text_columns(
        predict, "expected_grade double, tail_probability double"
    )
    return docs.withColumns(
        predictions
        | {
            "kept": coalesce(
                predictions["tail_probability"] >= min_probability, lit(True)
            )
        }
    )
