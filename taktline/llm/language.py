"""Language identification with a small byte-level convolutional network.

Each text is split into overlapping fixed-length windows. The network embeds each byte, applies
convolution filters of several widths, max-pools each filter over the window and outputs a softmax over
the languages. A text's probabilities are the mean over its windows, weighted by window size in bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, octet_length, pmod, xxhash64

from taktline.llm.arrays import from_binary_array, counts_to_segment_ids, concat_ranges
from taktline.llm.frames import Columns, text_column, compute_text_columns
from taktline.llm.optimizer import minimize_with_adam

UNDETERMINED = "und"
WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 5)

_FILTERS_PER_WIDTH = 16
_EMBEDDING_DIM = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PAD_ID = 256
_BATCH_SIZE = 64
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN weights. ``filters`` has one column per filter, zero-padded beyond the filter's width."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input byte patches and the feature maps, both indexed by position and window."""
        patches = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1).transpose(
            1, 0, 2
        )
        feature_maps = (
            self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
            @ self.filters
        )
        return patches, feature_maps.reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each language for each row of ``windows``."""
        pooled = [
            self._convolve(windows[i : i + _BATCH_SIZE])[1].max(axis=0)
            for i in range(0, len(windows), _BATCH_SIZE)
        ]
        return self._classify(np.concatenate(pooled))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the same order as ``parameters``."""
        patches, feature_maps = self._convolve(windows)
        hidden, grad_logits = self._classify(feature_maps.max(axis=0))
        rows = np.arange(len(labels))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)

        # Max pooling backpropagates only to the bytes at each filter's argmax position.
        argmax_bytes = patches[feature_maps.argmax(axis=0), rows[:, None]]
        argmax_inputs = self.embedding[argmax_bytes].reshape(*grad_pooled.shape, -1)
        grad_filters = (
            np.einsum("wfi,wf->if", argmax_inputs, grad_pooled) * _build_filter_mask()
        )
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_DIM
        )
        grad_embedding = np.stack(
            [
                np.bincount(argmax_bytes.ravel(), column, _PAD_ID + 1)
                for column in grad_inputs.T
            ],
            axis=1,
        )
        return [
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]


def _build_filter_mask() -> np.ndarray:
    return (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None]
        < np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH) * _EMBEDDING_DIM
    )


def init_network(languages: tuple[str, ...], rng: np.random.Generator) -> ByteNetwork:
    """Initialize a network with small random weights."""
    mask = _build_filter_mask()
    return ByteNetwork(
        languages,
        embedding=rng.standard_normal((_PAD_ID + 1, _EMBEDDING_DIM), np.float32) / 2,
        filters=rng.standard_normal(mask.shape, np.float32) * mask / 5,
        filter_bias=np.zeros(mask.shape[1], np.float32),
        output=rng.standard_normal((mask.shape[1], len(languages)), np.float32) / 10,
        output_bias=np.zeros(len(languages), np.float32),
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return one row per start offset, with the corresponding number of bytes of ``data`` padded to ``WINDOW_BYTES``."""
    columns = np.arange(WINDOW_BYTES)
    return np.where(
        columns < sizes[:, None],
        data.take(starts[:, None] + columns, mode="clip"),
        np.intp(_PAD_ID),
    )


def train_network(
    excerpts: pa.Array,
    excerpt_languages: np.ndarray,
    steps: int,
    seed: int,
    balance: float,
) -> ByteNetwork:
    """Train with Adam on random windows of non-empty ``excerpts``, labeled by ``excerpt_languages``.

    A language with ``n`` excerpts is sampled in proportion to ``n ** (1 - balance)``: a ``balance`` of 0 keeps the
    class distribution, and 1 samples languages uniformly. Use 0.5 if a language is so rare that it would be
    misclassified as a common one; mixed-language texts may then score lower.
    """
    languages, labels, counts = np.unique(
        excerpt_languages, return_inverse=True, return_counts=True
    )
    (data, offsets), rng = from_binary_array(excerpts), np.random.default_rng(seed)
    lengths = np.diff(offsets)
    network = init_network(tuple(languages), rng)
    cumulative_weights = np.cumsum(1 / counts[labels] ** balance)

    def compute_minibatch_gradients() -> list[np.ndarray]:
        rows = np.searchsorted(
            cumulative_weights, rng.random(_BATCH_SIZE) * cumulative_weights[-1]
        )
        # Truncate about half of the windows to mimic short texts and the last window of a text.
        sizes = np.minimum(
            rng.integers(8, 2 * WINDOW_BYTES, _BATCH_SIZE),
            np.minimum(lengths[rows], WINDOW_BYTES),
        )
        starts = offsets[rows] + rng.integers(lengths[rows] - sizes + 1)
        return network.gradients(_extract_windows(data, starts, sizes), labels[rows])

    minimize_with_adam(
        network.parameters,
        compute_minibatch_gradients,
        steps,
        rates=[0.02] * len(network.parameters),
    )
    return network


def fit_language_network(
    labeled_docs: DataFrame,
    sample_size: int = 20_000,
    excerpt_bytes: int = 512,
    steps: int = 1200,
    seed: int = 0,
    balance: float = 0.0,
) -> ByteNetwork:
    """Train a network on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Samples up to ``sample_size`` distinct texts and takes one excerpt from each, at an offset derived
    from a hash of the text. See :func:`train_network` for ``balance``. If there are no valid rows, the
    returned network has no languages.
    """
    valid_docs = labeled_docs.select(
        col("lang").cast("string").alias("lang"), text_column()
    )
    valid_docs = valid_docs.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    valid_docs = valid_docs.withColumn("draw", xxhash64(lit(seed), "lang", "text"))
    hash_threshold = (
        valid_docs.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(sample_size)
        .agg(F.max("draw"))
        .first()[0]
    )
    if hash_threshold is None:
        return init_network((), np.random.default_rng(seed))
    start = (
        pmod("draw", greatest(octet_length("text") - excerpt_bytes + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    excerpt = (
        col("text").cast("binary").substr(start, lit(excerpt_bytes)).alias("excerpt")
    )
    sample = (
        valid_docs.filter(col("draw") <= hash_threshold)
        .select("draw", "lang", excerpt)
        .distinct()
        .toArrow()
    )
    sample = sample.sort_by("draw")
    return train_network(
        sample["excerpt"].combine_chunks(),
        sample["lang"].to_numpy(),
        steps,
        seed,
        balance,
    )


def _predict(texts: pa.Array, network: ByteNetwork) -> Columns:
    if not network.languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    data, offsets = from_binary_array(texts)
    has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    stride = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
    n_windows = -(-np.diff(offsets) // stride) * has_letter
    text_indices = counts_to_segment_ids(n_windows)
    starts = offsets[text_indices] + stride * concat_ranges(0, n_windows)
    sizes = np.minimum(offsets[text_indices + 1] - starts, WINDOW_BYTES)
    weighted_sums = np.zeros((len(texts), len(network.languages)))
    for chunk_start in range(0, len(text_indices), 32 * _BATCH_SIZE):
        chunk = slice(chunk_start, chunk_start + 32 * _BATCH_SIZE)
        probabilities = network.probabilities(
            _extract_windows(data, starts[chunk], sizes[chunk])
        )
        np.add.at(
            weighted_sums, text_indices[chunk], probabilities * sizes[chunk, None]
        )
    return {
        "lang_pred": np.where(
            has_letter,
            np.array(network.languages, object)[weighted_sums.argmax(axis=1)],
            UNDETERMINED,
        ),
        "score": weighted_sums.max(axis=1) / np.maximum(weighted_sums.sum(axis=1), 1),
    }


def with_language(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, based only on the row's text.

    Texts that are null or contain no letters get ``und`` and a score of 0, as do all texts if the network
    has no languages. Ties resolve to the language that sorts first.
    """
    return docs.withColumns(
        compute_text_columns(
            lambda texts: _predict(texts, network), "lang_pred string, score double"
        )
    )


def filter_by_language_score(
    docs: DataFrame, network: ByteNetwork, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language has a probability of at least ``min_score``, without adding columns.

    A network with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not network.languages:
        return docs.filter(text_column().rlike(_LETTER_PATTERN))
    prediction = compute_text_columns(
        lambda texts: _predict(texts, network), "lang_pred string, score double"
    )
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
