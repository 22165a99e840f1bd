"""Vectorized tokenization of text batches. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa

from taktline.llm.arrays import (
    HASH_MULTIPLIER,
    from_binary_array,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words from ``bounds[t]`` to ``bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def lower(self) -> Self:
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        return replace(
            self, data=self.data + (self.data - ord("A") < 26) * np.uint8(32)
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, computed over all of its bytes in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        if (long_word_idx := np.flatnonzero(lengths > 8)).size:
            n_blocks = (lengths[long_word_idx] - 1) // 8
            word_idx = long_word_idx[counts_to_segment_ids(n_blocks)]
            block_offsets = 8 * concat_ranges(1, n_blocks)
            blocks = (
                uint64_view[self.starts[word_idx] + block_offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - block_offsets, 8)]
            )
            hashes[long_word_idx] += np.add.reduceat(
                mix64(blocks + block_offsets.view(np.uint64) * HASH_MULTIPLIER),
                counts_to_offsets(n_blocks)[:-1],
            )
        return hashes + lengths.view(np.uint64)


def split_words(texts: pa.Array) -> Words:
    """Split an array of texts into words. The array must not contain nulls."""
    data, offsets = from_binary_array(texts)
    is_word_byte = (data != ord(" ")) & (data - ord("\t") > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return Words(
        data,
        starts,
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )
