"""Test the array helpers and word splitter against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from taktline.llm.arrays import mix64, chunk_by_size, rolling_hash, rolling_min
from taktline.llm.words import split_words
from tests.llm.brute_force import sliding_windows, words_of

hypothesis_settings = settings(database=None, deadline=None, derandomize=True)


def is_same_partition(left: list, right: list) -> bool:
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@hypothesis_settings
@given(st.lists(st.text("aAbÉ\0\xa0 \n\t", max_size=40), min_size=1, max_size=6))
def test_split_words_respects_text_boundaries_and_hashes_without_collisions(texts):
    words = split_words(pa.array(["skipped", *texts])[1:]).lower()
    expected = [words_of(text, lower=True) for text in texts]
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert actual == sum(expected, []) and words.counts.tolist() == list(
        map(len, expected)
    )
    assert is_same_partition(actual, words.hashes().tolist())


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(split_words(pa.array(variants)).hashes())) == 100


@hypothesis_settings
@given(st.lists(st.integers(1, 3), max_size=80), st.integers(1, 60))
def test_rolling_min_and_hash_match_reference(values, width):
    windows = sliding_windows(values, width)
    array = np.array(values, np.uint64)
    assert rolling_min(array, width).tolist() == list(map(min, windows))
    assert is_same_partition(windows, rolling_hash(mix64(array), width).tolist())


def test_oversized_element_gets_its_own_chunk():
    assert list(chunk_by_size(np.array([2, 3, 9, 0, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
        slice(6, 7),
    ]
