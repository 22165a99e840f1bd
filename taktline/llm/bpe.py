"""Byte-level BPE encoding by forced-boundary splitting, and decoding.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so the position
between them is a guaranteed token boundary. Texts are split at these positions and at pre-tokenizer
boundaries. The resulting fragments are short and highly repetitive, so each distinct fragment is encoded
once, independently, and the results are concatenated. Token ids match the ``tokenizers`` library.
"""

import heapq
import json
import os
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from taktline.llm.arrays import (
    changes,
    decode_code_points,
    from_binary_array,
    map_code_points,
    counts_to_offsets,
    counts_to_segment_ids,
    chunk_by_size,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from taktline.llm.frames import Columns, compute_text_columns

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# Suffixes that the pre-tokenizer keeps attached to a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Fragments up to this size are merged in vectorized batches; longer ones are merged individually with a heap.
_MAX_SHORT_FRAGMENT_BYTES = 64


@dataclass(frozen=True)
class Vocabulary:
    """An array-backed byte-level BPE model. Token id pairs are encoded as ``left * len(tokens) + right``."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merge_pairs: pd.Index
    merge_results: np.ndarray
    joinable: np.ndarray
    added: dict[bytes, int]

    @cached_property
    def rank_of(self) -> dict[int, int]:
        """Mapping from encoded pair to merge rank, for scalar lookups."""
        return {pair: rank for rank, pair in enumerate(self.merge_pairs)}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or the total number of merges for pairs with no merge rule."""
        indices = self.merge_pairs.get_indexer(left * len(self.tokens) + right)
        return np.where(indices < 0, len(self.merge_pairs), indices)


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary file characters to bytes. Unprintable bytes use consecutive code points from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a ``tokenizers`` file, by default ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_bpe(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    byte_decoder = _build_byte_decoder()
    ids = spec["model"]["vocab"]
    added = {token["content"].encode(): token["id"] for token in spec["added_tokens"]}
    id_to_bytes = {token_id: content for content, token_id in added.items()}
    id_to_bytes |= {
        i: bytes(map(byte_decoder.__getitem__, token))
        for token, i in ids.items()
        if i not in id_to_bytes
    }
    tokens = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    ]
    joinable = np.zeros(1 << 16, bool)
    joinable[
        [
            first << 8 | second
            for token in tokens
            for first, second in zip(token, token[1:])
        ]
    ] = True
    return Vocabulary(
        tokens=pa.array(tokens, pa.large_binary()),
        byte_ids=np.array(
            [ids[char] for char in sorted(byte_decoder, key=byte_decoder.get)]
        ),
        merge_pairs=pd.Index(
            [ids[left] * len(tokens) + ids[right] for left, right in merges],
            dtype="int64",
        ),
        merge_results=np.array([ids[left + right] for left, right in merges], np.int64),
        joinable=joinable,
        added=added,
    )


def find_forced_splits(data: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Return the offsets in ``data`` between two bytes that are never adjacent in any token."""
    return (
        np.flatnonzero(
            ~vocabulary.joinable.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        )
        + 1
    )


def _classify_character(character: str) -> int:
    """Classify a character by probing the pre-tokenizer, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


def _find_pre_tokenizer_splits(
    data: np.ndarray, boundary_mask: np.ndarray
) -> np.ndarray:
    """Return the start offsets of byte-level split pattern matches. Matching never crosses ``boundary_mask``."""
    code_points, offsets = decode_code_points(data)
    classes = map_code_points(code_points, _classify_character, np.uint8)
    is_boundary = np.append(boundary_mask[offsets], [True] * 3)
    is_last_space = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-3]
    )
    is_split = is_boundary.copy()
    is_split[1:-3] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    is_split[: len(is_last_space)] |= is_last_space

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_split[:-3])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + distance]]
            matches = matches[code_points[matches + distance] == ord(letter)]
        is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True
    return offsets[is_split[:-3]]


def _find_fragment_offsets(
    data: np.ndarray, text_offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return all offsets where texts can be split. Added tokens, such as end-of-text, are never split."""
    raw, added_spans = data.tobytes(), []
    if any(content in raw for content in vocabulary.added):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(vocabulary.added, key=len, reverse=True)))
        )
        added_spans = [
            match.span()
            for bounds in zip(text_offsets, text_offsets[1:])
            for match in pattern.finditer(raw, *bounds)
        ]
    starts, ends = np.array(added_spans, np.int64).reshape(-1, 2).T
    is_split = np.zeros(len(data) + 1, bool)
    is_split[np.concatenate([text_offsets, starts, ends])] = True
    is_split[_find_pre_tokenizer_splits(data, is_split)] = True
    is_split[find_forced_splits(data, vocabulary)] = True
    is_split[concat_ranges(starts + 1, ends - starts - 1)] = False
    return np.flatnonzero(is_split)


def _merge_short_fragments(
    ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, vocabulary: Vocabulary
) -> None:
    """Repeatedly apply each fragment's lowest-rank merge in place, setting consumed positions to -1."""
    positions = concat_ranges(starts, sizes)
    fragment_ids = counts_to_segment_ids(sizes)
    no_merge_rank = len(vocabulary.merge_pairs)
    ranks = np.full(len(positions), no_merge_rank)
    stale = np.ones(len(positions), bool)
    while positions.size:
        is_start = changes(fragment_ids)
        ranks[stale] = no_merge_rank
        pairs = np.flatnonzero(stale[:-1] & ~is_start[1:])
        ranks[pairs] = vocabulary.ranks(
            ids[positions[pairs]], ids[positions[pairs + 1]]
        )
        fragment_starts = np.flatnonzero(is_start)
        best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), fragment_starts)
        has_merge = best >> 32 < no_merge_rank
        left = best[has_merge] & 0xFFFFFFFF
        ids[positions[left]], ids[positions[left + 1]] = (
            vocabulary.merge_results[ranks[left]],
            -1,
        )
        is_active = np.repeat(has_merge, np.diff(fragment_starts, append=len(ranks)))
        stale = np.zeros(len(ranks), bool)
        is_active[left + 1], stale[left], stale[left - 1] = False, True, True
        active = np.flatnonzero(is_active)
        positions = positions[active]
        fragment_ids = fragment_ids[active]
        ranks = ranks[active]
        stale = stale[active]


def _merge_long_fragment(ids: np.ndarray, vocabulary: Vocabulary) -> None:
    """Apply BPE merges in place to one fragment of any length in O(n log n), setting consumed positions to -1."""
    symbols = [*ids.tolist(), -1]
    ranks = vocabulary.rank_of
    vocab_size = len(vocabulary.tokens)
    next_pos = list(range(1, len(symbols) + 1))
    prev_pos = list(range(-1, len(symbols) - 1))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(pos: int) -> None:
        if (
            pos >= 0
            and (right := symbols[next_pos[pos]]) >= 0
            and (pair := symbols[pos] * vocab_size + right) in ranks
        ):
            heapq.heappush(heap, (ranks[pair], pos, symbols[pos], right))

    for pos in range(len(ids)):
        push_candidate(pos)
    while heap:
        rank, pos, left, right = heapq.heappop(heap)
        if symbols[pos] == left and symbols[right_pos := next_pos[pos]] == right:
            symbols[pos], symbols[right_pos] = int(vocabulary.merge_results[rank]), -1
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            push_candidate(prev_pos[pos])
            push_candidate(pos)
    ids[:] = symbols[:-1]


def _encode_fragments(fragments: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    data, offsets = from_binary_array(fragments)
    ids = vocabulary.byte_ids.take(data)
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    for content, token_id in vocabulary.added.items():
        if (added_idx := fragments.index(content).as_py()) >= 0:
            ids[starts[added_idx] : offsets[added_idx + 1]] = -1
            ids[starts[added_idx]], sizes[added_idx] = token_id, 1
    short_indices = np.flatnonzero(sizes <= _MAX_SHORT_FRAGMENT_BYTES)
    for chunk in chunk_by_size(sizes[short_indices], 1 << 16):
        _merge_short_fragments(
            ids, starts[short_indices[chunk]], sizes[short_indices[chunk]], vocabulary
        )
    for long_idx in np.flatnonzero(sizes > _MAX_SHORT_FRAGMENT_BYTES):
        _merge_long_fragment(ids[starts[long_idx] : offsets[long_idx + 1]], vocabulary)
    token_positions = np.flatnonzero(ids >= 0)
    return to_list_array(
        ids[token_positions].astype(np.int32),
        np.diff(np.searchsorted(token_positions, offsets)),
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each text in a batch as a list of token ids."""
    data, offsets = from_binary_array(texts)
    splits = _find_fragment_offsets(data, offsets, vocabulary)
    fragments = to_binary_array(data, splits).dictionary_encode()
    encoded = _encode_fragments(fragments.dictionary, vocabulary).take(
        fragments.indices
    )
    return pa.ListArray.from_arrays(
        encoded.offsets.take(np.searchsorted(splits, offsets)), encoded.values
    )


def decode_ids(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to text."""
    token_bytes = pa.concat_arrays(
        [vocabulary.tokens, pa.array([b""], pa.large_binary())]
    )
    counts = id_lists.value_lengths().fill_null(0).to_numpy()
    texts = []
    for chunk in chunk_by_size(counts, 1 << 20):
        ids = id_lists[chunk].flatten().fill_null(-1).to_numpy()
        data, offsets = from_binary_array(
            token_bytes.take(np.minimum(ids.astype(np.uint64), len(token_bytes) - 1))
        )
        bounds = offsets[counts_to_offsets(counts[chunk])]
        texts += [
            str(data[start:end].data, "utf-8", "replace")
            for start, end in zip(bounds, bounds[1:])
        ]
    return pa.array(texts, pa.string())


def with_token_ids(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, plus the detokenized text as ``decoded`` if ``round_trip`` is set.

    Null and empty texts produce no tokens. Nothing is truncated, padded or appended. An added token that
    appears literally in a text is encoded as its own id.
    """

    def encode(texts: pa.Array) -> Columns:
        ids = encode_texts(texts, vocabulary)
        columns = {"token_ids": ids, "n_tokens": ids.value_lengths()}
        return (
            columns | {"decoded": decode_ids(ids, vocabulary)}
            if round_trip
            else columns
        )

    ddl = "token_ids array<int>, n_tokens bigint" + (
        ", decoded string" if round_trip else ""
    )
    return docs.withColumns(compute_text_columns(encode, ddl, portion_bytes=2 << 20))


def detokenize(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token ids to text, including added tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    return arrow_udf(lambda id_lists: decode_ids(id_lists, vocabulary), "string")(
        token_ids
    )
