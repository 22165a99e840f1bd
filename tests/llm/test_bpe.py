"""Test that fragment-based BPE encoding matches the tokenizers library and that decoding restores the text."""

import hashlib
import os
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from taktline.llm import bpe, jobs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_stored_column,
    with_conflicting_columns,
)
from tests.support import collect_rows

# Fragments that exercise the pre-tokenization regex and special token handling.
TEXT_FRAGMENTS = (
    *"astmd'1! \n\té\xa0\x1c\x85😀\0",
    "re",
    "ve",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|",
    "ab" * 40,
    "-" * 70,
)


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary(get_tokenizer_path())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path())


@settings(database=None, deadline=None, derandomize=True, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_token_ids_match_reference_tokenizer(vocabulary, library, texts):
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert bpe.encode_texts(pa.array(texts), vocabulary).to_pylist() == expected


def test_forced_splits_divide_words_at_token_boundaries(vocabulary, library):
    word = "".join(np.random.default_rng(0).choice(list("abcqxzjQXZ"), 3000))
    splits = bpe.find_forced_splits(np.frombuffer(word.encode(), np.uint8), vocabulary)
    assert len(splits) > 500 and set(splits) <= set(
        accumulate(map(len, library.encode(word).tokens))
    )


def test_edge_case_texts_round_trip(spark, vocabulary, library):
    rows = [
        (None, text)
        for text in (
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            generate_text(400_000, 1, vocabulary=500),
        )
    ]
    encoded = bpe.with_token_ids(
        with_conflicting_columns(make_documents_df(spark, rows), "token_ids", "ids"),
        vocabulary,
    )
    actual = collect_rows(
        encoded.select(
            "text", "token_ids", "n_tokens", bpe.detokenize("token_ids", vocabulary)
        )
    )
    assert len(actual) == len(rows)
    for text, ids, n_tokens, decoded in actual:
        assert (
            ids == library.encode(text or "").ids
            and n_tokens == len(ids)
            and decoded == (text or "")
        )
    assert bpe.with_token_ids(make_documents_df(spark, {}), vocabulary).collect() == []


def test_malformed_token_ids_decode_like_reference_tokenizer(
    spark, vocabulary, library
):
    truncated_ids = library.encode("a😀").ids[:-1]
    ids_df = spark.createDataFrame(
        [(truncated_ids,), ([64, 99_999, None, -5, 50_256],), (None,)], "ids array<int>"
    )
    actual = [
        text
        for (text,) in collect_rows(ids_df.select(bpe.detokenize("ids", vocabulary)))
    ]
    assert actual == [library.decode(truncated_ids), "a<|endoftext|>", ""]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, vocabulary, library):
    encoded = bpe.with_token_ids(
        spark.sql("SELECT string(X'61FF62') AS text"), vocabulary
    )
    assert collect_rows(encoded, "token_ids") == [(library.encode("a�b").ids,)]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(get_tokenizer_path("word_bpe_49k.json"))


def test_job_digests_match_reference(spark, corpus_folder, library):
    def compute_digests(text):
        ids = library.encode(text).ids
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )

    expected = {
        doc_id: compute_digests(text)
        for doc_id, text in read_stored_column(
            corpus_folder, "documents", "text"
        ).items()
    }
    assert (
        collect_by_doc_id(
            jobs.token_round_trip(spark, corpus_folder),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
