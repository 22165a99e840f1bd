"""Tests that passage removal matches a brute-force sliding-window search, whether automata are broadcast or shuffled."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from taktline.llm import findings, jobs
from taktline.llm.repeated_passages import RepeatSettings, remove_repeated_passages
from taktline.llm.suffix_automaton import SuffixAutomaton
from tests.llm.brute_force import sliding_windows, words_of, words_without_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_words,
    generate_text,
    read_stored_column,
    with_conflicting_columns,
)
from tests.support import collect_rows


def assert_matches_brute_force(cleaned_df, texts, window_size):
    actual = collect_by_doc_id(cleaned_df, "text", "n_words", "n_removed")
    assert {
        doc_id: (words_of(text), n_words - n_removed)
        for doc_id, (text, n_words, n_removed) in actual.items()
    } == {
        doc_id: (words, len(words))
        for doc_id, words in words_without_repeats(texts, window_size).items()
    }


@pytest.mark.parametrize("seed", range(5))
def test_matching_statistics_consider_only_earlier_documents(seed):
    rng = random.Random(seed)
    segments = [
        (rng.randrange(8), rng.choices(range(3), k=rng.randrange(30)))
        for _ in range(12)
    ]
    automaton = SuffixAutomaton.build(
        pa.table(list(zip(*segments[:8])), names=["doc_id", "words"])
    )

    def compute_longest_match_length(doc_id, words):
        earlier_segments = [
            other for other_id, other in segments[:8] if other_id < doc_id
        ]
        suffixes = (tuple(words[start:]) for start in range(len(words)))
        return sum(
            any(
                suffix in sliding_windows(other, len(suffix))
                for other in earlier_segments
            )
            for suffix in suffixes
        )

    segments.append((9, [0, 7, 1, 1]))
    doc_ids, words = zip(*segments)
    actual = automaton.matching_statistics(
        np.array(sum(words, [])), np.array(list(map(len, words))), np.array(doc_ids)
    )
    assert actual.tolist() == [
        compute_longest_match_length(doc_id, segment[: end + 1])
        for doc_id, segment in segments
        for end in range(len(segment))
    ]


@pytest.mark.parametrize("broadcast_shards", [0, 2, 1000])
def test_broadcast_and_shuffled_shards_produce_same_result(
    scattered, side_by_side, broadcast_shards
):
    def check(broadcast_shards):
        texts = {
            doc_id: generate_text(doc_id % 90, doc_id, vocabulary=3)
            for doc_id in range(-30, 30)
        }
        settings = RepeatSettings(
            7,
            5,
            shard_pieces=40,
            broadcast_shards=broadcast_shards,
            visitors_per_task=60,
        )
        assert_matches_brute_force(
            remove_repeated_passages(make_documents_df(scattered, texts), settings),
            texts,
            7,
        )

    side_by_side(check)


def test_handles_boundaries_skew_and_long_texts_with_broadcast_join_disabled(
    scattered, monkeypatch
):
    monkeypatch.setattr(findings, "BROADCAST_ENTRIES", -1)
    source_words = generate_words(200, 1)
    long_text = generate_text(40_000, 2)
    texts = [
        " ".join(source_words),
        " ".join(source_words[:49]),
        " ".join(source_words[:50]),
        " ".join(source_words[60:160]).upper(),
    ]
    texts += [
        f"{generate_text(60, 3)} {generate_text(60, 3)}",
        "same " * 300,
        "same " * 60,
        long_text,
        f"new {long_text} end",
    ]
    # The second text matches the first only in windows that include words removed from the first.
    texts += [
        " ".join(source_words[100:] + generate_words(30, 4)),
        " ".join(source_words[170:] + generate_words(30, 4)),
    ]
    texts += [
        f"{generate_text(seed, seed)}\n{generate_text(55, 5)}\t{generate_text(9, -seed)}"
        for seed in range(100, 160)
    ] + [*EDGE_CASE_TEXTS] * 2
    texts = dict(enumerate(texts))
    assert_matches_brute_force(
        remove_repeated_passages(make_documents_df(scattered, texts)), texts, 50
    )


def test_removes_all_occurrences_when_source_is_in_another_routing_batch(spark):
    passage = generate_text(60, 1)
    line = generate_text(5, 2)
    texts = {
        1: f"{passage} {generate_text(9, 3)} " + f"{line}\n" * 12,
        # The repeated lines alone exceed one routing batch, regardless of how the segments are partitioned.
        2: f"{passage} {generate_text(200, 4)} "
        + f"{line}\n" * 45_000
        + f"{generate_text(200, 5)} {passage} {generate_text(200, 6)} {passage}",
    }
    assert_matches_brute_force(
        remove_repeated_passages(make_documents_df(spark, texts)), texts, 50
    )


def test_preserves_whitespace_and_handles_edge_case_rows(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\ta b\nc  y\n\nz a b c\n"),
        (2, "p q r"),
        (None, "a b c"),
        (3, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "span_list", "n_words", "start"
    )
    cleaned_df = remove_repeated_passages(docs, RepeatSettings(min_words=3))
    assert cleaned_df.columns == [*docs.columns, "n_removed", "removed"]
    assert sorted(collect_rows(cleaned_df, "doc_id", "text", "removed"), key=str) == [
        (1, "a b c", []),
        (1, "a b c", []),
        (2, " x\ty\n\nz ", [{"start": 1, "end": 4}, {"start": 6, "end": 9}]),
        (2, "p q r", []),
        (3, None, []),
        (None, "a b c", []),
    ]


def test_job_matches_brute_force(spark, corpus_folder):
    texts = read_stored_column(corpus_folder, "documents", "text")
    expected = {
        doc_id: (
            len(words_of(texts[doc_id])) - len(remaining_words),
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, remaining_words in words_without_repeats(texts).items()
    }
    assert (
        collect_by_doc_id(
            jobs.repeated_passage_removal(spark, corpus_folder),
            "n_removed",
            "kept_sha256",
        )
        == expected
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, {})).collect() == []
