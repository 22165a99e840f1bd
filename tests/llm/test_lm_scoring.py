"""Tests for language model scoring: exact token counts, valid log probabilities and held-out gain over a unigram baseline."""

import zlib

import pytest

from taktline.execution import materialize
from taktline.llm import jobs
from taktline.llm.lm_scoring import fit_language_model, score_documents
from taktline.llm.maxent import FREQUENT_TOKENS
from tests.llm.brute_force import unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_words,
    generate_text,
    read_stored_column,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, measure_shuffle_bytes

BASE_SCORE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


def test_job_has_exact_counts_and_outperforms_unigram_baseline(spark, corpus_folder):
    texts = read_stored_column(corpus_folder, "documents", "text")
    train_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    actual = collect_by_doc_id(
        jobs.language_model_scores(spark, corpus_folder),
        "held_out",
        *BASE_SCORE_COLUMNS,
        "score",
    )
    for doc_id, expected in unigram_scores(texts, train_ids).items():
        assert actual[doc_id][:-1] == pytest.approx(
            (doc_id not in train_ids, *expected)
        )
    _, n_tokens, _, _, base_score, score = map(
        sum, zip(*(row for row in actual.values() if row[0]), strict=True)
    )
    assert (score - base_score) / n_tokens > 0.1


def test_scores_edge_case_rows_and_non_broadcast_tokens(scattered):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(200_000, 1, 20_000),
                generate_text(500, 2),
                "END end </s>",
            ]
        )
    )
    docs = with_conflicting_columns(
        make_documents_df(scattered, texts), "score", "row", "token", "count"
    )
    model = fit_language_model(
        docs.filter("doc_id < 9"), weight_rows=1000, listed_tokens=1
    )
    expected = [
        (doc_id, *values)
        for doc_id, values in unigram_scores(texts, set(range(9))).items()
    ]
    extra_docs = docs.filter("doc_id = 9").union(
        with_conflicting_columns(make_documents_df(scattered, [(None, "x")]), *"abcd")
    )
    scored_df = score_documents(docs.union(extra_docs), model)
    assert_rows_equal(
        collect_rows(scored_df, "doc_id", *BASE_SCORE_COLUMNS),
        [*expected, expected[9], (None, *expected[3][1:])],
    )
    assert all(-1e7 < score < 0 for (score,) in collect_rows(scored_df, "score"))


def test_score_depends_on_word_order_and_skip_grams(spark):
    fillers = generate_words(4000, 1, 3000)
    texts = {
        i: " ".join(
            f"open{j % 2} {w} close{j % 2}" for j, w in enumerate(fillers[i::100])
        )
        for i in range(100)
    }
    model = fit_language_model(make_documents_df(spark, texts), weight_rows=1 << 14)
    test_texts = {1: "open0 new close0", 2: "open0 new close1", 3: "close0 new open0"}
    scores = collect_by_doc_id(
        score_documents(
            make_documents_df(
                spark, {i: f"{text} new" for i, text in test_texts.items()}
            ),
            model,
        ),
        "score",
    )
    assert scores[1] > scores[2] and scores[1] > scores[3]


def test_learns_rare_word_bigrams(spark):
    # The rare words share their first two bytes and last byte, so only token identity distinguishes them.
    frequent_text = " ".join(f"w{i}" for i in range(FREQUENT_TOKENS))
    texts = [
        f"{frequent_text} zzas zzbs {frequent_text} zzcs zzds {frequent_text}"
    ] * 30
    model = fit_language_model(make_documents_df(spark, enumerate(texts)))
    test_texts = {1: "zzas zzbs", 2: "zzas zzds", 3: "zzcs zzds", 4: "zzcs zzbs"}
    scores = collect_by_doc_id(
        score_documents(make_documents_df(spark, test_texts), model), "score"
    )
    assert scores[1] > scores[2] + 0.05 and scores[3] > scores[4] + 0.05


def test_shuffle_size_does_not_scale_with_partition_count(spark):
    docs = make_documents_df(spark, {i: generate_text(100, i, 50) for i in range(1000)})
    n_cores = spark.sparkContext.defaultParallelism

    def measure_fit_shuffle_bytes(n_partitions):
        repartitioned_df = materialize(docs.repartition(n_partitions))
        return measure_shuffle_bytes(
            spark, lambda: fit_language_model(repartitioned_df, weight_rows=2048)
        )

    assert measure_fit_shuffle_bytes(8 * n_cores) < 2 * measure_fit_shuffle_bytes(
        n_cores
    )


def test_handles_empty_training_set(spark):
    model = fit_language_model(make_documents_df(spark, {}), weight_rows=16)
    assert collect_rows(
        score_documents(make_documents_df(spark, {1: "a b"}), model),
        *BASE_SCORE_COLUMNS,
    ) == [(3, 0, 0, 0)]
    assert score_documents(make_documents_df(spark, {}), model).collect() == []
