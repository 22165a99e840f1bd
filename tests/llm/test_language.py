"""Test the byte-level language identification network's gradients and its predictions on unseen text."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from taktline.llm import jobs, language
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_stored_column,
    with_conflicting_columns,
)
from tests.support import collect_rows


def to_greek(text: str) -> str:
    return text.translate(str.maketrans("w0123456789abcdef", "ωαβγδεζηθικλμνξοπ"))


@pytest.fixture(scope="module")
def network(spark):
    rows = [
        row
        for seed in range(20)
        for row in (
            (generate_text(40, seed), "latin"),
            (to_greek(generate_text(40, seed)), "greek"),
        )
    ]
    rows += [("no label", None), (None, "void"), ("123", "void")]
    return language.fit_language_network(
        spark.createDataFrame(rows * 2, "text string, lang string"), steps=60
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    float32_network = language.init_network(("a", "b", "c"), rng)
    network = replace(
        float32_network,
        **{
            name: v.astype(float)
            for name, v in vars(float32_network).items()
            if name != "languages"
        },
    )
    windows = rng.integers(0, 257, (6, language.WINDOW_BYTES))
    labels = rng.integers(0, 3, 6)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels), strict=True
    ):
        trainable = parameter is not network.filters or parameter != 0
        perturbation = 1e-7 * rng.standard_normal(parameter.shape) * trainable
        base_loss = compute_loss()
        parameter += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        parameter -= perturbation


def test_predicts_language_of_held_out_documents(spark, corpus_folder):
    labels = read_stored_column(corpus_folder, "documents", "lang")
    predictions = collect_by_doc_id(
        jobs.document_languages(spark, corpus_folder), "held_out", "lang_pred", "score"
    )
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, (held_out, predicted, _) in predictions.items()
        if held_out
    ]
    assert (
        predictions.keys() == labels.keys()
        and len(is_correct) > 200
        and np.mean(is_correct) > 0.98
    )
    assert all(0 <= score <= 1 for _, _, score in predictions.values())


def test_learns_underrepresented_language(spark, corpus_folder):
    texts, labels = (
        read_stored_column(corpus_folder, "documents", column)
        for column in ("text", "lang")
    )
    long_doc_ids = [doc_id for doc_id, text in texts.items() if len(text) >= 512]
    rare_lang = max(labels.values())
    rare_ids = [doc_id for doc_id in long_doc_ids if labels[doc_id] == rare_lang]
    train_ids = rare_ids[:10] + 20 * [
        doc_id for doc_id in long_doc_ids if labels[doc_id] != rare_lang
    ]
    excerpts = pa.array([texts[i][:512] for i in train_ids])
    train_labels = np.array([labels[i] for i in train_ids])
    network = language.train_network(
        excerpts, train_labels, steps=1200, seed=0, balance=0.5
    )
    predictions = collect_by_doc_id(
        language.with_language(
            make_documents_df(spark, {i: texts[i] for i in rare_ids[10:]}), network
        ),
        "lang_pred",
    )
    assert np.mean([predicted == rare_lang for predicted in predictions.values()]) > 0.9


def test_held_out_labels_are_excluded_from_training(spark):
    docs = make_documents_df(
        spark, {doc_id: generate_text(5, doc_id) for doc_id in range(20)}
    )
    assert jobs.train_corpus_language_network(
        docs.withColumn("lang", jobs.held_out(4))
    ).languages == ("false",)


def test_prediction_aggregates_over_entire_text(spark, network):
    text = f"{generate_text(20_000, 1)} {to_greek(generate_text(100_000, 2))}"
    ((predicted, score),) = collect_rows(
        language.with_language(make_documents_df(spark, {1: text}), network),
        "lang_pred",
        "score",
    )
    assert (
        network.languages == ("greek", "latin")
        and predicted == "greek"
        and 0.85 < score < 0.95
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, network):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "score",
        "lang_pred",
    )
    predictions = collect_rows(
        language.with_language(docs, network), "text", "lang_pred", "score"
    )
    has_letters = [any(map(str.isalpha, text or "")) for text, _, _ in predictions]
    assert [(predicted != "und", score > 0) for _, predicted, score in predictions] == [
        (flag, flag) for flag in has_letters
    ]
    assert collect_rows(language.filter_by_language_score(docs, network), "score") == [
        ("given",)
    ] * sum(has_letters)


def test_drops_mixed_language_text_below_min_score(spark, network):
    docs = make_documents_df(
        spark,
        {
            1: generate_text(99, 1),
            2: f"{generate_text(180, 1)} {to_greek(generate_text(100, 2))}",
        },
    )
    assert collect_rows(
        language.filter_by_language_score(docs, network, min_score=0.8), "doc_id"
    ) == [(1,)]


def test_handles_empty_training_set_and_empty_input(spark, network):
    untrained_network = language.fit_language_network(
        spark.createDataFrame([], "text string, lang string")
    )
    assert collect_rows(
        language.with_language(
            make_documents_df(spark, {1: "text"}), untrained_network
        ),
        "lang_pred",
    ) == [("und",)]
    assert collect_rows(
        language.filter_by_language_score(
            make_documents_df(spark, {1: "text", 2: "42"}), untrained_network
        ),
        "doc_id",
    ) == [(1,)]
    assert language.with_language(make_documents_df(spark, {}), network).collect() == []
