"""Tests for the ordinal quality model: gradient correctness and accuracy on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from taktline.llm import jobs
from taktline.llm.quality_model import (
    FEATURE_BITS,
    OrdinalModel,
    fit_quality_model,
    extract_hashed_features,
    with_grades,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_stored_column,
    with_conflicting_columns,
)
from tests.support import collect_rows

RESULT_COLUMNS = ("expected_grade", "tail_probability", "kept")


def make_ratings_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, grade int")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = OrdinalModel(
        np.arange(4), rng.standard_normal(1 << FEATURE_BITS), rng.standard_normal(3)
    )
    features = extract_hashed_features(
        pa.array([generate_text(seed, seed, 9) for seed in range(8)])
    )
    levels = np.arange(8) % 4

    def compute_loss():
        return -np.log(-np.diff(model.at_least(*features))[np.arange(8), levels]).mean()

    for parameter, gradient in zip(
        (model.weights, model.cuts), model.gradients(*features, levels), strict=True
    ):
        perturbation = 1e-7 * rng.standard_normal(parameter.shape)
        initial_loss = compute_loss()
        parameter += perturbation
        assert compute_loss() - initial_loss == pytest.approx(
            gradient @ perturbation, rel=1e-3
        )
        parameter -= perturbation


def test_learns_five_ordered_grades(spark):
    rng = random.Random(0)
    grades = {doc_id: 1 + doc_id % 5 for doc_id in range(700)}
    signal_words = {
        doc_id: rng.choices(["fine", "poor"], [grade - 1, 5 - grade], k=80)
        for doc_id, grade in grades.items()
    }
    texts = {
        doc_id: " ".join([*words, generate_text(20, doc_id)])
        for doc_id, words in signal_words.items()
    }
    docs = make_documents_df(spark, texts)
    model = fit_quality_model(
        docs,
        make_ratings_df(spark, grades.items()).filter("doc_id < 600"),
        sample_size=500,
    )
    predictions = collect_by_doc_id(
        with_grades(docs.filter("doc_id >= 600"), model, min_grade=4), *RESULT_COLUMNS
    )
    assert (np.diff(model.thresholds) > 0).all()
    assert (
        np.mean(
            [
                abs(expected_grade - grades[doc_id])
                for doc_id, (expected_grade, _, _) in predictions.items()
            ]
        )
        < 0.25
    )
    assert (
        np.mean(
            [
                is_kept == (grades[doc_id] >= 4)
                for doc_id, (_, _, is_kept) in predictions.items()
            ]
        )
        > 0.95
    )


def test_job_drops_held_out_low_quality_and_toxic_documents(
    spark, corpus_folder, tmp_path
):
    jobs.read_corpus_table(spark, corpus_folder, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = jobs.read_corpus_table(spark, corpus_folder, "labels")
    labels.filter("doc_id % 5 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    is_kept_by_doc_id = collect_by_doc_id(
        jobs.quality_grades(spark, str(tmp_path)), "kept"
    )

    def compute_retention_rate(condition):
        held_out_rows = collect_rows(
            labels.filter(f"doc_id % 5 = 0 AND {condition}"), "doc_id"
        )
        return np.mean([is_kept_by_doc_id[doc_id] for (doc_id,) in held_out_rows])

    assert (
        is_kept_by_doc_id.keys()
        == read_stored_column(corpus_folder, "documents", "lang").keys()
    )
    assert compute_retention_rate("quality = 1 AND toxic = 0") > 0.95
    assert (
        compute_retention_rate("quality = 0") < 0.1
        and compute_retention_rate("toxic = 1") < 0.3
    )


def test_grades_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(300_000, 1)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "grade", "kept", "slots"
    )
    model = fit_quality_model(
        docs,
        make_ratings_df(
            spark, [(0, 0), (0, 0), (3, 1), (3, 2), (4, None), (None, 5), (99, 7)]
        ),
    )
    predictions = collect_rows(with_grades(docs, model, min_grade=1), *RESULT_COLUMNS)
    assert model.grades.tolist() == [0, 1, 2] and len(predictions) == len(rows)
    assert all(
        0 < expected_grade < 2 and is_kept == (tail_probability >= 0.5)
        for expected_grade, tail_probability, is_kept in predictions
    )


@pytest.mark.parametrize(
    ("ratings", "result"), [([], (None, None, True)), ([(1, 1)], (1, 0, False))]
)
def test_handles_empty_or_single_grade_ratings(spark, ratings, result):
    docs = make_documents_df(spark, {1: "text"})
    model = fit_quality_model(docs, make_ratings_df(spark, ratings))
    assert collect_rows(with_grades(docs, model, min_grade=2), *RESULT_COLUMNS) == [
        result
    ]
    assert with_grades(docs.filter(lit(False)), model, min_grade=2).collect() == []
