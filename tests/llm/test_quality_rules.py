"""Tests that text statistics match the reference implementation and that learned rules classify held-out documents."""

import random

import numpy as np
import pyarrow as pa

from taktline.llm import jobs
from taktline.llm.quality_rules import Condition, learn_rules, with_verdicts
from taktline.llm.text_statistics import STATISTICS, with_text_statistics
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_stored_column,
    with_conflicting_columns,
)
from tests.support import collect_rows


def test_statistics_match_brute_force_on_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a b\n \n \na b\na b\r\n#<É>|A",
        "spam " * 100_000,
    ]
    texts += [
        generate_text(100_000, 1, vocabulary=5),
        *(generate_text(seed, seed, vocabulary=2) for seed in range(60)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]),
        "n_words",
        "statistics",
    )
    actual = collect_rows(with_text_statistics(docs), "text", *STATISTICS)
    assert len(actual) == len(texts)
    for text, *values in actual:
        assert dict(
            zip(STATISTICS, values, strict=True)
        ) == brute_force.text_statistics(text)


def test_verdicts_follow_rule_order_without_python_udf_or_shuffle(spark):
    repeated_text = f"{generate_text(15, 1)} {generate_text(15, 1)}"
    texts = {
        1: generate_text(19, 1),
        2: generate_text(20, 1),
        3: f"{repeated_text} {generate_text(70, 2)}",
        4: f"{repeated_text} {generate_text(69, 2)}",
        5: None,
    }
    texts[6] = generate_text(50, 1)
    rules = [
        (Condition("words", True, 60),),
        (Condition("words", True, 20), Condition("capital_share", False, 0)),
    ]
    verdicts_df = with_verdicts(
        with_text_statistics(make_documents_df(spark, texts)), rules
    )
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert collect_by_doc_id(verdicts_df, "base_failed", "kept", "rejected_by") == {
        1: (True, False, "too_short"),
        2: (False, True, None),
        3: (False, False, "words > 60"),
        4: (True, False, "repetitive"),
        5: (True, False, "too_short"),
        6: (False, False, "words > 20 and capital_share <= 0"),
    }


def test_learns_decision_list_with_conjunction_from_noisy_labels(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(3000):
        row = dict.fromkeys(STATISTICS, 100) | {"doc_id": doc_id, "n_repeat_words": 0}
        row |= {
            name: rng.randrange(100)
            for name in ("n_symbols", "n_capitals", "n_dup_lines", "n_distinct_words")
        }
        true_label = not (
            row["n_symbols"] > 85
            or row["n_capitals"] > 60
            and row["n_distinct_words"] < 40
        )
        rows.append(
            row
            | {
                "truth": true_label,
                "good": rng.choices([true_label, not true_label, None], [94, 3, 3])[0],
            }
        )
    labeled_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    rules = learn_rules(labeled_df.filter("doc_id < 2400"))
    held_out_rows = collect_rows(
        with_verdicts(labeled_df.filter("doc_id >= 2400"), rules), "kept", "truth"
    )
    assert (
        np.mean([is_kept == true_label for is_kept, true_label in held_out_rows]) > 0.98
    )
    assert len(rules) <= 3 and {"capital_share", "distinct_word_share"} in [
        {c.measure for c in rule} for rule in rules
    ]


def test_handles_single_class_or_empty_training_set(spark):
    statistics_df = with_text_statistics(
        make_documents_df(
            spark, {doc_id: generate_text(30, doc_id) for doc_id in range(9)}
        )
    )
    assert learn_rules(statistics_df.selectExpr("*", "true AS good")) == []
    empty_df = with_text_statistics(make_documents_df(spark, {}))
    assert (
        with_verdicts(
            empty_df, learn_rules(empty_df.selectExpr("*", "false AS good"))
        ).collect()
        == []
    )


def test_job_keeps_high_quality_and_drops_low_quality_documents(spark, corpus_folder):
    texts = read_stored_column(corpus_folder, "documents", "text")
    quality_labels = read_stored_column(corpus_folder, "labels", "quality")
    actual = collect_by_doc_id(
        jobs.quality_rule_verdicts(spark, corpus_folder),
        "base_failed",
        "kept",
        *STATISTICS[:5],
    )
    expected = {
        doc_id: tuple(brute_force.text_statistics(text).values())[:5]
        for doc_id, text in texts.items()
    }
    assert {doc_id: values[2:] for doc_id, values in actual.items()} == expected
    assert (
        np.mean(
            [
                actual[doc_id][1] == label
                for doc_id, label in quality_labels.items()
                if not actual[doc_id][0]
            ]
        )
        > 0.98
    )
