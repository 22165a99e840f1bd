"""Tests for license detection on synthetic notices and for resolving overlapping detections."""

import re

import pyarrow as pa
import pytest

from taktline.llm import jobs
from taktline.llm.license_signatures import SIGNATURES, Signature
from taktline.llm.licenses import LicenseScanner, with_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_stored_column,
    with_conflicting_columns,
)
from tests.support import collect_rows

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC BY-NC-SA 3.0 and CC-BY": ["cc-by", "cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Creative Commons Attribution-ShareAlike 4.0 International": ["cc-by-sa"],
    "Namensnennung - Nicht kommerziell - Keine Bearbeitungen": ["cc-by-nc-nd"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2.0"
    ],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "GPLv2 or LGPL-3.0-or-later": ["gpl-2.0", "lgpl-3.0"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "# SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "Permission is hereby granted, free of charge,\n * to any person obtaining a copy of this software": [
        "mit"
    ],
    "subject to the Mozilla Public License, v. 2.0.": ["mpl-2.0"],
    "Eclipse Public License - v 1.0": ["epl-1.0"],
    "This file is in the public domain.": ["public-domain"],
    "Tous droits réservés. All Rights Reserved.": ["all-rights-reserved"],
    "It is not licensed under the MIT License.": ["disclaimed"],
    "Er kommt mit dem Zug, submit license plates, the Apache helicopter, cc bye": [],
}
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(SIGNATURES)


@pytest.mark.parametrize(("notice", "labels"), NOTICES.items())
def test_scan_returns_most_specific_labels(scanner, notice, labels):
    assert scanner.scan(pa.array([notice]))["licenses"] == [labels]


def test_keyword_prefilter_has_no_false_negatives(scanner):
    for notice in NOTICES:
        words = re.findall(r"[^\W_]+", notice.lower())
        expected = {
            index
            for index, pattern in enumerate(scanner.patterns)
            if pattern.search(f" {' '.join(words)} ")
        }
        assert {
            detection.signature
            for detection in scanner.detect([word.encode() for word in words])
        } == expected


def test_overlaps_resolve_by_containment_then_strength_then_order():
    rules = [
        ("inner", 0.9, "B"),
        ("outer", 0.2, "A b c"),
        ("weak", 0.3, "X y"),
        ("strong", 0.5, "Y z"),
    ]
    scanner = LicenseScanner(
        [
            Signature(*rule)
            for rule in [*rules, ("first", 0.5, "Q"), ("second", 0.5, "Q")]
        ]
    )
    actual = scanner.scan(pa.array(["a b c", "x y z", "q q", "b a b c"]))
    assert actual["licenses"] == [["outer"], ["strong"], ["first"], ["inner", "outer"]]
    assert actual["score"] == pytest.approx([0.2, 0.5, 0.5, 0.92])


@pytest.mark.parametrize(
    "pattern", ["no keyword", "(OPTIONAL )?word", "EITHER|or", "PLURALS?"]
)
def test_signature_rejects_missing_or_optional_keyword(pattern):
    with pytest.raises(ValueError, match="keyword"):
        Signature("label", 0.5, pattern)


def test_edge_case_rows_have_no_licenses(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "score",
        "detections",
    )
    assert collect_rows(with_licenses(docs), "licenses", "detections", "score") == [
        ([], [], 0)
    ] * 2 * len(EDGE_CASE_TEXTS)
    assert with_licenses(make_documents_df(spark, {})).collect() == []


def test_job_reports_every_base_phrase_occurrence(spark, corpus_folder, tmp_path):
    def compute_expected(text):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = {
            start: label
            for phrase, label in BASE_PHRASES.items()
            for start, word in enumerate(words)
            if phrase.startswith(word)
            and words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        labels = ",".join(sorted(set(matches.values())))
        return (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
        )

    texts = [
        *read_stored_column(corpus_folder, "documents", "text").values(),
        *NOTICES,
        *EDGE_CASE_TEXTS,
    ]
    texts = dict(
        enumerate(
            [
                *texts,
                "é😀 cc_by CC\nBY écc by",
                f"{generate_text(200_000, 1)} MIT license",
            ]
        )
    )
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    actual = collect_by_doc_id(jobs.license_findings(spark, str(tmp_path)), *columns)
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == {
        i: compute_expected(text) for i, text in texts.items()
    }
    assert all(
        not base_labels or set(base_labels.split(",")) <= set(labels.split(","))
        for *_, base_labels, labels in actual.values()
    )
