"""Test that side table joins return the same result with the broadcast, Bloom filter and shuffle strategies."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from taktline.llm import findings
from taktline.llm.findings import DocumentSideTable, build_bloom_filter
from taktline.llm.near_duplicates import drop_near_duplicates
from taktline.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture
def nothing_broadcast(monkeypatch):
    monkeypatch.setattr(findings, "BROADCAST_ENTRIES", 0)


@pytest.mark.parametrize(("n_ids", "n_blocks"), [(0, 1), (2, 50), (3000, 3)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, n_ids, n_blocks
):
    ids_df = spark.range(n_ids).selectExpr("id - 1 AS listed")
    docs = spark.range(-1, 50_000).selectExpr("int(id) AS doc_id")
    matched_ids = {
        doc_id
        for (doc_id,) in docs.filter(
            build_bloom_filter(ids_df, "listed", n_blocks)
        ).collect()
    }
    assert matched_ids >= set(range(-1, n_ids - 1))
    assert len(matched_ids) <= n_ids + 2000


@pytest.mark.parametrize("sieve_blocks", [0, 1])
def test_joins_match_plain_joins_when_bloom_filter_is_saturated(
    scattered, nothing_broadcast, monkeypatch, sieve_blocks
):
    monkeypatch.setattr(findings, "SIEVE_BLOCKS", sieve_blocks)
    docs = scattered.range(600).selectExpr(
        "nullif(id % 500, 7) AS doc_id", "string(id) AS text"
    )
    side_df = scattered.range(20_000).selectExpr(
        "nullif(3 * (id % 19990), 9) AS doc_id", "id AS finding"
    )
    side_table = DocumentSideTable(side_df)
    for how in ("inner", "left", "left_semi", "left_anti"):
        expected = docs.join(side_df, "doc_id", how)
        assert_rows_equal(
            collect_rows(side_table.meet(docs, how=how), *expected.columns),
            collect_rows(expected, *expected.columns),
        )


def test_documents_rejected_by_bloom_filter_bypass_join(scattered, nothing_broadcast):
    docs = scattered.range(100).selectExpr("id AS doc_id", "string(id) AS text")
    joined = DocumentSideTable(
        scattered.range(5).selectExpr("id AS doc_id", "id AS finding")
    ).meet(docs, how="left")
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Union") and plan.count("Join") == 1


def test_deduplication_keeps_total_broadcast_size_within_limit(scattered, monkeypatch):
    broadcast_sizes = []
    original_broadcast = broadcast
    monkeypatch.setattr(findings, "BROADCAST_ENTRIES", 40)
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_sizes.append(df.count()) or original_broadcast(df),
    )
    texts = [
        generate_text(60, seed) + suffix
        for seed in range(20)
        for suffix in ("", "", " end")
    ]
    deduplicated = drop_near_duplicates(
        make_documents_df(scattered, dict(enumerate(texts)))
    )
    assert sorted(collect_rows(deduplicated, "doc_id")) == [
        (doc_id,) for doc_id in range(0, 60, 3)
    ]
    assert sum(broadcast_sizes) <= 40


def test_document_and_passage_deduplication_with_bloom_filters(
    scattered, nothing_broadcast
):
    first = generate_text(300, 1)
    second = generate_text(300, 2)
    rows = [
        (1, first),
        (1, first),
        (2, first),
        (3, f"{first} end"),
        (4, f"{second} {first}"),
        (5, None),
        (None, first),
    ]
    deduplicated = drop_near_duplicates(make_documents_df(scattered, rows))
    assert_rows_equal(
        collect_rows(deduplicated, "doc_id", "text"), [rows[0], *rows[4:]]
    )
    cleaned = remove_repeated_passages(make_documents_df(scattered, rows))
    expected_removed = [(1, 0), (1, 0), (2, 300), (3, 300), (4, 300), (5, 0), (None, 0)]
    assert_rows_equal(collect_rows(cleaned, "doc_id", "n_removed"), expected_removed)
