"""Test that the q-gram filter has no false negatives relative to full alignment. Corrupted passages are synthetic."""

import random

import pyarrow as pa
import pytest

from taktline.llm import decontamination, jobs
from taktline.llm.decontamination import (
    MatchRule,
    find_candidate_passages,
    drop_contaminated,
    find_matches,
    index_passages,
    normalize,
    with_benchmark_matches,
)
from tests.llm.brute_force import substring_edit_distance, sliding_windows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_stored_column,
    with_conflicting_columns,
)
from tests.support import collect_rows

BENCHMARK_ITEM = "Qué río es el más largo del país inventado, y dónde nace?"


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    for _ in range(n_edits):
        position, (n_deleted, inserted) = rng.randrange(len(text)), rng.choice(
            [(1, "z"), (1, ""), (0, "z")]
        )
        text = text[:position] + inserted + text[position + n_deleted :]
    return text


@pytest.mark.parametrize(
    ("q", "error_rate", "hits_at_once"),
    [(8, 0.1, 1 << 20), (3, 0.2, 50), (5, 0.5, 1), (4, 0, 9)],
)
def test_qgram_filter_with_banded_alignment_matches_full_alignment(
    monkeypatch, q, error_rate, hits_at_once
):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(q)
    rule = MatchRule(60, 20, error_rate, q)

    def generate_letters(count):
        return "".join(rng.choices("abcd", k=count))

    items = [generate_letters(length) for length in (20, 33, 47, 60)]
    texts = [
        generate_letters(rng.choice([0, 0, 25]))
        + apply_random_edits(item, n_edits, rng)
        + generate_letters(rng.choice([0, 0, 25]))
        for item in items * 2
        for n_edits in range(0, 15)
    ]
    texts += [items[3][:30], "", items[3][30:]]
    actual = find_matches(
        pa.array(texts), index_passages(pa.array(range(4)), pa.array(items), rule)
    )["matches"]
    for text, matches in zip(texts, actual.to_pylist(), strict=True):
        edits = {
            item_id: substring_edit_distance(item, text)
            for item_id, item in enumerate(items)
        }
        expected = {
            item_id: n
            for item_id, n in edits.items()
            if n <= rule.edit_budget(len(items[item_id]))
        }
        assert {match["item_id"]: match["edits"] for match in matches} == expected


@pytest.mark.parametrize("n_edits", [0, 10, 11])
def test_excerpt_within_edit_budget_matches_at_every_item_offset(n_edits):
    item = "".join(random.Random(1).choices("abcdefghijklmnop", k=330))
    excerpts = [
        "".join(
            "z" if position in range(7, 8 * n_edits, 8) else letter
            for position, letter in enumerate(window)
        )
        for window in sliding_windows(item, 100)
    ]
    index = index_passages(pa.array([1]), pa.array([item]), MatchRule())
    actual = find_matches(
        pa.array([f"{'y' * 30}{excerpt}{'y' * 30}" for excerpt in excerpts]), index
    )["matches"]
    edits = [[match["edits"] for match in matches] for matches in actual.to_pylist()]
    assert edits == [[n_edits] if n_edits <= 10 else []] * len(excerpts)


@pytest.mark.parametrize(
    ("q", "error_rate", "at_once"),
    [(6, 0.1, 1 << 20), (3, 0.2, 50), (5, 0.5, 1), (4, 0, 9)],
)
def test_partial_matches_report_edit_distance_of_closest_passage(
    monkeypatch, q, error_rate, at_once
):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", at_once)
    rng = random.Random(q)
    rule = MatchRule(30, 12, error_rate, q)

    def generate_letters(count):
        return "".join(rng.choices("abcd", k=count))

    items = [
        generate_letters(14),
        generate_letters(31),
        generate_letters(75),
        generate_letters(7) * 7,
    ]
    excerpts = [
        item[start : start + rng.randrange(27, 36)]
        for item in items
        for start in range(0, len(item) - 13, 3)
    ]
    texts = [
        generate_letters(rng.choice([0, 9]))
        + apply_random_edits(excerpt, rng.randrange(6), rng)
        for excerpt in excerpts
    ]
    actual = find_matches(
        pa.array(texts), index_passages(pa.array(range(4)), pa.array(items), rule)
    )["matches"]
    passages = [
        sliding_windows(item, min(len(item), rule.passage_chars)) for item in items
    ]
    for text, matches in zip(texts, actual.to_pylist(), strict=True):
        edits = [
            min(
                substring_edit_distance(passage, text) for passage in set(item_passages)
            )
            for item_passages in passages
        ]
        expected = {
            item_id: n
            for item_id, n in enumerate(edits)
            if n <= rule.edit_budget(len(passages[item_id][0]))
        }
        assert {match["item_id"]: match["edits"] for match in matches} == expected


def test_repeated_qgrams_do_not_produce_candidates():
    item = f"{generate_text(20, 1)} the the the {generate_text(20, 2)}"
    repetitive_text = "the " * 500
    index = index_passages(pa.array([1]), pa.array([item]), MatchRule())
    assert (
        sum(
            len(rows)
            for rows, _, _ in find_candidate_passages(
                normalize(pa.array([repetitive_text]))[0], index
            )
        )
        == 0
    )
    (matches,) = find_matches(
        pa.array([f"{repetitive_text}{item} {repetitive_text}"]), index
    )["matches"].to_pylist()
    assert matches == [
        {
            "item_id": 1,
            "start": len(repetitive_text),
            "end": len(repetitive_text) + len(item),
            "edits": 0,
        }
    ]


@pytest.mark.parametrize("length", [100, 198, 199, 400])
def test_gap_cost_equals_gap_length_for_any_passage_size(length):
    item = "".join(random.Random(length).choices("abcdefghijklmnop", k=length))
    budget = length // 10
    head = item[: length // 2]
    tail = item[length // 2 :]
    texts = [
        head + suffix
        for gap in (1, budget, budget + 1)
        for suffix in ("z" * gap + tail, tail[gap:])
    ] + [head]
    actual = find_matches(
        pa.array(texts),
        index_passages(pa.array([1]), pa.array([item]), MatchRule(length)),
    )["matches"]
    expected = [
        [edits] if (edits := substring_edit_distance(item, text)) <= budget else []
        for text in texts
    ]
    assert [
        [match["edits"] for match in matches] for matches in actual.to_pylist()
    ] == expected


@pytest.mark.parametrize("shard_chars", [1_000_000, 300])
def test_matches_items_despite_case_formatting_and_truncation(scattered, shard_chars):
    long_item = generate_text(100, 1)
    items = [
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (8, long_item),
        (9, "too short"),
        (10, None),
        (None, generate_text(10, 2)),
    ]
    texts = dict(enumerate(EDGE_CASE_TEXTS, 100)) | {
        1: f"😀 {BENCHMARK_ITEM} end",
        2: BENCHMARK_ITEM.upper().replace(" ", " --\n"),
        3: f"{generate_text(200_000, 3)} {long_item[200:360]}",
        4: f"too short, and {long_item[:60]}",
        5: f"{generate_text(10, 2)} {BENCHMARK_ITEM.replace('largo', 'lrgos')}",
    }
    docs = with_conflicting_columns(
        make_documents_df(scattered, texts), "matches", "matches_digest", "item_id"
    )
    actual = collect_by_doc_id(
        with_benchmark_matches(
            docs, make_benchmark_df(scattered, items), shard_chars=shard_chars
        ),
        "matches",
    )
    assert actual[1] == [
        {"item_id": 7, "start": 2, "end": 1 + len(BENCHMARK_ITEM), "edits": 0}
    ]
    summary = {
        doc_id: [(m["item_id"], m["edits"]) for m in matches]
        for doc_id, matches in actual.items()
        if matches
    }
    assert (
        summary == {1: [(7, 0)], 2: [(7, 0)], 3: [(8, 0)], 5: [(None, 0), (7, 2)]}
        and actual.keys() == texts.keys()
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [(1, BENCHMARK_ITEM), (1, "clean"), (1, "clean"), (None, None)]
        ),
        "matches",
    )
    clean_docs = drop_contaminated(docs, make_benchmark_df(spark, {1: BENCHMARK_ITEM}))
    assert sorted(collect_rows(clean_docs, "text", "matches"), key=str) == [
        ("clean", "given")
    ] * 2 + [(None, "given")]
    assert drop_contaminated(docs, make_benchmark_df(spark, {})).count() == 4
    assert (
        drop_contaminated(
            make_documents_df(spark, {}), make_benchmark_df(spark, {1: BENCHMARK_ITEM})
        ).count()
        == 0
    )


def test_job_flags_documents_containing_benchmark_items(spark, corpus_folder):
    items = read_stored_column(corpus_folder, "benchmark", "text").values()
    texts = read_stored_column(corpus_folder, "documents", "text")
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    actual = collect_by_doc_id(
        jobs.benchmark_contamination(spark, corpus_folder), "contaminated"
    )
    assert (
        expected_ids
        and {doc_id for doc_id, contaminated in actual.items() if contaminated}
        == expected_ids
    )
