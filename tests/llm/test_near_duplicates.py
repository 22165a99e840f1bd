"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison, regardless of how regions are split."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from taktline.llm import findings, jobs, metric_space
from taktline.llm.metric_join import _iter_link_summaries, metric_join
from taktline.llm.metric_space import (
    JoinSettings,
    iter_leaf_regions,
    compute_overlap_sizes,
    build_region,
    summarize_links,
)
from taktline.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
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

RESULT_COLUMNS = ("n_shingles", "component_id", "n_links")


def make_chained_sets(
    seed: int, n_chains: int = 3, chain_length: int = 60
) -> dict[int, set]:
    """Generate chains of sets, each slightly different from the previous one, so that links cross every region boundary."""
    rng, sets = random.Random(seed), []
    for _ in range(n_chains):
        current = rng.sample(range(5000), 40)
        for _ in range(chain_length):
            step = rng.choice([1, 1, 2, 3, 6])
            current = current[step:] + rng.sample(range(5000), step)
            sets.append({*current, -1, -2})
    rng.shuffle(sets)
    return dict(enumerate(sets))


def make_set_variants(seed: int, count: int = 90) -> dict[int, set]:
    """Generate near and distant variants of one base set that pivot partitioning cannot separate."""
    rng = random.Random(seed)
    replacements = (
        rng.sample(range(100), rng.choice([1, 1, 2, 8, 10, 14])) for _ in range(count)
    )
    return {
        i: set(range(100)) - set(replaced)
        | {1000 * i + element for element in replaced}
        for i, replaced in enumerate(replacements, 1000)
    }


def make_members_table(sets: dict[int, set]) -> pa.Table:
    zeros = np.zeros(len(sets), np.int64)
    columns = {"id": list(sets), "elements": list(map(sorted, sets.values()))}
    return pa.table(columns | {"region": zeros, "weight": zeros + 1, "windows": zeros})


def groups_from_summaries(
    summaries: pa.Table, ids: list[int]
) -> dict[int, tuple[int, int]]:
    components = {key: {key} for key in ids}
    n_links = dict.fromkeys(ids, 0)
    for row in summaries.to_pylist():
        n_links[row["id"]] += row.get("n_links", 0)
        merged = components[row["id"]] | components[row["root"]]
        components.update(dict.fromkeys(merged, merged))
    return {key: (min(components[key]), n_links[key]) for key in ids}


def test_overlap_sizes_count_rare_and_frequent_elements():
    sets = list((make_chained_sets(0) | make_set_variants(0)).values())
    left, right = sets[::2], sets[1::3]
    intersection_sizes, union_sizes = compute_overlap_sizes(
        pa.array(map(sorted, left)), pa.array(map(sorted, right))
    )
    assert intersection_sizes.tolist() == [
        [len(left_set & right_set) for right_set in right] for left_set in left
    ]
    assert union_sizes.tolist() == [
        [len(left_set | right_set) for right_set in right] for left_set in left
    ]


@pytest.mark.parametrize(
    ("pivots", "min_percent"), [(1, 80), (3, 80), (32, 80), (4, 90), (4, 50), (4, 100)]
)
@pytest.mark.parametrize("seed", range(3))
def test_leaf_regions_contain_every_link_exactly_once(
    monkeypatch, seed, pivots, min_percent
):
    monkeypatch.setattr(metric_space, "_BLOCK_LOAD", 5000)
    sets = make_chained_sets(seed)
    settings = JoinSettings(min_percent, pivots, leaf_size=4)
    members = make_members_table(sets)
    leaves = list(iter_leaf_regions(build_region(members), 0, settings))
    # A single pivot separates too few sets to justify a split, and at a 50% threshold every window contains all sets.
    assert (sum(len(leaf) ** 2 for leaf in leaves) < 0.7 * len(sets) ** 2) == (
        pivots > 1 and min_percent > 50
    )
    summaries = summarize_links(members, ((leaf, leaf) for leaf in leaves), settings)
    assert groups_from_summaries(
        summaries, list(sets)
    ) == brute_force.find_connected_components(sets, min_percent)


@pytest.mark.parametrize("count_links", [True, False])
def test_oversized_regions_are_split_or_tiled(scattered, side_by_side, count_links):
    def check(count_links):
        sets = make_chained_sets(4, n_chains=2) | make_set_variants(4)
        links = metric_join(
            scattered.createDataFrame(make_members_table(sets)),
            JoinSettings(task_load=9000),
            count_links,
        )
        expected = {
            key: (component_id, n * count_links)
            for key, (component_id, n) in brute_force.find_connected_components(
                sets
            ).items()
        }
        assert groups_from_summaries(links.toArrow(), list(sets)) == expected

    side_by_side(check)


def test_dense_cluster_is_linked_without_pairwise_comparisons(scattered):
    sets = {
        i: set(range(146)) - set(range(i, i + 5)) | set(range(-5 * i - 5, -5 * i))
        for i in range(140)
    }
    links = metric_join(
        scattered.createDataFrame(make_members_table(sets)),
        JoinSettings(task_load=9000),
    )
    # Tiled comparison would emit one row per tile for each set.
    assert sorted(collect_rows(links)) == [(i, 0, 139) for i in sets]


def test_window_replicas_never_link_to_each_other_even_in_dense_core(spark):
    replicas_df = spark.createDataFrame(
        make_members_table(make_set_variants(5))
    ).withColumn("windows", lit(1 << 40))
    assert not any(
        summary_df.collect()
        for summary_df in _iter_link_summaries(
            replicas_df, JoinSettings(task_load=9000), count_links=True
        )
    )


def test_groups_match_brute_force_with_broadcast_disabled(scattered, monkeypatch):
    monkeypatch.setattr(findings, "BROADCAST_ENTRIES", -1)
    base_words = generate_words(104, 1)
    long_doc_words = generate_words(30_000, 2)
    # 100, 80, 79 and 64 shingles: the second text has a Jaccard similarity of exactly 0.8 with the first and the last.
    texts = [" ".join(base_words[:count]) for count in (104, 84, 83, 68)]
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[2000:]),
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[generate_text(50, 3)] * 40]
    texts += [
        f"{generate_text(60, 4)} {generate_text(count, count)}"
        for count in range(1, 40)
    ]
    # Two sets of 90 shingles with 80 in common also have a similarity of exactly 0.8.
    texts += [f"{generate_text(84, 5)} {generate_text(10, seed)}" for seed in (98, 99)]
    texts += [generate_text(70, seed, vocabulary=2) for seed in range(40)]
    random.Random(0).shuffle(texts)
    texts = dict(enumerate(texts, -20))
    docs = with_conflicting_columns(
        make_documents_df(scattered, texts), "id", "digest", "component_id"
    )
    assert collect_by_doc_id(
        find_near_duplicate_groups(docs), *RESULT_COLUMNS
    ) == brute_force.near_duplicate_groups(texts)


def test_job_matches_brute_force(spark, corpus_folder):
    expected = brute_force.near_duplicate_groups(
        read_stored_column(corpus_folder, "documents", "text")
    )
    assert (
        collect_by_doc_id(
            jobs.near_duplicate_groups(spark, corpus_folder), *RESULT_COLUMNS
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (None, "a b"),
        (3, None),
        (4, ""),
        (5, "d"),
        (5, "c"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "listed_id", "stays"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(collect_rows(deduplicated_df, "doc_id", "text"), key=str) == [
        (1, "A b"),
        (3, None),
        (4, ""),
        (5, "c"),
        (None, "a b"),
    ]


def test_duplicate_doc_id_links_only_through_its_selected_text(spark):
    base_rows = [
        (doc_id, generate_text(80, 2 * doc_id + variant))
        for doc_id in range(20)
        for variant in range(2)
    ]
    duplicate_id_rows = [
        (doc_id, text + " longer" * (index % 2))
        for index, (doc_id, text) in enumerate(base_rows)
    ]
    near_duplicate_rows = [
        (100 + doc_id, f"{text} twin") for doc_id, text in base_rows[::2]
    ]
    actual = collect_by_doc_id(
        find_near_duplicate_groups(
            make_documents_df(spark, duplicate_id_rows + near_duplicate_rows)
        ).filter("doc_id < 100"),
        "n_shingles",
        "n_links",
    )
    assert set(actual.values()) == {(76, 1), (77, 0)}


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, {})).collect() == []
