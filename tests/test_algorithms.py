"""Test the distributed algorithms against brute-force results, using groups that span several tasks."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import accumulate, pairwise

import numpy as np
import pytest

from taktline.algorithms.components import connected_components
from taktline.algorithms.effects import fit_two_way_effects
from taktline.algorithms.similarity import find_nearest_matches
from taktline.algorithms.spans import DAY_S, sessionize_spans_across_days
from tests.support import assert_rows_equal, collect_rows, create_df


@pytest.fixture(scope="module")
def groups():
    """Return sorted values by key, skewed toward one hot key whose rows mostly share one value."""
    rng = random.Random(3)
    values_by_key = {
        "hot": [5.0] * 300 + [rng.uniform(0, 9) for _ in range(201)],
        "pair": [1.0, 2.0],
        "": [7.0],
    }
    return {key: sorted(values) for key, values in values_by_key.items()}


def test_sessionize_merges_spans_across_multiple_days(scattered):
    rng = random.Random(5)
    spans, expected = [], []
    for key in "abc":
        max_end = run_start = None
        for start in sorted(rng.sample(range(-5 * DAY_S, 20 * DAY_S, 3600), 90)):
            end = start + rng.choice(
                [1, 3599, 3600, 3600, 7200, 7200, 20_000] * 6 + [3 * DAY_S]
            )
            if max_end is None or start > max_end:
                max_end = run_start = start
            max_end = max(max_end, end)
            spans.append(
                (key, date(1970, 1, 1) + timedelta(days=start // DAY_S), start, end)
            )
            expected.append((key, start, run_start))
    result_df = sessionize_spans_across_days(
        create_df(scattered, "key day start_s end_s", spans), "key"
    )
    assert_rows_equal(
        collect_rows(result_df, "key", "start_s", "run_start_s"), expected
    )


@pytest.mark.parametrize("edges_per_task", [5, 1000])
def test_connected_components_handles_chain_star_and_small_graphs(
    scattered, edges_per_task
):
    chain = [f"c{n:03d}" for n in range(400)]
    spokes = [f"s{n}" for n in range(200)]
    edges = [
        *pairwise(chain),
        *((spoke, "") for spoke in spokes),
        ("ñ", "n"),
        ("n", "ñ"),
        ("ñ", "n"),
        ("x", "x"),
    ]
    labels_df = connected_components(
        create_df(scattered, "source target", edges), edges_per_task
    )
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(labels_df, "node", "component"):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {"ñ", "n"},
        {"", *spokes},
        set(chain),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def edit_distance(left, right):
    previous_row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        current_row = [i]
        for j, b in enumerate(right, start=1):
            current_row.append(
                min(
                    previous_row[j] + 1,
                    current_row[-1] + 1,
                    previous_row[j - 1] + (a != b),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def test_nearest_matches_agree_with_brute_force(scattered):
    rng = random.Random(9)

    def add_typos(text):
        for _ in range(rng.randrange(3)):
            pos = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
            text = (
                text[:pos]
                + rng.choice(["", "a", "Ñ", "😀", "\0", "ab"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    # Keys with few strings have few branch points; a small alphabet makes common prefixes and suffixes overlap.
    queries, candidates, expected = [], [], []
    for key in range(1500):
        alphabet = rng.choice(["a", "ab", "abcñ😀"])
        length = rng.choice([1, 2, 3, 5, 8, 8, 12, 40])
        original = "".join(rng.choices(alphabet, k=length))
        query_texts, candidate_texts = (
            {add_typos(original) for _ in range(rng.choice([1, 1, 2, 8]))}
            for _ in range(2)
        )
        queries += [(key, text) for text in query_texts]
        candidates += [(key, text) for text in candidate_texts]
        for query in query_texts:
            distance, best_match = min(
                (edit_distance(query.upper(), text.upper()), text)
                for text in candidate_texts
            )
            if distance <= 2:
                expected.append((key, query, best_match, distance))
    matches_df = find_nearest_matches(
        *(create_df(scattered, "key name", rows) for rows in (queries, candidates)),
        "key",
        "name",
    )
    assert_rows_equal(collect_rows(matches_df), expected)


def test_nearest_matches_scale_to_many_long_names_with_serial_numbers(spark):
    def generate_names(marker):
        name_expr = f"concat(10000 + id, '{marker}', repeat(' a pedido', 9))"
        return spark.range(20_000).selectExpr("0 AS key", f"{name_expr} AS name")

    matches_df = find_nearest_matches(
        generate_names("x"), generate_names("y"), "key", "name"
    )
    assert (
        matches_df.filter(
            "distance = 1 AND candidate = replace(name, 'x', 'y')"
        ).count()
        == 20_000
    )


def test_two_way_effects_raise_if_not_converged(spark):
    pairs_df = create_df(
        spark,
        "row_key column_key y",
        [(f"m{n // 2}", f"p{(n + 1) // 2}", n * n / 9) for n in range(20)],
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_two_way_effects(pairs_df, max_error=1e-12, max_steps=1)
