"""Brute-force reference implementations of the operators in plain Python."""

import math
import re
from collections import Counter
from itertools import combinations


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def sliding_windows(words: list, width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def find_connected_components(
    sets: dict[int, set], min_percent: int = 80
) -> dict[int, tuple[int, int]]:
    """Return each set's component ID (the smallest member ID) and degree in the Jaccard similarity graph."""
    components = {key: {key} for key in sets}
    degrees = Counter()
    for left, right in combinations(sets, 2):
        n_shared = len(sets[left] & sets[right])
        if n_shared and 100 * n_shared >= min_percent * (
            len(sets[left]) + len(sets[right]) - n_shared
        ):
            degrees.update((left, right))
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return {key: (min(components[key]), degrees[key]) for key in sets}


def near_duplicate_groups(
    texts: dict[int, str | None], width: int = 5, min_percent: int = 80
) -> dict[int, tuple]:
    """Return each document's shingle count, component ID and degree."""
    words_by_doc = {
        doc_id: words_of(text, lower=True) for doc_id, text in texts.items()
    }
    shingles = {
        key: set(sliding_windows(words, min(width, len(words)) or 1))
        for key, words in words_by_doc.items()
    }
    return {
        doc_id: (len(shingles[doc_id]), *result)
        for doc_id, result in find_connected_components(shingles, min_percent).items()
    }


def words_without_repeats(
    texts: dict[int, str | None], width: int = 50
) -> dict[int, list[str]]:
    """Return each document's words, excluding those covered by an n-gram that occurs in an earlier document."""
    seen, remaining_words = set(), {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        windows = sliding_windows(words, width)
        covered = {
            start + i
            for start, window in enumerate(windows)
            if window in seen
            for i in range(width)
        }
        remaining_words[doc_id] = [
            word for position, word in enumerate(words) if position not in covered
        ]
        seen.update(windows)
    return remaining_words


def text_statistics(text: str | None) -> dict[str, int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = sliding_windows(words, 8)
    counts = Counter(windows)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + i
                for start, window in enumerate(windows)
                if counts[window] > 1
                for i in range(8)
            }
        ),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
        "n_capitals": len(re.findall("[A-Z]", text or "")),
    }


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between ``passage`` and any substring of ``text``."""
    costs = [0] * (len(text) + 1)
    for row, passage_char in enumerate(passage, 1):
        prev_costs, costs = costs, [row]
        for column, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[column] + (text_char != passage_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def unigram_scores(
    texts: dict[int, str | None], train_ids: set[int]
) -> dict[int, tuple[int, int, int, float]]:
    """Return each document's total, in-vocabulary and training token counts and add-one smoothed log10 probability."""
    tokens = {
        doc_id: [*words_of(text, lower=True), None] for doc_id, text in texts.items()
    }
    counts = Counter(token for doc_id in train_ids for token in tokens[doc_id])
    total = counts.total()
    return {
        doc_id: (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in doc_tokens
            ),
        )
        for doc_id, doc_tokens in tokens.items()
    }
