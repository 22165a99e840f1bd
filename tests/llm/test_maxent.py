"""Tests that the class-factored softmax is normalized and that SGD increases the training likelihood."""

import numpy as np
import pandas as pd
import pytest

from taktline.llm.maxent import (
    FREQUENT_TOKENS,
    RARE_GROUPS,
    SOFTMAX_WIDTH,
    Lexicon,
    build_softmax_batch,
    run_sgd_epoch,
    log10_probabilities,
)


def make_lexicon(n_tokens: int) -> Lexicon:
    return Lexicon(
        pd.Index(np.arange(n_tokens) + 1000),
        np.arange(n_tokens, 0, -1),
        np.arange(RARE_GROUPS) + 1.0,
    )


def choices(lexicon: Lexicon, sequences: np.ndarray, n_rows: int):
    hashes = sequences.ravel()
    counts = np.full(len(sequences), sequences.shape[1])
    return build_softmax_batch(
        hashes,
        lexicon.tokens.get_indexer(hashes),
        np.zeros(len(hashes), np.uint8),
        counts,
        n_rows,
    )


@pytest.mark.parametrize("n_tokens", [0, 70, FREQUENT_TOKENS])
def test_frequent_token_and_rare_group_probabilities_sum_to_one(n_tokens):
    lexicon = make_lexicon(n_tokens)
    weights = np.random.default_rng(0).standard_normal((99, SOFTMAX_WIDTH), np.float32)
    rare_group_representatives = range(2 * RARE_GROUPS, 3 * RARE_GROUPS)
    batch = choices(
        lexicon,
        np.array(
            [
                [1001, 7, last_token]
                for last_token in (*lexicon.tokens, *rare_group_representatives)
            ]
        ),
        99,
    )
    token_log_probs = np.bincount(
        batch.tokens, log10_probabilities(weights, lexicon, batch)
    )
    assert (10 ** token_log_probs[2::3]).sum() == pytest.approx(1, rel=1e-5)


def test_sgd_epoch_increases_log_likelihood():
    lexicon = make_lexicon(200)
    weights = np.zeros((4096, SOFTMAX_WIDTH), np.float32)
    batch = choices(lexicon, np.tile(np.arange(1000, 1200, 7), (300, 1)), len(weights))
    initial_log_likelihood = log10_probabilities(weights, lexicon, batch).sum()
    run_sgd_epoch(weights, lexicon, batch, rate=0.2)
    assert (
        log10_probabilities(weights, lexicon, batch).sum() > initial_log_likelihood / 10
    )
