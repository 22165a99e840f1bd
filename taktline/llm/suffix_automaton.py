"""A suffix automaton over document chunks that tracks the first document in which each substring occurs."""

from dataclasses import dataclass, fields
from typing import Self

import numpy as np
import pyarrow as pa

from taktline.llm.arrays import from_list_array, counts_to_offsets, to_list_array

AUTOMATON_SCHEMA = (
    "alphabet array<bigint>, moves array<bigint>, targets array<int>, links array<int>, depths array<int>, "
    "first_docs array<bigint>"
)


@dataclass(frozen=True)
class SuffixAutomaton:
    """An array-backed suffix automaton. State 0 is the root and represents the empty string.

    ``moves`` holds the sorted transition keys ``symbol << 32 | state``, where the symbol is an index into
    ``alphabet``, and ``targets`` holds their destination states. Per state, ``links`` is the suffix link, ``depths``
    the length of its longest string and ``first_docs`` the smallest document id in which its strings occur.
    """

    alphabet: np.ndarray
    moves: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    depths: np.ndarray
    first_docs: np.ndarray

    @classmethod
    def build(cls, chunks: pa.Table) -> Self:
        """Build the automaton from one or more chunks, each with a ``doc_id`` and integer-encoded ``words``.

        Uses the online construction of Blumer et al. (1985). Chunks are appended in ``doc_id`` order, so a
        state's strings first occur in the document that created it. Clones inherit the original's document.
        """
        chunks = chunks.sort_by("doc_id")
        words, counts = from_list_array(chunks["words"])
        alphabet, symbols = np.unique(words, return_inverse=True)
        # Separate the chunks with a sentinel symbol outside the alphabet.
        symbols = np.insert(
            symbols, counts_to_offsets(counts)[1:], len(alphabet)
        ).tolist()
        doc_ids = np.repeat(chunks["doc_id"].to_numpy(), counts + 1).tolist()

        transitions = [{}]
        links = [-1]
        depths = [0]
        first_docs = [doc_ids[0]]
        last = 0
        for symbol, doc_id in zip(symbols, doc_ids):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            depths.append(depths[state] + 1)
            first_docs.append(doc_id)
            while (
                state >= 0
                and (target := transitions[state].setdefault(symbol, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if depths[target] == depths[state] + 1:
                links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            depths.append(depths[state] + 1)
            first_docs.append(first_docs[target])
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = links[state]

        transition_keys = np.array(
            [
                symbol << 32 | state
                for state, table in enumerate(transitions)
                for symbol in table
            ]
        )
        targets = np.array(
            [target for table in transitions for target in table.values()], np.int32
        )
        order = np.argsort(transition_keys)
        state_arrays = (
            np.array(links, np.int32).clip(0),
            np.array(depths, np.int32),
            np.array(first_docs),
        )
        return cls(alphabet, transition_keys[order], targets[order], *state_arrays)

    def to_row(self) -> dict[str, pa.Array]:
        """Serialize the automaton as a single row matching ``AUTOMATON_SCHEMA``."""
        return {
            name: to_list_array(values, np.array([len(values)]))
            for name, values in vars(self).items()
        }

    @classmethod
    def from_row(cls, table: pa.Table, row: int) -> Self:
        return cls(*(table[field.name][row].values.to_numpy() for field in fields(cls)))

    def matching_statistics(
        self, words: np.ndarray, counts: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return, for each word, the length of the longest match ending there in a document with a smaller id.

        Vectorized over chunks: at each step, every chunk follows a transition if it can, and a suffix link otherwise.
        """
        symbols = np.searchsorted(self.alphabet, words)
        symbols = (
            np.where(self.alphabet.take(symbols, mode="clip") == words, symbols, -1)
            << 32
        )
        match_lengths = np.zeros(len(words), np.int64)
        offsets = counts_to_offsets(counts)
        pos, end = offsets[:-1], offsets[1:]
        state = length = np.zeros(len(counts), np.int64)
        while (active := pos < end).any():
            if not active.all():
                pos, end, state, length, doc_ids = (
                    values[active] for values in (pos, end, state, length, doc_ids)
                )
            transition_key = symbols[pos] | state
            transition_idx = np.minimum(
                self.moves.searchsorted(transition_key), len(self.moves) - 1
            )
            target = self.targets[transition_idx]
            matched = (self.moves[transition_idx] == transition_key) & (
                self.first_docs[target] < doc_ids
            )
            consumed = matched | (state == 0)
            state = np.where(matched, target, self.links[state])
            match_lengths[pos] = length = np.where(
                matched, length + 1, self.depths[state]
            )
            pos = pos + consumed
        return match_lengths
