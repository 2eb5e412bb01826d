"""Fuzzy-match words against a lexicon by traversing a trie with Levenshtein automata.

Each word has a Levenshtein automaton in the bit-parallel form of Wu and Manber (1992): bit i of
row e is set if its first i characters can be matched with e edits. All words traverse the trie
together, breadth first, and a branch is pruned as soon as its automaton has no active state.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tillhouse.llm.batches import lengths_to_offsets, owners

# A term up to this length, and any word within its allowed edit distance, fits in 32 states.
MAX_TERM_LENGTH = 29

_MAX_EDITS = 2
_BRANCHES_PER_BATCH = 1 << 19


def allowed_edits(term: str) -> int:
    """Return the term's maximum edit distance, which is 0 for short terms to avoid false matches."""
    return (len(term) >= 5) + (len(term) >= 9)


class LexiconTrie:
    """A trie of terms given in priority order. Ties in edit distance go to the earlier term."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"a term must have from 1 to {MAX_TERM_LENGTH} characters")
        prefixes = {term[:end] for term in terms for end in range(len(term) + 1)} | {""}
        # Nodes are numbered breadth first, so each node's children are contiguous.
        ordered = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        nodes = {prefix: node for node, prefix in enumerate(ordered)}
        parents = np.array([nodes[prefix[:-1]] for prefix in ordered[1:]], np.int64)
        self._children = 1 + lengths_to_offsets(
            np.bincount(parents, minlength=len(nodes))
        )
        self._letter = np.array(
            [0] + [ord(prefix[-1]) for prefix in ordered[1:]], np.uint32
        )
        self._term = np.full(len(nodes), -1)
        self._edits_below = np.zeros(len(nodes), np.int64)
        self._edits = np.array([allowed_edits(term) for term in terms], np.int64)
        for term_idx, term in reversed(list(enumerate(terms))):
            path = [nodes[term[:end]] for end in range(len(term) + 1)]
            self._term[path[-1]] = term_idx
            self._edits_below[path] = np.maximum(
                self._edits_below[path], self._edits[term_idx]
            )
        self._longest = max(
            (len(term) + allowed_edits(term) for term in terms), default=0
        )

    def nearest(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index and edit distance, both -1 if no term matches."""
        term_idx = np.full(len(words), -1)
        distance = np.full(len(words), -1)
        candidates = np.flatnonzero([0 < len(word) <= self._longest for word in words])
        batch_size = max(1, _BRANCHES_PER_BATCH // max(1, len(self._edits)))
        for start in range(0, len(candidates), batch_size):
            batch = candidates[start : start + batch_size]
            matches = self._descend(np.array([words[i] for i in batch], "U32"))
            matches = matches[:, np.lexsort(matches[::-1])]
            word_idx, closest = np.unique(matches[0], return_index=True)
            distance[batch[word_idx]], term_idx[batch[word_idx]] = matches[1:, closest]
        return term_idx, distance

    def _descend(self, words: np.ndarray) -> np.ndarray:
        """Return all matches as three rows: word index, edit distance and term index."""
        letters = words.view(np.uint32).reshape(len(words), -1)
        accepting = np.uint32(1) << np.char.str_len(words).astype(np.uint32)
        word_idx = np.arange(len(words))
        node = np.zeros(len(words), np.int64)
        initial_states = [[(2 << edits) - 1] for edits in range(_MAX_EDITS + 1)]
        states = np.array(initial_states, np.uint32).repeat(len(words), axis=1)
        matches = []
        while len(word_idx):
            child_offsets = lengths_to_offsets(
                self._children[node + 1] - self._children[node]
            )
            parent = owners(child_offsets)
            node = (
                self._children[node[parent]]
                + np.arange(len(parent))
                - child_offsets[parent]
            )
            word_idx = word_idx[parent]
            prev = states[:, parent]

            char_matches = letters[word_idx] == self._letter[node, None]
            states = (
                prev & np.packbits(char_matches, bitorder="little").view(np.uint32)
            ) << 1
            for edits in range(1, _MAX_EDITS + 1):
                states[edits] |= (
                    prev[edits - 1] | (prev[edits - 1] | states[edits - 1]) << 1
                )
            states &= accepting[word_idx] | accepting[word_idx] - 1

            distance = (states & accepting[word_idx] == 0).sum(axis=0)
            term_idx = self._term[node]
            matched = np.flatnonzero(
                (term_idx >= 0) & (distance <= self._edits[term_idx])
            )
            matches.append(
                np.stack([word_idx[matched], distance[matched], term_idx[matched]])
            )
            active = np.flatnonzero(
                states[self._edits_below[node], np.arange(len(node))]
            )
            word_idx = word_idx[active]
            node = node[active]
            states = states[:, active]
        return np.hstack(matches)
