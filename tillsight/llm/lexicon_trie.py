"""Fuzzy term lookup using Levenshtein automata intersected with a trie.

Each query word is a nondeterministic automaton with one state bit vector per edit distance: bit
``i`` is set if the current trie prefix is within that distance of the word's first ``i`` letters.
The trie is traversed breadth-first for all words at once, pruning branches with no active state.
A prefilter also skips branches whose terms differ too much from the word in length or letter set.
"""

from collections.abc import Sequence

import numpy as np

from tillsight.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

MAX_EDITS = 2
MAX_TERM_LENGTH = 60
NO_TERM = -1

_MASKS_PER_BATCH = 2**17


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance: one per four letters, capped at ``MAX_EDITS``."""
    return min(len(term) // 4, MAX_EDITS)


class LexiconTrie:
    """A trie of terms, stored in breadth-first order so that sibling nodes are contiguous."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"a term has 1 to {MAX_TERM_LENGTH} characters")
        prefixes = {
            "",
            *(term[: end + 1] for term in terms for end in range(len(term))),
        }
        nodes = {
            prefix: n
            for n, prefix in enumerate(sorted(prefixes, key=lambda x: (len(x), x)))
        }
        last_letters = [ord(prefix[-1]) if prefix else 0 for prefix in nodes]
        self._alphabet, self._letter = np.unique(last_letters, return_inverse=True)
        parents = np.array([nodes[prefix[:-1]] for prefix in nodes if prefix], np.int64)
        self._children = np.bincount(parents, minlength=len(nodes))
        self._first_child = lengths_to_offsets(self._children) + 1

        # Each node stores the term ending there and aggregates over the terms in its subtree: the
        # maximum edit distance, allowed word lengths, and the union and intersection of letters.
        self._term = np.full(len(nodes), NO_TERM)
        self._edits = np.zeros(len(nodes), np.uint8)
        self._lengths = np.zeros(len(nodes), np.uint64)
        self._some_letters = np.zeros(len(nodes), np.uint64)
        self._all_letters = ~self._some_letters
        self._term_edits = np.array([allowed_edits(term) for term in terms], np.int64)
        for term_idx, term in enumerate(terms):
            path = [nodes[term[:end]] for end in range(len(term) + 1)]
            edits = allowed_edits(term)
            self._term[path[-1]] = term_idx
            self._edits[path] = np.maximum(self._edits[path], edits)
            self._lengths[path] |= np.uint64(
                (2 ** (2 * edits + 1) - 1) << (len(term) - edits)
            )
            letter_set = np.bitwise_or.reduce(_letter_bitmasks(self._letter[path[1:]]))
            self._some_letters[path] |= letter_set
            self._all_letters[path] &= letter_set

    def closest(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        max_edits: int = MAX_EDITS,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the closest term's index and edit distance for each word in ``codes``.

        A match must be within both the term's edit limit and ``max_edits``. Ties are broken by
        lowest term index, and unmatched words get ``NO_TERM``.
        """
        radix = len(self._term_edits) + 1
        unmatched = (MAX_EDITS + 1) * radix
        best = np.full(len(starts), unmatched)
        eligible = np.flatnonzero(
            self._lengths[0] >> np.minimum(lengths, 63).astype(np.uint64) & 1
        )
        batch_size = max(1, _MASKS_PER_BATCH // len(self._alphabet))
        for offset in range(0, len(eligible), batch_size):
            batch = eligible[offset : offset + batch_size]
            masks, letter_sets = self._letter_masks(
                codes, starts[batch], lengths[batch]
            )
            for word, term, edits in self._walk(
                masks, letter_sets, lengths[batch], max_edits
            ):
                np.minimum.at(best, batch[word], edits * radix + term)
        return np.where(best < unmatched, best % radix, NO_TERM), best // radix

    def _letter_masks(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        """Return a position mask per (word, letter) pair and a letter bitset per word.

        Bit ``i + 1`` of a position mask is set if the letter occurs at index ``i`` of the word.
        """
        letters = codes[concat_ranges(starts, lengths)]
        column = np.searchsorted(self._alphabet, letters, side="right") - 1
        # Map letters outside the alphabet to the root's column, which no transition reads.
        column *= self._alphabet[column] == letters
        masks = np.zeros(len(starts) * len(self._alphabet), np.uint64)
        bits = np.uint64(1) << concat_ranges(np.ones_like(starts), lengths).astype(
            np.uint64
        )
        np.add.at(
            masks,
            lengths_to_parent_indices(lengths) * len(self._alphabet) + column,
            bits,
        )
        return masks, np.bitwise_or.reduceat(
            _letter_bitmasks(column), lengths_to_offsets(lengths)[:-1]
        )

    def _walk(
        self,
        masks: np.ndarray,
        letter_sets: np.ndarray,
        lengths: np.ndarray,
        max_edits: int,
    ):
        """Yield the (word indices, term indices, edit distances) matched at each trie depth."""
        accept_bits = np.uint64(1) << lengths.astype(np.uint64)
        word, node = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
        states = [
            np.full(len(word), 2 ** (n + 1) - 1, np.uint64)
            for n in range(max_edits + 1)
        ]
        while len(word):
            parent_idx = lengths_to_parent_indices(self._children[node])
            node = concat_ranges(self._first_child[node], self._children[node])
            word_letters = letter_sets[word][parent_idx]
            length_bit = accept_bits[word][parent_idx]
            n_extra = np.bitwise_count(word_letters & ~self._some_letters[node])
            n_missing = np.bitwise_count(self._all_letters[node] & ~word_letters)
            eligible = np.maximum(n_extra, n_missing) <= self._edits[node]
            eligible = np.flatnonzero(
                eligible & (self._lengths[node] & length_bit != 0)
            )
            parent_idx, node = parent_idx[eligible], node[eligible]
            word, prev_states = word[parent_idx], [
                state[parent_idx] for state in states
            ]

            match_mask = masks[word * len(self._alphabet) + self._letter[node]]
            states = [(prev_states[0] << 1) & match_mask]
            for prev_lower, prev in zip(prev_states, prev_states[1:]):
                states.append(
                    (prev << 1) & match_mask
                    | prev_lower
                    | (prev_lower | states[-1]) << 1
                )

            terminals = np.flatnonzero(self._term[node] != NO_TERM)
            term = self._term[node[terminals]]
            edits = sum(
                state[terminals] & accept_bits[word[terminals]] == 0 for state in states
            )
            accepted = edits <= np.minimum(self._term_edits[term], max_edits)
            yield word[terminals[accepted]], term[accepted], edits[accepted]

            active = np.flatnonzero(np.choose(self._edits[node], states, mode="clip"))
            word, node, states = (
                word[active],
                node[active],
                [state[active] for state in states],
            )


def _letter_bitmasks(columns: np.ndarray) -> np.ndarray:
    """Map each letter to one of 64 bits. Collisions only make the prefilter less selective."""
    return np.uint64(1) << (columns & 63).astype(np.uint64)
