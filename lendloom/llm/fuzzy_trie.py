"""Fuzzy matching of words against a lexicon by edit distance.

Each word becomes a bit-parallel Levenshtein automaton: bit ``i`` of state row ``e`` is set when the
characters read so far are within ``e`` edits of the word's length-``i`` prefix. A depth-first
traversal of the lexicon trie advances all automata at once and prunes those that cannot match. An
edit is an insertion, deletion, substitution or transposition of adjacent characters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from lendloom.llm.arrays import utf8_to_code_points, offsets_to_row_indices

MAX_EDITS = 2

# Ensures that the automaton states fit in 64 bits for any word within edit distance of a term.
MAX_TERM_LENGTH = 60


# A term ending in this wildcard is a stem, and matches every word with that prefix.
STEM_WILDCARD = "*"


def allowed_edits(term: str) -> int:
    """Return the edit limit: 0 for stems and short terms, as most short words are one edit from another."""
    return 0 if term.endswith(STEM_WILDCARD) else (len(term) >= 5) + (len(term) >= 9)


@dataclass
class _TrieNode:
    """``edits`` bounds the edit distance of subtree matches; ``shortest``/``longest``, their length."""

    children: dict[int, _TrieNode] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    edits: int = 0
    shortest: int = MAX_TERM_LENGTH
    longest: float = 0


def _advance_states(
    states: list[np.ndarray], swaps: list[np.ndarray], char_mask: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Consume one character; ``char_mask`` has bit ``i`` set if it is the word's ``i``-th character.

    ``swaps[e]`` holds the states of row ``e + 1`` reached if it completes a transposition.
    """
    next_states = [states[0] << 1 & char_mask]
    for prev_row, row, pending_swap in zip(states, states[1:], swaps):
        edit_states = (
            prev_row | (prev_row | next_states[-1]) << 1 | pending_swap & char_mask << 1
        )
        next_states.append(row << 1 & char_mask | edit_states)
    return next_states, [prev_row << 2 & char_mask for prev_row in states[:-1]]


class LexiconTrie:
    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"terms must have 1 to {MAX_TERM_LENGTH} characters")
        self.terms, self.root = list(terms), _TrieNode()
        for term_idx, term in enumerate(terms):
            node = self.root
            edits = allowed_edits(term)
            chars = term.removesuffix(STEM_WILDCARD)
            for char in chars:
                node = node.children.setdefault(ord(char), _TrieNode())
                node.edits = max(node.edits, edits)
                node.shortest = min(node.shortest, len(chars) - edits)
                node.longest = max(
                    node.longest, len(term) + edits if chars == term else math.inf
                )
            node.terms.append(term_idx)

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index (lowest on ties, -1 if none) and edit distance."""
        chars, offsets = utf8_to_code_points(words)
        lengths = np.diff(offsets)
        word_indices = offsets_to_row_indices(offsets)
        position_bits = np.uint64(2) << (
            np.arange(len(chars)) - offsets[word_indices]
        ).astype(np.uint64)
        masks: dict[int, np.ndarray] = {}

        def get_char_mask(char: int) -> np.ndarray:
            if char not in masks:
                positions = np.flatnonzero(chars == char)
                masks[char] = np.zeros(len(words), np.uint64)
                np.add.at(
                    masks[char], word_indices[positions], position_bits[positions]
                )
            return masks[char]

        n_terms = max(len(self.terms), 1)
        best = np.full(len(words), (MAX_EDITS + 1) * n_terms)
        initial_states = [
            np.full(len(words), (2 << edits) - 1, np.uint64)
            for edits in range(MAX_EDITS + 1)
        ]
        initial_swaps = [np.zeros(len(words), np.uint64)] * MAX_EDITS
        stack = [(self.root, np.arange(len(words)), initial_states, initial_swaps)]
        while stack:
            node, candidates, states, swaps = stack.pop()
            length = lengths[candidates]
            for term_idx in node.terms:
                term = self.terms[term_idx]
                for edits, row in enumerate(states[: allowed_edits(term) + 1]):
                    at_end = row >> length.astype(np.uint64) & 1 > 0
                    accepted = candidates[
                        row > 0 if term.endswith(STEM_WILDCARD) else at_end
                    ]
                    best[accepted] = np.minimum(
                        best[accepted], edits * n_terms + term_idx
                    )
            for char, child in node.children.items():
                next_states, next_swaps = _advance_states(
                    states[: child.edits + 1], swaps, get_char_mask(char)[candidates]
                )
                is_valid_length = (length >= child.shortest) & (length <= child.longest)
                if len(
                    active := np.flatnonzero((next_states[-1] > 0) & is_valid_length)
                ):
                    child_state = (
                        [row[active] for row in rows]
                        for rows in (next_states, next_swaps)
                    )
                    stack.append((child, candidates[active], *child_state))
        distance, term = np.divmod(best, n_terms)
        return np.where(distance > MAX_EDITS, -1, term), distance
