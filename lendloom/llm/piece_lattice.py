"""A lattice of all vocabulary matches in a text, with unigram and BPE segmentation."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

from lendloom.llm.arrays import (
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    run_start_mask,
)

NO_PIECE = (1 << 24) - 1

# Longer segments are merged individually with a heap, since each pass does one merge per segment.
_MAX_MULTIPASS_LENGTH = 96


def find_occurrences(
    text: np.ndarray, pieces: np.ndarray, piece_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and piece index of every match, using a suffix array of ``text``.

    Suffixes are sorted several characters at a time, only as deep as the pieces require. A suffix's
    sort key packs its current rank in the high bits and its next characters in the low bits, so two
    binary searches per piece narrow the piece's range of suffixes at every depth.
    """
    present = np.bincount(text, minlength=int(pieces.max(initial=0)) + 1) > 0
    char_codes = present.cumsum() * present
    bits = int(char_codes.max()).bit_length()
    step = (62 - len(text).bit_length()) // bits
    lengths = np.diff(piece_offsets)
    text_codes = np.append(
        char_codes[text], np.zeros(lengths.max(initial=0) + step, np.int64)
    )
    piece_codes = np.append(char_codes[pieces], np.zeros(step, np.int64))

    piece = np.flatnonzero(
        np.minimum.reduceat(piece_codes[: len(pieces)], piece_offsets[:-1]) > 0
    )
    piece_rank = np.zeros_like(piece)
    suffixes = np.arange(len(text))
    rank = 0
    positions = [piece[:0]]
    piece_indices = [piece[:0]]
    depth = 0
    while len(piece):
        keys = rank
        min_key = piece_rank
        remaining = lengths[piece] - depth
        for offset in range(depth, depth + step):
            keys = keys << bits | text_codes[offset:][suffixes]
            within_piece = offset < lengths[piece]
            min_key = (
                min_key << bits
                | piece_codes[piece_offsets[piece] + offset] * within_piece
            )
        order = np.argsort(keys)
        keys, suffixes = keys[order], suffixes[order]
        first = np.searchsorted(keys, min_key)
        count = (
            np.searchsorted(
                keys, min_key + (1 << bits * np.maximum(step - remaining, 0))
            )
            - first
        )
        is_complete = remaining <= step
        positions.append(
            suffixes[concat_ranges(first[is_complete], count[is_complete])]
        )
        piece_indices.append(np.repeat(piece[is_complete], count[is_complete]))

        is_active = ~is_complete & (count > 0)
        groups, group_idx = np.unique(first[is_active], return_index=True)
        sizes = count[is_active][group_idx]
        suffixes = suffixes[concat_ranges(groups, sizes)]
        rank = np.repeat(groups, sizes)
        piece = piece[is_active]
        piece_rank = first[is_active]
        depth = depth + step
    return np.concatenate(positions), np.concatenate(piece_indices)


class Lattice(NamedTuple):
    """Edges sorted by position. Each edge packs its start, length and piece into one integer.

    Every character has a single-character edge, with ``NO_PIECE`` if it is out of vocabulary.
    ``singles[i]`` is the index of that edge, which is the first edge starting at ``i``.
    """

    edges: np.ndarray
    singles: np.ndarray

    @classmethod
    def of(
        cls, text: np.ndarray, pieces: np.ndarray, piece_offsets: np.ndarray
    ) -> Lattice:
        start, piece = find_occurrences(text, pieces, piece_offsets)
        length = np.diff(piece_offsets)[piece]
        is_unknown = np.ones(len(text), bool)
        is_unknown[start[length == 1]] = False
        fallbacks = np.flatnonzero(is_unknown) << 32 | 1 << 24 | NO_PIECE
        edges = np.sort(np.concatenate([start << 32 | length << 24 | piece, fallbacks]))
        return cls(edges, np.flatnonzero(run_start_mask(edges >> 32)))

    def piece_at(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Return the piece that covers exactly this span, or ``NO_PIECE``."""
        span = start << 8 | np.minimum(length, 255)
        edge = self.edges[np.searchsorted(self.edges[:-1], span << 24)]
        return np.where(edge >> 24 == span, edge & NO_PIECE, NO_PIECE)

    def stretches(self) -> np.ndarray:
        """Return the offsets that no edge crosses, which delimit minimal independent segments."""
        longest = self.edges[np.append(self.singles[1:], len(self.edges)) - 1]
        max_end = np.maximum.accumulate((longest >> 32) + (longest >> 24 & 255))
        return np.append(0, max_end[max_end == np.arange(len(max_end)) + 1])


def best_path(lattice: Lattice, scores: np.ndarray) -> np.ndarray:
    """Return the token start positions of the highest-scoring (Viterbi) path for a unigram model.

    Edges are relaxed in order of position, vectorized across all segments.
    """
    offsets = lattice.stretches()
    segment = offsets_to_row_indices(offsets)
    n = len(lattice.singles)
    start = lattice.edges >> 32
    length = lattice.edges >> 24 & 255
    # An unknown character scores 10 below the worst piece, as in ``sentencepiece``.
    edge_scores = np.append(scores, scores.min() - 10)[
        np.minimum(lattice.edges & NO_PIECE, len(scores))
    ]
    relative_start = start - offsets[segment[start]]
    order = np.argsort(relative_start, kind="stable")
    best = np.full(n + 1, -np.inf)
    backpointers = np.zeros(n + 1, np.int64)
    for edges in np.split(order, run_offsets(relative_start[order])[1:-1]):
        total = edge_scores[edges] + (
            best[start[edges]] if relative_start[edges[0]] else 0
        )
        stop = start[edges] + length[edges]
        better = total > best[stop]
        best[stop[better]], backpointers[stop[better]] = (
            total[better],
            start[edges[better]],
        )
    is_start, pos = np.zeros(n, bool), offsets[1:]
    while len(pos):
        pos = backpointers[pos]
        is_start[pos] = True
        pos = pos[pos > offsets[segment[pos]]]
    return np.flatnonzero(is_start)


def _merge_with_heap(
    edges: np.ndarray, ranks: np.ndarray, start: int, stop: int
) -> list[int]:
    """Apply BPE merges to one segment and return the token boundaries they remove."""
    rank_by_span = dict(zip((edges >> 24).tolist(), ranks.tolist()))
    next_pos = {pos: pos + 1 for pos in range(start, stop)}
    prev_pos = {pos + 1: pos for pos in range(start, stop)}
    heap, removed_boundaries = [], []

    def push_candidate(left: int, middle: int) -> None:
        if left is not None and middle in next_pos:
            right = next_pos[middle]
            if (
                rank := rank_by_span.get(left << 8 | min(right - left, 255))
            ) is not None:
                heapq.heappush(heap, (rank, left, middle, right))

    for pos in range(start, stop - 1):
        push_candidate(pos, pos + 1)
    while heap:
        _, left, middle, right = heapq.heappop(heap)
        if next_pos.get(left) == middle and next_pos.get(middle) == right:
            next_pos[left], prev_pos[right] = next_pos.pop(middle), left
            removed_boundaries.append(middle)
            push_candidate(prev_pos.get(left), left)
            push_candidate(left, right)
    return removed_boundaries


def merged_path(lattice: Lattice, scores: np.ndarray) -> np.ndarray:
    """Return the token start positions after applying all possible BPE merges.

    Starting from single characters, repeatedly merge the adjacent pair whose piece has the best
    score, taking the leftmost on a tie. This matches the ids from ``sentencepiece``, whereas the
    highest-scoring path would not: the scores of a BPE model are merge priorities.
    """
    ranks = np.append(np.unique(-scores, return_inverse=True)[1], NO_PIECE)
    offsets = lattice.stretches()
    is_start = np.ones(len(lattice.singles), bool)
    sizes = np.diff(offsets)
    first_edges = np.append(lattice.singles, len(lattice.edges))
    for segment in np.flatnonzero(sizes > _MAX_MULTIPASS_LENGTH):
        first, stop = offsets[segment : segment + 2].tolist()
        edges = lattice.edges[first_edges[first] : first_edges[stop]]
        rank = ranks[np.minimum(edges & NO_PIECE, len(scores))]
        is_start[_merge_with_heap(edges, rank, first, stop)] = False

    is_short = (sizes > 1) & (sizes <= _MAX_MULTIPASS_LENGTH)
    start, n_tokens = (
        concat_ranges(offsets[:-1][is_short], sizes[is_short]),
        sizes[is_short],
    )
    stop = start + 1

    def get_pair_rank(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        piece = lattice.piece_at(start[left], stop[right] - start[left])
        return ranks[np.minimum(piece, len(scores))]

    rank = ranks[np.minimum(lattice.piece_at(start, 2), len(scores))]
    while len(n_tokens):
        segment_starts = np.cumsum(n_tokens) - n_tokens
        best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), segment_starts)
        can_merge = best >> 32 != NO_PIECE
        left = best[can_merge] & 0xFFFFFFFF
        first = segment_starts[can_merge]
        last = (segment_starts + n_tokens - 1)[can_merge]
        is_start[start[left + 1]], stop[left], rank[left] = (
            False,
            stop[left + 1],
            NO_PIECE,
        )
        with_next = left[left + 1 < last]
        with_prev = left[left > first]
        rank[with_next] = get_pair_rank(with_next, with_next + 2)
        rank[with_prev - 1] = get_pair_rank(with_prev - 1, with_prev)
        keep_mask = np.repeat(can_merge, n_tokens)
        keep_mask[left + 1] = False
        start, stop, rank, n_tokens = (
            start[keep_mask],
            stop[keep_mask],
            rank[keep_mask],
            n_tokens[can_merge] - 1,
        )
    return np.flatnonzero(is_start)
