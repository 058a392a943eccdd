"""Compute one tile of the product of an incidence matrix with its transpose."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from lendloom.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    offsets_to_row_indices,
    concat_ranges,
    slice_by_size,
)
from lendloom.llm.components import local_connected_components

LINKS_SCHEMA = "node bigint, root bigint, n_links bigint"

# Number of pairs, or dense panel cells, held in memory per batch.
STEP_CELLS = 2_000_000

# Columns that contribute to more than this fraction of a tile's cells use dense multiplication.
DENSITY_THRESHOLD = 1 / 256


class _ColumnarTileSide:
    """One side of a tile, in compressed sparse column (CSC) format."""

    def __init__(
        self,
        row_indices: np.ndarray,
        column_indices: np.ndarray,
        n_rows: int,
        n_columns: int,
    ):
        self.n_rows = n_rows
        self.rows = row_indices[np.argsort(column_indices)]
        self.heights = np.bincount(column_indices, minlength=n_columns)
        self.starts = lengths_to_offsets(self.heights)

    def entries(self, columns: np.ndarray) -> np.ndarray:
        return self.rows[concat_ranges(self.starts[columns], self.heights[columns])]

    def panel(self, columns: np.ndarray) -> np.ndarray:
        dense = np.zeros((len(columns), self.n_rows), np.float32)
        dense[
            offsets_to_row_indices(lengths_to_offsets(self.heights[columns])),
            self.entries(columns),
        ] = 1
        return dense


def compute_intersection_sizes(
    left_keys: pa.ChunkedArray, right_keys: pa.ChunkedArray
) -> np.ndarray:
    """Count the keys shared by each pair of left and right rows."""
    sides = flatten_lists(left_keys), flatten_lists(right_keys)
    unique_keys, column_indices = np.unique(
        np.concatenate([keys for keys, _ in sides]), return_inverse=True
    )
    left, right = (
        _ColumnarTileSide(
            offsets_to_row_indices(offsets), columns, len(offsets) - 1, len(unique_keys)
        )
        for (_, offsets), columns in zip(
            sides, np.split(column_indices, [len(sides[0][0])])
        )
    )
    counts = np.zeros((left.n_rows, right.n_rows), np.int64)
    n_pairs = left.heights * right.heights
    dense_columns = np.flatnonzero(n_pairs > DENSITY_THRESHOLD * counts.size)
    for batch in slice_by_size(
        np.full(len(dense_columns), max(counts.shape)), STEP_CELLS
    ):
        counts += (
            left.panel(dense_columns[batch]).T @ right.panel(dense_columns[batch])
        ).astype(np.int64)
    sparse_columns = np.flatnonzero(
        (n_pairs > 0) & (n_pairs <= DENSITY_THRESHOLD * counts.size)
    )
    for batch in slice_by_size(n_pairs[sparse_columns], STEP_CELLS):
        entry_columns = np.repeat(
            sparse_columns[batch], left.heights[sparse_columns[batch]]
        )
        cells = (
            np.repeat(left.entries(sparse_columns[batch]), right.heights[entry_columns])
            * right.n_rows
        )
        cells += right.entries(entry_columns)
        counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)
    return counts


def _apply_size_filter(
    rows: pa.Table, candidates: pa.Table, threshold: Fraction
) -> pa.Table:
    """Keep rows whose set size could meet the Jaccard threshold with at least one candidate."""
    sizes = rows["size"].to_numpy()
    candidate_sizes = np.sort(candidates["size"].to_numpy())
    numerator = threshold.numerator
    denominator = threshold.denominator
    first_match = np.searchsorted(candidate_sizes * denominator, sizes * numerator)
    return rows.filter(
        first_match
        < np.searchsorted(candidate_sizes * numerator, sizes * denominator, "right")
    )


def tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link rows of blocks ``low`` and ``high`` whose Jaccard similarity meets ``threshold``.

    Pairs are aggregated within the task and never shuffled. Each linked row gets the ``root`` of
    its connected component within the tile, and ``n_links``, the number of documents represented
    by its neighbours in the tile.
    """
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = tile.filter(block == low)
    right = tile.filter(block == high)
    left, right = _apply_size_filter(left, right, threshold), _apply_size_filter(
        right, left, threshold
    )
    size_sums = left["size"].to_numpy()[:, None] + right["size"].to_numpy()
    overlap = compute_intersection_sizes(left["keys"], right["keys"])
    is_linked = (
        overlap * threshold.denominator >= (size_sums - overlap) * threshold.numerator
    )
    i, j = np.nonzero(np.triu(is_linked, 1) if low == high else is_linked)

    combined = pa.concat_tables([left, right])
    nodes, first_rows, node_indices = np.unique(
        combined["node"].to_numpy(), return_index=True, return_inverse=True
    )
    i = node_indices[i]
    j = node_indices[len(left) + j]
    copies = combined["copies"].to_numpy()[first_rows]
    n_links = np.bincount(i, copies[j], len(nodes)) + np.bincount(
        j, copies[i], len(nodes)
    )
    roots = nodes[local_connected_components(len(nodes), i, j)]
    links = pa.table(
        {"node": nodes, "root": roots, "n_links": n_links.astype(np.int64)}
    )
    return links.filter(n_links > 0)
