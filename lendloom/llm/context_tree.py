"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), fitted on Spark.

A byte is encoded as eight binary decisions. A tree node represents one decision (the bits of the
byte so far) in one context (up to ``depth`` preceding bytes), and counts the zeros and ones that
followed in training. Its weighted probability is the mean of its own Krichevsky-Trofimov (KT)
estimate and the product over its children, so the root mixes all context depths.

An n-gram packs a byte and its context into one little-endian integer, oldest byte lowest. A node's
key has the decision in the high bits and the context in the low bits, so its parent is ``key >> 8``.

The tree is split two levels above its leaves. The *subtrees* below the split are independent, as
are the 255 *upper trees* above it, one per decision. Both are weighted on executors, and each is
bounded in size by the number of three-byte combinations, regardless of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendloom.sources.tables import materialize

MIN_DEPTH, MAX_DEPTH = 2, 6

# Target number of n-grams per group when computing subtree weights.
NGRAMS_PER_GROUP = 20_000

_ROOTS_SCHEMA = "key bigint, zeros double, ones double, below double, group bigint"
_MIXTURE_SCHEMA = "key bigint, for_zero double, for_one double, rest double"

_LOG_GAMMA_OF_HALVES = np.array(
    [math.inf, *(math.lgamma(n / 2) for n in range(1, 512))]
)


class _TreeLevel(NamedTuple):
    """The nodes at one depth. ``parent_of`` maps each node one level down to its parent's index."""

    parent_of: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    def mix(
        self, node: np.ndarray, bit: np.ndarray, child_prob: np.ndarray
    ) -> np.ndarray:
        """Mix the KT estimate of ``bit`` at ``node`` with its probability in the longer context."""
        estimate = (self.counts[bit, node] + 0.5) / (
            self.counts[:, node].sum(axis=0) + 1
        )
        return self.own_share[node] * estimate + (1 - self.own_share[node]) * child_prob


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute ``lgamma`` of multiples of 0.5 by table lookup, or by Stirling's series if large."""
    is_large = values >= len(_LOG_GAMMA_OF_HALVES) / 2
    result = _LOG_GAMMA_OF_HALVES[np.where(is_large, 0, 2 * values).astype(np.int64)]
    x = values[is_large]
    series = 1 / (12 * x) - 1 / (360 * x**3)
    result[is_large] = (x - 0.5) * np.log(x) - x + math.log(2 * math.pi) / 2 + series
    return result


def kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with these counts."""
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _compute_level_weights(
    keys: np.ndarray, counts: np.ndarray, log_children: np.ndarray | None, n_levels: int
) -> Iterator[_TreeLevel]:
    """Compute weights for ``n_levels`` levels, bottom-up. ``log_children`` is None for leaves."""
    for _ in range(n_levels):
        keys, parent_of = np.unique(keys, return_inverse=True)
        counts = np.array([np.bincount(parent_of, row) for row in counts])
        log_kt = kt_log_probability(*counts)
        if log_children is None:
            log_weighted = log_kt
            kt_weight = np.ones(len(keys))
        else:
            log_sum = np.logaddexp(log_kt, np.bincount(parent_of, log_children))
            log_weighted = log_sum - math.log(2)
            kt_weight = np.exp(log_kt - log_sum)
        yield _TreeLevel(parent_of, keys, counts, log_weighted, kt_weight)
        keys, log_children = keys >> 8, log_weighted


def _subtree_root_depth(depth: int) -> int:
    """Return the depth of the subtree roots."""
    return max(MIN_DEPTH, depth - 2)


def _iter_bit_decisions(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, list[_TreeLevel]]]:
    """Yield every n-gram's bit and the subtree levels for each of the eight bit positions."""
    ngram = ngrams["term"].to_numpy()
    train_counts = ngrams["n_marked"].to_numpy()
    byte = ngram >> 8 * depth
    context = ngram & (1 << 8 * depth) - 1
    for position in range(8):
        bit = byte >> position & 1
        decision = (byte | 256) >> position + 1
        counts = np.array([train_counts * (1 - bit), train_counts * bit])
        levels = _compute_level_weights(
            decision << 8 * depth | context,
            counts,
            None,
            depth - _subtree_root_depth(depth) + 1,
        )
        yield bit, list(levels)


def _mix_level_probabilities(
    levels: list[_TreeLevel], bit: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the levels' contribution to P(``bit``) and the residual weight for longer contexts."""
    node = np.arange(len(levels[0].parent_of))
    prob = 0.0
    residual = 1.0
    for level in levels:
        node = level.parent_of[node]
        prob = level.mix(node, bit, prob)
        residual = residual * (1 - level.own_share[node])
    return prob, residual


def _compute_upper_tree_mixture(roots_df: DataFrame, split_depth: int) -> DataFrame:
    """Aggregate the subtree roots by parent and apply ``_mix_level_probabilities`` to each parent."""

    def compute_mixture(upper_tree: pa.Table) -> pa.Table:
        keys, zeros, ones, log_children = (
            upper_tree[c].to_numpy() for c in ("key", "zeros", "ones", "below")
        )
        levels = list(
            _compute_level_weights(
                keys, np.array([zeros, ones]), log_children, split_depth
            )
        )
        (prob_zero, residual), (prob_one, _) = _mix_level_probabilities(
            levels, 0
        ), _mix_level_probabilities(levels, 1)
        return pa.table(
            {"key": keys, "for_zero": prob_zero, "for_one": prob_one, "rest": residual}
        )

    sums_df = roots_df.groupBy("key").agg(
        *(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))
    )
    upper_trees = sums_df.withColumn(
        "decision", F.shiftright("key", 8 * (split_depth - 1))
    ).groupBy("decision")
    return upper_trees.applyInArrow(compute_mixture, _MIXTURE_SCHEMA)


def compute_code_lengths(ngrams_df: DataFrame, depth: int) -> DataFrame:
    """Return ``term``, ``n`` and ``bits``, the code length of each n-gram's byte given its context.

    ``ngrams_df`` is a materialized table of distinct n-grams (``term``) with their training counts
    (``n_marked``). Scoring does not update the tree, so the result is independent of row order.
    """
    split_depth = _subtree_root_depth(depth)
    context_suffix = F.shiftright("term", 8 * (depth - split_depth)).bitwiseAND(
        (1 << 8 * split_depth) - 1
    )
    n_cores = ngrams_df.sparkSession.sparkContext.defaultParallelism
    n_groups = max(n_cores, ngrams_df.count() // NGRAMS_PER_GROUP)
    subtrees = ngrams_df.withColumn(
        "group", F.pmod(F.xxhash64(context_suffix), n_groups)
    ).groupBy("group")

    def compute_roots(group: pa.Table) -> pa.Table:
        """Return the roots of a group's subtrees, each keyed by its parent."""
        root_levels = [levels[-1] for _, levels in _iter_bit_decisions(group, depth)]
        columns = zip(
            *(
                (level.keys >> 8, *level.counts, level.log_weighted)
                for level in root_levels
            )
        )
        roots = pa.table(
            list(map(np.concatenate, columns)), ["key", "zeros", "ones", "below"]
        )
        return roots.append_column("group", pa.repeat(group["group"][0], len(roots)))

    def score_group(group: pa.Table, mixture: pa.Table) -> pa.Table:
        mixture = mixture.sort_by("key").select(["key", "for_zero", "for_one", "rest"])
        keys, prob_zero, prob_one, residual = (
            values.to_numpy() for values in mixture.columns
        )
        bits = np.zeros(len(group))
        for bit, levels in _iter_bit_decisions(group, depth):
            upper_idx = np.searchsorted(keys, levels[0].keys >> 8 * len(levels))[
                levels[0].parent_of
            ]
            upper_prob = np.where(bit, prob_one[upper_idx], prob_zero[upper_idx])
            bits -= np.log2(
                upper_prob
                + residual[upper_idx] * _mix_level_probabilities(levels, bit)[0]
            )
        return group.select(["term", "n"]).append_column("bits", pa.array(bits))

    roots_df = materialize(
        subtrees.applyInArrow(compute_roots, _ROOTS_SCHEMA), "subtree-roots"
    )
    # A node has at most 256 children, so this join has no hot key.
    mixture_df = roots_df.select("group", "key").join(
        _compute_upper_tree_mixture(roots_df, split_depth), "key"
    )
    cogrouped = subtrees.cogroup(mixture_df.groupBy("group"))
    return cogrouped.applyInArrow(score_group, "term bigint, n bigint, bits double")
