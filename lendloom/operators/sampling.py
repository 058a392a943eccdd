"""Deterministic random splits and shuffles.

Randomness comes from a seeded hash of each row's key, so results depend neither on row order nor
on partitioning, and a retried task produces the same rows.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendloom.functions.scalars import array, seeded_hash
from lendloom.operators.ordering import with_exclusive_prefix_sum
from lendloom.session import shuffle_partitions

TRAIN, VAL, TEST = "train", "val", "test"
SPLIT = "split"

# Each histogram pass resolves this many bits of a cutoff and returns at most 2 ** 13 rows for it.
_BITS_PER_PASS = 13

# Maximum number of hash ranges across all epochs, since each range's offset is broadcast.
_MAX_RANGES = 1 << 18


def split_sizes(
    n_rows: int, test_fraction: float = 0.2, val_fraction: float = 0.2
) -> dict[str, int]:
    """Return the row count of each split, rounding the test and validation sizes up.

    ``test_fraction`` applies to all rows and ``val_fraction`` to the remainder.
    """
    if not (0 <= test_fraction <= 1 and 0 <= val_fraction <= 1):
        raise ValueError("shares must lie between 0 and 1")
    n_test = math.ceil(Fraction(str(test_fraction)) * n_rows)
    n_val = math.ceil(Fraction(str(val_fraction)) * (n_rows - n_test))
    return {TRAIN: n_rows - n_test - n_val, VAL: n_val, TEST: n_test}


def train_val_test_split(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float = 0.2,
    val_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Append ``split`` with exactly the sizes of ``split_sizes``, given unique ``keys``.

    Rows are never ranked or shuffled. A few histogram passes over the key hashes find the two
    cutoffs, and each row is assigned by comparing its hash with them.
    """
    hash_expr = seeded_hash(keys, seed)
    hashes_df = df.selectExpr(f"{hash_expr} AS draw")
    shift = 64 - _BITS_PER_PASS
    counts = _histogram(hashes_df, shift)
    sizes = split_sizes(sum(counts.values()), test_fraction, val_fraction)
    cutoffs = [
        _find_rank_cutoff(hashes_df, rank, counts, shift)
        for rank in (sizes[TEST], sizes[TEST] + sizes[VAL])
    ]
    return _with_split(df, hash_expr, *cutoffs)


def stable_split(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float = 0.2,
    val_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Append ``split`` with approximate sizes; adding rows never changes existing assignments."""
    sizes = split_sizes(1 << 64, test_fraction, val_fraction)
    test_cutoff = sizes[TEST] - (1 << 63)
    return _with_split(
        df, seeded_hash(keys, seed), test_cutoff, test_cutoff + sizes[VAL]
    )


def _with_split(
    df: DataFrame, hash_expr: str, test_cutoff: int, val_cutoff: int
) -> DataFrame:
    when_clauses = f"WHEN {hash_expr} < {test_cutoff} THEN '{TEST}' WHEN {hash_expr} < {val_cutoff} THEN '{VAL}'"
    return df.withColumn(SPLIT, F.expr(f"CASE {when_clauses} ELSE '{TRAIN}' END"))


def _histogram(hashes_df: DataFrame, shift: int) -> dict[int, int]:
    counts = hashes_df.groupBy(F.shiftright("draw", shift)).count().toArrow()
    return dict(sorted(zip(*counts.to_pydict().values())))


def _find_rank_cutoff(
    hashes_df: DataFrame, rank: int, counts: dict[int, int], shift: int
) -> int:
    """Find a cutoff with ``rank`` hashes below it, given ``counts`` keyed by ``hash >> shift``."""
    cumulative_counts = list(accumulate(counts.values()))
    index = bisect_right(cumulative_counts, rank)
    if index == len(cumulative_counts):
        return 1 << 63
    prefix = list(counts)[index]
    rank -= cumulative_counts[index] - counts[prefix]
    if rank == 0 or shift == 0:
        return prefix << shift
    bucket_df = hashes_df.filter(F.shiftright("draw", shift) == prefix)
    next_shift = max(shift - _BITS_PER_PASS, 0)
    return _find_rank_cutoff(
        bucket_df, rank, _histogram(bucket_df, next_shift), next_shift
    )


def shuffle_batches(
    df: DataFrame,
    keys: Sequence[str],
    batch_size: int = 250,
    epochs: Sequence[int] = (1,),
    seed: int = 42,
    shuffle: bool = True,
) -> DataFrame:
    """Repeat the rows for each ``epoch``, assigning a zero-based ``row_no`` and a ``batch_id``.

    If ``shuffle`` is false, every epoch is ordered by ``keys``.
    """
    epoch_expr = F.expr(f"explode({array(map(str, epochs), 'INT')})")
    if shuffle:
        numbered_df = _assign_shuffled_row_numbers(
            df.withColumn("epoch", epoch_expr), keys, len(epochs), seed
        )
    else:
        numbered_df = with_exclusive_prefix_sum(
            df, keys, F.lit(1), "row_no"
        ).withColumn("epoch", epoch_expr)
    return numbered_df.withColumn("batch_id", F.expr(f"row_no DIV {int(batch_size)}"))


def _assign_shuffled_row_numbers(
    df: DataFrame, keys: Sequence[str], n_epochs: int, seed: int
) -> DataFrame:
    """Number each epoch's rows in hash order. Hashes are uniform, so ranges need no sampling."""
    n_partitions = shuffle_partitions(df.sparkSession)
    n_ranges = max(2, min(16 * n_partitions, _MAX_RANGES // max(n_epochs, 1)))
    hashed_df = df.withColumn("_draw", F.expr(seeded_hash(["epoch", *keys], seed)))
    hashed_df = hashed_df.withColumn(
        "_range", F.shiftright("_draw", 65 - n_ranges.bit_length())
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("epoch").orderBy("_range")
    )
    range_counts_df = hashed_df.groupBy("epoch", "_range").count()
    offsets_df = range_counts_df.select(
        "epoch", "_range", (cumulative_count - F.col("count")).alias("_start")
    )
    range_row_number = F.row_number().over(
        Window.partitionBy("epoch", "_range").orderBy("_draw", *keys)
    )
    return (
        hashed_df.join(F.broadcast(offsets_df), ["epoch", "_range"])
        .withColumn("row_no", F.col("_start") + range_row_number - 1)
        .drop("_draw", "_range", "_start")
    )
