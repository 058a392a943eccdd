"""Mix the sources of a corpus to target weights by upsampling or downsampling documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.llm.texts import quoted_col, word_count
from lendloom.operators.joins import INTEGER_BYTES, lookup_join
from lendloom.operators.ordering import with_exclusive_prefix_sum
from lendloom.sources.tables import materialize_and_clean_up, materialize

# Adds a ``weight`` column to a table with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_ADDED_COLUMNS = ("size", "source_size", "target", "copies", "copy")


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name; unlisted sources get weight 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return add_weights


def round_robin_weights(cycle: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.col("source").isNull())
        ranked = with_exclusive_prefix_sum(
            flagged, ["unnamed", "source"], F.lit(1), "place"
        )
        weight_idx = (F.col("place") % len(cycle)).cast("int")
        return ranked.withColumn("weight", F.lit([float(w) for w in cycle])[weight_idx])

    return add_weights


def compute_source_targets(
    sources: DataFrame, total: float, max_rate: float
) -> DataFrame:
    """Add a ``target`` column allocating ``total * sum(source_size)`` in proportion to ``weight``.

    Each target is capped at ``max_rate`` times its source's size. The excess is redistributed among
    the other sources until no target exceeds its cap or all sources are capped.
    """
    weight = F.col("weight").cast("double")
    cap = F.col("source_size") * float(max_rate)
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = cap < weight * scale
        size, capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale = max(scale, (total * size - capped_size) / uncapped_weight)
        prev_n_capped = n_capped


def _deterministic_uniform(id_hash: Column, trial: Column) -> Column:
    """Return a uniform value in [0, 1) determined only by ``id_hash`` and ``trial``."""
    return F.shiftrightunsigned(F.xxhash64(id_hash, trial), 11) / 2**53


def _select_best_trials(doc_sizes: DataFrame, trials: int) -> DataFrame:
    """Per source ``key``, select the ``trial`` whose extra copies best match their expected size."""
    fraction = F.col("rate") % 1

    def compute_trial_error(trial: int) -> Column:
        extra = (
            _deterministic_uniform(F.col("id_hash"), F.lit(trial)) < fraction
        ).cast("long")
        error = F.sum(extra * F.col("size")) - F.max(fraction * F.col("source_size"))
        return F.struct(F.abs(error).alias("error"), F.lit(trial).alias("trial"))

    best_trial = F.array_min(F.array(*map(compute_trial_error, range(trials))))
    return doc_sizes.groupBy("key").agg(best_trial["trial"].alias("trial"))


def _join_sampling_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Join the rates, broadcasting them if there are few sources and otherwise salting large ones."""
    row_bytes = (
        F.octet_length(F.col("key").cast("string")) + len(rates.columns) * INTEGER_BYTES
    )
    n_bytes = rates.agg(F.sum(row_bytes)).first()[0] or 0
    return lookup_join(rows, rates, ["key"], n_bytes, deal_by=["id_hash"])


def _compute_sampling_rates(
    rows: DataFrame, weights: Weighting, total: float, max_rate: float, trials: int
) -> DataFrame:
    """Compute ``source_size``, ``target``, sampling ``rate`` and ``trial`` per source ``key``."""
    doc_sizes = materialize(rows, "sizes")
    sources = doc_sizes.groupBy("key.source").agg(F.sum("size").alias("source_size"))
    weighted = materialize(
        weights(sources).select("source", "source_size", "weight"), "sources"
    )
    rates = compute_source_targets(weighted, total, max_rate).select(
        F.struct("source").alias("key"),
        "source_size",
        "target",
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate"),
    )
    return rates.join(
        _select_best_trials(_join_sampling_rates(doc_sizes, rates), trials), "key"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weighting,
    total: float = 1.0,
    max_rate: float = 4.0,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 0,
    trials: int = 16,
    keep_unused: bool = False,
) -> DataFrame:
    """Resample ``docs`` so that every source approximates its target size.

    A source's rate is its target (see ``compute_source_targets``) divided by its size; ``size``
    defaults to the word count of ``text``. A document appears ``floor(rate)`` times, plus once more
    if a seeded hash of its id is below the rate's fractional part, so reruns and task retries are
    deterministic. Sampling error can be large for sources with few documents, so each source uses
    the best of ``trials`` seeds.

    Adds ``size``, ``source_size``, ``target``, ``copies`` and ``copy`` (1-based), replacing existing
    columns with those names. ``keep_unused`` includes unsampled documents once, with ``copy`` 0.

    Null is treated as its own source. Null and empty texts have size 0, long texts are not
    truncated, and sources of size 0 are not sampled. Rows with duplicate or null ids are processed
    separately but share one random draw. An empty table gives an empty result.
    """
    size = (
        word_count("text") if size is None else F.coalesce(size.cast("long"), F.lit(0))
    )
    # Structs make the join key null-safe and avoid name collisions with input columns.
    rows = docs.select(
        F.struct(quoted_col(source_column).alias("source")).alias("key"),
        F.struct("*").alias("doc"),
        size.alias("size"),
        F.xxhash64(F.lit(seed), quoted_col(id_column)).alias("id_hash"),
    )
    job = partial(
        _compute_sampling_rates, rows.drop("doc"), weights, total, max_rate, trials
    )
    with_rates = _join_sampling_rates(
        rows, materialize_and_clean_up(docs.sparkSession, "mixing-rates", job)
    )
    has_extra_copy = (
        _deterministic_uniform(F.col("id_hash"), F.col("trial")) < F.col("rate") % 1
    )
    with_rates = with_rates.withColumn(
        "copies", F.floor("rate") + has_extra_copy.cast("long")
    )
    if not keep_unused:
        with_rates = with_rates.filter("copies > 0")
    copy_number = F.explode(F.sequence(F.least("copies", F.lit(1)), "copies"))
    doc_columns = [
        F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    return with_rates.withColumn("copy", copy_number).select(
        *doc_columns, *_ADDED_COLUMNS
    )
