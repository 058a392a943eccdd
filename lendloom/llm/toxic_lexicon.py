"""Learn a lexicon of toxic terms from labelled texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendloom.llm.arrays import (
    to_list_array,
    distinct,
    flatten_lists,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
)
from lendloom.llm.fuzzy_trie import MAX_TERM_LENGTH, STEM_WILDCARD
from lendloom.llm.term_tables import Splitter, count_terms
from lendloom.llm.texts import make_text_udf
from lendloom.llm.toxic_hits import tokenize_words
from lendloom.sources.tables import materialize

# Number of candidates to evaluate per term of the maximum lexicon size.
CANDIDATES_PER_TERM = 20

# A prefix is a stem if enough of its word forms occur in toxic texts, with high enough precision.
STEM_LENGTHS = (4, 5, 6, 7)
MIN_STEM_FORMS = 4
MIN_STEM_PRECISION = 0.85

ATTRIBUTION_ITERATIONS = 6

# Pseudo-count of non-toxic texts added to each candidate, to down-weight rare terms.
ATTRIBUTION_SMOOTHING = 3.0

# Minimum attribution to keep a term, averaged over the texts that contain it.
MIN_ATTRIBUTION = 0.02


def _distinct_words_per_text(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = tokenize_words(texts)
    vocab, word_ids = distinct(words.values())
    pairs = np.sort(offsets_to_row_indices(words.bounds) << 32 | word_ids)
    pairs = pairs[run_start_mask(pairs)]
    return vocab.take(pairs & 0xFFFFFFFF), np.searchsorted(
        pairs >> 32, np.arange(len(texts) + 1)
    )


def _count_document_frequencies(sample: DataFrame) -> DataFrame:
    """Return each word's document count ``n``, toxic count ``n_marked`` and candidate ``stems``."""
    counts = count_terms(
        sample, F.col("text"), Splitter(_distinct_words_per_text), F.col("label")
    )
    counts = materialize(
        counts.filter(F.length("term") <= MAX_TERM_LENGTH), "word-counts"
    )
    word = F.col("term").cast("string")
    prefixes = (
        F.when(F.length(word) >= n, F.left(word, F.lit(n))) for n in STEM_LENGTHS
    )
    stems = (F.concat(prefix, F.lit(STEM_WILDCARD)) for prefix in prefixes)
    return counts.withColumn("stems", F.array_compact(F.array(*stems)))


def _select_candidate_terms(counts: DataFrame, limit: int) -> pa.Table:
    """Select words that occur mostly in toxic texts, and high-precision stems with several forms."""
    stems = (
        counts.withColumn("stem", F.explode("stems"))
        .groupBy(F.col("stem").cast("binary").alias("term"))
        .agg(F.sum("n"), F.sum("n_marked"), F.expr("count_if(n_marked > 0)"))
        .toDF("term", "n", "n_marked", "forms")
        .filter(
            (F.col("forms") >= MIN_STEM_FORMS)
            & (F.col("n_marked") >= MIN_STEM_PRECISION * F.col("n"))
        )
    )
    words = counts.filter("n_marked >= 2 AND 2 * n_marked >= n").drop("stems")
    candidates = words.union(stems.drop("forms"))
    precision = F.col("n_marked") / (F.col("n") + ATTRIBUTION_SMOOTHING)
    return candidates.orderBy(F.desc(precision), "term").limit(limit).toArrow()


def _match_candidate_terms(texts: pa.Array, terms: pa.Array) -> pa.Array:
    """Return the candidate ids found in each text. A word maps to its shortest matching stem, if any."""
    words, offsets = _distinct_words_per_text(texts)
    vocab, word_ids = distinct(words.cast(pa.string()))
    stems = (
        pc.utf8_replace_slice(vocab, n, MAX_TERM_LENGTH, STEM_WILDCARD)
        for n in STEM_LENGTHS
    )
    matches = (pc.index_in(forms, terms) for forms in (*stems, vocab))
    term_ids = pc.coalesce(*matches).fill_null(-1).to_numpy()[word_ids]
    return to_list_array(
        term_ids[term_ids >= 0], np.searchsorted(np.flatnonzero(term_ids >= 0), offsets)
    )


def _attribute_toxicity(toxic_texts: DataFrame, scores: np.ndarray) -> np.ndarray:
    """Sum attribution per candidate, splitting one unit per toxic text in proportion to ``scores``."""

    def attribute_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_ids, offsets = flatten_lists(batch["suspects"])
            fractions = (
                scores[term_ids]
                / row_sums(scores[term_ids], offsets)[offsets_to_row_indices(offsets)]
            )
            # Fixed-point sums are order-independent, so the lexicon does not depend on partitioning.
            attribution = np.bincount(term_ids, np.ceil(fractions * 1e6)).astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "suspect": np.flatnonzero(attribution),
                    "blame": attribution[attribution > 0],
                }
            )

    partial_sums = toxic_texts.mapInArrow(
        attribute_batches, "suspect bigint, blame bigint"
    )
    totals = partial_sums.groupBy("suspect").sum("blame")
    return np.bincount(*totals.toArrow().columns, len(scores)) / 1e6


def _expand_stems(counts: DataFrame, terms: list[str]) -> list[str]:
    """Return all words from toxic texts that start with one of the stems in ``terms``."""
    stems = [term for term in terms if term.endswith(STEM_WILDCARD)]
    toxic_words = counts.filter("n_marked > 0").withColumn("stem", F.explode("stems"))
    matched_words = toxic_words.filter(F.col("stem").isin(stems)).select(
        F.col("term").cast("string")
    )
    return sorted({row.term for row in matched_words.collect()})


def learn_lexicon(sample: DataFrame, max_terms: int) -> list[str]:
    """Learn up to ``max_terms`` toxic words and stems, ordered by descending attribution score.

    Counts alone would flag every rare word in a frequently duplicated toxic text. Iterative
    attribution filters out these false positives, as they co-occur with higher-scoring candidates.

    A stem receives the attribution of all its forms but allows no edits. Those forms are therefore
    appended as whole words, which allow edits anywhere and do not count towards ``max_terms``. As
    they come last, a correctly spelled form still matches its stem and shares its evidence.
    """
    counts = _count_document_frequencies(sample)
    candidates = _select_candidate_terms(counts, CANDIDATES_PER_TERM * max_terms)
    if not len(candidates):
        return []
    terms = candidates["term"].combine_chunks().cast(pa.string())
    smoothed_counts = candidates["n"].to_numpy() + ATTRIBUTION_SMOOTHING
    term_ids = make_text_udf(
        partial(_match_candidate_terms, terms=terms), "array<int>"
    )("text")
    toxic_texts = materialize(
        sample.filter("label").select(term_ids.alias("suspects")), "suspects"
    )
    scores = candidates["n_marked"].to_numpy() / smoothed_counts
    for _ in range(ATTRIBUTION_ITERATIONS):
        scores = _attribute_toxicity(toxic_texts, scores) / smoothed_counts
    top_idx = np.argsort(-scores, kind="stable")[
        : min(max_terms, (scores >= MIN_ATTRIBUTION).sum())
    ]
    top_terms = terms.take(top_idx).to_pylist()
    return top_terms + _expand_stems(counts, top_terms)
