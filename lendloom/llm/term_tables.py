"""Tables with one row per distinct term of a corpus, and sums of their values per document.

Term frequencies are heavily skewed, so a bounded number of the most frequent (*head*) terms are
broadcast and summed map-side. Only the rare terms are shuffled, which avoids hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.llm.arrays import (
    to_list_array,
    to_struct_array,
    distinct,
    row_sums,
    run_offsets,
)
from lendloom.llm.term_index import build_term_index
from lendloom.llm.texts import iter_text_chunks, make_text_udf
from lendloom.sources.tables import materialize

# Maximum number of broadcast terms, and maximum size of each in bytes.
HEAD_TERMS = 750_000
HEAD_TERM_BYTES = 48

# A task flushes its combined counts once they exceed this many bytes.
COMBINE_BYTES = 24 << 20

_ARROW_TYPES = {"binary": pa.binary(), "bigint": pa.int64()}
_COUNT_COLUMNS = ["term", "n", "n_marked"]


class Splitter(NamedTuple):
    """A tokenizer whose ``split`` returns a flat array of terms and each text's offsets into it."""

    split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    term_type: str = "binary"


class TermValues(NamedTuple):
    """A materialized lookup table of ``term``, its frequency ``n`` and numeric ``values`` columns."""

    splitter: Splitter
    table: DataFrame
    values: Sequence[str]


def _sum_counts_by_term(
    terms: pa.Array, n: np.ndarray | None, n_marked: np.ndarray
) -> pa.RecordBatch:
    unique_terms, term_ids = distinct(terms)
    sums = [
        np.bincount(term_ids, weights, len(unique_terms)).astype(np.int64)
        for weights in (n, n_marked)
    ]
    return pa.record_batch([unique_terms, *sums], _COUNT_COLUMNS)


def _count_chunk_terms(terms: pa.Array, is_marked: np.ndarray) -> pa.RecordBatch:
    """Count one chunk's terms. Integers are sorted, which is several times faster than hashing."""
    if not pa.types.is_integer(terms.type):
        return _sum_counts_by_term(terms, None, is_marked)
    unique_terms, n = np.unique(terms.to_numpy(), return_counts=True)
    unmarked, n_unmarked = np.unique(terms.to_numpy()[~is_marked], return_counts=True)
    n_marked = n.copy()
    n_marked[np.searchsorted(unique_terms, unmarked)] -= n_unmarked
    return pa.record_batch([unique_terms, n, n_marked], _COUNT_COLUMNS)


def _merge_counts(partials: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Sum counts by term. Integers arrive in sorted runs, which a stable sort only has to merge."""
    terms, *counts = pa.concat_batches(partials).columns
    if not pa.types.is_integer(terms.type):
        return _sum_counts_by_term(terms, *(count.to_numpy() for count in counts))
    order = np.argsort(terms.to_numpy(), kind="stable")
    offsets = run_offsets(terms.to_numpy()[order])
    sums = [row_sums(count.to_numpy()[order], offsets) for count in counts]
    return pa.record_batch([terms.take(order[offsets[:-1]]), *sums], _COUNT_COLUMNS)


def _combine_partial_counts(
    partials: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Combine partial counts by term map-side, flushing as needed to bound memory."""
    buffer: list[pa.RecordBatch] = []
    for partial in partials:
        buffer.append(partial)
        if sum(batch.nbytes for batch in buffer) > 1.5 * COMBINE_BYTES:
            buffer = [_merge_counts(buffer)]
            if buffer[0].nbytes > COMBINE_BYTES:
                yield buffer.pop()
    if buffer:
        yield _merge_counts(buffer)


def count_terms(
    docs: DataFrame, text: Column, splitter: Splitter, marked: Column | None = None
) -> DataFrame:
    """Count the occurrences of each ``term`` in all texts (``n``) and marked texts (``n_marked``)."""
    arrow_type = _ARROW_TYPES[splitter.term_type]

    def count_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        terms, offsets = splitter.split(chunk["text"])
        is_marked = chunk["marked"].fill_null(False).to_numpy(zero_copy_only=False)
        return _count_chunk_terms(
            terms.cast(arrow_type), np.repeat(is_marked, np.diff(offsets))
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _combine_partial_counts(map(count_chunk, iter_text_chunks(batches)))

    marked = F.lit(False) if marked is None else marked
    texts = docs.select(text.cast("string").alias("text"), marked.alias("marked"))
    counts = texts.mapInArrow(
        count_partition, f"term {splitter.term_type}, n bigint, n_marked bigint"
    )
    return counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("n_marked").alias("n_marked")
    )


def _head_condition(lookup: TermValues, head_terms: int) -> Column:
    """Build a filter for up to ``head_terms`` most frequent short terms, using a histogram."""
    frequency_bin = F.floor(8 * F.log2("n"))
    is_short = F.length("term") <= HEAD_TERM_BYTES
    histogram = lookup.table.groupBy(frequency_bin).count().collect()
    n_terms = 0
    for bin_id, bin_size in sorted(histogram, reverse=True):
        n_terms += bin_size
        if n_terms > head_terms:
            return is_short & (frequency_bin > bin_id)
    return is_short


def _make_head_sums_udf(
    lookup: TermValues, head: DataFrame
) -> Callable[[Column], Column]:
    """Build a UDF returning each text's term count, sums over ``head`` and rare term frequencies."""
    splitter = lookup.splitter
    value_columns = list(lookup.values)
    arrow_type = _ARROW_TYPES[splitter.term_type]
    table = (
        head.select("term", "n", *value_columns)
        .toArrow()
        .sort_by([("n", "descending")])
    )
    # Rare terms map to index -1, which selects the appended zero.
    columns = {name: np.append(table[name].to_numpy(), 0.0) for name in value_columns}
    sc = head.sparkSession.sparkContext
    head_broadcast = sc.broadcast(
        (build_term_index(table["term"].combine_chunks()), columns)
    )

    def compute_head_sums(texts: pa.Array) -> pa.Array:
        (index, head_values), (terms, offsets) = head_broadcast.value, splitter.split(
            texts
        )
        terms = terms.cast(arrow_type)
        head_indices = index.places(terms)
        fields = {"n_terms": np.diff(offsets)}
        fields |= {
            name: row_sums(head_values[name][head_indices], offsets)
            for name in value_columns
        }
        rare_positions = np.flatnonzero(head_indices < 0)
        rare_terms, rare_ids = distinct(terms.take(rare_positions))
        row = np.searchsorted(offsets, rare_positions, "right") - 1
        pairs, counts = np.unique(row << 32 | rare_ids, return_counts=True)
        rare_counts = to_struct_array(
            term=rare_terms.take(pairs & 0xFFFFFFFF), times=counts
        )
        fields["rest"] = to_list_array(
            rare_counts, np.searchsorted(pairs >> 32, np.arange(len(offsets)))
        )
        return to_struct_array(**fields)

    sum_fields = ", ".join(f"{name} double" for name in value_columns)
    rare_counts_type = f"array<struct<term {splitter.term_type}, times bigint>>"
    return make_text_udf(
        compute_head_sums, f"n_terms bigint, {sum_fields}, rest {rare_counts_type}"
    )


def sum_terms(
    docs: DataFrame,
    text: Column,
    passthrough: Column,
    lookups: dict[str, TermValues],
    head_terms: int = HEAD_TERMS,
) -> DataFrame:
    """Sum table values over the terms of each text, in one pass for all ``lookups``.

    Returns one row per row of ``docs``: ``passthrough`` as the ``carried`` column, and a struct
    named after each lookup with ``n_terms`` and the sum of each value. ``head_terms`` affects the
    query plan, not the result.
    """
    head_filters = {
        name: _head_condition(lookup, head_terms) for name, lookup in lookups.items()
    }
    partial_sums = docs.select(
        passthrough.alias("carried"),
        *(
            _make_head_sums_udf(lookup, lookup.table.filter(head_filters[name]))(
                text
            ).alias(name)
            for name, lookup in lookups.items()
        ),
    )
    # Row ids distinguish duplicate rows. Materialize them so they stay stable if an executor is lost.
    materialized = materialize(
        partial_sums.withColumn("row_no", F.monotonically_increasing_id()), "term-sums"
    )
    result = materialized.withColumns(
        {name: F.col(name).dropFields("rest") for name in lookups}
    )
    for name, (_, table, value_columns) in lookups.items():
        rare_counts = materialized.select("row_no", F.inline(f"{name}.rest"))
        grouped = rare_counts.join(table.filter(~head_filters[name]), "term").groupBy(
            "row_no"
        )
        rare_sums = grouped.agg(
            *(F.sum(F.col("times") * F.col(c)).alias(c) for c in value_columns)
        )
        totals = [
            (F.col(name)[c] + F.coalesce(c, F.lit(0))).alias(c) for c in value_columns
        ]
        result = result.join(rare_sums, "row_no", "left")
        result = result.withColumn(name, F.struct(f"{name}.n_terms", *totals)).drop(
            *value_columns
        )
    return result.drop("row_no")
