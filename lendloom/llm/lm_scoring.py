"""Language-model scoring of documents using context-tree code lengths and a unigram baseline."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.llm.arrays import lengths_to_offsets, row_sums
from lendloom.llm.context_tree import MAX_DEPTH, MIN_DEPTH, compute_code_lengths
from lendloom.llm.term_tables import (
    HEAD_TERMS,
    Splitter,
    TermValues,
    count_terms,
    sum_terms,
)
from lendloom.llm.texts import TextBuffer, quoted_col, sliding_uint64
from lendloom.session import run_concurrently
from lendloom.sources.tables import materialize_and_clean_up, materialize

# End-of-text byte, also used to left-pad the initial context. It never occurs inside a word.
END_TOKEN = b"\n"


def _split_words(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = TextBuffer.of(pc.ascii_lower(values)).words()
    return words.values(), words.bounds


def _extract_byte_ngrams(values: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Return one n-gram per coded byte (the byte and its context), plus row offsets.

    A text is coded as its words, each followed by a space, and then ``END_TOKEN``.
    """
    texts = TextBuffer.of(pc.ascii_lower(values), closing=b" " + END_TOKEN * depth)
    words = texts.words()
    data = np.where(words.in_word, texts.data, np.uint8(0x20))
    keep_mask = words.in_word.copy()
    keep_mask[1:] |= words.in_word[:-1]
    for offset in range(1, depth + 1):
        data[texts.bounds[1:] - offset], keep_mask[texts.bounds[1:] - offset] = (
            ord(END_TOKEN),
            True,
        )
    stream = np.concatenate(
        [np.frombuffer(END_TOKEN * depth, np.uint8), data[keep_mask]]
    )
    n_coded = row_sums(words.lengths + 1, words.bounds) + 1
    # Only a text's first end token is coded; the rest are context padding for the next text.
    is_coded = np.ones(len(stream) - depth, bool)
    for offset in range(1, depth):
        is_coded[np.cumsum(n_coded + depth - 1) - offset] = False
    ngrams = sliding_uint64(stream)[:-depth][is_coded] & np.uint64(
        (1 << 8 * (depth + 1)) - 1
    )
    return pa.array(ngrams.view(np.int64)), lengths_to_offsets(n_coded)


def _compute_scores(
    docs: DataFrame,
    doc_id: Column,
    text: Column,
    training: Column,
    depth: int,
    head_terms: int,
) -> DataFrame:
    word_splitter = Splitter(_split_words)
    ngram_splitter = Splitter(partial(_extract_byte_ngrams, depth=depth), "bigint")

    def materialize_counts(splitter: Splitter) -> DataFrame:
        return materialize(count_terms(docs, text, splitter, training), "term-counts")

    words, ngrams, n_train_docs = run_concurrently(
        docs.sparkSession,
        [
            partial(materialize_counts, word_splitter),
            lambda: materialize(
                compute_code_lengths(materialize_counts(ngram_splitter), depth),
                "code-lengths",
            ),
            docs.filter(training).count,
        ],
    )
    train_count = F.col("n_marked")
    n_words, n_distinct = words.agg(
        F.sum(train_count), F.count_if(train_count > 0)
    ).first()
    train_tokens = (n_words or 0) + n_train_docs
    log_total = math.log10(train_tokens + n_distinct + bool(n_train_docs) + 1)
    words = words.withColumns(
        {"known": (train_count > 0).cast("int"), "log_count": F.log10(train_count + 1)}
    )

    lookups = {
        "words": TermValues(word_splitter, words, ["known", "log_count"]),
        "grams": TermValues(ngram_splitter, ngrams, ["bits"]),
    }
    passthrough = F.struct(doc_id.alias("doc_id"), (~training).alias("held_out"))
    n_tokens = F.col("words.n_terms") + 1
    bits = F.col("grams.bits")
    log_counts = F.col("words.log_count") + math.log10(n_train_docs + 1)
    return sum_terms(docs, text, passthrough, lookups, head_terms).select(
        "carried.*",
        n_tokens.alias("n_tokens"),
        (F.col("words.known") + min(n_train_docs, 1)).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * log_total).alias("base_score"),
        (-bits * math.log10(2)).alias("score"),
        F.col("grams.n_terms").alias("n_bytes"),
        (bits / F.col("grams.n_terms")).alias("bits_per_byte"),
    )


def score_documents(
    docs: DataFrame,
    training: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    depth: int = 5,
    head_terms: int = HEAD_TERMS,
) -> DataFrame:
    """Score every text with count-based models fitted on all rows where ``training`` is true.

    A-Z is lower-cased, and a text's tokens are its words plus one end token. The result has
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    and:

    - ``base_score``: the log10 probability under a unigram model with add-one smoothing;
    - ``score``: the log10 probability under context-tree weighting with ``depth`` context bytes,
      which can span word boundaries;
    - ``n_bytes`` and ``bits_per_byte``: the number of coded bytes and their mean code length.

    A null or empty text is scored as just the end token, and long texts are not truncated. A null
    ``training`` means held out; with no training rows every byte costs 8 bits. Duplicate rows are
    counted and scored separately, null ids are kept, other columns are ignored, and an empty table
    gives an empty result.
    """
    if not MIN_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {MIN_DEPTH} to {MAX_DEPTH}")
    columns = (
        quoted_col(id_column),
        quoted_col(text_column),
        F.coalesce(training, F.lit(False)),
    )
    job = partial(_compute_scores, docs, *columns, depth, head_terms)
    return materialize_and_clean_up(docs.sparkSession, "lm-scores", job)
