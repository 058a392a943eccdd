"""Count tokens per document without materializing each document's token ids.

Each distinct pre-token in the corpus is tokenized once. The subword counts are then joined to
the pre-token frequencies of every document and summed.
"""

from __future__ import annotations

import string
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendloom.llm.arrays import to_binary_array
from lendloom.llm.term_tables import (
    HEAD_TERMS,
    Splitter,
    TermValues,
    count_terms,
    sum_terms,
)
from lendloom.llm.texts import TextBuffer, quoted_col
from lendloom.sources.tables import materialize_and_clean_up, materialize

# Covers every kind of split boundary, to verify that a tokenizer respects them.
_PROBE_TEXT = "It's the  end, isn't it?\n\nYes... (a+b)=12 \tof the day's work.\r\n e.g. naïve café! "


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` JSON file with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _count_subword_tokens(tokenizer: Tokenizer, pre_tokens: pa.Array) -> list[int]:
    texts = (term.decode(errors="replace") for term in pre_tokens.to_pylist())
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def make_pre_token_splitter(tokenizer: Tokenizer) -> Splitter:
    """Build a splitter for the pre-token boundaries that can be determined from bytes alone.

    Texts are split at whitespace and at punctuation after an ASCII letter. Boundaries that depend
    on Unicode classes or special tokens are left to the tokenizer.
    Raises ``ValueError`` if the tokenizer's tokens cross the split boundaries.
    """
    special_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    letter_mask = _byte_mask(string.ascii_letters)
    punctuation_mask = _byte_mask(string.punctuation) & ~_byte_mask(special_chars)
    visible_mask = _byte_mask(string.ascii_letters + string.digits + string.punctuation)
    drops_whitespace = not tokenizer.encode(" \t\n\v\f\r", add_special_tokens=False).ids

    def split(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
        texts = TextBuffer.of(values, closing=b"")
        data, in_word = texts.data, texts.in_word()
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = letter_mask[data[:-1]] & punctuation_mask[data[1:]]
        is_start[1:-1] |= (
            ~in_word[:-1]
            if drops_whitespace
            else visible_mask[data[:-1]] & ~in_word[1:]
        )
        is_start[texts.bounds] = True
        keep_mask = in_word if drops_whitespace else np.ones(len(data), bool)
        offsets = np.searchsorted(
            np.flatnonzero(is_start[:-1] & keep_mask), texts.bounds
        )
        return (
            to_binary_array(
                data[keep_mask],
                np.flatnonzero(np.append(is_start[:-1][keep_mask], True)),
            ),
            offsets,
        )

    expected_count = len(tokenizer.encode(_PROBE_TEXT, add_special_tokens=False))
    if (
        sum(_count_subword_tokens(tokenizer, split(pa.array([_PROBE_TEXT]))[0]))
        != expected_count
    ):
        raise ValueError("this tokenizer's tokens cross white space or punctuation")
    return Splitter(split)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    head_terms: int = HEAD_TERMS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching the tokenizer's own count.

    No special tokens are added; a special token inside a text counts as one token. Null and empty
    texts count as 0, and long texts are not truncated. Duplicate rows and null ids are preserved,
    other columns are ignored, and an empty input gives an empty result.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    splitter = make_pre_token_splitter(tokenizer)
    text = quoted_col(text_column)

    @F.arrow_udf("bigint")
    def count_subwords(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(_count_subword_tokens(tokenizer, pre_tokens), pa.int64())

    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    passthrough = F.struct(
        quoted_col(id_column).alias("doc_id"), n_bytes.alias("n_bytes")
    )

    def compute_token_counts() -> DataFrame:
        term_counts = count_terms(docs, text, splitter)
        subword_counts = materialize(
            term_counts.select("term", "n", count_subwords("term").alias("pieces")),
            "pieces",
        )
        lookups = {"counted": TermValues(splitter, subword_counts, ["pieces"])}
        doc_totals = sum_terms(docs, text, passthrough, lookups, head_terms)
        return doc_totals.select(
            "carried.*", F.col("counted.pieces").cast("long").alias("n_tokens")
        )

    return materialize_and_clean_up(
        docs.sparkSession, "token-counts", compute_token_counts
    )
