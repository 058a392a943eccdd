"""SentencePiece encoding and decoding of text columns.

A task concatenates the distinct words of a batch, indexes them in a suffix array, finds every
piece's occurrences by binary search, sorts those edges by position and selects a path through the
lattice (see ``piece_lattice``). The ``sentencepiece`` library is only used to read the vocabulary
and normalize text. No shuffle is required.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    to_code_points,
    utf8_to_code_points,
    distinct,
    flatten_bytes,
    flatten_lists,
    slice_by_size,
)
from lendloom.llm.piece_lattice import NO_PIECE, Lattice, best_path, merged_path
from lendloom.llm.piece_model import SPACE, PieceModel
from lendloom.llm.texts import quoted_col, make_text_udf

CHUNK_BYTES = 3 << 20

# One suffix array covers this many bytes of distinct words, or one word if that is longer.
INDEX_BYTES = 1 << 18

DECODE_IDS = 1 << 20


def _pre_tokenize(normalized: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each run of spaces, since no piece spans that boundary."""
    data, offsets = flatten_bytes(normalized)
    first, second, third = SPACE.encode()
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-3] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    is_start[3:] &= ~is_start[:-3]
    is_start[offsets] = True
    split_points = np.flatnonzero(is_start)
    return to_binary_array(data, split_points), np.searchsorted(split_points, offsets)


class PieceCodec:
    """Encodes texts to the same token ids as the ``sentencepiece`` library, and decodes them."""

    def __init__(self, model_path: str):
        self.model = PieceModel.load(model_path)
        self.spelling = to_code_points(self.model.pieces)
        # Appended to each indexed word. It occurs in no piece, so no edge spans two words.
        self.separator = self.spelling[0].max() + 1
        self.surfaces = pa.array(self.model.surfaces(), pa.large_binary())
        self.loses_space = np.zeros(len(self.surfaces), bool)
        self.loses_space[self.model.ids] = [
            self.model.adds_space and piece.startswith(SPACE)
            for piece in self.model.pieces
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        model = self.model
        code_points, offsets = utf8_to_code_points(words)
        text = np.insert(code_points, offsets[1:], self.separator)
        offsets = offsets + np.arange(len(offsets))
        lattice = Lattice.of(text, *self.spelling)
        start = (merged_path if model.merges_pairs else best_path)(
            lattice, model.scores
        )
        piece = lattice.piece_at(start, np.diff(start, append=len(text)))

        token_offsets = np.searchsorted(start, offsets)
        n_ids = np.ones(len(start), np.int64)
        n_ids[token_offsets[1:] - 1] = 0
        is_unknown = (piece == NO_PIECE) & (n_ids > 0)
        unknown_chars = text[start[is_unknown]]
        if len(model.byte_ids):
            n_ids[is_unknown] = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], unknown_chars, "right"
            )
        vocab_ids = np.append(model.ids, model.processor.unk_id()).astype(np.int32)
        ids = np.repeat(vocab_ids[np.minimum(piece, len(model.ids))], n_ids)
        if len(model.byte_ids):
            utf8_bytes = (
                unknown_chars.astype("<u4").tobytes().decode("utf-32-le").encode()
            )
            ids[np.repeat(is_unknown, n_ids)] = model.byte_ids[
                np.frombuffer(utf8_bytes, np.uint8)
            ]
        return to_list_array(ids, lengths_to_offsets(n_ids)[token_offsets])

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        normalized = pa.array(
            map(self.model.processor.normalize, raw), pa.large_binary()
        )
        words, word_offsets = _pre_tokenize(normalized)
        unique_words, inverse = distinct(words)
        chunks = slice_by_size(pc.binary_length(unique_words).to_numpy(), INDEX_BYTES)
        encoded = [self._encode_words(unique_words[chunk]) for chunk in chunks]
        ids, offsets = flatten_lists(
            pa.chunked_array(encoded, pa.list_(pa.int32())).take(inverse)
        )
        offsets = offsets[word_offsets]
        if not len(self.model.byte_ids):
            # Without byte fallback, consecutive unknown characters collapse to one unknown token.
            is_unknown = ids == self.model.processor.unk_id()
            keep_mask = ~(np.append(is_unknown, False) & np.append(False, is_unknown))
            keep_mask[offsets] = True
            ids = ids[keep_mask[:-1]]
            offsets = lengths_to_offsets(keep_mask[:-1])[offsets]
        return to_list_array(ids, offsets)

    def _decode_chunk(self, id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.model.processor.unk_id()
        )
        data, id_offsets = flatten_bytes(self.surfaces.take(ids))
        offsets = id_offsets[offsets]
        # Strip the dummy prefix space added by encoding from each text's first non-empty piece.
        starts = offsets[:-1].copy()
        non_empty = np.diff(offsets) > 0
        first_piece = ids[np.searchsorted(id_offsets, starts[non_empty], "right") - 1]
        starts[non_empty] += self.loses_space[first_piece]
        view = memoryview(data)
        spans = zip(starts.tolist(), offsets[1:].tolist())
        return pa.array(
            [str(view[a:b], "utf-8", "replace") for a, b in spans], pa.string()
        )

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        chunks = slice_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), DECODE_IDS
        )
        return pa.concat_arrays(
            [self._decode_chunk(id_lists[chunk]) for chunk in chunks]
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text to token ids, without BOS or EOS; null or empty text gives no ids."""
        return make_text_udf(self.encode_batch, "array<int>", CHUNK_BYTES)(text)

    def encode_verified(self, text: Column | str) -> Column:
        """Return a struct of ``ids`` and ``round_trip``, true if they decode to the original text."""

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = self.encode_batch(texts)
            unchanged = pc.equal(self.decode_batch(ids), texts.fill_null(""))
            return to_struct_array(ids=ids, round_trip=unchanged)

        return_type = "ids array<int>, round_trip boolean"
        return make_text_udf(encode_and_verify, return_type, CHUNK_BYTES)(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode a list of token ids to text; a null or empty list gives an empty string.

        Control tokens are dropped, null and out-of-range ids decode as the unknown token, and
        invalid UTF-8 is replaced with U+FFFD.
        """
        return F.arrow_udf(self.decode_batch, "string")(
            quoted_col(ids).cast("array<int>")
        )


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    text_column: str = "text",
    output_column: str = "ids",
) -> DataFrame:
    """Add a column with the token ids of each text; see ``PieceCodec.encode``.

    Rows are independent, so duplicate rows and nulls in other columns pass through. An existing
    ``output_column`` is replaced, and an empty table gives an empty result.
    """
    return docs.withColumn(output_column, PieceCodec(model_path).encode(text_column))


def decode_pieces(
    df: DataFrame, model_path: str, ids_column: str = "ids", output_column: str = "text"
) -> DataFrame:
    """Add a column with the decoded text; see ``PieceCodec.decode`` and ``encode_pieces``."""
    return df.withColumn(output_column, PieceCodec(model_path).decode(ids_column))
