from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendloom.llm import queries
from lendloom.llm.arrays import to_code_points
from lendloom.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces
from lendloom.llm.piece_lattice import find_occurrences
from tests.llm.samples import EDGE_CASE_ROWS
from tests.support import data_dir, physical_plan, rows

MODEL_PATH = queries.tokenizer_file(queries.PIECE_MODEL)

TEXT_FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "the", "ing", "a", "▁", "é", "🚚", "日本", "=" * 9, "<s>"]
)
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS | st.text(max_size=3), max_size=40).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(MODEL_PATH)


@pytest.fixture(scope="module")
def unigram_codec(tmp_path_factory):
    """Load the same pieces and scores, appending a field that sets the model type to unigram."""
    path = tmp_path_factory.mktemp("unigram") / "pieces.model"
    path.write_bytes(Path(MODEL_PATH).read_bytes() + b"\x12\x02\x18\x01")
    return PieceCodec(str(path))


@given(st.text("abé", min_size=1, max_size=200), st.data())
def test_suffix_array_finds_all_occurrences(text, data):
    spans = data.draw(st.lists(st.slices(len(text)), max_size=20))
    pieces = sorted({text[span] for span in spans} - {""} | {"z", "ab"})
    occurrences = find_occurrences(to_code_points([text])[0], *to_code_points(pieces))
    assert sorted(zip(*occurrences)) == [
        (pos, n)
        for pos in range(len(text))
        for n, p in enumerate(pieces)
        if text.startswith(p, pos)
    ]


@given(TEXTS)
def test_encode_and_decode_match_sentencepiece(codec, texts):
    ids = codec.encode_batch(pa.array(texts))
    assert ids.to_pylist() == codec.model.processor.encode(texts)
    assert codec.decode_batch(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_merges_on_long_runs_match_sentencepiece(codec):
    texts = ["a" * 5001, " " * 333, "-=" * 900, "thetherein" * 300]
    assert codec.encode_batch(
        pa.array(texts)
    ).to_pylist() == codec.model.processor.encode(texts)


@given(st.lists(st.text("theingaré🚚", min_size=1, max_size=25), min_size=1))
def test_unigram_segmentation_score_matches_sentencepiece(unigram_codec, texts):
    processor = unigram_codec.model.processor
    ids = unigram_codec.encode_batch(pa.array(texts))
    assert unigram_codec.decode_batch(ids).to_pylist() == texts
    for actual, expected in zip(ids.to_pylist(), processor.encode(texts)):
        assert np.sum(processor.get_score(actual)) == np.sum(
            processor.get_score(expected)
        )


def test_edge_case_rows_match_sentencepiece_and_round_trip(codec, odd_docs):
    encoded = encode_pieces(odd_docs, MODEL_PATH)
    decoded = decode_pieces(encoded, MODEL_PATH, output_column="back").collect()
    assert encoded.columns == odd_docs.columns and len(decoded) == len(EDGE_CASE_ROWS)
    for row in decoded:
        assert (row.ids, row.back) == (
            codec.model.processor.encode(row.text or ""),
            row.text or "",
        )


def test_decode_handles_edge_case_ids(table):
    id_lists = [None, [], [1, 272, 2, 272], [272, None, 99_999], [3 + 0xFF]]
    decoded = decode_pieces(
        table("n int, ids array<bigint>", *enumerate(id_lists)), MODEL_PATH
    )
    assert [row[-1] for row in rows(decoded)] == ["", "", "the the", "the ⁇  ⁇ ", "�"]


def test_empty_input_round_trips(no_docs):
    assert decode_pieces(encode_pieces(no_docs, MODEL_PATH), MODEL_PATH).collect() == []


def test_piece_ids_match_sentencepiece_without_shuffle(spark, stored, codec):
    result = queries.piece_ids(spark, data_dir("sf0.01"))
    doc_ids, texts = zip(*rows(stored("documents").select("doc_id", "text")))
    expected = codec.model.processor.encode(list(texts))
    assert rows(result) == [
        (i, tokens, True, len(tokens)) for i, tokens in zip(doc_ids, expected)
    ]
    assert "Exchange" not in physical_plan(result)
    assert physical_plan(result).count("over_chunks(") == 1
