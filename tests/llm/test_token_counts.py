import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from lendloom.llm import queries
from lendloom.llm.token_counts import (
    count_tokens,
    load_tokenizer,
    make_pre_token_splitter,
)
from tests.llm.samples import EDGE_CASE_ROWS, sort_rows
from tests.support import data_dir, rows

TOKENIZER_FILES = [
    queries.tokenizer_file(name)
    for name in (queries.WORD_TOKENIZER, "byte_bpe_50k.json")
]

TEXT_FRAGMENTS = [*" \n\t\x1c ̸́.'<=|1Σé", "  ", "'s", "'LL", "It", "<|endoftext|>"]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=25
).map("".join)


def ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=TOKENIZER_FILES, ids=["words", "bytes"])
def tokenizer(request):
    return load_tokenizer(request.param)


@given(TEXTS)
def test_splitting_text_preserves_token_ids(tokenizer, text):
    parts = make_pre_token_splitter(tokenizer).split(pa.array([text]))[0].to_pylist()
    assert [i for part in parts for i in ids(tokenizer, part.decode())] == ids(
        tokenizer, text
    )


def test_rejects_tokenizer_with_tokens_spanning_whitespace():
    with pytest.raises(ValueError, match="cross"):
        make_pre_token_splitter(Tokenizer(models.WordLevel({"?": 0}, "?")))


@pytest.mark.parametrize(
    ("path", "head_terms"), [(TOKENIZER_FILES[0], 0), (TOKENIZER_FILES[1], 4000)]
)
def test_edge_case_counts_match_tokenizer_regardless_of_broadcast_size(
    odd_docs, path, head_terms
):
    reference_tokenizer = load_tokenizer(path)
    assert rows(count_tokens(odd_docs, path, head_terms=head_terms)) == sort_rows(
        (i, len((text or "").encode()), len(ids(reference_tokenizer, text)))
        for i, text, _ in EDGE_CASE_ROWS
    )


def test_empty_table_returns_no_counts(no_docs):
    assert count_tokens(no_docs, TOKENIZER_FILES[0]).collect() == []


def test_stored_document_counts_match_tokenizer(spark, stored):
    reference_tokenizer = load_tokenizer(TOKENIZER_FILES[0])
    expected_counts = [
        (row.doc_id, len(ids(reference_tokenizer, row.text)))
        for row in stored("documents").collect()
    ]
    actual_df = queries.token_counts(spark, data_dir("sf0.01")).drop("n_bytes")
    assert rows(actual_df) == sorted(
        (doc_id, n, n > 2048) for doc_id, n in expected_counts
    )
