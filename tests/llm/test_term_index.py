import pyarrow as pa
from hypothesis import example, given
from hypothesis import strategies as st

from lendloom.llm.term_index import build_term_index

NUMBERS = st.integers(-(2**63), 2**63 - 1) | st.integers(-5, 5)
BYTES = st.binary(max_size=2)


def assert_term_positions(vocab, extra_terms, dtype):
    query_terms = [*extra_terms, *reversed(vocab), *extra_terms]
    positions = build_term_index(pa.array(vocab, dtype)).places(
        pa.array(query_terms, dtype)
    )
    assert list(positions) == [
        vocab.index(term) if term in vocab else -1 for term in query_terms
    ]


@given(st.lists(NUMBERS, unique=True, max_size=200), st.lists(NUMBERS))
@example([], [0])
@example([n**3 for n in range(1023)], list(range(500)))
def test_integer_lookup_matches_linear_search(vocab, extra_terms):
    assert_term_positions(vocab, extra_terms, pa.int64())


@given(st.lists(BYTES, unique=True), st.lists(BYTES))
def test_bytes_lookup_matches_linear_search(vocab, extra_terms):
    assert_term_positions(vocab, extra_terms, pa.binary())
