import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lendloom.llm.arrays import to_list_array, slice_by_size
from lendloom.llm.texts import TextBuffer
from tests.llm.samples import words

TEXTS = st.lists(st.none() | st.text("ab é\x00\n\t\x1c ", max_size=40), min_size=2)


@given(TEXTS)
def test_words_and_hashes_match_regex_tokenization(texts):
    tokens = TextBuffer.of(pa.array(texts, pa.string())[1:]).words()
    assert to_list_array(tokens.values(), tokens.bounds).to_pylist() == list(
        map(words, texts[1:])
    )
    values = tokens.values().to_pylist()
    hashes = tokens.hashes().tolist()
    assert len(set(values)) == len(set(hashes)) == len(set(zip(values, hashes)))


def test_long_word_hashes_depend_on_all_bytes_and_their_order():
    a, b, c = "a" * 8, "b" * 8, "c" * 8
    text = " ".join([a + b + c, a + c + b, a * 500, a * 500 + "a", a * 499 + b])
    assert len(set(TextBuffer.of(pa.array([text])).words().hashes())) == 5


def test_slices_respect_size_limit_and_cover_all_items():
    slices = list(slice_by_size(np.array([0, 4, 6, 1, 30, 0, 2]), 10))
    assert slices == [slice(0, 3), slice(3, 4), slice(4, 5), slice(5, 7)]
