"""Find occurrences of lexicon terms in texts and weight each hit by its context."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    distinct,
    flatten_bytes,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)
from lendloom.llm.fuzzy_trie import MAX_EDITS, LexiconTrie
from lendloom.llm.texts import TextBuffer, WordSpans

# Number of context words on each side of a hit.
CONTEXT_WINDOW = 8

# Weights for hits inside quotation marks, after reporting words, and near second-person words.
# The last two require the trigger word to be within ``PROXIMITY_WINDOW`` words.
QUOTED, REPORTED, ADDRESSED = 0.2, 0.4, 1.5
PROXIMITY_WINDOW = 3

# English, German, French and Spanish words that report or mention speech, and second-person forms.
REPORTING_WORDS = (
    "said says wrote writes called calling quote quoted quoting word words term slur "
    "sagte schrieb nannte wort begriff dit écrit traité mot terme dijo escribió llamó palabra"
).split()
SECOND_PERSON_WORDS = (
    "you your yourself dich dein deine bist toi vous êtes tú eres usted".split()
)

# Quotation marks of those languages. Apostrophes inside words are distinguished by their position.
_QUOTE_MARKS = "\"'“”„‘’«»"

_ALPHANUMERIC_MASK = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)
_ALPHANUMERIC_MASK[0x80:] = True
_LEET_SYMBOL_MASK = np.isin(np.arange(256), list(b"!$*@"))

# Maps leetspeak digits and symbols to the letters they replace.
_LEET_TRANSLATION = np.frombuffer(bytes.maketrans(b"013457!$@", b"oieastisa"), np.uint8)

# Minimum run length at which a repeated letter counts as elongation.
_MIN_ELONGATION_LENGTH = 3

# A hit's match kind is its edit distance, or ``MAX_EDITS + 1`` if the word is obfuscated.
OBFUSCATED = MAX_EDITS + 1
N_MATCH_KINDS = OBFUSCATED + 1


class LexiconHits(NamedTuple):
    """Lexicon matches. Hit ``i`` is in text ``row[i]``; ``cue[i]`` encodes its term and match kind."""

    row: np.ndarray
    cue: np.ndarray
    weight: np.ndarray
    n_words: np.ndarray


def tokenize_words(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase alphanumeric words, keeping leet symbols between alphanumerics."""
    text_buffer = TextBuffer.of(pc.utf8_lower(texts))
    data = text_buffer.data
    in_word = _ALPHANUMERIC_MASK[data]
    # U+0080 to U+00BF and U+2000 to U+207F contain spaces and punctuation.
    latin_punct = np.flatnonzero(data == 0xC2)
    general_punct = np.flatnonzero(data == 0xE2)
    general_punct = general_punct[data[general_punct + 1] <= 0x81]
    in_word[
        np.concatenate(
            [
                latin_punct,
                latin_punct + 1,
                general_punct,
                general_punct + 1,
                general_punct + 2,
            ]
        )
    ] = False
    in_word[1:-1] |= _LEET_SYMBOL_MASK[data[1:-1]] & in_word[:-2] & in_word[2:]
    return text_buffer.words(in_word)


def _deobfuscate_words(
    words: pa.Array, collapse_to: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the indices and normalized forms of words with leetspeak or elongated letters."""
    data, offsets = flatten_bytes(words)
    translated = _LEET_TRANSLATION[data]
    runs = run_offsets(translated, offsets_to_row_indices(offsets))
    long_runs = np.flatnonzero(np.diff(runs) >= _MIN_ELONGATION_LENGTH)
    keep_mask = np.ones(len(data), bool)
    keep_mask[
        concat_ranges(
            runs[long_runs] + collapse_to, np.diff(runs)[long_runs] - collapse_to
        )
    ] = False
    is_number = ~row_sums(data >= ord("a"), offsets)
    changed_idx = np.flatnonzero(
        row_sums((translated != data) | ~keep_mask, offsets) & ~is_number
    )
    return changed_idx, to_binary_array(
        translated[keep_mask], lengths_to_offsets(keep_mask)[offsets]
    ).take(changed_idx)


def match_words(words: pa.Array, trie: LexiconTrie) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's term id (or -1) and match kind, using a deobfuscated form if it is closer.

    Obfuscation is a separate match kind, so it still counts when a term's fuzzy matches are
    common words.
    """
    variants = [
        _deobfuscate_words(words, collapse_to)
        for collapse_to in range(1, _MIN_ELONGATION_LENGTH)
    ]
    word_idx = np.concatenate(
        [np.arange(len(words)), *(indices for indices, _ in variants)]
    )
    term_ids, kinds = trie.match(
        pa.concat_arrays([words, *(normalized for _, normalized in variants)])
    )
    best_idx = np.arange(len(words))
    match_idx = np.flatnonzero(term_ids >= 0)
    match_idx = match_idx[np.argsort(kinds[match_idx], kind="stable")]
    kinds[len(words) :] = OBFUSCATED
    matched_word_idx, first_idx = np.unique(word_idx[match_idx], return_index=True)
    best_idx[matched_word_idx] = match_idx[first_idx]
    return term_ids[best_idx], kinds[best_idx]


def _opens_quote(prefix: str) -> bool:
    """Return whether the last quotation mark on the final line of ``prefix`` is an opening quote."""
    line = prefix.rpartition("\n")[2]
    for i in reversed(range(len(line))):
        if line[i] in _QUOTE_MARKS:
            left = line[i - 1 : i].strip() if i else ""
            right = line[i + 1 : i + 2] or "a"
            if not (left.isalnum() and right.isalnum()):
                return line[i] == "«" or not left.isalnum() and not right.isspace()
    return False


def _is_quoted(
    words: WordSpans, hit_idx: np.ndarray, first_idx: np.ndarray, last_idx: np.ndarray
) -> np.ndarray:
    """Return whether a quotation opens before and closes after each hit, within its context window."""
    data = words.data
    ends = words.starts + words.lengths
    window_starts = np.maximum(words.starts[first_idx] - 4, 0)
    window_ends = ends[last_idx] + 5
    quote_candidates = np.flatnonzero(
        (data == 0x22) | (data == 0x27) | (data == 0xC2) | (data == 0xE2)
    )
    quote_idx = np.searchsorted(
        quote_candidates, [window_starts, words.starts[hit_idx], window_ends]
    )
    is_quoted = (quote_idx[0] < quote_idx[1]) & (quote_idx[1] < quote_idx[2])
    for i in np.flatnonzero(is_quoted):
        before = (
            data[window_starts[i] : words.starts[hit_idx[i]]]
            .tobytes()
            .decode(errors="ignore")
        )
        after = (
            data[ends[hit_idx[i]] : window_ends[i]].tobytes().decode(errors="ignore")
        )
        is_quoted[i] = _opens_quote(before) and _opens_quote(
            after[::-1].replace("»", "«")
        )
    return is_quoted


def find_hits(texts: pa.Array, trie: LexiconTrie) -> LexiconHits:
    """Find all exact, fuzzy and obfuscated lexicon matches. Each distinct word is matched once."""
    words = tokenize_words(texts)
    vocab, word_ids = distinct(words.values())
    term_ids, kinds = match_words(vocab, trie)
    hit_idx = np.flatnonzero((term_ids >= 0)[word_ids])
    row_idx = np.searchsorted(words.bounds, hit_idx, "right") - 1
    offsets = np.arange(-CONTEXT_WINDOW, CONTEXT_WINDOW + 1)
    first_idx = words.bounds[row_idx, None]
    last_idx = words.bounds[row_idx + 1, None] - 1
    window = np.clip(hit_idx[:, None] + offsets, first_idx, last_idx)

    def has_nearby_word(
        trigger_words: list[str], window_mask: np.ndarray
    ) -> np.ndarray:
        is_trigger = pc.is_in(vocab, pa.array(trigger_words).cast(vocab.type)).to_numpy(
            zero_copy_only=False
        )
        return is_trigger[word_ids[window[:, window_mask]]].any(axis=1)

    is_quoted = _is_quoted(words, hit_idx, window[:, 0], window[:, -1])
    is_reported = has_nearby_word(
        REPORTING_WORDS, (offsets < 0) & (offsets >= -PROXIMITY_WINDOW)
    )
    is_addressed = (
        has_nearby_word(SECOND_PERSON_WORDS, np.abs(offsets) <= PROXIMITY_WINDOW)
        & ~is_quoted
    )
    weights = np.where(
        is_addressed, ADDRESSED, QUOTED**is_quoted * REPORTED**is_reported
    )
    cue_ids = (term_ids * N_MATCH_KINDS + kinds)[word_ids[hit_idx]]
    return LexiconHits(row_idx, cue_ids, weights, np.diff(words.bounds))
