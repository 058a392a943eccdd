import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendloom.llm import queries, term_tables
from lendloom.llm.context_tree import kt_log_probability
from lendloom.llm.lm_scoring import score_documents
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_ROWS, sort_rows, words
from tests.support import data_dir, rows


def encode_bit_events(text, depth):
    """Yield (bit prefix, context, bit) for each bit of the text, most recent context byte first."""
    stream = b"\n" * depth + b"".join(word + b" " for word in words(text)) + b"\n"
    for pos in range(depth, len(stream)):
        bits = f"{stream[pos]:08b}"
        yield from (
            (bits[:n], stream[pos - depth : pos][::-1], int(bits[n])) for n in range(8)
        )


def compute_weighted_probability(events, depth):
    """Compute the context tree weighting probability of (context, bit) pairs by its definition."""
    kt_prob = 1.0
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        kt_prob *= (counts[bit] + 0.5) / (sum(counts) + 1)
        counts[bit] += 1
        children[context[:1]].append((context[1:], bit))
    if not depth:
        return kt_prob
    return (
        kt_prob
        + math.prod(
            compute_weighted_probability(child, depth - 1)
            for child in children.values()
        )
    ) / 2


@pytest.mark.parametrize(
    ("depth", "head_terms"), [(2, 1000), (4, 5), (5, 20), (6, 1000)]
)
def test_scores_are_ratios_of_weighted_probabilities(table, depth, head_terms):
    texts = [
        "the cat sat on the mat",
        "The hat\tsat é",
        "a cat",
        None,
        "the mat sat",
        "zebra ü",
    ]
    train_events = defaultdict(list)
    for text in texts[:4]:
        for bit_prefix, *event in encode_bit_events(text, depth):
            train_events[bit_prefix].append(event)
    expected = [
        sum(
            math.log10(
                compute_weighted_probability([*train_events[prefix], event], depth)
                / compute_weighted_probability(train_events[prefix], depth)
            )
            for prefix, *event in encode_bit_events(text, depth)
        )
        for text in texts
    ]
    docs = table(
        DOCS_SCHEMA, *((i, text, None) for i, text in enumerate(texts))
    ).repartition(2)
    scored = score_documents(
        docs, F.col("doc_id") < 4, depth=depth, head_terms=head_terms
    )
    assert [row.score for row in sorted(scored.collect())] == pytest.approx(
        expected, rel=1e-10
    )


def test_held_out_likelihood_exceeds_unigram_baseline(spark):
    held_out = queries.language_model_scores(spark, data_dir("sf0.1")).filter(
        "held_out"
    )
    gain = (F.sum("score") - F.sum("base_score")) / F.sum("n_tokens")
    assert held_out.agg(gain).first()[0] > 0.1


@pytest.mark.parametrize("depth", [1, 7])
def test_rejects_out_of_range_depth(no_docs, depth):
    with pytest.raises(ValueError, match="depth"):
        score_documents(no_docs, F.lit(True), depth=depth)


def test_kt_estimator_is_accurate_for_large_counts():
    zeros = np.array([0.0, 254, 255, 256, 1e9])
    ones = np.array([3.0, 1, 0, 900, 7])
    log_ratio = kt_log_probability(zeros, ones + 1) - kt_log_probability(zeros, ones)
    np.testing.assert_allclose(
        log_ratio, np.log((ones + 0.5) / (zeros + ones + 1)), rtol=1e-6
    )


def test_unigram_stats_match_reference_for_edge_case_rows(odd_docs):
    def is_training(doc_id):
        return doc_id is not None and doc_id != 6

    counts = Counter(
        t
        for i, text, _ in EDGE_CASE_ROWS
        if is_training(i)
        for t in [*words(text), "end"]
    )
    expected = []
    for doc_id, text, _ in EDGE_CASE_ROWS:
        token_counts = np.array([counts[token] for token in [*words(text), "end"]])
        base_score = np.log10(
            (token_counts + 1) / (counts.total() + len(counts) + 1)
        ).sum()
        stats = len(token_counts), (token_counts > 0).sum(), counts.total(), base_score
        expected.append((doc_id, not is_training(doc_id), *stats))
    actual = rows(score_documents(odd_docs, F.col("doc_id") != 6))
    assert [row[:6] for row in actual] == [
        (*r[:5], pytest.approx(r[5])) for r in sort_rows(expected)
    ]
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_untrained_model_scores_eight_bits_per_byte(table):
    (row,) = score_documents(
        table(DOCS_SCHEMA, (1, "ab  c", None)), F.lit(False)
    ).collect()
    assert (row.n_bytes, row.bits_per_byte, row.n_known) == (6, pytest.approx(8), 0)


def test_empty_input_returns_no_scores(no_docs):
    assert score_documents(no_docs, F.lit(True)).collect() == []


def test_combiner_flushes_partial_counts_over_size_limit(monkeypatch):
    monkeypatch.setattr(term_tables, "COMBINE_BYTES", 200)
    partial_counts = [
        {"term": [0, n], "n": [1, 2], "n_marked": [1, 0]} for n in range(1, 50)
    ]
    combined = list(
        term_tables._combine_partial_counts(map(pa.record_batch, partial_counts))
    )
    totals = pa.Table.from_batches(combined).group_by("term").aggregate([("n", "sum")])
    assert (
        len(combined) > 1
        and totals.sort_by("term")["n_sum"].to_pylist() == [49] + [2] * 49
    )
