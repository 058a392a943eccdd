import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendloom.llm import queries, random_indexing
from lendloom.llm.perceptron import Perceptron, softmax
from lendloom.llm.quality import fit_quality, fit_temperature, score_quality
from lendloom.llm.random_indexing import WIDTH, fit_word_vectors
from lendloom.llm.term_blocks import compress_matrix, decompress_matrix
from lendloom.llm.texts import TextBuffer
from lendloom.llm.word_contexts import (
    aggregate_contexts,
    index_vector_entries,
    unpack_contexts,
    spelling_and_shape_terms,
)
from lendloom.session import configured
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_ROWS
from tests.support import data_dir, physical_plan

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_words_in_similar_contexts_have_similar_vectors(table):
    contexts = [
        (pet, f"my{n} {pet} sleeps{n}") for pet in ("cat", "dog") for n in range(9)
    ]
    docs = table(
        DOCS_SCHEMA,
        *((0, text, None) for _, text in contexts),
        (1, "raise tax now", None),
    )
    vectors = fit_word_vectors(docs, F.col("text"))
    cat, dog, tax = 3 * vectors.pool(pa.array(["cat", "dog", "tax"]))[:, :WIDTH]
    assert cat @ dog > 0.35 > cat @ tax
    assert (
        fit_word_vectors(docs.repartition(3), F.col("text")).table == vectors.table
    ).all()


def test_word_vectors_are_unique(table):
    words = [f"word{n}" for n in range(20_000)]
    docs = table(
        "text string", *((f"left{n} {word} right{n}",) for n, word in enumerate(words))
    )
    pooled = fit_word_vectors(docs, F.col("text")).pool(pa.array(words))
    assert len(np.unique(pooled[:, :WIDTH], axis=0)) == len(words)


def test_context_vector_is_sum_of_adjacent_index_vectors(table):
    texts = [f"the cat{n % 3} saw word{n}" for n in range(12_000)]
    docs = table("text string", *zip(texts)).repartition(3)
    result = aggregate_contexts(docs, F.col("text"), 0).toArrow().sort_by("term")
    terms, term_idx = np.unique(
        spelling_and_shape_terms(TextBuffer.of(pa.array(texts)).words()),
        return_inverse=True,
    )
    index_vectors, expected = np.zeros((2, len(terms), WIDTH))
    np.put_along_axis(index_vectors.T, *index_vector_entries(terms, 0), axis=0)
    term_idx = term_idx.reshape(-1, 4)
    np.add.at(expected, term_idx[:, 1:], index_vectors[term_idx[:, :-1]])
    np.add.at(expected, term_idx[:, :-1], index_vectors[term_idx[:, 1:]])
    assert result["term"].to_pylist() == list(terms)
    assert (unpack_contexts(result["context"].combine_chunks()) == expected).all()


@pytest.mark.parametrize("head_vectors", [0, 8])
def test_join_pooling_matches_broadcast_pooling(table, head_vectors):
    texts = [f"Rare{n}! the cat saw one{n} two{n % 7} the end{n}" for n in range(30)]
    docs = table("text string", *zip(texts))
    texts += [texts[0], "the unseen cat", "one1", "", None]
    vectors = fit_word_vectors(docs, F.col("text"), head_vectors=head_vectors)
    test_df = table("id int, text string", *enumerate(texts))
    result = vectors.with_pooled(
        test_df,
        F.col("text"),
        "pooled",
        lambda pooled: pa.array(pooled.tolist()),
        "array<double>",
    )
    expected = fit_word_vectors(docs, F.col("text")).pool(pa.array(texts))
    assert vectors.rare is not None and result.columns == ["id", "text", "pooled"]
    assert np.allclose(
        [row.pooled for row in sorted(result.collect())], expected, atol=1e-6
    )


def test_pooled_vectors_are_independent_of_batching(spark, table, monkeypatch):
    texts = [f"one{n} two{n % 7} the end{n}" for n in range(40)] + [
        None,
        "",
        "the",
        "the the",
    ]
    docs = table("id int, text string", *enumerate(texts))
    vectors = fit_word_vectors(docs, F.col("text"), head_vectors=8)
    monkeypatch.setattr(random_indexing, "LOT_BYTES", 1_000)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        result = vectors.with_pooled(
            docs,
            F.col("text"),
            "pooled",
            lambda pooled: pa.array(pooled.tolist()),
            "array<double>",
        )
    expected = fit_word_vectors(docs, F.col("text")).pool(pa.array(texts))
    assert np.allclose(
        [row.pooled for row in sorted(result.collect())], expected, atol=1e-6
    )


@pytest.mark.parametrize("bits", [8, 9, 16, 17, 32, 33, 64])
def test_matrix_compression_is_lossless(bits):
    matrix = np.array([[0, 1, -1], [2 ** (bits - 1) - 1, -(2 ** (bits - 1)), 7]])
    assert decompress_matrix(compress_matrix(matrix)).tolist() == matrix.tolist()
    assert decompress_matrix(compress_matrix(matrix[:0])).shape == (0, 3)


def make_rare_word_docs(spark):
    """Generate a synthetic corpus of 200,000 words that each occur once."""
    text_expr = (
        "concat_ws(' ', transform(sequence(1, 100), n -> concat('w', id * 100 + n)))"
    )
    return spark.range(2_000, numPartitions=2).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )


def list_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_context_aggregation_shuffles_few_bytes_per_term(spark):
    existing_files = list_shuffle_files(spark)
    contexts = aggregate_contexts(make_rare_word_docs(spark), F.col("text"), 0)
    n_terms = len(contexts.toArrow())
    assert (
        0
        < sum(
            path.stat().st_size for path in list_shuffle_files(spark) - existing_files
        )
        < 18 * n_terms
    )


def test_broadcast_is_much_smaller_than_vector_table(spark):
    vectors = fit_word_vectors(make_rare_word_docs(spark), F.col("text"))
    assert Path(vectors.head._path).stat().st_size < vectors.table.nbytes / 4


def test_shuffle_files_are_cleaned_up_after_fitting_and_pooling(spark):
    existing_files = list_shuffle_files(spark)
    docs = make_rare_word_docs(spark)
    vectors = fit_word_vectors(docs, F.col("text"), head_vectors=8)
    vectors.with_pooled(
        docs, F.col("text"), "x", lambda pooled: pa.array(pooled[:, 0]), "double"
    )
    # Spark deletes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - existing_files


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Perceptron(*(rng.normal(size=shape) for shape in ((3, 4), 4, (4, 2), 2)))
    inputs = rng.normal(size=(5, 3))
    targets = softmax(rng.normal(size=(5, 2)))

    def loss():
        return -(targets * np.log(softmax(network.logits(inputs)))).sum() / len(inputs)

    for params, gradient in zip(network, network.gradients(inputs, targets)):
        delta = rng.normal(0, 1e-7, params.shape)
        loss_before = loss()
        params += delta
        assert loss() - loss_before == pytest.approx((gradient * delta).sum(), rel=1e-3)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    calibrated_logits = rng.normal(0, 1.5, (20_000, 2))
    labels = (rng.random(20_000) < softmax(calibrated_logits)[:, 1]).astype(int)
    assert fit_temperature(3 * calibrated_logits, labels) == pytest.approx(3, rel=0.06)


def test_held_out_predictions_are_accurate_and_calibrated(spark, stored):
    scores = queries.quality_scores(spark, data_dir("sf0.1"))
    held_out = scores.filter("held_out").join(stored("labels", "sf0.1"), "doc_id")
    for quality, accuracy, mean_score in (
        held_out.groupBy("quality").agg(
            F.expr("avg(int(predicted = quality))"), F.avg("score")
        )
    ).collect():
        assert accuracy > 0.95 and abs(mean_score - quality) < 0.1
    assert "Exchange" not in physical_plan(scores)


def test_scores_every_row_with_edge_case_documents_and_labels(table, odd_docs):
    labels = table(
        LABELS_SCHEMA,
        (1, 0),
        (4, 1),
        (4, 0),
        (6, None),
        (None, 1),
        (7, 1),
        (8, 0),
        (99, 7),
    )
    scored = score_quality(odd_docs, fit_quality(odd_docs, labels))
    scores = {row.text: row.score for row in scored.collect()}
    assert (scored.columns, scored.count()) == (odd_docs.columns, len(EDGE_CASE_ROWS))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == pytest.approx(scores[""])


def test_model_without_training_data_predicts_uniform_probability(
    table, no_docs, odd_docs
):
    model = fit_quality(no_docs, table(LABELS_SCHEMA))
    assert score_quality(no_docs, model).collect() == []
    assert {row.score for row in score_quality(odd_docs, model).collect()} == {0.5}
