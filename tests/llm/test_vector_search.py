import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lendloom.llm import queries, queries_sql
from lendloom.llm.graph_partitions import (
    IMBALANCE_TOLERANCE,
    partition_graph,
    build_knn_graph,
)
from lendloom.llm.impact_search import ImpactIndex, exact_top_k
from lendloom.llm.learned_partitions import IndexSettings, nearest_neighbours
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_matches_sql, data_dir, rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"

VALID_VECTORS = {
    0: [1.0, 2.0],
    1: [1.0, 2.0],
    2: [1.0, 2.0],
    3: [-0.3, 0.0],
    4: [9.0, -7.0],
}
EDGE_CASE_VECTORS = [
    *VALID_VECTORS.items(),
    *[(1, [1.0, 2.0]), (4, [0.5]), (None, [5.0, 5.0]), (5, None), (6, [1.0, None])],
    *[
        (7, [math.nan, 1.0]),
        (8, [1.0, -math.inf]),
        (9, [0.0, 0.0]),
        (10, []),
        (11, [2.0]),
    ],
]


def brute_force_neighbors(vectors, query_stride, k):
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in sorted(vectors)])
    results = []
    for query_id, query in zip(
        ids[ids % query_stride == 0], matrix[ids % query_stride == 0]
    ):
        scores = (matrix * query).cumsum(axis=1)[:, -1]
        top_rows = [
            row for row in np.argsort(-scores, kind="stable") if ids[row] != query_id
        ][:k]
        results += [
            (query_id, rank, ids[row], scores[row])
            for rank, row in enumerate(top_rows, 1)
        ]
    return results


def integers(vectors):
    return {
        i: np.floor(1024 * np.array(vector)).astype(int)
        for i, vector in vectors.items()
    }


def recall(actual, expected):
    hits = {(query_id, vec_id, score) for query_id, _, vec_id, score in actual}
    return np.mean(
        [(query_id, vec_id, score) in hits for query_id, _, vec_id, score in expected]
    )


@pytest.fixture(scope="module")
def clustered():
    """Return 20 clusters of vectors with varying norms, with one vector duplicated in a third of the rows."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 16))[rng.integers(20, size=1800)]
    points = (points + rng.normal(0, 0.3, points.shape)) * rng.uniform(
        0.8, 1.2, (1800, 1)
    )
    points[::3] = points[0]
    return dict(enumerate(points.tolist()))


def test_refinement_keeps_partitions_balanced_and_reduces_edge_cut():
    points = np.random.default_rng(0).normal(size=(2000, 8))
    neighbours = build_knn_graph(points, 10)
    initial, refined = (
        partition_graph(points, neighbours, 10, sweeps) for sweeps in (0, 40)
    )
    assert np.abs(np.bincount(refined) - 200).max() <= 200 * IMBALANCE_TOLERANCE
    cut_ratios = [
        (assignment[neighbours] != assignment[:, None]).mean()
        for assignment in (initial, refined)
    ]
    assert cut_ratios[1] < 0.9 * cut_ratios[0]


def test_probing_few_learned_partitions_meets_recall_target(table, clustered):
    settings = IndexSettings(
        sample_rows=900, n_partitions=20, n_probes=5, block_rows=100
    )
    vectors_df = table(VECTORS_SCHEMA, *clustered.items())
    actual = rows(
        nearest_neighbours(vectors_df, F.col("vec_id") % 20 == 0, settings=settings)
    )
    assert (
        len(actual) == 90 * 20
        and recall(actual, brute_force_neighbors(clustered, 20, 20)) >= 0.9
    )


def test_query_probes_more_partitions_until_it_has_enough_candidates(table, clustered):
    vectors_df = table(VECTORS_SCHEMA, *list(clustered.items())[:100])
    settings = IndexSettings(n_partitions=25, n_probes=1)
    assert (
        nearest_neighbours(vectors_df, F.lit(True), settings=settings).count()
        == 100 * 20
    )


def test_approximate_search_on_stored_embeddings_meets_recall_target(spark, stored):
    vectors = dict(
        stored("embeddings", "sf0.1").select("vec_id", "embedding").collect()
    )
    actual = rows(queries.approximate_neighbours(spark, data_dir("sf0.1")))
    assert (
        len(actual) == 100 * 20
        and recall(actual, brute_force_neighbors(vectors, 20, 20)) >= 0.9
    )


def test_search_on_edge_case_vectors_matches_brute_force(table):
    vectors_df = with_conflicting_columns(table(VECTORS_SCHEMA, *EDGE_CASE_VECTORS))
    nonzero = VALID_VECTORS | {11: [2.0, 0.0]}
    assert rows(nearest_neighbours(vectors_df, F.lit(True))) == brute_force_neighbors(
        nonzero, 1, 20
    )
    finite = integers(nonzero | {9: [0.0, 0.0], 10: [0.0, 0.0]})
    for k in (2, 10):
        assert rows(exact_top_k(vectors_df, F.lit(True), k)) == brute_force_neighbors(
            finite, 1, k
        )


@pytest.mark.parametrize("search", [nearest_neighbours, exact_top_k])
@pytest.mark.parametrize("content", [[], [(0, [1.0])]], ids=["empty", "one row"])
def test_search_without_candidates_returns_empty_result(table, search, content):
    actual_df = search(table(VECTORS_SCHEMA, *content), F.lit(True))
    assert (actual_df.columns, actual_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )


def test_exact_top_k_matches_brute_force_with_shards_and_ties(table, clustered):
    vectors_with_outlier = clustered | {5000: [1e7] * 16}
    vectors_df = table(VECTORS_SCHEMA, *vectors_with_outlier.items())
    actual_df = exact_top_k(
        vectors_df, F.col("vec_id") % 50 == 0, shard_components=5000
    )
    assert rows(actual_df) == brute_force_neighbors(
        integers(vectors_with_outlier), 50, 10
    )


def test_includes_large_norm_vectors_when_top_scores_do_not_overflow(table):
    data = [(0, [1e7, 1e7]), (1, [1e7, -1e7]), (2, [-1e7, -1e7]), (3, [1.0, 0.0])]
    actual_df = exact_top_k(
        table(VECTORS_SCHEMA, *data, (None, [1e30])), F.col("vec_id") % 3 == 0, k=2
    )
    score = 10**7 * 1024**2
    assert rows(actual_df) == [
        (0, 1, 3, score),
        (0, 2, 1, 0),
        (3, 1, 0, score),
        (3, 2, 1, score),
    ]


@pytest.mark.parametrize("component", [1e7, -1e7, 1e30])
def test_raises_when_top_score_overflows_int64(table, component):
    vectors_df = table(VECTORS_SCHEMA, (0, [1e7] * 16), (1, [component] * 16))
    with pytest.raises(PySparkException, match="does not fit 64 bits"):
        exact_top_k(vectors_df, F.col("vec_id") == 0)


def test_exact_search_on_stored_embeddings_matches_brute_force_and_sql(spark, stored):
    vectors = dict(
        stored("embeddings", "sf0.1").select("vec_id", "embedding").collect()
    )
    actual_df = queries.exact_neighbours(spark, data_dir("sf0.1"))
    assert rows(actual_df) == brute_force_neighbors(integers(vectors), 100, 10)
    assert_matches_sql(actual_df, queries_sql.EXACT_NEIGHBOURS_SQL, data_dir("sf0.1"))


@pytest.mark.parametrize("scale", [3, 200, 10**8])
def test_candidate_search_terminates_early_and_retains_true_top_k(scale):
    class ReadCountingList(list):
        n_read = 0

        def __getitem__(self, segment):
            self.n_read += len(postings := super().__getitem__(segment))
            return postings

    matrix = np.floor(np.random.default_rng(0).normal(0, scale, (3000, 32))).astype(
        np.int64
    )
    index = ImpactIndex.of(np.arange(3000), matrix)
    segments = ReadCountingList(np.split(index.postings, index.bounds[1:-1]))
    for query_id, query in enumerate(matrix[:40]):
        candidates = set(index.possible_members(segments, query, query_id, 10))
        top_rows = [
            row
            for row in np.argsort(-matrix @ query, kind="stable")[:11]
            if row != query_id
        ]
        assert candidates >= set(top_rows[:10]) and len(candidates) <= 300
    assert segments.n_read < 0.9 * 40 * len(index.postings)
