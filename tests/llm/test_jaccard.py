import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lendloom.llm import incidence, jaccard, queries, queries_sql, tiles
from lendloom.llm.components import connected_components, local_connected_components
from lendloom.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_ROWS, sort_rows, words
from tests.support import assert_matches_sql, data_dir, rows


def brute_force_clusters(docs, width=5, threshold=Fraction(3, 4)):
    """Return each document's ID, shingle count, component ID and degree by comparing all pairs."""
    shingle_sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in (words(doc[1]) for doc in docs)
    ]
    clusters = [{i} for i in range(len(docs))]
    degrees = [0] * len(docs)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and overlap >= threshold * (
            len(a) + len(b) - overlap
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    component_ids = (
        sort_rows((docs[i][0],) for i in cluster)[0][0] for cluster in clusters
    )
    return sort_rows(
        zip((doc[0] for doc in docs), map(len, shingle_sets), component_ids, degrees)
    )


def generate_near_duplicates(rng, n_copies, n_words, max_edits):
    base_words = [f"w{rng.randrange(10**6)}" for _ in range(n_words)]
    for _ in range(n_copies):
        edits = rng.sample(range(n_words), rng.randint(0, max_edits))
        yield " ".join(
            rng.choice("abcd") if i in edits else w for i, w in enumerate(base_words)
        )


@pytest.fixture(scope="module")
def crowd():
    """Generate near-duplicates around the threshold, a transitive chain and a shared passage."""
    rng = random.Random(1)
    texts = [
        *generate_near_duplicates(rng, 150, 90, 4),
        *generate_near_duplicates(rng, 60, 200, 2),
    ]
    texts += [
        text for _ in range(25) for text in generate_near_duplicates(rng, 3, 60, 2)
    ]
    texts += [
        " ".join(f"c{n}" for n in range(3 * start, 3 * start + 30))
        for start in range(12)
    ]
    passage = next(generate_near_duplicates(rng, 1, 60, 0))
    texts += [
        f"{next(generate_near_duplicates(rng, 1, n, 0))} {passage}"
        for n in range(1, 40)
    ]
    rng.shuffle(texts)
    return [(i, text, None) for i, text in enumerate(texts)]


@pytest.mark.parametrize("count_links", [True, False])
def test_small_blocks_and_chunks_match_brute_force(
    table, crowd, monkeypatch, count_links
):
    monkeypatch.setattr(incidence, "CHUNK_BYTES", 9000)
    monkeypatch.setattr(incidence, "MAX_HOT_SHINGLES", 150)
    result = jaccard_join(
        table(DOCS_SCHEMA, *crowd).repartition(3),
        count_links=count_links,
        block_rows=16,
    )
    assert rows(result) == [
        row[: 3 + count_links] for row in brute_force_clusters(crowd)
    ]


def test_custom_width_and_threshold_match_brute_force(table, crowd):
    result = jaccard_join(table(DOCS_SCHEMA, *crowd), width=2, threshold=0.9)
    assert rows(result) == brute_force_clusters(crowd, 2, Fraction(9, 10))


def test_tile_count_is_linear_for_near_duplicates_and_shared_passage(
    table, monkeypatch
):
    original_multiply = jaccard._multiply
    tile_counts = []

    def multiply_spy(blocks, candidates, threshold):
        tile_counts.append(candidates.select("block", "other").distinct().count())
        return original_multiply(blocks, candidates, threshold)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    near_duplicates = generate_near_duplicates(random.Random(2), 1600, 300, 3)
    texts = [f"{text} end{i}" for i, text in enumerate(near_duplicates)]
    texts += [
        " ".join(f"p{n}" if n < 40 else f"{i}x{n}" for n in range(50))
        for i in range(1600)
    ]
    docs = table(DOCS_SCHEMA, *((i, text, None) for i, text in enumerate(texts)))
    result = jaccard_join(docs, count_links=False, block_rows=16)
    assert [row[-1] for row in rows(result)] == [0] * 1600 + list(range(1600, 3200))
    # Each half of the corpus spans 100 blocks, all of which share keys.
    assert sum(tile_counts) < 100**2 / 5


def test_similarity_threshold_is_inclusive(table):
    texts = ["a b c d e f g", "a b c d e f g h", "p q r s t u v", "p q r s t u v w x"]
    result = jaccard_join(
        table(DOCS_SCHEMA, *((i, text, None) for i, text in enumerate(texts)))
    )
    assert rows(result) == [(0, 3, 0, 1), (1, 4, 0, 1), (2, 3, 2, 0), (3, 5, 3, 0)]


def test_edge_case_rows_match_brute_force(odd_docs):
    assert rows(jaccard_join(odd_docs)) == brute_force_clusters(EDGE_CASE_ROWS)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.dtypes == odd_docs.dtypes
    assert [row[0] for row in rows(deduplicated)] == [1, 2, 3, 4, 6, 6, 7, 8]


def test_empty_input_returns_no_clusters(no_docs):
    assert jaccard_join(no_docs).collect() == []


def test_near_duplicate_groups_match_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    groups = queries.near_duplicate_groups(spark, input_dir)
    assert_matches_sql(groups, queries_sql.NEAR_DUPLICATE_GROUPS_SQL, input_dir)


def test_intersection_sizes_combine_sparse_and_dense_columns(monkeypatch):
    monkeypatch.setattr(tiles, "STEP_CELLS", 300)
    matrix = np.random.default_rng(0).random((90, 400)) < np.geomspace(0.005, 0.9, 400)
    left, right = (
        pa.array(map(np.flatnonzero, part)) for part in (matrix[:50], matrix[50:])
    )
    assert (
        tiles.compute_intersection_sizes(left, right)
        == matrix[:50].astype(int) @ matrix[50:].T
    ).all()


def test_connected_components_on_path_and_star_graphs(table):
    nodes = np.random.default_rng(3).permutation(120)
    edges = [
        *zip(nodes[:59], nodes[1:60]),
        *((nodes[60], node) for node in nodes[60:100]),
    ]
    roots = local_connected_components(120, *np.transpose(edges))
    assert set(roots[nodes[:100]]) == {nodes[:60].min(), nodes[60:100].min()}
    result = connected_components(table("a bigint, b bigint", *edges))
    assert rows(result) == [
        (node, root) for node, root in enumerate(roots) if node != root
    ]
