"""Approximate nearest neighbours using learned partitions (Dong et al., ICLR 2020).

The k-NN graph of a bounded sample is split into balanced partitions, and a small network is trained
to predict which ones contain a vector's neighbours. Each row is assigned to its most probable
partition. A query probes its top partitions and ranks their rows by exact score.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendloom.llm.arrays import to_list_array, lengths_to_offsets
from lendloom.llm.graph_partitions import partition_graph, build_knn_graph
from lendloom.llm.perceptron import Perceptron, fit_perceptron
from lendloom.llm.texts import quoted_col
from lendloom.llm.vectors import (
    VectorTable,
    as_matrix,
    top_k_hits,
    to_finite_doubles,
    pack_blocks,
    search_cells,
    materialize_vectors,
    explode_range,
    unpack,
)
from lendloom.sources.tables import (
    materialize_and_clean_up,
    materialize,
    create_small_dataframe,
)

log = logging.getLogger(__name__)

_QUERIES_PER_STEP = 256
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


@dataclass(frozen=True)
class IndexSettings:
    """The router is fitted on at most ``sample_rows`` vectors and applied to all rows.

    ``n_partitions`` defaults to a third of the square root of the row count, capped to allow at
    least 16 sample rows per partition. ``n_probes`` defaults to the fewest partitions that reach
    ``recall`` on ``audit_queries`` sampled queries, measured against a brute-force search of all
    rows. A partition with more than ``block_rows`` rows or queries is split across several tasks.
    """

    sample_rows: int = 16_384
    graph_degree: int = 20
    n_partitions: int | None = None
    n_probes: int | None = None
    recall: float = 0.95
    audit_queries: int = 256
    block_rows: int = 4_096
    seed: int = 0


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to a mean square of 1, since a query's norm does not affect its neighbours."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).mean(axis=1, keepdims=True))


class PartitionRouter(NamedTuple):
    network: Perceptron

    @property
    def n_partitions(self) -> int:
        return len(self.network.output_bias)

    def ranking(self, matrix: np.ndarray) -> np.ndarray:
        """Rank all partitions by descending probability for each vector."""
        return np.argsort(
            -self.network.logits(_normalize_rows(matrix)), axis=1, kind="stable"
        )

    def most_probable(
        self, n: int, sizes: np.ndarray | None = None, enough: int = 0
    ) -> Column:
        """Return the top ``n`` partitions for each ``vector``.

        More partitions are added until their ``sizes`` sum to at least ``enough``.
        """

        def route(vectors: pa.Array) -> pa.Array:
            ranking = self.ranking(as_matrix(vectors, len(self.network.hidden_weights)))
            counts = np.zeros_like(ranking) if sizes is None else sizes[ranking]
            probed = (np.arange(self.n_partitions) < n) | (
                counts.cumsum(axis=1) - counts < enough
            )
            return to_list_array(
                ranking[probed], lengths_to_offsets(probed.sum(axis=1))
            )

        return F.arrow_udf(route, "array<bigint>")("vector")


def _sample_vectors(
    df: DataFrame, n: int, width: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    sample = df.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(n).toArrow()
    return sample["vec_id"].to_numpy(), as_matrix(sample["vector"], width)


def fit_router(vectors: VectorTable, settings: IndexSettings) -> PartitionRouter:
    """Train a network on a sample to predict the fraction of a vector's neighbours per partition."""
    points = _sample_vectors(
        vectors.table, settings.sample_rows, vectors.width, settings.seed
    )[1]
    default_partitions = min(round(vectors.n_rows**0.5 / 3), len(points) // 16)
    n_partitions = settings.n_partitions or max(1, default_partitions)
    scaled = (points / np.abs(points).max()).astype(np.float32)
    neighbours = build_knn_graph(scaled, settings.graph_degree)
    partition_ids = partition_graph(
        scaled, neighbours, n_partitions, seed=settings.seed
    )
    votes = np.column_stack([partition_ids, partition_ids[neighbours]])
    soft_labels = np.zeros((len(points), n_partitions), np.float32)
    np.add.at(soft_labels, (np.arange(len(points))[:, None], votes), 1 / votes.shape[1])
    steps = 200 + len(points) // 12
    return PartitionRouter(
        fit_perceptron(
            _normalize_rows(points), soft_labels, 128, steps, seed=settings.seed
        )
    )


def find_nearest_neighbours(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's ``k`` largest inner products, excluding self-matches.

    Rounding in a matrix product depends on position, which would break ties between equal vectors
    arbitrarily. It is only used to select candidates, which are rescored component by component.
    """
    hits = []
    for start in range(0, len(queries), _QUERIES_PER_STEP):
        block_ids, block = (
            a[start : start + _QUERIES_PER_STEP] for a in (query_ids, queries)
        )
        is_self = block_ids[:, None] == ids
        approx_scores = np.where(is_self, -np.inf, block @ rows.T)
        kth = -min(k, len(ids))
        tolerance = 1e-12 * np.abs(block).sum(axis=1) * np.abs(rows).max()
        threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
        query_idx, row_idx = np.nonzero(
            (approx_scores >= threshold[:, None]) & ~is_self
        )
        scores = np.zeros(len(query_idx))
        for query_component, row_component in zip(block.T, rows.T):
            scores += query_component[query_idx] * row_component[row_idx]
        hits.append(top_k_hits(block_ids[query_idx], ids[row_idx], scores, k))
    return pa.concat_batches(hits)


def recall_by_probes(
    vectors: VectorTable, router: PartitionRouter, k: int, settings: IndexSettings
) -> np.ndarray:
    """Return recall@k on the audit queries for 1, 2, ... probes."""
    queries = vectors.table.filter("is_query")
    query_ids, query_vectors = _sample_vectors(
        queries, settings.audit_queries, vectors.width, settings.seed + 1
    )
    id_order = np.argsort(query_ids)
    width = vectors.width
    block_rows = settings.block_rows
    query_ids, query_vectors = query_ids[id_order], query_vectors[id_order]
    probe_ranks = np.argsort(router.ranking(query_vectors), axis=1)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                block = batch.slice(start, block_rows).sort_by("vec_id")
                ids = block["vec_id"].to_numpy()
                rows = as_matrix(block["vector"], width)
                hits = find_nearest_neighbours(query_ids, query_vectors, ids, rows, k)
                hit_partitions = router.ranking(rows)[
                    np.searchsorted(ids, hits["vec_id"]), 0
                ]
                probe = probe_ranks[
                    np.searchsorted(query_ids, hits["query_id"]), hit_partitions
                ]
                yield hits.append_column("probe", pa.array(probe))

    schema = "query_id bigint, vec_id bigint, score double, probe bigint"
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ground_truth = vectors.table.mapInArrow(brute_force_search, schema).withColumn(
        "rank", rank
    )
    counts = ground_truth.filter(F.col("rank") <= k).groupBy("probe").count().toArrow()
    cumulative_hits = np.bincount(
        counts["probe"], counts["count"], router.n_partitions
    ).cumsum()
    return cumulative_hits / cumulative_hits[-1]


def _n_blocks(sizes: np.ndarray, block_rows: int) -> np.ndarray:
    return np.ceil(sizes / block_rows).astype(np.int64)


def _lookup_by_partition(values: np.ndarray) -> Column:
    return F.lit(values)[F.col("part").cast("int")]


def _pack_partition_blocks(
    df: DataFrame, partitions: Column, n_partitions: int, block_rows: int, name: str
) -> tuple[DataFrame, np.ndarray]:
    """Pack each row into one block per assigned partition; return blocks and partition sizes."""
    routed = materialize(df.withColumn("to", partitions), "routed")
    exploded = routed.select("vec_id", "vector", F.explode("to").alias("part"))
    counts = exploded.groupBy("part").count().toArrow()
    sizes = np.bincount(counts["part"], counts["count"], n_partitions)
    salt = F.pmod(
        F.xxhash64("vec_id"), _lookup_by_partition(_n_blocks(sizes, block_rows))
    )
    return (
        pack_blocks(
            exploded.withColumn(f"{name}_share", salt), ["part", f"{name}_share"], name
        ),
        sizes,
    )


def _search(vectors: VectorTable, k: int, settings: IndexSettings) -> DataFrame:
    """Score every row block in a partition against every query block that probes it."""
    table, n_rows, n_queries, width = vectors
    if n_rows < 2 or not n_queries:
        return create_small_dataframe(table.sparkSession, [], _RESULT_SCHEMA)
    router = fit_router(vectors, settings)
    n_probes = settings.n_probes
    if not n_probes:
        recalls = recall_by_probes(vectors, router, k, settings)
        n_probes = 1 + int(np.searchsorted(recalls, settings.recall))
        log.info(
            "%d of %d partitions: recall %.3f",
            n_probes,
            len(recalls),
            recalls[n_probes - 1],
        )

    def rerank(queries: pa.Scalar, rows: pa.Scalar) -> pa.RecordBatch:
        return find_nearest_neighbours(*unpack(queries, width), *unpack(rows, width), k)

    layout = router.n_partitions, settings.block_rows
    rows, row_counts = _pack_partition_blocks(
        table, router.most_probable(1), *layout, "rows"
    )
    probes = router.most_probable(n_probes, row_counts, enough=k + 1)
    queries, query_counts = _pack_partition_blocks(
        table.filter("is_query"), probes, *layout, "queries"
    )
    row_blocks, query_blocks = (
        _n_blocks(n, settings.block_rows) for n in (row_counts, query_counts)
    )
    cell = F.struct("part", "rows_share", "queries_share").alias("cell")
    rows = rows.withColumn(
        "queries_share", explode_range(_lookup_by_partition(query_blocks))
    ).select(cell, "rows")
    queries = queries.withColumn(
        "rows_share", explode_range(_lookup_by_partition(row_blocks))
    )
    n_cells = int(row_blocks @ query_blocks)
    return search_cells(
        queries.select(cell, "queries"), rows, n_cells, rerank, "double", k
    )


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find the approximate top ``k`` neighbours by inner product for rows matching ``is_query``.

    The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact product in
    double precision; ties go to the smaller id. Self-matches are excluded. Every query gets ``k``
    rows, or all other rows if there are fewer.

    A row is dropped if its id or vector is null, if the vector is zero or empty, or if a component
    is null or not finite. Rows are deduplicated by id, keeping the greatest vector. Shorter
    vectors are padded with zeros. Other columns are ignored; an empty table gives an empty result.
    """
    doubles = to_finite_doubles(quoted_col(vector_column))
    valid_vector = F.when(F.exists(doubles, lambda x: x != 0), doubles)

    def job() -> DataFrame:
        return _search(
            materialize_vectors(vectors, quoted_col(id_column), valid_vector, is_query),
            k,
            settings,
        )

    return materialize_and_clean_up(vectors.sparkSession, "neighbours", job)
