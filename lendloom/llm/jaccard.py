"""Exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

Given the document-shingle incidence matrix ``A``, ``A @ A.T`` holds all pairwise overlaps. Rows are
partitioned into blocks of bounded size, with near-duplicates usually in the same block. A tile (the
product of two blocks) is computed only if the blocks share a prefix key, and receives only the rows
containing such a key. Tiles return star graphs spanning each component rather than all pairs.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendloom.llm.components import connected_components
from lendloom.llm.incidence import summarize_shingle_sets, find_candidate_rows
from lendloom.llm.texts import quoted_col
from lendloom.llm.tiles import LINKS_SCHEMA, tile_links
from lendloom.sources.tables import materialize_and_clean_up, materialize

# Target rows per block. A row with more than KEYS_PER_ROW keys is weighted proportionally.
BLOCK_ROWS = 1024
KEYS_PER_ROW = 768

# Up to this many blocks per blocking key, computing every tile is cheaper than a separate pass.
SMALL_BLOCK_COUNT = 4


def _load() -> Column:
    return F.greatest(F.size("keys") / KEYS_PER_ROW, F.lit(1.0))


def _assign_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Assign each row a ``block`` by its blocking key (``family``), salting oversized groups."""
    block_counts = rows.groupBy("family").agg(
        F.ceil(F.sum(_load()) / block_rows).alias("shares")
    )
    skewed_keys = materialize(block_counts.filter("shares > 1"), "families")
    salt = F.pmod(F.xxhash64("node"), F.coalesce("shares", F.lit(1)))
    assigned_rows = rows.join(skewed_keys, "family", "left").withColumn(
        "block", F.xxhash64("family", salt)
    )
    return materialize(assigned_rows, "blocks")


def _build_prefix_index(rows: DataFrame) -> DataFrame:
    """Build an inverted index from each prefix ``key`` and ``block`` to its ``nodes``."""
    prefix_key = F.explode(F.slice("keys", 1, F.col("n_leading").cast("int"))).alias(
        "key"
    )
    entries = rows.select("node", "block", "settled", prefix_key)
    return entries.groupBy("key", "block", "settled").agg(
        F.collect_list("node").alias("nodes")
    )


def _multiply(
    rows: DataFrame, block_pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute links for the unresolved diagonal tiles and the tiles listed in ``block_pairs``."""
    distinct_nodes = F.explode(
        F.array_distinct(F.flatten(F.collect_list("nodes")))
    ).alias("node")
    node_targets = (
        block_pairs.groupBy("block", "other").agg(distinct_nodes).drop("block")
    )
    diagonal_rows = rows.filter(F.col("settled").isNull()).withColumn(
        "other", F.col("block")
    )
    tiles = (
        rows.join(node_targets, "node")
        .unionByName(diagonal_rows)
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select("low", "high", "block", "node", "size", "copies", "keys")
    )

    def compute_links(tile: pa.Table) -> pa.Table:
        return tile_links(tile, threshold)

    return tiles.groupBy("low", "high").applyInArrow(compute_links, LINKS_SCHEMA)


def _candidate_block_pairs(rows: DataFrame) -> DataFrame:
    """Return block pairs that share a prefix key, excluding pairs within one ``settled`` group."""
    prefix_index = materialize(_build_prefix_index(rows), "holders")
    # Each unresolved block forms its own group, and only different groups need to be compared.
    group_id = F.coalesce("settled", "block")
    other_blocks = prefix_index.select(
        "key", group_id.alias("party"), F.col("block").alias("other")
    )
    cross_group_matches = prefix_index.join(
        other_blocks.drop("other").distinct(), "key"
    ).filter(group_id != F.col("party"))
    return cross_group_matches.join(other_blocks, ["key", "party"]).select(
        "block", "other", "nodes"
    )


def _initial_block_pairs(rows: DataFrame) -> DataFrame:
    """Return a linear number of block pairs for the initial pass.

    Each block is paired with the first block for its blocking key, and those first blocks are
    paired with each other where they share a prefix key.
    """
    first_blocks = materialize(
        rows.groupBy("family").agg(F.min("block").alias("other")), "first-blocks"
    )
    blocks = rows.groupBy("family", "block").agg(F.collect_list("node").alias("nodes"))
    forward_pairs = (
        blocks.join(first_blocks, "family").filter("block != other").drop("family")
    )
    reverse_pairs = (
        forward_pairs.select("other", "block")
        .toDF("block", "other")
        .join(blocks, "block")
    )
    first_block_pairs = _candidate_block_pairs(
        rows.join(first_blocks.selectExpr("other AS block"), "block", "left_semi")
    )
    return forward_pairs.unionByName(reverse_pairs.drop("family")).unionByName(
        first_block_pairs
    )


def _isolate_resolved_groups(
    rows: DataFrame, initial_components: DataFrame, threshold: Fraction, block_rows: int
) -> DataFrame:
    """Label large groups that need no more internal comparisons and give them new blocking keys.

    Each large component in ``initial_components`` is one such group. Another consists of all rows
    with too few keys to be the smaller set in a matching pair, such as documents that share only
    one long passage.
    """
    component_loads = (
        initial_components.join(rows, "node")
        .groupBy("root")
        .agg(F.sum(_load()).alias("load"))
    )
    large_components = materialize(
        component_loads.filter(F.col("load") > block_rows / 2).select("root"), "settled"
    )
    min_overlap_ratio = 2 * threshold / (1 + threshold)
    has_too_few_keys = (
        F.size("keys").cast("long") * min_overlap_ratio.denominator
        < F.col("size") * min_overlap_ratio.numerator
    )
    return rows.join(
        initial_components.join(large_components, "root"), "node", "left"
    ).withColumns(
        {
            "settled": F.coalesce("root", F.when(has_too_few_keys, 0)),
            "family": F.coalesce("root", F.xxhash64("family", has_too_few_keys)),
        }
    )


def _link_nodes(
    rows: DataFrame, threshold: Fraction, block_rows: int, count_links: bool
) -> DataFrame:
    """Return ``node``, ``root`` and ``n_links`` from enough tiles to connect every component."""
    blocks = _assign_blocks(
        rows.withColumn("settled", F.lit(None).cast("long")), block_rows
    )
    skewed_rows = blocks.filter(F.col("shares") > SMALL_BLOCK_COUNT)
    if count_links or skewed_rows.isEmpty():
        return _multiply(blocks, _candidate_block_pairs(blocks), threshold)
    # A few tiles connect a large near-duplicate group, so its remaining tiles can be skipped.
    initial_links = _multiply(skewed_rows, _initial_block_pairs(skewed_rows), threshold)
    initial_components = connected_components(initial_links.select("node", "root"))
    blocks = _assign_blocks(
        _isolate_resolved_groups(rows, initial_components, threshold, block_rows),
        block_rows,
    )
    remaining_links = _multiply(blocks, _candidate_block_pairs(blocks), threshold)
    return remaining_links.unionByName(initial_components, allowMissingColumns=True)


def _cluster_texts(
    texts: DataFrame, width: int, threshold: float, block_rows: int, count_links: bool
) -> DataFrame:
    """Cluster rows of ``text`` and ``carried`` by Jaccard similarity.

    Return each row's ``carried`` value, its shingle set ``size``, and ``first``, the minimum
    ``carried`` value in its cluster.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width positive"
        )
    rational_threshold = Fraction(threshold).limit_denominator(1_000_000)
    summaries = summarize_shingle_sets(texts, F.col("text"), F.col("carried"), width)
    candidates = find_candidate_rows(
        texts, F.col("text"), summaries, width, rational_threshold
    )
    links = _link_nodes(candidates, rational_threshold, block_rows, count_links)
    members = summaries.filter("size > 0").drop("hot")
    if count_links:
        links = materialize(links, "tile-links")
        duplicate_counts = members.groupBy("node").agg(
            (F.count("*") - 1).alias("n_links")
        )
        link_counts = duplicate_counts.union(links.select("node", "n_links"))
        degrees = link_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        members = members.join(materialize(degrees, "degrees"), "node")
    components = connected_components(links.select("node", "root"))
    members = members.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    representatives = materialize(
        members.groupBy("root").agg(F.min("carried").alias("first")), "firsts"
    )
    empty_docs = summaries.filter("size = 0").selectExpr(
        "carried", "size", "carried AS first"
    )
    clustered_docs = members.join(representatives, "root").drop("node", "root")
    return clustered_docs.unionByName(empty_docs, allowMissingColumns=True)


def jaccard_join(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    threshold: float = 0.75,
    count_links: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Each set holds the distinct ``width``-word shingles of the full ASCII-lowercased text; a shorter
    text is one shingle. Every row gets ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id in its connected component. ``count_links`` adds ``n_links``, the number of directly
    linked rows. Counting requires every tile within a near-duplicate group, whereas finding
    components requires only a linear number of tiles.

    Null texts and texts without words are never linked. Duplicate rows match each other and are all
    kept in the output. Rows with a null id are linked normally, but null is ignored when choosing
    the component id. Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(quoted_col(text_column), quoted_col(id_column)).toDF(
        "text", "carried"
    )
    run_clustering = partial(
        _cluster_texts, texts, width, threshold, block_rows, count_links
    )
    return materialize_and_clean_up(
        docs.sparkSession, "near-duplicates", run_clustering
    ).select(
        F.col("carried").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("first").alias("component_id"),
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    threshold: float = 0.75,
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``jaccard_join`` component, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last and ties broken by a hash of the
    text. Rows with the same id and text are kept once. All other rows without words are kept.
    """
    text = quoted_col(text_column)
    doc_id = quoted_col(id_column)
    dedup_key = F.struct(doc_id.isNull(), doc_id.alias("id"), F.xxhash64(text))
    texts = docs.select(text, dedup_key).toDF("text", "carried")
    run_clustering = partial(
        _cluster_texts, texts, width, threshold, BLOCK_ROWS, count_links=False
    )
    clusters = materialize_and_clean_up(
        docs.sparkSession, "near-duplicates", run_clustering
    )
    duplicate_keys = clusters.filter("carried != first").select("carried")
    keyed_docs = docs.select(dedup_key.alias("carried"), F.struct("*").alias("doc"))
    dedup_window = Window.partitionBy("carried").orderBy(
        F.xxhash64(F.col("doc").cast("string"))
    )
    unique_docs = keyed_docs.withColumn(
        "turn", F.row_number().over(dedup_window)
    ).filter("turn = 1")
    return unique_docs.join(duplicate_keys.distinct(), "carried", "left_anti").select(
        "doc.*"
    )
