"""Predefined corpus queries, each called as ``query(spark, data_dir)``.

They read ``documents``, ``labels``, ``pages`` and ``embeddings`` from ``data_dir``, and tokenizer
files from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.llm.html_extraction import extract_main_text
from lendloom.llm.impact_search import exact_top_k
from lendloom.llm.jaccard import jaccard_join
from lendloom.llm.learned_partitions import nearest_neighbours
from lendloom.llm.lm_scoring import score_documents
from lendloom.llm.mixing import round_robin_weights, mix_sources
from lendloom.llm.piece_codec import PieceCodec
from lendloom.llm.quality import fit_quality, score_quality
from lendloom.llm.token_counts import count_tokens
from lendloom.llm.toxicity import fit_toxicity, score_toxicity
from lendloom.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_LIMIT = 2048

# Scores at or above this threshold are classified as positive.
DECISION_THRESHOLD = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def standard_mix(docs: DataFrame, keep_unused: bool = False) -> DataFrame:
    """Mix sources with round-robin weights 3, 1, 2, a 150% word budget and a 2x upsampling cap."""
    weights = round_robin_weights([3, 1, 2])
    return mix_sources(docs, weights, total=1.5, max_rate=2.0, keep_unused=keep_unused)


def _in_fold(n_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, and its source's target."""
    mixed = standard_mix(read_table(spark, data_dir, "documents"), keep_unused=True)
    sampled_words = (F.col("copy") * F.col("size")).alias("taken")
    last_copies = mixed.filter("copy = copies")
    return last_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0, k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"), count_links=False)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they round-trip to its text."""
    encoded = (
        PieceCodec(tokenizer_file(PIECE_MODEL)).encode_verified("text").alias("encoded")
    )
    encoded_docs = read_table(spark, data_dir, "documents").select("doc_id", encoded)
    return encoded_docs.selectExpr(
        "doc_id", "encoded.*", "bigint(size(encoded.ids)) AS n_tokens"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(score_quality(docs, model), held_out)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with count-based language models, holding out one seventh of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), training=~_in_fold(7, 2)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(score_toxicity(docs, model), held_out)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours of every hundredth embedding by integer inner product."""
    return exact_top_k(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10
    )
