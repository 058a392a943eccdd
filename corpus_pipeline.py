"""Build a filtered, deduplicated, mixed and tokenized training corpus from raw documents.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Both classifiers are trained on the ``labels`` table in ``sf_dir``. For how a stage handles nulls,
empty or long texts, duplicate rows and empty tables, see its operator in ``lendloom.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.llm.jaccard import drop_near_duplicates
from lendloom.llm.piece_codec import encode_pieces
from lendloom.llm.quality import fit_quality, score_quality
from lendloom.llm.queries import (
    DECISION_THRESHOLD,
    PIECE_MODEL,
    standard_mix,
    tokenizer_file,
)
from lendloom.llm.toxicity import fit_toxicity
from lendloom.sources.tables import materialize, read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that the quality classifier accepts, preserving the schema."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    scored_df = score_quality(docs.select("text", F.struct("*").alias("row")), model)
    return scored_df.filter(F.col("score") >= DECISION_THRESHOLD).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that score below the toxicity threshold, preserving the schema."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") < DECISION_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of exact or near duplicates, preserving the schema."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows according to the standard data mix, preserving the schema."""
    wrapped_df = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    return standard_mix(wrapped_df).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, the SentencePiece ``ids`` and ``n_tokens`` for every row."""
    encoded_df = encode_pieces(docs, tokenizer_file(PIECE_MODEL))
    return encoded_df.select(
        "doc_id", "source", "ids", F.size("ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
