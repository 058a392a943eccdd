"""A bounded sample of labelled texts for training classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendloom.llm.texts import quoted_col
from lendloom.sources.tables import materialize, temporary_tables


@contextmanager
def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> Iterator[DataFrame]:
    """Materialize ``text``, boolean ``label`` and hash ``draw`` for up to ``max_rows`` labelled ids.

    Labels other than 0 and 1 are ignored. Rows are deduplicated by id and by text, with label 1 if
    any duplicate has it. The ids are sampled first and broadcast to avoid shuffling unlabelled texts.
    The sample and any tables materialized inside the context are dropped on exit.
    """
    key = quoted_col(id_column).alias("key")
    label = quoted_col(label_column).try_cast("double")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(key)
        .agg(F.max(label == 1).alias("label"))
    )
    matched = valid_labels.join(docs.select(key), "key", "left_semi").withColumn(
        "draw", F.xxhash64("key")
    )
    texts = docs.select(key, quoted_col(text_column).cast("string").alias("text"))
    with temporary_tables(docs.sparkSession, "labelled"):
        sampled_ids = materialize(matched.orderBy("draw", "key").limit(max_rows), "ids")
        by_id = texts.join(F.broadcast(sampled_ids), "key").groupBy("draw", "label")
        by_text = by_id.agg(F.max("text").alias("text")).groupBy("text")
        sample = by_text.agg(F.min("draw").alias("draw"), F.max("label").alias("label"))
        yield materialize(sample, "texts")
