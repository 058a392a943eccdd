"""Integer codes for the labels of categorical columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.functions.scalars import MISSING_LABEL, array, label, quote, string_array
from lendloom.operators.joins import lookup_join
from lendloom.operators.ordering import with_exclusive_prefix_sum
from lendloom.operators.projections import get_columns_by_type, melt
from lendloom.sources.tables import collect_bounded, materialize, create_small_dataframe

SCHEMA = "feature string, category string, code bigint"

# Maximum number of labels, across all columns, to sort on the driver. Above it, Spark ranks them.
MAX_LISTED = 10_000

# Columns with at most this many labels use an inline lookup expression; larger ones use a join.
MAX_INLINED_LABELS = 256

# Per-entry overhead in a broadcast hash table, excluding the label text.
_ENTRY_BYTES = 48


@dataclass(frozen=True)
class Vocabulary:
    """Maps each column's ``sizes[column]`` labels to zero-based codes in ascending order.

    Text is sorted by code point and compared exactly, integers are sorted by value, and null maps
    to the label 'NULL'. Small vocabularies are held in driver memory (``listed``). Larger ones are
    written to a table (``stored``) instead of being collected to the driver.
    """

    sizes: dict[str, int]
    n_bytes: dict[str, int]
    listed: dict[str, list[str]]
    stored: DataFrame | None = None

    @classmethod
    def of(cls, labels: Mapping[str, Sequence[str]]) -> Vocabulary:
        """Build a vocabulary that assigns codes to each column's labels in the given order."""
        return cls(
            {column: len(values) for column, values in labels.items()},
            {
                c: sum(len(x.encode()) + _ENTRY_BYTES for x in values)
                for c, values in labels.items()
            },
            {column: list(values) for column, values in labels.items()},
        )

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        int_columns = string_array(get_columns_by_type(df, "integer"))
        distinct_df = (
            melt(df, [], map(label, columns), "STRING")
            .distinct()
            .selectExpr(
                f"{string_array(columns)}[position] AS feature", "value AS category"
            )
            .selectExpr(
                "feature",
                f"array_contains({int_columns}, feature) AND category = '{MISSING_LABEL}' AS is_last",
                f"IF(array_contains({int_columns}, feature), try_cast(category AS BIGINT), 0) AS size",
                "category",
            )
        )
        try:
            head = distinct_df.cache().limit(MAX_LISTED + 1).collect()
            if len(head) <= MAX_LISTED:
                return cls.of(_group_labels_by_column(columns, sorted(head)))
            ranked_df = with_exclusive_prefix_sum(
                distinct_df, distinct_df.columns, F.lit(1), "code"
            )
        finally:
            distinct_df.unpersist()
        offsets = dict(ranked_df.groupBy("feature").agg(F.min("code")).collect())
        offset_map = f"map_from_arrays({string_array(offsets)}, {array(map(str, offsets.values()), 'BIGINT')})"
        vocab_df = ranked_df.selectExpr(
            "feature", "category", f"code - {offset_map}[feature] AS code"
        )
        return cls._in_table(materialize(vocab_df, "vocabulary"), columns)

    @classmethod
    def load(cls, spark: SparkSession, path: str, columns: Sequence[str]) -> Vocabulary:
        vocab_df = spark.read.schema(SCHEMA).parquet(path)
        head = vocab_df.limit(MAX_LISTED + 1).collect()
        if len(head) <= MAX_LISTED:
            return cls.of(
                _group_labels_by_column(columns, sorted(head, key=lambda row: row.code))
            )
        return cls._in_table(vocab_df, columns)

    @classmethod
    def _in_table(cls, vocab_df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        estimated_bytes = F.sum(F.octet_length("category") + _ENTRY_BYTES)
        stats = vocab_df.groupBy("feature").agg(F.count("*"), estimated_bytes).collect()
        sizes = dict.fromkeys(columns, 0) | {
            feature: size for feature, size, _ in stats
        }
        inlined_columns = [
            column for column in columns if sizes[column] <= MAX_INLINED_LABELS
        ]
        rows = sorted(
            vocab_df.filter(F.col("feature").isin(inlined_columns)).collect(),
            key=lambda row: row.code,
        )
        return cls(
            sizes,
            {feature: n for feature, _, n in stats},
            _group_labels_by_column(inlined_columns, rows),
            vocab_df,
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``feature`` and ``category``, with its ``code``."""
        if self.stored is not None:
            return self.stored
        rows = (
            (c, x, code)
            for c, labels in self.listed.items()
            for code, x in enumerate(labels)
        )
        return create_small_dataframe(spark, rows, SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        self.table(spark).write.mode("overwrite").parquet(path)

    def in_memory(self, max_labels: int) -> Vocabulary:
        """Return an in-memory vocabulary, raising if more than ``max_labels`` must be collected."""
        if self.stored is None:
            return self
        rows = collect_bounded(self.stored, max_labels, "category labels")
        return Vocabulary.of(
            _group_labels_by_column(
                list(self.sizes), sorted(rows, key=lambda row: row.code)
            )
        )

    def codes(
        self, df: DataFrame, unseen: int | None = None
    ) -> tuple[DataFrame, dict[str, str]]:
        """Return ``df`` with any required lookups joined, and a SQL code expression per column.

        Out-of-vocabulary labels map to ``unseen``, which defaults to the first unused code.
        """
        code_exprs = {}
        for index, (column, size) in enumerate(self.sizes.items()):
            fallback = size if unseen is None else unseen
            if size <= MAX_INLINED_LABELS:
                code_array = array(map(str, [fallback, *range(size)]), "BIGINT")
                position = f"array_position({string_array(self.listed[column])}, {label(column)})"
                code_exprs[column] = f"{code_array}[int({position})]"
            else:
                lookup_df = self.table(df.sparkSession).filter(
                    F.col("feature") == column
                )
                df = lookup_join(
                    df.withColumn("_label", F.expr(label(column))),
                    lookup_df.selectExpr(
                        "category AS _label", f"code AS _code_{index}"
                    ),
                    ["_label"],
                    self.n_bytes[column],
                ).drop("_label")
                code_exprs[column] = f"coalesce(_code_{index}, {fallback})"
        return df, code_exprs


def _group_labels_by_column(
    columns: Sequence[str], rows: Sequence
) -> dict[str, list[str]]:
    labels = {column: [] for column in columns}
    for row in rows:
        labels[row.feature].append(row.category)
    return labels


def vocabulary_lookup(
    df: DataFrame, keys: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Return the ``category`` and ``vocabulary_index`` (-1 if unseen) for each key and feature."""
    joined_df, code_exprs = vocabulary.codes(df, unseen=-1)
    struct_exprs = (
        f"struct({label(column)}, {code})" for column, code in code_exprs.items()
    )
    return melt(
        joined_df, keys, struct_exprs, "STRUCT<category: STRING, code: BIGINT>"
    ).selectExpr(
        *map(quote, keys),
        f"{string_array(code_exprs)}[position] AS feature",
        "value.category",
        "value.code AS vocabulary_index",
        f"{array(map(str, vocabulary.sizes.values()), 'BIGINT')}[position] AS vocabulary_size",
    )
