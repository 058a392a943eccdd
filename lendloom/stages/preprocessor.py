"""Convert a wide table of raw features into a scaled numeric matrix with no missing values."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.functions.scalars import (
    label,
    alias_expressions,
    number,
    quote,
    fill_missing_with_zero,
)
from lendloom.operators.profiling import SPARSE_THRESHOLD, is_sparse
from lendloom.operators.projections import (
    get_columns_by_type,
    require_columns,
    select_by_type,
    with_expressions,
)
from lendloom.session import run_concurrently
from lendloom.sources.tables import create_small_dataframe
from lendloom.stages.base import FittedStage
from lendloom.stages.catalog import build_catalog
from lendloom.stages.scaling import ScalingParams, ColumnStatistics, collect_statistics
from lendloom.stages.vocabulary import Vocabulary

DROPPED = "dropped"
CODE = "code"
MINMAX = "minmax"
STANDARD = "standard"


class ColumnRule(NamedTuple):
    """A column's transformation: ``(x - shift) / divisor`` of its code or zero-filled value."""

    feature: str
    treatment: str
    null_ratio: float
    shift: float | None = None
    divisor: float | None = None


class Preprocessor(Estimator):
    """Fits label encoding, sparse numeric column removal, zero imputation and scaling, in order.

    Equivalent to chaining the individual stages, but fitted with two concurrent scans instead of
    four sequential ones, and applied in a single projection.

    ``passthrough`` columns, such as keys and the target, are not features and are left unchanged.
    ``categorical`` lists numeric columns that hold category codes. Codes are min-max scaled to
    [0, 1], except in ``keep_codes`` columns; all other numeric features are standardized.
    ``missing_labels`` overrides the default null label, 'NULL', for individual text columns.
    """

    def __init__(
        self,
        passthrough: Collection[str] = (),
        categorical: Collection[str] = (),
        keep_codes: Collection[str] = (),
        missing_labels: Mapping[str, str] | None = None,
        sparse_threshold: float = SPARSE_THRESHOLD,
    ):
        super().__init__()
        self.passthrough = passthrough
        self.categorical = categorical
        self.keep_codes = keep_codes
        self.missing_labels = dict(missing_labels or {})
        self.sparse_threshold = sparse_threshold

    def _fit(self, dataset: DataFrame) -> PreprocessorModel:
        features = [
            column for column in dataset.columns if column not in self.passthrough
        ]
        text_columns = get_columns_by_type(dataset, "text", self.passthrough)
        require_columns(
            dataset, (c for c in features if c not in text_columns), "numeric"
        )

        def compute_statistics() -> dict[str, ColumnStatistics]:
            # A string's length is null exactly when the string is, so one scan counts all nulls.
            length_exprs = {
                column: f"octet_length({quote(column)})" for column in text_columns
            }
            return collect_statistics(with_expressions(dataset, length_exprs), features)

        def fit_vocabulary() -> Vocabulary:
            filled_df = _fill_missing_labels(
                select_by_type(dataset, "text"), self.missing_labels
            )
            return Vocabulary.fit(filled_df, text_columns)

        stats, vocabulary = run_concurrently(
            dataset.sparkSession, [compute_statistics, fit_vocabulary]
        )
        rules = [self._rule(c, stats[c], vocabulary.sizes.get(c)) for c in features]
        return PreprocessorModel(rules, vocabulary, self.missing_labels)

    def _rule(
        self, feature: str, stats: ColumnStatistics, n_labels: int | None
    ) -> ColumnRule:
        null_ratio = stats.null_count / max(stats.n_rows, 1)
        if n_labels is not None:
            stats = ColumnStatistics(max_value=float(max(n_labels - 1, 0)))
        elif is_sparse(stats.null_count, stats.n_rows, self.sparse_threshold):
            return ColumnRule(feature, DROPPED, null_ratio)
        if feature in self.keep_codes:
            return ColumnRule(feature, CODE, null_ratio, *ScalingParams())
        if n_labels is not None or feature in self.categorical:
            return ColumnRule(feature, MINMAX, null_ratio, *stats.minmax())
        return ColumnRule(feature, STANDARD, null_ratio, *stats.standard())


def _fill_missing_labels(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    return (
        with_expressions(df, {c: label(c, x) for c, x in labels.items()})
        if labels
        else df
    )


class PreprocessorModel(FittedStage):
    """Outputs the non-feature columns, followed by the retained features in fitted order."""

    def __init__(
        self,
        rules: Sequence[ColumnRule],
        vocabulary: Vocabulary,
        missing_labels: Mapping[str, str],
    ):
        super().__init__()
        self.rules = list(rules)
        self.vocabulary = vocabulary
        self.missing_labels = dict(missing_labels)

    def features(self, *treatments: str) -> list[str]:
        """Return the names of features with any of ``treatments`` (default: all retained)."""
        treatments = treatments or (CODE, MINMAX, STANDARD)
        return [rule.feature for rule in self.rules if rule.treatment in treatments]

    def catalog(self, spark: SparkSession) -> DataFrame:
        return build_catalog(spark, self.features(), self.features(CODE, MINMAX))

    def dropped(self, spark: SparkSession) -> DataFrame:
        rows = (
            (rule.feature, rule.null_ratio)
            for rule in self.rules
            if rule.treatment == DROPPED
        )
        return create_small_dataframe(spark, rows, "feature string, null_ratio double")

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per rule, with the ``categories`` of text columns sorted by code."""
        ddl = "feature string, treatment string, null_ratio double, shift double, divisor double"
        sorted_categories = F.expr(
            "sort_array(collect_list(struct(code, category))).category AS categories"
        )
        categories_df = (
            self.vocabulary.table(spark).groupBy("feature").agg(sorted_categories)
        )
        return (
            create_small_dataframe(spark, self.rules, ddl)
            .join(categories_df, "feature", "left")
            .select(
                "feature", "treatment", "null_ratio", "categories", "shift", "divisor"
            )
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text_columns = self.vocabulary.sizes
        require_columns(dataset, text_columns, "text")
        require_columns(
            dataset, (c for c in self.features() if c not in text_columns), "numeric"
        )
        df, code_exprs = self.vocabulary.codes(
            _fill_missing_labels(dataset, self.missing_labels)
        )
        feature_exprs = {
            feature: f"({code_exprs.get(feature) or fill_missing_with_zero(feature)} - {number(shift)})"
            f" / {number(divisor)}"
            for feature, treatment, _, shift, divisor in self.rules
            if treatment != DROPPED
        }
        fitted_columns = {rule.feature for rule in self.rules}
        passthrough = (
            quote(column) for column in dataset.columns if column not in fitted_columns
        )
        return df.selectExpr(*passthrough, *alias_expressions(feature_exprs))

    def _save_state(self, spark: SparkSession, path: str) -> dict:
        self.vocabulary.save(spark, f"{path}/vocabulary")
        return {
            "rules": [rule._asdict() for rule in self.rules],
            "text_columns": list(self.vocabulary.sizes),
            "missing_labels": self.missing_labels,
        }

    @classmethod
    def _load_state(
        cls, spark: SparkSession, path: str, state: dict
    ) -> PreprocessorModel:
        vocabulary = Vocabulary.load(spark, f"{path}/vocabulary", state["text_columns"])
        return cls(
            [ColumnRule(**rule) for rule in state["rules"]],
            vocabulary,
            state["missing_labels"],
        )
