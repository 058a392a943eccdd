"""Build one wide feature row per applicant from the application and six credit history tables.

The *literal* layout exists for users who must match the legacy features, bugs included: IDs are
averaged like amounts, the bureau status is looked up by the mean credit ID, and categorical modes
appear as numeric codes. The default layout fixes all three.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendloom.functions.aggregates import (
    ROW_COUNT,
    latest_values,
    mean,
    recency_mean,
    total,
)
from lendloom.functions.scalars import alias_expressions, quote, safe_divide, text
from lendloom.operators.joins import (
    BROADCAST_BYTES,
    INTEGER_BYTES,
    join_rollups,
    join_rollups_with_lineage,
    get_latest_via_bridge,
    lookup_join,
    suffixed_names,
)
from lendloom.operators.profiling import table_shapes
from lendloom.operators.projections import (
    get_columns_by_type,
    pack_columns,
    nan_to_null_expressions,
)
from lendloom.operators.rollups import group_mode, group_mode_of_codes, roll_up
from lendloom.plans.schemas import (
    APPLICANT,
    APPLICATIONS,
    BUREAU,
    BUREAU_BALANCE,
    CARDS,
    CREDIT,
    HISTORY_TABLES,
    IDS,
    INSTALLMENTS,
    MONTHS,
    NEW_APPLICATIONS,
    POS_CASH,
    PREVIOUS,
    ROW_ORD,
    TARGET,
)
from lendloom.sources.tables import write_table
from lendloom.stages.vocabulary import Vocabulary

Tables = Mapping[str, DataFrame]

# Each ratio's numerator and divisor.
RATIOS = {
    "loan_income_ratio": ("amt_credit", "amt_income_total"),
    "annuity_income_ratio": ("amt_annuity", "amt_income_total"),
    "annuity_length": ("amt_credit", "amt_annuity"),
}
PREVIOUS_TOTALS = {
    "prev_app_count": ROW_COUNT,
    "total_prev_loan_amt": total("amt_credit"),
}
POS_CASH_MEASURES = ("cnt_instalment", "cnt_instalment_future", "sk_dpd", "sk_dpd_def")
COUNT_COLUMNS = {
    BUREAU: "sk_id_curr_cnt_bureau",
    CARDS: "sk_id_curr_cnt_cred_card",
    POS_CASH: "sk_id_curr_cnt_pos_cash",
    INSTALLMENTS: "sk_id_curr_cnt_install",
}

_PREVIOUS_MODES = "previous_modes"
_LINEAGE_COLUMN = "_made_by_stage"


class ColumnGroup(NamedTuple):
    """Adjacent output columns from one source; ``suffix`` is appended on a name collision.

    ``columns`` maps names to aggregates over a history table, or to expressions over a source that
    already has one row per applicant.
    """

    stage: str
    source: str
    columns: Mapping[str, str]
    suffix: str = ""
    packed_as: str | None = None


@dataclass(frozen=True)
class ApplicantFeatures:
    """The wide feature table as a lazy ``frame``, with its layout metadata.

    ``rows`` is the same table, plus the stage that produced each row if lineage was tracked.
    """

    rows: DataFrame
    applications: DataFrame
    stage_widths: dict[str, int]
    packs: dict[str, list[str]]

    @property
    def frame(self) -> DataFrame:
        return self.rows.drop(_LINEAGE_COLUMN)

    def write(self, path: str) -> ApplicantFeatures:
        """Write the table and raise ``ValueError`` if any join changed the row count.

        A left join can add rows but never drop them, so comparing the input and output counts
        covers all joins.
        """
        persisted = replace(self, rows=write_table(self.rows, path))
        frames = {"before": self.applications, "after": persisted.rows}
        counts = {row.table_name: row.n_rows for row in table_shapes(frames).collect()}
        if counts["before"] != counts["after"]:
            raise ValueError(
                f"joins turned {counts['before']} applicants into {counts['after']}"
            )
        return persisted

    def stage_shapes(self) -> DataFrame:
        """Return the row and column counts after each traced join stage, in a single run.

        A stage's count includes the rows produced by it or any earlier stage. Unlike accumulators,
        this stays exact when tasks are retried.
        """
        shape_exprs = (
            f"struct({text(stage)} AS stage_name, count_if({_LINEAGE_COLUMN} <= {stage_number}) AS n_rows, "
            f"{width} AS n_cols)"
            for stage_number, (stage, width) in enumerate(self.stage_widths.items())
        )
        shapes_df = self.rows.selectExpr(f"array({', '.join(shape_exprs)}) AS shapes")
        return shapes_df.select(F.inline("shapes"))

    def packed(self) -> DataFrame:
        """Return the table with the column groups in ``packs`` packed into arrays."""
        return pack_columns(self.frame, self.packs)


@dataclass(frozen=True)
class HistoryFeatures:
    """History features, one row per applicant. ``stage_widths`` holds cumulative column counts."""

    frame: DataFrame
    columns: list[str]
    stage_widths: dict[str, int]
    packs: dict[str, list[str]]
    position: Sequence[str]

    def attach_to(
        self, applications: DataFrame, unique: bool = True
    ) -> ApplicantFeatures:
        """Left-join the history features to ``applications`` and add the ratio features.

        The wide application rows are joined last so they are shuffled and copied only once. Unless
        applicant IDs are ``unique``, the join guards against key skew.
        """
        if unique:
            joined_df = applications.repartition(APPLICANT).join(
                self.frame, APPLICANT, "left"
            )
        else:
            joined_df = lookup_join(
                applications, self.frame, [APPLICANT], deal_by=self.position
            )
        ratio_exprs = {
            name: safe_divide(*operands) for name, operands in RATIOS.items()
        }
        application_exprs = nan_to_null_expressions(applications) | ratio_exprs
        n_application_cols = len(application_exprs.keys() - set(self.position))
        lineage_exprs = [f"coalesce({_LINEAGE_COLUMN}, 0) AS {_LINEAGE_COLUMN}"] * (
            _LINEAGE_COLUMN in joined_df.columns
        )
        return ApplicantFeatures(
            joined_df.selectExpr(
                *alias_expressions(application_exprs),
                *map(quote, self.columns),
                *lineage_exprs,
            ),
            applications,
            {
                stage: n_application_cols + width
                for stage, width in {"ratios": 0, **self.stage_widths}.items()
            },
            get_application_array_groups(applications, self.position) | self.packs,
        )


def get_application_array_groups(
    applications: DataFrame, order_cols: Sequence[str] = ()
) -> dict[str, list[str]]:
    """Group the application's feature columns into numeric and string for ``pack_columns``."""
    return {
        "application_numbers": get_columns_by_type(
            applications, "numeric", (APPLICANT, TARGET, *order_cols)
        ),
        "application_texts": get_columns_by_type(applications, "text"),
    }


def get_measure_columns(
    history: DataFrame, exclude: Sequence[str] = (*IDS, ROW_ORD)
) -> list[str]:
    """Return the numeric columns to average, by default excluding IDs and the row ordinal."""
    return get_columns_by_type(history, "numeric", exclude)


def applicant_features(
    tables: Tables, literal: bool = False, traced: bool = False
) -> ApplicantFeatures:
    """Add ratios and aggregated history features to every row of the application table."""
    return build_history_features(tables, literal, traced=traced).attach_to(
        tables[APPLICATIONS]
    )


def build_labelled_and_new_features(
    tables: Tables, path: str
) -> tuple[ApplicantFeatures, ApplicantFeatures]:
    """Build features for both application tables from one history rollup, written to ``path``."""
    labelled_df = tables[APPLICATIONS]
    new_df = tables[NEW_APPLICATIONS]
    all_applications_df = labelled_df.unionByName(new_df, allowMissingColumns=True)
    history_features = build_history_features(
        {**tables, APPLICATIONS: all_applications_df}
    )
    persisted = replace(
        history_features, frame=write_table(history_features.frame, path)
    )
    return persisted.attach_to(labelled_df), persisted.attach_to(new_df)


def build_new_applicant_features(tables: Tables) -> ApplicantFeatures:
    """Build features for new applicants, pre-filtering histories if their IDs fit a broadcast."""
    new_df = tables[NEW_APPLICATIONS]
    if new_df.count() * INTEGER_BYTES <= BROADCAST_BYTES:
        ids_df = F.broadcast(new_df.select(APPLICANT))
        keyed_tables = (
            name for name in HISTORY_TABLES if APPLICANT in tables[name].columns
        )
        tables = {
            **tables,
            **{t: tables[t].join(ids_df, APPLICANT, "left_semi") for t in keyed_tables},
        }
    return applicant_features({**tables, APPLICATIONS: new_df})


def build_history_features(
    tables: Tables,
    literal: bool = False,
    order_cols: Sequence[str] = (ROW_ORD,),
    traced: bool = False,
) -> HistoryFeatures:
    """Aggregate the six history tables for each applicant in the application table.

    Each history is aggregated once, however many column groups use it, and the joins reuse the
    resulting partitioning. ``order_cols`` defines the row order that breaks ties between equal
    months. ``traced`` enables the lineage tracking required by ``stage_shapes``.
    """
    applications = tables[APPLICATIONS]
    preaggregated, groups = _build_column_groups(tables, literal, order_cols)
    application_cols = applications.columns + suffixed_names(
        applications.columns, list(RATIOS), ""
    )
    history_cols = []
    stage_widths = {}
    array_groups = {}
    exprs_by_source = {}
    stage_by_source = {}
    for group in groups:
        names = suffixed_names(
            application_cols + history_cols, list(group.columns), group.suffix
        )
        exprs_by_source.setdefault(group.source, {}).update(
            zip(names, group.columns.values())
        )
        history_cols += names
        stage_widths[group.stage] = len(history_cols)
        stage_by_source.setdefault(group.source, len(stage_widths))
        if group.packed_as:
            array_groups[group.packed_as] = [
                n for n, c in zip(names, group.columns) if c not in IDS
            ]

    # Every join copies the columns accumulated so far, so join the narrowest rollups first.
    rollups = {
        stage_by_source[source]: (
            preaggregated[source].selectExpr(APPLICANT, *alias_expressions(exprs))
            if source in preaggregated
            else roll_up(tables[source], APPLICANT, exprs)
        )
        for source, exprs in sorted(
            exprs_by_source.items(), key=lambda item: len(item[1])
        )
        if exprs
    }
    ids_df = applications.select(APPLICANT).distinct()
    if traced:
        features_df = join_rollups_with_lineage(
            ids_df, APPLICANT, rollups, _LINEAGE_COLUMN
        )
    else:
        features_df = join_rollups(ids_df, APPLICANT, rollups.values())
    return HistoryFeatures(
        features_df, history_cols, stage_widths, array_groups, order_cols
    )


def _build_column_groups(
    tables: Tables, literal: bool, order_cols: Sequence[str]
) -> tuple[dict[str, DataFrame], list[ColumnGroup]]:
    """Return the rollups that need multiple aggregations, and all column groups in output order."""

    def get_measures(table: str) -> list[str]:
        return get_measure_columns(
            tables[table], (APPLICANT, *order_cols) if literal else (*IDS, *order_cols)
        )

    def build_mean_exprs(table: str) -> dict[str, str]:
        return {column: mean(column) for column in get_measures(table)}

    def build_recency_exprs(columns: Sequence[str]) -> dict[str, str]:
        return {column: recency_mean(column, MONTHS) for column in columns}

    def build_status_exprs(table: str) -> dict[str, str]:
        return latest_values(
            get_columns_by_type(tables[table], "text"), MONTHS, order_cols
        )

    modes_df, mode_exprs = _compute_previous_modes(tables[PREVIOUS], literal)
    reports_df, report_exprs = _match_bureau_reports(tables, literal, order_cols)
    return {_PREVIOUS_MODES: modes_df, BUREAU_BALANCE: reports_df}, [
        ColumnGroup("previous_numeric", PREVIOUS, PREVIOUS_TOTALS),
        ColumnGroup(
            "previous_numeric",
            PREVIOUS,
            build_mean_exprs(PREVIOUS),
            "_pavg",
            "previous_means",
        ),
        ColumnGroup(
            "previous_text", _PREVIOUS_MODES, mode_exprs, "_bavg", "previous_texts"
        ),
        ColumnGroup(
            "cards",
            CARDS,
            build_recency_exprs(get_measures(CARDS)),
            "_ccavg",
            "card_means",
        ),
        ColumnGroup("cards", CARDS, build_status_exprs(CARDS), "_ccavg"),
        ColumnGroup(
            "bureau_means", BUREAU, build_mean_exprs(BUREAU), "_bavg", "bureau_means"
        ),
        ColumnGroup("bureau_status", BUREAU_BALANCE, report_exprs, "_b_b"),
        ColumnGroup(
            "pos_cash",
            POS_CASH,
            build_recency_exprs(POS_CASH_MEASURES) | build_status_exprs(POS_CASH),
            "_cavg",
        ),
        ColumnGroup(
            "installments", INSTALLMENTS, build_mean_exprs(INSTALLMENTS), "_iavg"
        ),
        *(
            ColumnGroup("counts", table, {name: ROW_COUNT})
            for table, name in COUNT_COLUMNS.items()
        ),
    ]


def _match_bureau_reports(
    tables: Tables, literal: bool, order_cols: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return each applicant's bureau report, with expressions for its month and other columns."""
    balance_df = tables[BUREAU_BALANCE]
    report_cols = balance_df.drop(CREDIT, MONTHS, *order_cols).columns
    # Use numbered aliases because a report column's name may collide with the applicant key.
    aliases = {column: f"_reported_{index}" for index, column in enumerate(report_cols)}
    aliased_exprs = alias_expressions(
        {alias: quote(column) for column, alias in aliases.items()}
    )
    history_df = balance_df.selectExpr(CREDIT, MONTHS, *order_cols, *aliased_exprs)
    reports_df = get_latest_via_bridge(
        tables[BUREAU], history_df, APPLICANT, CREDIT, MONTHS, order_cols, literal
    )
    return reports_df, {MONTHS: f"double({MONTHS})"} | aliases


def _compute_previous_modes(
    previous_df: DataFrame, literal: bool
) -> tuple[DataFrame, dict[str, str]]:
    categorical_cols = get_columns_by_type(previous_df, "text")
    if not categorical_cols:
        return previous_df, {}
    if not literal:
        return group_mode(previous_df, APPLICANT, categorical_cols), {
            c: quote(c) for c in categorical_cols
        }
    vocabulary = Vocabulary.fit(previous_df, categorical_cols)
    encoded_df, code_exprs = vocabulary.codes(previous_df)
    modes_df = group_mode_of_codes(
        encoded_df, APPLICANT, code_exprs, max(vocabulary.sizes.values()) + 1
    )
    return modes_df, {column: f"string({quote(column)})" for column in categorical_cols}
