"""Data quality checks for the feature job: unique keys, referential integrity, months, divisors and labels."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendloom.operators.constraints import orphans, repeated_keys, violations
from lendloom.operators.profiling import table_shapes
from lendloom.plans.applicants import Tables
from lendloom.plans.schemas import (
    APPLICANT,
    APPLICATIONS,
    BUREAU,
    BUREAU_BALANCE,
    CARDS,
    CREDIT,
    INSTALLMENTS,
    LOAN,
    MONTHS,
    NEW_APPLICATIONS,
    POS_CASH,
    PREVIOUS,
    ROW_ORD,
    SOURCE_TABLES,
    TARGET,
)
from lendloom.session import run_concurrently
from lendloom.sources.tables import (
    create_small_dataframe,
    temporary_tables,
    write_table,
)

Check = tuple[str, str, Callable[[DataFrame], DataFrame]]


def _build_quality_checks(tables: Tables) -> list[Check]:
    labelled_ids, new_ids = (
        tables[name].select(APPLICANT) for name in (APPLICATIONS, NEW_APPLICATIONS)
    )
    find_orphans = partial(orphans, key=APPLICANT, parents=labelled_ids.union(new_ids))
    find_duplicate_months = partial(repeated_keys, keys=[LOAN, MONTHS], order=ROW_ORD)
    find_non_negative_months = partial(violations, condition=f"{MONTHS} >= 0")
    has_zero_divisor = "amt_income_total = 0 OR amt_annuity = 0"
    has_invalid_label = f"{TARGET} IS NULL OR {TARGET} NOT IN (0, 1)"
    return [
        (PREVIOUS, "repeated_key", partial(repeated_keys, keys=[LOAN])),
        (BUREAU, "repeated_key", partial(repeated_keys, keys=[CREDIT])),
        (
            BUREAU_BALANCE,
            "repeated_key",
            partial(find_duplicate_months, keys=[CREDIT, MONTHS]),
        ),
        *(
            (table, "repeated_key", find_duplicate_months)
            for table in (CARDS, POS_CASH)
        ),
        (
            BUREAU_BALANCE,
            "orphan",
            partial(orphans, key=CREDIT, parents=tables[BUREAU]),
        ),
        *(
            (t, "orphan", find_orphans)
            for t in (BUREAU, CARDS, POS_CASH, PREVIOUS, INSTALLMENTS)
        ),
        *(
            (table, "month_not_negative", find_non_negative_months)
            for table in (CARDS, POS_CASH)
        ),
        (APPLICATIONS, "zero_divisor", partial(violations, condition=has_zero_divisor)),
        (APPLICATIONS, "bad_label", partial(violations, condition=has_invalid_label)),
    ]


def validate_source_tables(tables: Tables, path: str) -> DataFrame:
    """Write all failing rows to ``path`` and return ``n_rows`` and ``n_failed`` for every check."""
    spark = tables[APPLICATIONS].sparkSession
    checks = _build_quality_checks(tables)

    def run_check(
        table_name: str, check_name: str, check_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        failed_df = check_fn(tables[table_name])
        return failed_df.selectExpr(
            f"'{table_name}' AS table_name", f"'{check_name}' AS check_name", "*"
        )

    with temporary_tables(spark, "validation"):
        check_results = run_concurrently(
            spark, (partial(run_check, *check) for check in checks)
        )
        violations_df = write_table(
            reduce(lambda acc, df: acc.union(df), check_results), path
        )
    failure_counts = violations_df.groupBy("table_name", "check_name").agg(
        F.sum("n_failed").alias("n_failed")
    )
    return (
        create_small_dataframe(
            spark,
            (check[:2] for check in checks),
            "table_name string, check_name string",
        )
        .join(
            table_shapes({name: tables[name] for name in SOURCE_TABLES}), "table_name"
        )
        .join(failure_counts, ["table_name", "check_name"], "left")
        .selectExpr(
            "table_name", "check_name", "n_rows", "coalesce(n_failed, 0) AS n_failed"
        )
    )
