"""DuckDB SQL for ``head_rows``, the only non-random sampling query."""

from lendloom.queries.shared_sql import COHORTS

LABELLED_HEAD_SQL = f"""
SELECT row_number() OVER (ORDER BY cohort DESC, sk_id_curr) - 1 AS row_no,
    cohort, sk_id_curr, target
FROM {COHORTS}
QUALIFY row_no < (SELECT count(*) FROM application_train)
"""
