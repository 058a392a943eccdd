"""DuckDB SQL for the saved network's inputs, scores and metrics."""

from __future__ import annotations

from lendloom.queries.shared_sql import (
    label,
    rank_metrics_sql,
    columns_of_type,
    unpivot_columns,
    zero_filled,
)

_UNPIVOTED_CATEGORICAL = unpivot_columns(
    columns_of_type("application_train", "string", "int"), label, "category"
)
_UNPIVOTED_CONTINUOUS = unpivot_columns(
    columns_of_type("application_train", "double"), zero_filled, "x"
)


def _embedding_lookup_sql(table: str) -> str:
    return f"""(
    SELECT sk_id_curr, feature, slot, m.embedding IS NOT NULL AS is_known,
        coalesce(m.embedding, list_resize([]::DOUBLE[], width, 0)) AS embedding
    FROM (SELECT sk_id_curr, {_UNPIVOTED_CATEGORICAL} FROM {table})
    JOIN (
        SELECT DISTINCT feature, first_slot AS slot, len(embedding) AS width
        FROM model_inputs WHERE kind = 'categorical'
    ) USING (feature)
    LEFT JOIN model_inputs m USING (feature, category)
)"""


def _input_vectors_sql(table: str) -> str:
    return f"""(
    SELECT sk_id_curr, flatten(list(piece ORDER BY slot)) AS x
    FROM (
        SELECT sk_id_curr, slot, embedding AS piece FROM {_embedding_lookup_sql(table)}
        UNION ALL SELECT sk_id_curr, first_slot, [(x - center) / spread]
        FROM (SELECT sk_id_curr, {_UNPIVOTED_CONTINUOUS} FROM {table}) JOIN model_inputs USING (feature)
    ) GROUP BY sk_id_curr
)"""


def scores(table: str) -> str:
    """Build a subquery that returns each applicant's ``probability`` and ``prediction``."""
    activation = "1 / (1 + exp(-(bias + list_dot_product(weights, x))))"
    normalized = (
        f"gamma * ({activation} - moving_mean) / sqrt(moving_variance + 0.001) + beta"
    )
    subquery = _input_vectors_sql(table)
    for layer_no, output in enumerate(
        [normalized, normalized, normalized, activation], start=1
    ):
        subquery = f"""(
        SELECT sk_id_curr, list({output} ORDER BY unit_no) AS x
        FROM (SELECT *, {layer_no} AS layer_no FROM {subquery}) JOIN model_units USING (layer_no)
        GROUP BY sk_id_curr)"""
    return f"(SELECT sk_id_curr, x[1] AS probability, (x[1] > 0.5)::INT AS prediction FROM {subquery})"


_LABELLED_PREDICTIONS = f"""(
    SELECT *, 1 AS everyone, probability AS p, target = 1 AS y
    FROM application_train JOIN {scores("application_train")} USING (sk_id_curr)
)"""
_SEGMENTS = f"""(
    SELECT p, y, {unpivot_columns(columns_of_type("application_train", "string"), label, "category")}
    FROM {_LABELLED_PREDICTIONS}
)"""

EMBEDDINGS_SQL = (
    f"SELECT * EXCLUDE (slot) FROM {_embedding_lookup_sql('application_new')}"
)

INPUT_VECTORS_SQL = f"""
SELECT sk_id_curr, x AS input_vector FROM {_input_vectors_sql("application_train")}
"""

SCORES_SQL = f"""
SELECT 'train' AS cohort, * FROM {scores("application_train")}
UNION ALL SELECT 'new', * FROM {scores("application_new")}
"""

EVALUATION_SQL = f"""
SELECT n_rows, log_loss, penalty, log_loss + penalty AS loss, accuracy, auc
FROM (
    SELECT *, (
        SELECT 0.01 * sum(list_dot_product(weights, weights)) FROM model_units WHERE layer_no <= 2
    ) AS penalty
    FROM {rank_metrics_sql(_LABELLED_PREDICTIONS, "everyone")}
)
"""

SEGMENT_METRICS_SQL = f"""
SELECT * EXCLUDE (n_neg) FROM {rank_metrics_sql(_SEGMENTS, "feature, category")}
"""
