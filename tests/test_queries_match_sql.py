"""Check every query with an exact result against an independent SQL reference implementation."""

import pytest

from lendloom.queries import (
    features,
    features_sql,
    metrics,
    metrics_sql,
    preprocessing,
    preprocessing_sql,
    profiling,
    profiling_sql,
    rollups,
    rollups_sql,
    sampling,
    sampling_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

CASES = [
    (features.applicant_features, features_sql.WIDE_TABLE_SQL),
    (features.applicant_features_literal, features_sql.LITERAL_WIDE_TABLE_SQL),
    (features.table_shapes, features_sql.TABLE_SHAPES_SQL),
    (features.training_table, features_sql.MATRIX_SQL),
    (features.training_table_literal, features_sql.LITERAL_MATRIX_SQL),
    (features.feature_catalog, features_sql.CATALOGS_SQL),
    (features.fit_preprocessing, features_sql.PREPROCESSING_RULES_SQL),
    (features.transform_new_applicants, features_sql.NEW_MATRIX_SQL),
    (features.upsert_new_applicants, features_sql.MERGED_WIDE_TABLE_SQL),
    (rollups.ratio_features, rollups_sql.RATIOS_SQL),
    (rollups.group_count_sum, rollups_sql.PREVIOUS_TOTALS_SQL),
    (rollups.group_mean, rollups_sql.PAYMENT_MEANS_SQL),
    (rollups.group_mode, rollups_sql.CATEGORY_MODES_SQL),
    (rollups.recency_weighted_mean, rollups_sql.CARD_RECENCY_MEANS_SQL),
    (rollups.key_counts, rollups_sql.HISTORY_COUNTS_SQL),
    (rollups.latest_per_key, rollups_sql.LATEST_SNAPSHOT_SQL),
    (rollups.two_hop_latest, rollups_sql.LATEST_APPLICANT_REPORT_SQL),
    (rollups.two_hop_latest_literal, rollups_sql.REPORT_BY_MEAN_ID_SQL),
    (rollups.left_join_suffix, rollups_sql.SUFFIXED_MEANS_SQL),
    (rollups.applicant_summary, rollups_sql.APPLICANT_SUMMARY_SQL),
    (rollups.pos_cash_features, rollups_sql.POS_CASH_FEATURES_SQL),
    (rollups.loan_level_features, rollups_sql.LOAN_FEATURES_SQL),
    (rollups.customer_order_features, rollups_sql.CUSTOMER_FEATURES_SQL),
    (profiling.null_profile, profiling_sql.NULL_PROFILE_SQL),
    (profiling.distinct_counts, profiling_sql.DISTINCT_COUNTS_SQL),
    (profiling.validate_source_tables, profiling_sql.FAILED_CHECKS_SQL),
    (preprocessing.label_encode, preprocessing_sql.LABEL_CODES_SQL),
    (preprocessing.standard_scale, preprocessing_sql.STANDARDIZED_SQL),
    (preprocessing.minmax_scale, preprocessing_sql.MINMAX_SCALED_SQL),
    (preprocessing.vocabulary_lookup, preprocessing_sql.VOCABULARY_INDEXES_SQL),
    (preprocessing.drop_sparse_columns, preprocessing_sql.SPARSE_COLUMNS_SQL),
    (preprocessing.one_hot_label, preprocessing_sql.ONE_HOT_LABELS_SQL),
    (preprocessing.split_label, preprocessing_sql.LABELS_SQL),
    (preprocessing.split_metadata, preprocessing_sql.CARDS_WITHOUT_IDS_SQL),
    (preprocessing.select_by_type, preprocessing_sql.PREVIOUS_CATEGORIES_SQL),
    (preprocessing.fill_nulls, preprocessing_sql.FILLED_BUREAU_SQL),
    (sampling.head_rows, sampling_sql.LABELLED_HEAD_SQL),
    (metrics.log_loss, metrics_sql.LOG_LOSS_SQL),
    (metrics.binary_accuracy, metrics_sql.ACCURACY_SQL),
    (metrics.roc_curve, metrics_sql.ROC_CURVE_SQL),
    (metrics.roc_auc, metrics_sql.BINNED_AUC_SQL),
    (metrics.roc_auc_exact, metrics_sql.EXACT_AUC_SQL),
    (scoring.embedding_lookup, scoring_sql.EMBEDDINGS_SQL),
    (scoring.assemble_features, scoring_sql.INPUT_VECTORS_SQL),
    (scoring.score_rows, scoring_sql.SCORES_SQL),
    (scoring.evaluate_saved_model, scoring_sql.EVALUATION_SQL),
    (scoring.segment_metrics, scoring_sql.SEGMENT_METRICS_SQL),
    (streams.stream_installment_means, streams_sql.PAYMENT_MEANS_SQL),
    (streams.stream_card_recency_means, streams_sql.CARD_RECENCY_MEANS_SQL),
    (streams.stream_latest_status, streams_sql.LATEST_STATUS_SQL),
    (streams.stream_enrich_applications, streams_sql.ENRICHED_APPLICATIONS_SQL),
    (streams.stream_score_applications, streams_sql.NEW_SCORES_SQL),
    (streams.stream_score_metrics, streams_sql.SCORE_METRICS_SQL),
    (streams.stream_scaler_statistics, streams_sql.SCALER_STATISTICS_SQL),
]


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_sql_on_edge_case_data(spark, rough_dir, query, sql):
    assert_matches_sql(query(spark, rough_dir), sql, rough_dir)
