"""Test that streams match batch results across micro-batch splits, arrival orders and restarts."""

import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lendloom.model.network import NetworkModel
from lendloom.operators.projections import get_columns_by_type
from lendloom.plans.schemas import NEW_APPLICATIONS, SOURCE_TABLES, table_schema
from lendloom.queries import streams_sql
from lendloom.queries.inputs import external_score_predictions
from lendloom.sources import files
from lendloom.sources.ranged_table import RangePartitionedTable
from lendloom.sources.tables import read_tables, stream_table
from lendloom.streaming import features, monitoring
from tests.support import assert_matches_sql, data_dir, rows


def enrich(stream, folder, tables_dir):
    histories = read_tables(
        stream.sparkSession, tables_dir, list(features.HISTORY_AGGREGATIONS)
    )
    return features.enrich_applications(stream, histories, folder)


def score(stream, folder, tables_dir):
    model = NetworkModel.from_folder(stream.sparkSession, tables_dir)
    return monitoring.score_stream(stream, model, ["sk_id_curr"], folder)


def metrics(stream, folder):
    return monitoring.running_metrics(
        external_score_predictions(stream), ["score_name"], folder
    )


def statistics(stream, folder):
    return monitoring.running_statistics(
        stream, get_columns_by_type(stream, "floating"), folder
    )


class FileStreamSource:
    """File source that streams a table as three Parquet files, one per micro-batch."""

    def __init__(self, spark, source, name, folder):
        self.rows = pq.read_table(f"{source}/{name}.parquet")
        self.folder = folder / f"{name}.parquet"
        self.folder.mkdir()
        schema = table_schema(name)
        self.stream = stream_table(
            spark, str(folder), name, schema, maxFilesPerTrigger=1
        )

    def deliver(self, *parts):
        for part in parts:
            pq.write_table(self.rows[part::3], self.folder / f"{part}.parquet")


def test_declared_schemas_match_stored_tables(spark):
    tables = read_tables(spark, data_dir("sf0.001"), [*SOURCE_TABLES, NEW_APPLICATIONS])
    for name, df in tables.items():
        assert df.schema == table_schema(name)


@pytest.mark.parametrize(
    ("job", "name", "sql"),
    [
        (
            features.installment_means,
            "installments_payments",
            streams_sql.PAYMENT_MEANS_SQL,
        ),
        (
            features.card_recency_means,
            "credit_card_balance",
            streams_sql.CARD_RECENCY_MEANS_SQL,
        ),
        (
            features.latest_credit_status,
            "bureau_balance",
            streams_sql.LATEST_STATUS_SQL,
        ),
        (metrics, "application_train", streams_sql.SCORE_METRICS_SQL),
        (statistics, "application_train", streams_sql.SCALER_STATISTICS_SQL),
    ],
    ids=["payments", "cards", "statuses", "metrics", "statistics"],
)
def test_aggregates_recover_from_crash_between_table_commit_and_checkpoint(
    spark, rough_dir, tmp_path, monkeypatch, job, name, sql
):
    original_write_bytes = files.write_bytes

    def crash_after_second_batch(session, path, content):
        original_write_bytes(session, path, content)
        if path.endswith("batch-1"):
            raise InterruptedError

    source = FileStreamSource(spark, rough_dir, name, tmp_path)
    source.deliver(2, 0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "write_bytes", crash_after_second_batch)
        job(source.stream, f"{tmp_path}/job").catch_up()
    source.deliver(1)
    assert_matches_sql(job(source.stream, f"{tmp_path}/job").catch_up(), sql, rough_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (enrich, streams_sql.ENRICHED_APPLICATIONS_SQL),
        (score, streams_sql.NEW_SCORES_SQL),
    ],
    ids=["enrich", "score"],
)
def test_append_streams_resume_after_restart(spark, rough_dir, tmp_path, job, sql):
    source = FileStreamSource(spark, rough_dir, NEW_APPLICATIONS, tmp_path)
    source.deliver(1)
    partial_df = job(source.stream, f"{tmp_path}/job", rough_dir).catch_up()
    assert partial_df.count() == len(source.rows[1::3])
    source.deliver(0, 2)
    assert_matches_sql(
        job(source.stream, f"{tmp_path}/job", rough_dir).catch_up(), sql, rough_dir
    )


def test_small_batch_lookup_prunes_range_partitions(
    spark, table, tmp_path, like_a_cluster
):
    lookup_table = RangePartitionedTable.write(
        spark.range(8000).selectExpr("id", "-id AS v"), "id", str(tmp_path)
    )
    # Corrupt all but the first and last partitions so that reads fail without partition pruning.
    for file in tmp_path.glob("key_range=[1-6]/*.parquet"):
        file.write_bytes(b"spoiled")
    batch_df = table("id bigint", (-1,), (3,), (3,), (7999,), (9000,), (None,))
    assert len(lookup_table.starts) == 8
    assert rows(lookup_table.rows_for(batch_df)) == [(3, -3), (7999, -7999)]
    assert [v for _, v in rows(lookup_table.attach_to(batch_df))] == [
        None,
        -3,
        -3,
        -7999,
        None,
        None,
    ]
    assert lookup_table.attach_to(batch_df.limit(0)).isEmpty()


def test_empty_stream_produces_empty_table(spark, rough_dir, tmp_path):
    source = FileStreamSource(spark, rough_dir, "bureau_balance", tmp_path)
    statuses_df = features.latest_credit_status(
        source.stream, f"{tmp_path}/job"
    ).catch_up()
    assert statuses_df.columns == [
        "sk_id_bureau",
        "months_balance",
        "status",
        "row_ord",
    ]
    assert rows(statuses_df) == []


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, rough_dir, tmp_path
):
    source = FileStreamSource(spark, rough_dir, "bureau_balance", tmp_path)
    source.deliver(0)
    query = features.latest_credit_status(source.stream, f"{tmp_path}/job").start(
        availableNow=True
    )
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
