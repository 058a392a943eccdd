"""Streaming table sinks for three write modes: append, upsert and snapshot overwrite."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lendloom.session import configured
from lendloom.sources import files
from lendloom.sources.keyed_table import KeyedTable
from lendloom.sources.tables import create_small_dataframe, write_table

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Each shuffle partition has its own state store, so use few for a few hundred rows of state.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and its sink table. ``read`` returns the table's contents at any time.

    ``settings`` apply only to this query, because it clones the session on start.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume from the checkpoint, with a trigger like ``processingTime='1 hour'``."""
        with configured(self.spark, self.settings):
            return self.writer.trigger(
                **trigger or {"processingTime": "0 seconds"}
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the sink table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def _create_writer(df: DataFrame, mode: str, sink_dir: str) -> DataStreamWriter:
    return df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{sink_dir}/checkpoint"
    )


def append_to_table(
    df: DataFrame, sink_dir: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append the stream to a Parquet table. The sink's metadata log hides uncommitted batches."""
    spark, path = df.sparkSession, f"{sink_dir}/table"
    writer = (
        _create_writer(df, "append", sink_dir).format("parquet").option("path", path)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return StreamJob(spark, writer, lambda: spark.read.schema(df.schema).parquet(path))


def append_batches(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], sink_dir: str
) -> StreamJob:
    """Transform and append each micro-batch, for transforms that need the data to build a plan.

    Each batch overwrites its own directory, then writes a commit marker, so replays are idempotent.
    """
    spark = df.sparkSession
    table_dir = f"{sink_dir}/table"
    marker_dir = f"{sink_dir}/finished"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not files.exists(spark, f"{marker_dir}/{batch_id}"):
            write_table(transform(batch_df), f"{table_dir}/{batch_id}")
            files.write_bytes(spark, f"{marker_dir}/{batch_id}", b"")

    def read() -> DataFrame:
        if committed_ids := files.list_names(spark, marker_dir):
            return spark.read.parquet(
                *(f"{table_dir}/{batch_id}" for batch_id in committed_ids)
            )
        return transform(create_small_dataframe(spark, [], df.schema.toDDL()))

    return StreamJob(
        spark, _create_writer(df, "append", sink_dir).foreachBatch(write_batch), read
    )


def upsert_into(agg_df: DataFrame, keys: Sequence[str], sink_dir: str) -> StreamJob:
    """Upsert the rows of a streaming aggregate that changed in each micro-batch.

    State grows with key cardinality, so it is kept off-heap unless the session sets a state store.
    """
    table = KeyedTable(agg_df.sparkSession, f"{sink_dir}/table", keys, agg_df.schema)
    writer = _create_writer(agg_df, "update", sink_dir).foreachBatch(
        _make_idempotent_writer(table.upsert)
    )
    provider = table.spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    return StreamJob(
        table.spark, writer, table.read, {_STATE_STORE_PROVIDER_KEY: provider}
    )


def publish_snapshot(
    agg_df: DataFrame,
    keys: Sequence[str],
    sink_dir: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Apply ``transform`` to the full aggregate and overwrite a small table on each micro-batch."""
    table = KeyedTable(
        agg_df.sparkSession, f"{sink_dir}/table", keys, transform(agg_df).schema
    )
    write_batch = _make_idempotent_writer(
        lambda df, batch_name: table.replace(transform(df), batch_name)
    )
    writer = _create_writer(agg_df, "complete", sink_dir).foreachBatch(write_batch)
    return StreamJob(table.spark, writer, table.read, _SMALL_STATE_CONF)


def _make_idempotent_writer(
    commit: Callable[[DataFrame, str], bool],
) -> Callable[[DataFrame, int], None]:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not commit(batch_df, f"batch-{batch_id}"):
            # The batch is already committed, but must still be consumed to advance streaming state.
            batch_df.write.format("noop").mode("overwrite").save()

    return write_batch
