"""Write streams to a store with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tallyglass.functions.times import to_interval_string
from tallyglass.scratch import is_local_mode
from tallyglass.session import configured
from tallyglass.sources.exports import stream_table
from tallyglass.sources.files import FileSystemClient
from tallyglass.sources.store import Change, Store

# State can outgrow the heap, so use the RocksDB state store unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a streaming query.

    If `every` is set, the query polls for new files at that interval until stopped. `batch_bytes`
    limits the micro-batch size, and therefore the input to any one task. Late rows are never
    dropped.
    """

    every: timedelta | None = None
    batch_bytes: int = 16 * 1024**3

    def read(self, spark: SparkSession, source: str, table_name: str) -> DataFrame:
        """Read an export as a stream."""
        return stream_table(spark, source, table_name, batch_bytes=self.batch_bytes)


def write_stream_to_store(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Change, DataFrame], object],
    pace: TriggerConfig,
    *,
    mode: str = "append",
    stateful: bool = False,
) -> None:
    """Commit each micro-batch to the store as one atomic change.

    The batch ID is committed together with the batch's writes. Spark replays the last batch after
    a restart, and the stored ID makes that replay idempotent.
    """
    checkpoint_dir = f"{store.root}/_checkpoints/{name}"
    if store.mark(name) is not None and not FileSystemClient(
        store.spark, checkpoint_dir
    ).exists(checkpoint_dir):
        raise RuntimeError(
            f"{store.root} has batches of {name}, but their checkpoint is gone"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = store.mark(name)
        if last_committed_id is not None and batch_id < last_committed_id:
            raise RuntimeError(
                f"the checkpoint of {name} is behind the store at {store.root}"
            )
        if batch_id == last_committed_id:
            # Already committed, but Spark only saves its streaming state if the batch is executed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.change() as change:
            process_batch(change, batch_df)
            change.mark(name, batch_id)
        store.merge_small_parts()

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_dir
    )
    if pace.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=to_interval_string(pace.every))
    with _QUERY_START_LOCK, configured(
        store.spark, _get_state_settings(store.spark) if stateful else {}
    ):
        query = writer.foreachBatch(commit_batch).start()
    query.awaitTermination()


def upsert_stream_aggregates(
    store: Store,
    table_name: str,
    aggregates: DataFrame,
    key_columns: Sequence[str],
    pace: TriggerConfig,
) -> DataFrame:
    """Keep a table in sync with a streaming aggregation by upserting the changed rows."""

    def upsert_batch(change: Change, batch_df: DataFrame) -> None:
        change.upsert(table_name, batch_df, key_columns)

    write_stream_to_store(
        store, table_name, aggregates, upsert_batch, pace, mode="update", stateful=True
    )
    return store.read(table_name, like=aggregates)


def _get_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session settings that a stateful query should inherit when it starts."""
    settings = {
        key: spark.conf.get(key, default) for key, default in _STATE_DEFAULTS.items()
    }
    if is_local_mode(spark):
        # Spark never coalesces state partitions, and more than one per core is wasteful locally.
        num_cores = spark.sparkContext.defaultParallelism
        settings[_SHUFFLE_PARTITIONS_KEY] = str(
            min(int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), num_cores)
        )
    return settings
