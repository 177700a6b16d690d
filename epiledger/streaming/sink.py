"""An exactly-once streaming sink for the store.

Each batch ID is committed atomically with the batch's rows, which makes writes idempotent: when
Spark replays an already committed batch after a failure, it is not written again.
"""

import logging
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from epiledger.schema import Table
from epiledger.session import use_default_conf
from epiledger.sources.scratch import scratch_scope
from epiledger.sources.store import CommitConflict, Store

log = logging.getLogger(__name__)

# Takes a micro-batch, the current store, and the state it must include in its single commit.
BatchWriter = Callable[[DataFrame, Store, Mapping[str, Any]], object]

# Records arrive years late, so state can't be evicted by a watermark and would outgrow the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: BatchWriter,
    output_mode: str,
    every: str | None,
) -> StreamingQuery:
    """Start writing a stream to the store, or resume the stream with this name.

    ``every`` is the trigger interval, such as '1 minute'. If it is None, the query processes the
    available data and stops. The checkpoint is kept under the store's root, and resetting the
    store starts a new checkpoint.
    """
    root, last_batch_key = store.root, f"stream:{name}"
    current_store = None

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal current_store
        spark = batch_df.sparkSession
        current_store = current_store or Store(spark, root)
        current_store.catch_up()
        while batch_id > current_store.state.get(last_batch_key, -1):
            try:
                with scratch_scope(spark):
                    write_batch(batch_df, current_store, {last_batch_key: batch_id})
                return
            except CommitConflict:
                log.info(
                    "Stream %s: another job committed first, redoing batch %d",
                    name,
                    batch_id,
                )
                current_store.catch_up()
        # Stateful operators only save their state if their output is consumed.
        batch_df.write.format("noop").mode("append").save()

    checkpoint_path = f"{root}/_checkpoints/{store.state.get('generation', 0)}/{name}"
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with use_default_conf(stream_df.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .foreachBatch(write_idempotently)
            .start()
        )
