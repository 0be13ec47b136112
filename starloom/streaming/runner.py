"""Helpers for starting streaming queries and deduplicating streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starloom.session import get_parallelism, default_settings, get_listing_settings
from starloom.storage import Scratch, StoragePath

# State is never evicted, so keep it on disk instead of the heap and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# The input is many small files, so pack more of them into each task than Spark does by default.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}


def start(
    writer: DataStreamWriter, checkpoint: StoragePath, every: str | None
) -> StreamingQuery:
    """Start a streaming query that stores its progress and state under ``checkpoint``.

    ``every`` is the trigger interval. Without it, process all available data and block until done.
    """
    spark = checkpoint.spark
    writer = writer.option("checkpointLocation", (checkpoint / "stream").uri)
    partition_settings = {"spark.sql.shuffle.partitions": str(get_parallelism(spark))}
    with default_settings(
        spark,
        _STATE_SETTINGS
        | _SMALL_FILE_SETTINGS
        | partition_settings
        | get_listing_settings(spark),
    ):
        if every:
            return writer.trigger(processingTime=every).start()
        query = writer.trigger(availableNow=True).start()
        # File sources read the settings on every micro-batch, so keep them applied until the backlog is processed.
        query.awaitTermination()
        return query


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: StoragePath,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` with each micro-batch and its ID. Failed batches are replayed.

    Each batch is materialized first, so the sources are read and the state is updated exactly once,
    whether ``handler`` reads the batch many times or not at all.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            handler(scratch.save(batch_df).rows, batch_id)

    return start(stream_df.writeStream.foreachBatch(process_batch), checkpoint, every)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, no matter how late its duplicates arrive.

    Spark shuffles all duplicates of a key to one task. Deduplicating each Arrow batch on the map
    side first can reduce thousands of duplicates to one shuffled row.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.arange(0, batch.num_rows)
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )
