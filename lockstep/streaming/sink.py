"""Streaming sink that writes each micro-batch to a `TableStore` exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lockstep.options import require
from lockstep.sources.folders import FileSystem
from lockstep.sources.store import TableStore
from lockstep.sources.workspace import working_in


def start_store_sink(
    stream_df: DataFrame,
    path: str,
    process_batch: Callable[[TableStore, DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with the store at `path` and each micro-batch, then commits.

    The batch ID is committed with the tables, so a batch that Spark replays after a restart is
    skipped. `every` is the trigger interval, such as "10 minutes"; if omitted, the query processes
    all available data and stops. Partitions that many batches have appended to are compacted.
    """
    spark = stream_df.sparkSession
    checkpoint_path = f"{path}/progress"
    # Without the checkpoint, batch IDs restart at 0 and new batches would be skipped as already committed.
    is_resumable = (
        FileSystem(spark, path).exists(checkpoint_path)
        or not TableStore(spark, path).version
    )
    require(is_resumable, f"{path} holds tables but no stream progress")

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, path)
        if batch_id <= store.notes.get("batch", -1):
            # Consume the replayed batch anyway: stateful operators save their state only after it is read.
            batch_df.write.format("noop").mode("append").save()
            return
        with working_in(store.working_folder()):
            process_batch(store, batch_df)
        for table in store.tables():
            store.compact(table)
        store.notes["batch"] = batch_id
        store.commit()

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(commit_batch).start()
