"""Helpers for writing a stream to a stored table with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from carepanel.sources.stored import StoredTable
from carepanel.workspace import new_scratch_folder


def get_sink_table(
    spark: SparkSession, out_dir: str | None, name: str, key: Sequence[str], schema: str
) -> StoredTable:
    """Return a stream's sink table, located under ``out_dir`` or, by default, in a new scratch folder."""
    return StoredTable(
        spark, f"{out_dir or new_scratch_folder(spark, 'stream')}/{name}", key, schema
    )


def run_available_now(
    updates: DataFrame, sink: StoredTable, merge_batch: Callable[[DataFrame, int], None]
) -> DataFrame:
    """Process all available data in micro-batches with ``merge_batch`` and return the sink's contents.

    The checkpoint (offsets and state) is stored inside the sink's folder. On restart, Spark replays
    the unfinished micro-batch with the same batch ID, which ``merge_batch`` passes to the sink to
    make the write idempotent.
    """

    def merge_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > sink.last_number():
            merge_batch(batch_df, batch_id)
        else:
            # Spark commits a micro-batch's state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(merge_idempotently)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", f"{sink.location}/_stream"
    ).start().awaitTermination()
    return sink.read()
