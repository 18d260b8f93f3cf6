"""Read a folder as a file stream and process its micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barolake.schema import Schema, ddl

BATCH_BYTES = 32 * 2**30


def stream_files(
    spark: SparkSession, folder: str, schema: Schema, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files that land in a folder, in size-limited micro-batches."""
    reader = spark.readStream.schema(ddl(schema))
    return reader.options(
        maxBytesPerTrigger=batch_bytes, recursiveFileLookup=True
    ).parquet(folder)


def process_available_batches(
    stream: DataFrame, checkpoint: str, process_batch: Callable[[DataFrame], None]
) -> None:
    """Process all data available since the checkpoint, then stop. Intended for scheduled runs."""
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _batch_id: process_batch(batch_df)
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint
    ).awaitTermination()
