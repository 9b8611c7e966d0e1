"""Write a stream to a warehouse with exactly-once semantics for each micro-batch.

Each run processes the available files and then stops; the next run resumes from the checkpoint.
No job sets a watermark, so late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laurelmart import filesystem
from laurelmart.scratch import scratch_scope
from laurelmart.sources.warehouse import Transaction, Warehouse

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 10_000


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Recursively read the Parquet files under ``input_dir`` as a stream."""
    return (
        spark.readStream.schema(schema)
        # By default, Spark ignores a file that is a week older than the newest one it has seen.
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
        ).parquet(input_dir)
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate ``stream``, emitting each distinct row in the first batch that contains it.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not cause skew. The state stores the first and last batch timestamps of
    each row, and the row is emitted only when they are equal.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(F.min("_batch_time").alias("_first"), F.max("_batch_time").alias("_last"))
        .filter(F.col("_first") == F.col("_last"))
        .select(*stream.columns)
    )


def process_available_batches(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], object],
) -> None:
    """Run ``process_batch`` on each available micro-batch of ``stream`` and commit its writes.

    The batch ID is committed with the data, making writes idempotent. If Spark replays a batch after
    stopping between that commit and its own checkpoint, the batch is detected and skipped.
    Data staged by a batch is cleaned up once the batch has been written.
    """
    checkpoint_dir = f"{warehouse.root}/_streams/{name}"
    if name in warehouse.change().bookmarks and not filesystem.exists(
        warehouse.spark, checkpoint_dir
    ):
        raise FileNotFoundError(
            f"without {checkpoint_dir}, new batches would be taken for published ones"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        txn = warehouse.change()
        if batch_id <= txn.bookmarks.get(name, -1):
            # An already committed batch must still be consumed so that stateful operators update their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            process_batch(txn, batch_df)
        txn.bookmarks[name] = batch_id
        txn.publish()

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
