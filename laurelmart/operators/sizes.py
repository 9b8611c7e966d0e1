"""Broadcast and partitioning decisions based on Spark's size estimates, without running a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Tables up to this size, such as the team list, are broadcast even when automatic broadcast joins are disabled.
TINY_BYTES = 16 * 2**10

# Below this size, parsing takes no longer than the task's startup overhead.
MIN_BYTES_PER_TASK = 128 * 2**10


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. It is close for scans and staged data, but too high after joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(rows: DataFrame) -> bool:
    """Whether ``rows`` may be broadcast: they are within ``spark.sql.autoBroadcastJoinThreshold``, or tiny."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= max(threshold, TINY_BYTES)


def repartition_for_parsing(rows: DataFrame) -> DataFrame:
    """Repartition a table smaller than one input split for parallel parsing. Larger tables are returned unchanged."""
    if rows.isStreaming:
        return rows
    spark = rows.sparkSession
    size_bytes = estimated_bytes(rows)
    num_partitions = min(
        size_bytes // MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < split_bytes
        else rows
    )
