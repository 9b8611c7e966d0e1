"""Replay a recorded table through a streaming job to backfill a warehouse or test a deployment."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelmart import filesystem, scratch
from laurelmart.sources.inputs import Inputs
from laurelmart.streaming.runner import read_parquet_stream


def replay_as_stream(
    inputs: Inputs,
    table_name: str,
    job: Callable[[DataFrame], None],
    num_batches: int = 3,
) -> None:
    """Stream all rows of an input table, unchanged, to ``job`` in ``num_batches`` batches.

    Rows are assigned to batches at random, and the job is restarted between batches. As in production,
    it must therefore handle late data, duplicates across batches and checkpoint recovery.
    """
    spark = inputs.spark
    df = getattr(inputs, table_name)
    with scratch.scratch_scope():
        temp_dir = scratch.create_temp_folder(spark)
        staging_dir = f"{temp_dir}/waiting"
        input_dir = f"{temp_dir}/inbox"
        df.withColumn(
            "delivery", F.floor(F.rand(seed=1) * num_batches)
        ).write.partitionBy("delivery").parquet(staging_dir)
        filesystem.make_directory(spark, input_dir)
        for batch_index in range(num_batches):
            if filesystem.exists(spark, f"{staging_dir}/delivery={batch_index}"):
                filesystem.move(
                    spark,
                    f"{staging_dir}/delivery={batch_index}",
                    f"{input_dir}/{batch_index}",
                )
                job(read_parquet_stream(spark, input_dir, df.schema))
