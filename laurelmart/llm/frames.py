"""DataFrame helpers shared by the operators: computed columns, row keys and bounded sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from laurelmart.llm.texts import iter_chunk_slices
from laurelmart.operators.joins import lookup_join
from laurelmart.scratch import stage

# Bytes of text that a task processes at a time. The derived arrays are about twenty times as large.
CHUNK_BYTES = 2 * 2**20


def with_arrow_columns(
    df: DataFrame,
    compute_fn: Callable[..., Mapping[str, Any]],
    schema: str,
    *inputs: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to ``inputs`` in an Arrow UDF.

    ``compute_fn`` takes one Arrow array per input and returns the new columns by name. The first input
    must be a text column, which is passed in chunks of about ``chunk_bytes`` without splitting any
    text. Only the input columns are sent to the Python workers, and no shuffle is needed.
    """
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for chunk in iter_chunk_slices(columns[0], chunk_bytes):
                values = compute_fn(*(column[chunk] for column in columns))
                yield pa.StructArray.from_arrays(
                    [pa.array(values[f.name], f.type) for f in fields], fields=fields
                )
                # The allocators would otherwise retain their peak memory for the lifetime of the worker.
                del values
                pa.default_memory_pool().release_unused()
                pa.system_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    compute_udf = F.arrow_udf(process_batches, result_schema).asNondeterministic()
    temp_column = unused_column_name(df)
    input_struct = F.named_struct(
        *(
            part
            for index, value in enumerate(inputs)
            for part in (F.lit(f"_{index}"), value)
        )
    )
    return (
        df.withColumn(temp_column, compute_udf(input_struct))
        .withColumns({f: F.col(temp_column)[f] for f in result_schema.names})
        .drop(temp_column)
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def row_key() -> Column:
    """Return a composite key that identifies documents even if ids are duplicated or null.

    Rows with the same key are duplicates.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("digest"))


def with_lookup_value(
    df: DataFrame, key: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Left join ``lookup_df`` on ``key`` and add its ``value`` as column ``name``, or null if there is no match.

    ``name`` must not already exist in ``df``. ``lookup_df`` must have a unique ``key`` column and a
    ``value`` column. It is broadcast if it is small; otherwise hot keys are salted.
    """
    keyed_df = df.select(F.struct("*").alias("row"), key.alias("key"))
    return lookup_join(keyed_df, lookup_df, ["key"], "left").select(
        "row.*", F.col("value").alias(name)
    )


def bounded_sample(df: DataFrame, max_rows: int, total_rows: int) -> DataFrame:
    """Return a staged sample of at most ``max_rows`` distinct rows out of the ``total_rows`` in ``df``.

    The sample does not depend on partitioning. Rows are filtered by hash before the shuffle, so only
    about ``max_rows`` of them are shuffled.
    """
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(2**40))
    sampled_df = (
        df.where(row_hash < 2**40 * max_rows / max(total_rows, 1))
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )
    return stage(
        sampled_df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
