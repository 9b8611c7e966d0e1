"""High-cardinality aggregation for large tables in which most groups have a single row.

Before shuffling, Spark's partial aggregation builds a hash table of all groups in a task's input split.
When few rows combine, that table is about a hundred times the split's Parquet size. These operators
shuffle first, into partitions of a known size, and then aggregate each partition locally.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.operators.joins import find_hot_keys, lookup_join
from laurelmart.operators.sizes import estimated_bytes, is_small
from laurelmart.session import configured, get_shuffle_partitions

# Target on-disk bytes aggregated per task: about 200,000 raw awards.
BYTES_PER_PART = 2 * 2**20

# Spark writes a shuffle without buffering up to this many partitions. A higher shuffle partition setting raises the cap.
MAX_PARTITIONS = 200

# Fraction of rows sampled to detect hot keys. It affects how rows are routed, never the result.
SAMPLE_FRACTION = 0.01


def aggregate_in_partitions(
    rows: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    lookup: DataFrame | None = None,
    made_from: Sequence[DataFrame] = (),
) -> DataFrame:
    """Compute ``aggregate(rows)``, where ``aggregate`` groups by ``keys`` and optionally more columns.

    If given, ``lookup`` is deduplicated and left-joined on ``keys`` first, in the same shuffle.
    Rows with a hot key use Spark's default aggregation, which combines duplicates before the shuffle
    and distributes the rest. ``rows`` should therefore be cheap to scan three times. If a join has
    made its size estimate unreliable, pass the source tables as ``made_from`` to use their sizes.
    """
    sources = made_from or [rows]
    if all(map(is_small, sources)):
        return aggregate(
            rows
            if lookup is None
            else lookup_join(rows, lookup.distinct(), keys, "left")
        )

    hot_hashes = find_hot_keys(rows.sample(SAMPLE_FRACTION, seed=1), keys)
    is_hot = F.xxhash64(*keys).isin(*hot_hashes) if hot_hashes else F.lit(False)
    num_partitions = _estimate_partition_count(
        sources if lookup is None else [*sources, lookup]
    )
    cold_df = rows.filter(~is_hot).repartition(num_partitions, *keys)
    hot_df = rows.filter(is_hot)
    if lookup is not None:
        cast_lookup = lookup.withColumns(
            {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
        )
        cold_df = cold_df.join(
            cast_lookup.repartition(num_partitions, *keys)
            .distinct()
            .hint("shuffle_hash"),
            list(keys),
            "left",
        )
        hot_df = hot_df.join(
            F.broadcast(cast_lookup.filter(is_hot).distinct()), list(keys), "left"
        )
    return (
        aggregate(cold_df).unionByName(aggregate(hot_df))
        if hot_hashes
        else aggregate(cold_df)
    )


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate ``rows``, treating nulls as equal."""
    return aggregate_in_partitions(rows, rows.columns, lambda df: df.distinct())


def count_by_row(rows: DataFrame, name: str) -> DataFrame:
    """Return each distinct row with its occurrence count in column ``name``, treating nulls as equal."""
    return aggregate_in_partitions(
        rows,
        rows.columns,
        lambda df: df.groupBy(*rows.columns).agg(F.count("*").alias(name)),
    )


def scan_partitions_separately(spark: SparkSession) -> AbstractContextManager[None]:
    """Scan one staged partition per task in this context, so Spark does not pack dozens into one task to sort."""
    return configured(
        spark, "spark.sql.files.maxPartitionBytes", str(2 * BYTES_PER_PART)
    )


def _estimate_partition_count(tables: Sequence[DataFrame]) -> int:
    spark = tables[0].sparkSession
    target_count = sum(map(estimated_bytes, tables)) // BYTES_PER_PART
    return max(
        min(target_count, max(MAX_PARTITIONS, get_shuffle_partitions(spark))),
        spark.sparkContext.defaultParallelism,
        2,
    )
