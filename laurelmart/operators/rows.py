"""Deduplication, schema alignment, set operations and row metrics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laurelmart.operators.grouping import aggregate_in_partitions


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], greatest: bool
) -> DataFrame:
    agg_func, sort_direction = (F.max_by, F.asc) if greatest else (F.min_by, F.desc)
    # The aggregate sorts by key anyway, and copies its current best row at every step. Sorting the
    # selected row last means a very large row is copied once instead of once per subsequent row.
    sorted_df = rows.sortWithinPartitions(*keys, *map(sort_direction, order))
    value_struct = F.struct(*(name for name in rows.columns if name not in keys))
    deduplicated_df = sorted_df.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order)).alias("_chosen")
    )
    return deduplicated_df.select(*keys, "_chosen.*").select(*rows.columns)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``. Each task shuffles one row per key, regardless of skew."""
    return _deduplicate_by_key(rows, keys, order, greatest=True)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``, nulls first. Each task shuffles one row per key."""
    return _deduplicate_by_key(rows, keys, order, greatest=False)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``rows`` to ``schema``, matching names case-insensitively. Raise ValueError if a column is missing."""
    if missing := {name.lower() for name in schema.names} - {
        name.lower() for name in rows.columns
    }:
        raise ValueError(f"the rows lack the columns {sorted(missing)}")
    return rows.to(schema)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null.

    Grouping the union by a key can replace an outer join in one shuffle, with null-safe key
    matching and partial aggregation of hot keys before the shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_except(
    rows: DataFrame,
    existing_df: DataFrame,
    lookup: DataFrame | None = None,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct ``rows`` that are not in ``existing_df``, treating nulls as equal.

    SQL's EXCEPT joins before it deduplicates, which sends all duplicates of a row to one task.
    If given, ``lookup`` is deduplicated and left-joined on the ``on`` columns, in the same shuffle.
    """

    def exclude_existing(df: DataFrame) -> DataFrame:
        match_counts = df.groupBy(*df.drop("_known").columns).agg(
            F.count("_known").alias("_known")
        )
        return match_counts.filter("_known = 0").drop("_known")

    combined_df = union_by_name(
        rows, existing_df.select(*rows.columns, F.lit(True).alias("_known"))
    )
    return aggregate_in_partitions(
        combined_df, on or rows.columns, exclude_existing, lookup
    )


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes the aggregate ``metrics`` during the next write of ``rows``.

    Call this after the last shuffle: Spark counts retried tasks exactly once only in the final stage.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )
