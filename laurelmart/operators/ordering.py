"""Row numbers and running aggregates, without a window over a whole table or group.

Each partition is processed independently by one task, and per-partition summaries supply the
contribution of the preceding partitions. The partitions are staged before anything is derived
from them, so a task retry cannot change a row's position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from laurelmart.functions.literals import collection_literal
from laurelmart.scratch import stage

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
ROW_OFFSET_BITS = 33


def _with_partition_offsets(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add each row's partition ID as ``_slice`` and its zero-based offset in that partition as ``_place``."""
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    staged_df = stage(df.withColumn("_place", F.monotonically_increasing_id()))
    return staged_df.withColumns(
        {
            "_slice": F.shiftright("_place", ROW_OFFSET_BITS).cast("int"),
            "_place": F.col("_place").bitwiseAND((1 << ROW_OFFSET_BITS) - 1),
        }
    )


def with_row_numbers(
    df: DataFrame, name: str, order: Sequence[Column | str] = (), after: int = 0
) -> DataFrame:
    """Add the column ``name`` with unique, consecutive row numbers starting at ``after + 1``.

    Numbers follow ``order``, which should have no ties. Without ``order``, nothing is shuffled and
    the assignment of numbers to rows is nondeterministic.
    """
    return with_row_numbers_and_count(df, name, order, after)[0]


def with_row_numbers_and_count(
    df: DataFrame, name: str, order: Sequence[Column | str] = (), after: int = 0
) -> tuple[DataFrame, int]:
    """Return the result of :func:`with_row_numbers` and the total row count."""
    indexed_df = _with_partition_offsets(df, order)
    sizes = dict(indexed_df.groupBy("_slice").count().collect())
    start_numbers = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))),
        initial=after + 1,
    )
    partition_start = collection_literal(list(start_numbers), "array<bigint>")[
        F.col("_slice")
    ]
    return indexed_df.withColumn(name, partition_start + F.col("_place")).drop(
        "_slice", "_place"
    ), sum(sizes.values())


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same ``keys``, sorted by ``order``.

    Each entry of ``sums`` adds the sum of an integer expression over the preceding rows, or 0 if there
    are none. Each entry of ``latest`` adds an expression's last non-null value among them. Null keys
    are grouped like any other value, and a large group is split across tasks according to its size.
    """
    sums, latest = sums or {}, latest or {}
    indexed_df = _with_partition_offsets(df, [*keys, *order]).withColumns(
        {**sums, **latest}
    )

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: F.sum(name).over(preceding) for name in sums} | {
            name: F.last(name, ignorenulls=True).over(preceding) for name in latest
        }

    summaries = indexed_df.groupBy("_slice", *keys).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_place"))).alias(name)
            for name in latest
        ),
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    join_key = F.struct("_slice", *keys)
    # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
    carryover_df = (
        summaries.withColumns(
            {
                **aggregate_preceding(group_window),
                "_nth": F.row_number().over(group_window),
            }
        )
        .filter(F.col("_nth") > 1)
        .select(join_key.alias("_part"), F.struct(*sums, *latest).alias("_carried"))
    )
    # Each staged partition is one file and gets its own task. Hashing would give some tasks several from a large group.
    repartitioned_df = indexed_df.repartitionById(
        max(len(indexed_df.inputFiles()), 2), F.col("_slice")
    )
    partial_df = repartitioned_df.withColumns(
        aggregate_preceding(Window.partitionBy("_slice", *keys).orderBy("_place"))
    )
    return (
        partial_df.join(F.broadcast(carryover_df), join_key == F.col("_part"), "left")
        .withColumns(
            {
                name: F.zeroifnull(name) + F.zeroifnull(f"_carried.{name}")
                for name in sums
            }
            | {name: F.coalesce(name, f"_carried.{name}") for name in latest}
        )
        .drop("_slice", "_place", "_part", "_carried")
    )
