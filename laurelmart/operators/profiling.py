"""Data profiling for flat tables. Each profile is computed in a single chain of aggregations."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelmart import schemas
from laurelmart.functions.aggregates import total
from laurelmart.operators.grouping import count_by_row
from laurelmart.session import create_literal_df

# Logical size in bytes of a non-null value of each fixed-width type. Other types are measured as UTF-8 strings.
CELL_BYTES = {
    "bigint": 8,
    "double": 8,
    "timestamp_ntz": 8,
    "int": 4,
    "date": 4,
    "boolean": 1,
}

BYTES_PER_MIB = 1024 * 1024


def profile_table(df: DataFrame, key: str) -> DataFrame:
    """Return a one-row profile of ``df``: size, duplicate rows, distinct keys and whether any column is all null.

    Null counts as one key. The data is aggregated by distinct row, then by key, then into totals.
    """
    value_bytes = [
        F.when(F.col(name).isNull(), 0).otherwise(
            CELL_BYTES.get(dtype, F.octet_length(F.col(name).cast("string")))
        )
        for name, dtype in df.dtypes
    ]
    count_aliases = {f"_filled_{index}": name for index, name in enumerate(df.columns)}
    key_stats = (
        count_by_row(df, "_copies")
        .groupBy(key)
        .agg(
            F.sum("_copies").alias("_rows"),
            F.sum(F.col("_copies") - 1).alias("_surplus"),
            F.sum(F.col("_copies") * reduce(operator.add, value_bytes)).alias("_bytes"),
            *(F.count(name).alias(alias) for alias, name in count_aliases.items()),
        )
    )
    # Multiplying by the exact decimal reciprocal preserves full precision for half-even rounding.
    size_mib = total("_bytes").cast("decimal(17,0)") * F.lit(
        f"{1 / BYTES_PER_MIB:.20f}"
    ).cast("decimal(20,20)")
    return key_stats.agg(
        total("_rows").alias("row_count"),
        total("_surplus").alias("surplus_rows"),
        (total("_surplus") > 0).alias("has_duplicates"),
        F.count("*").alias("distinct_keys"),
        reduce(operator.or_, (total(alias) == 0 for alias in count_aliases)).alias(
            "has_null_column"
        ),
        total("_bytes").alias("logical_bytes"),
        F.bround(size_mib, 2).cast("decimal(18,2)").alias("size_mib"),
    )


def compute_column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column of ``df``: type, null count, exact distinct count and maximum string size in bytes."""
    column_metadata = create_literal_df(
        df.sparkSession,
        [
            {"place": index, "column_name": name, "data_type": dtype}
            for index, (name, dtype) in enumerate(df.dtypes)
        ],
        schemas.schema(
            place=schemas.INT, column_name=schemas.STRING, data_type=schemas.STRING
        ),
    )
    values = F.array(*(F.col(name).cast("string") for name in df.columns))
    column_stats = (
        df.select(F.posexplode(values).alias("place", "value"))
        .groupBy("place", "value")
        .count()
        .groupBy("place")
        .agg(
            total("count", where=F.col("value").isNull()).alias("null_rows"),
            F.count("value").alias("distinct_values"),
            F.max(F.octet_length("value")).alias("max_bytes"),
        )
    )
    return column_metadata.join(column_stats, "place", "left").select(
        "column_name",
        "data_type",
        F.zeroifnull("null_rows").alias("null_rows"),
        (F.zeroifnull("distinct_values") == 0).alias("all_null"),
        F.zeroifnull("distinct_values").alias("distinct_values"),
        F.when(F.col("data_type") == "string", F.col("max_bytes")).alias("max_bytes"),
    )
