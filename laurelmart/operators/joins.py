"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelmart.functions.literals import collection_literal
from laurelmart.operators.sizes import is_small
from laurelmart.session import get_shuffle_partitions

# A hot key is split into buckets, one per salt. Buckets are hash-partitioned, so an even load needs
# many per task, but the target bucket size never drops below ROWS_PER_SALT.
SALTS_PER_TASK = 24
ROWS_PER_SALT = 200

# How many of the most frequent keys can be salted. Any other key holds under 0.1% of the rows.
HOT_KEY_COUNT = 1_000

# Bloom filter size in 64-bit words: 8 MB, for a false positive rate under 1% with five million keys.
FILTER_WORDS = 2**20


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    A small lookup is broadcast. Otherwise the keys of ``rows`` are counted first, so ``rows`` should
    be cheap to scan twice. Hot keys are then salted to distribute their rows across tasks, and the
    matching lookup rows are replicated for each salt.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Null keys never match.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    if is_small(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    salt_counts = {} if is_small(rows) else find_hot_keys(rows, keys)
    if not salt_counts:
        return rows.join(lookup, list(keys), how)

    key_hash = F.xxhash64(*keys)
    is_hot = key_hash.isin(*salt_counts)
    num_salts = collection_literal(salt_counts, "map<string,int>")[
        key_hash.cast("string")
    ]
    # Unlike a random salt, a row hash is deterministic across task retries. Including the partition
    # ID spreads even exact duplicates. Spark cannot hash map or variant columns.
    hashable_cols = (
        f"`{name}`"
        for name, dtype in rows.dtypes
        if not re.search("map<|variant", dtype)
    )
    row_hash = F.xxhash64(F.spark_partition_id(), *hashable_cols)
    salted_df = rows.withColumn(
        "_salt", F.when(is_hot, F.pmod(row_hash, num_salts).cast("int")).otherwise(0)
    )
    cast_lookup = lookup.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    salted_lookup = cast_lookup.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted_df.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def filter_by_key_range(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``rows`` to the min/max range of the first column of ``keys_df``, unless ``rows`` is small.

    The predicate is pushed down to the scan, which skips the row groups of other players or older calls.
    """
    if is_small(rows):
        return rows
    key = keys_df.columns[0]
    # Collect the bounds as strings so that TIMESTAMP_NTZ values round-trip through Python unchanged.
    bounds = keys_df.agg(F.min(key).cast("string"), F.max(key).cast("string")).first()
    return rows.filter(
        F.col(key).between(
            *(F.lit(bound).cast(keys_df.schema[key].dataType) for bound in bounds)
        )
    )


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``rows`` to the distinct keys in ``keys_df`` without shuffling it. False positives may remain.

    Use this before a join or aggregation that would discard unmatched rows anyway, so that a batch
    does not trigger a shuffle of a large table. Key sets too large to broadcast use a Bloom filter.
    """
    rows = filter_by_key_range(rows, keys_df)
    if is_small(keys_df):
        return rows.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    key_hash = F.xxhash64(
        *(F.col(key).cast(rows.schema[key].dataType) for key in keys_df.columns)
    )
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    # A shift uses only the low six bits of the shift amount, so these pick four independent bits of the word.
    shifts = (F.shiftright(key_hash, offset).cast("int") for offset in (34, 40, 46, 52))
    single_bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), shift) for shift in shifts
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), single_bits)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), may_match, "left_semi")


def anti_join(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the ``rows`` with no match in ``existing_df`` on its columns. Both sides must have one row per key.

    Spark would push a native anti-join below the aggregation that deduplicated the keys of ``rows``,
    where the data is still skewed. An outer join is not pushed down.
    """
    joined_df = rows.join(
        existing_df.withColumn("_known", F.lit(True)), existing_df.columns, "left"
    )
    return joined_df.filter(F.col("_known").isNull()).drop("_known")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping from key hash to salt count for the keys frequent enough to need salting."""
    counts = rows.select(F.xxhash64(*keys).alias("hash")).rollup("hash").count()
    top_counts = dict(counts.orderBy(F.desc("count")).take(HOT_KEY_COUNT + 1))
    total_rows = top_counts.pop(None, 0)
    bucket_size = max(
        total_rows // (SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)),
        ROWS_PER_SALT,
    )
    return {
        key_hash: count // bucket_size
        for key_hash, count in top_counts.items()
        if count >= 2 * bucket_size
    }
