"""Near-duplicate detection with SimHash, using the anchor points of a covering code as join keys.

The anchors are Hamming codewords: the 64-bit numbers whose set bit positions XOR to zero. Every
fingerprint is at most one bit from an anchor, called its home anchor. A fingerprint replicated to
all anchors within that radius plus the distance threshold therefore joins with each neighbour on
that neighbour's home anchor (Afrati et al., "Fuzzy Joins Using MapReduce", 2012).

Fingerprints are deduplicated first. Each anchor is then the home anchor of at most 64 fingerprints and,
at distance 2, receives at most 43,745 replicas, regardless of the corpus. The join has no hot keys.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelmart.functions.literals import collection_literal
from laurelmart.llm.frames import row_key, with_arrow_columns
from laurelmart.llm.texts import (
    HASH_SEED,
    lengths_to_offsets,
    texts_to_bytes,
    concat_ranges,
    split_words,
    segment_sums,
)
from laurelmart.operators.clusters import label_clusters
from laurelmart.operators.joins import lookup_join
from laurelmart.operators.sizes import is_small
from laurelmart.scratch import eager_shuffle_cleanup, stage
from laurelmart.session import get_shuffle_partitions

FINGERPRINT_BITS = 64
COVERING_RADIUS = 1


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, a BIGINT SimHash whose bits are those set in over half of the text's shingle hashes.

    A shingle is ``shingle_words`` consecutive ASCII-lowercased words joined by spaces, weighted by
    its frequency. A shorter text forms a single shingle; null text or text with no words gives 0.
    """
    return with_arrow_columns(
        docs,
        partial(_compute_fingerprints, width=shingle_words),
        "fingerprint bigint",
        "text",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id``
    is the lowest id in the connected component. Duplicate rows are preserved. Rows with a null id are
    matched like any other; ``component_id`` is null only if every id in the component is null.
    """
    fingerprints_df = stage(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    representatives_df = _find_group_representatives(
        fingerprints_df.withColumnRenamed("doc_id", "key"), max_distance
    )
    grouped_df = lookup_join(fingerprints_df, representatives_df, ["fingerprint"])
    return grouped_df.select(
        "doc_id", "fingerprint", F.col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the ``near_duplicate_groups``.

    The row with the lowest id is kept, with nulls last. Ties are broken by the hash of the text.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), row_key().alias("row"))
    fingerprints_df = stage(
        with_fingerprints(docs.select(key.alias("key"), "text"), shingle_words).drop(
            "text"
        )
    )
    counts_df = fingerprints_df.groupBy("fingerprint", "key").count()
    grouped_df = lookup_join(
        stage(counts_df),
        _find_group_representatives(fingerprints_df, max_distance),
        ["fingerprint"],
    )
    is_representative = F.col("key") == F.col("leader")
    duplicates_df = stage(
        grouped_df.filter(~is_representative | (F.col("count") > 1)).select(
            "key", is_representative.alias("leads")
        )
    )

    keyed_df = docs.select(F.struct("*").alias("row"), key.alias("key"))
    unique_df = lookup_join(keyed_df, duplicates_df.select("key"), ["key"], "left_anti")
    repeated_representatives_df = stage(duplicates_df.filter("leads").select("key"))
    deduplicated_df = lookup_join(
        keyed_df, repeated_representatives_df, ["key"], "left_semi"
    ).dropDuplicates(["key"])
    return unique_df.unionByName(deduplicated_df).select("row.*")


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return each pair (``high``, ``low``) of the distinct ``fingerprint`` values within ``max_distance`` bits once.

    A pair would otherwise match on both home anchors, so replicas for anchors greater than a fingerprint's
    home anchor are filtered out. That leaves 342 replicas on average at distance 2, and 5,300 at distance 3.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("anchor points are practical for distances of 0 to 3 bits")
    anchored_df = fingerprints_df.select(
        "fingerprint", _syndrome(F.col("fingerprint")).alias("syndrome")
    ).withColumn(
        "home",
        F.expr("if(syndrome = 0, fingerprint, fingerprint ^ shiftleft(1L, syndrome))"),
    )
    build_df = anchored_df.select(
        F.col("home").alias("anchor"), F.col("fingerprint").alias("resident")
    )
    anchor_masks = collection_literal(
        build_anchor_masks(COVERING_RADIUS + max_distance), "array<array<bigint>>"
    )
    probe_df = (
        anchored_df.repartition(
            get_shuffle_partitions(fingerprints_df.sparkSession), "fingerprint"
        )
        .select(
            "fingerprint",
            "home",
            F.explode(anchor_masks[F.col("syndrome")]).alias("step"),
        )
        .withColumn("anchor", F.col("fingerprint").bitwiseXOR(F.col("step")))
        .filter(F.col("anchor") <= F.col("home"))
        .select("anchor", F.col("fingerprint").alias("visitor"))
    )
    probe_col = F.col("visitor")
    build_col = F.col("resident")
    candidates_df = probe_df.join(
        build_df.hint("broadcast" if is_small(build_df) else "shuffle_hash"), "anchor"
    )
    mask = probe_col.bitwiseXOR(F.col("anchor"))
    # Bit 0 does not affect the syndrome, so flipping it leads to another anchor, never the home anchor.
    is_home_anchor = (F.bit_count(mask) <= COVERING_RADIUS) & (mask != 1)
    pairs_df = candidates_df.filter(
        (F.bit_count(probe_col.bitwiseXOR(build_col)) <= max_distance)
        & (~is_home_anchor | (build_col < probe_col))
    )
    return pairs_df.select(
        F.greatest(probe_col, build_col).alias("high"),
        F.least(probe_col, build_col).alias("low"),
    )


def build_anchor_masks(radius: int) -> list[list[int]]:
    """Return, for each syndrome, the signed XOR masks of at most ``radius`` set bits that map a fingerprint to an anchor."""
    masks: list[list[int]] = [[] for _ in range(FINGERPRINT_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(FINGERPRINT_BITS), weight):
            mask = sum(1 << bit for bit in bits)
            masks[reduce(xor, bits, 0)].append(
                mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
            )
    return masks


def _syndrome(fingerprint: Column) -> Column:
    """Return the XOR of the set bit positions, which is the bit to flip to reach the nearest anchor."""
    masks = [
        sum(1 << bit for bit in range(FINGERPRINT_BITS) if bit >> digit & 1)
        - 2**FINGERPRINT_BITS
        for digit in range(6)
    ]
    return sum(
        F.bit_count(fingerprint.bitwiseAND(mask)) % 2 * 2**digit
        for digit, mask in enumerate(masks)
    )


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``leader``, the lowest ``key`` in its connected component."""
    with eager_shuffle_cleanup(fingerprints_df.sparkSession):
        distinct_df = stage(
            fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("key"))
        )
        edges_df = stage(
            find_near_duplicate_pairs(distinct_df, max_distance).hint("rebalance")
        )
        clustered_df = stage(
            label_clusters(distinct_df, "fingerprint", edges_df).drop("cluster_size")
        )
        representatives_df = clustered_df.groupBy("cluster_id").agg(
            F.min("key").alias("leader")
        )
        return stage(
            lookup_join(clustered_df, representatives_df, ["cluster_id"]).select(
                "fingerprint", "leader"
            )
        )


def _compute_fingerprints(texts: pa.Array, width: int) -> dict[str, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    space, empty = (pa.scalar(text, words.vocabulary.type) for text in (" ", ""))
    word_bytes, word_starts = texts_to_bytes(
        pc.binary_join_element_wise(words.vocabulary, empty, space).take(words.ids)
    )

    widths = np.minimum(words.counts, width)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    slices = map(
        slice,
        word_starts[first_words].tolist(),
        (word_starts[first_words + np.repeat(widths, shingle_counts)] - 1).tolist(),
    )
    digests = map(
        xxhash.xxh64_intdigest,
        map(word_bytes.tobytes().__getitem__, slices),
        repeat(HASH_SEED),
    )
    hash_bytes = (
        np.fromiter(digests, "<u8", len(first_words))
        .view(np.uint8)
        .reshape(-1, 8)
        .T.copy()
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    offsets = lengths_to_offsets(shingle_counts)
    for bit in range(FINGERPRINT_BITS):
        votes = segment_sums(hash_bytes[bit // 8] >> bit % 8 & 1, offsets)
        fingerprints |= (2 * votes > shingle_counts).astype(np.uint64) << bit
    return {"fingerprint": fingerprints.view(np.int64)}
