"""Fuzzy string matching by edit distance, computed exactly using equi-joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelmart.operators.clusters import link_by_shared_key
from laurelmart.operators.joins import lookup_join
from laurelmart.scratch import stage

# Gap positions per block. The text outside a block is hashed once for all of them, which keeps long strings cheap.
BLOCK_LENGTH = 256


def build_single_edit_edges(df: DataFrame, node: str, text: str) -> DataFrame:
    """Build edges that connect nodes whose strings are one insertion, deletion or substitution apart.

    Two such strings share a prefix and a suffix around a gap of at most one character, so each
    string is keyed by a hash of the prefix and suffix at every gap position.
    """
    width = F.col("width")
    block_start = F.col("start")
    gap_offset = F.col("cut")

    def build_gap_key(source: Column, gap_start: Column, gap_width: Column) -> Column:
        return F.concat_ws(
            ":",
            gap_start,
            F.left(source, gap_start),
            F.substr(source, gap_start + gap_width + 1),
        )

    blocks = (
        df.withColumn("width", F.explode(F.array(F.lit(0), F.lit(1))))
        .filter(F.length(text) >= width)
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.lit(0), F.length(text) - width, F.lit(BLOCK_LENGTH))
            ),
        )
        .select(
            node,
            width,
            F.substr(F.col(text), block_start + 1, width + BLOCK_LENGTH).alias("block"),
            F.sha2(
                build_gap_key(F.col(text), block_start, width + BLOCK_LENGTH), 256
            ).alias("outside"),
        )
    )
    gap_offsets = F.sequence(
        F.lit(0), F.least(F.length("block") - width, F.lit(BLOCK_LENGTH - 1))
    )
    gap_hashes = blocks.withColumn("cut", F.explode(gap_offsets)).select(
        node,
        F.unhex(
            F.sha2(
                F.concat("outside", build_gap_key(F.col("block"), gap_offset, width)),
                256,
            )
        ).alias("gap"),
    )
    return link_by_shared_key(stage(gap_hashes), node, ["gap"])


def fuzzy_join(
    df: DataFrame, text: str, names: DataFrame, name: str, max_edits: int
) -> DataFrame:
    """Join ``df`` to ``names`` where ``text`` is within ``max_edits`` of ``name``, and add ``edit_distance``.

    Each name is split into ``max_edits + 1`` segments. At least one is unchanged by the edits and shifts
    only slightly, so segments serve as the join key (Li et al., "Pass-Join", 2011). A pair that
    shares several segments is returned once per segment.
    """
    length, index = F.col("_length"), F.col("_index")
    segment_indexes = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))

    def extract_segment(source_col: str, shift: Column) -> Column:
        start, end = (
            F.floor(length * boundary / (max_edits + 1)).cast("int")
            for boundary in (index, index + 1)
        )
        return F.substr(F.col(source_col), start + shift + 1, end - start)

    name_segments = (
        names.withColumn("_length", F.length(name))
        .withColumn("_index", segment_indexes)
        .withColumn("_piece", extract_segment(name, F.lit(0)))
    )
    # At least one unchanged segment has no more edits on either side than there are segments on that side.
    length_diff = F.length(text) - length
    segments_after = max_edits - index
    shifts = F.sequence(
        F.greatest(-index, length_diff - segments_after),
        F.least(index, length_diff + segments_after),
    )
    name_lengths = F.sequence(
        F.greatest(F.length(text) - max_edits, F.lit(0)), F.length(text) + max_edits
    )
    text_segments = (
        df.withColumn("_length", F.explode(name_lengths))
        .withColumn("_index", segment_indexes)
        .withColumn(
            "_piece",
            F.explode(
                F.array_distinct(
                    F.transform(shifts, lambda shift: extract_segment(text, shift))
                )
            ),
        )
    )
    join_keys = ["_length", "_index", "_piece"]
    return (
        lookup_join(text_segments, name_segments, join_keys)
        .drop(*join_keys)
        .withColumn("edit_distance", F.levenshtein(text, name, max_edits))
        .filter(F.col("edit_distance") >= 0)
    )
