"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array for each shard. A
binary search for every suffix of every benchmark item then finds all verbatim matches with their
lengths and positions. Words are compared exactly, and the corpus is never shuffled.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
The benchmark (``text`` and a numeric or string ``item_id``) is sent to the tasks in blocks of
bounded size. Each block requires a separate pass over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from laurelmart.llm.frames import with_arrow_columns
from laurelmart.llm.suffix_arrays import Matches, search_suffixes, build_suffix_array
from laurelmart.llm.texts import (
    Words,
    texts_to_bytes,
    iter_chunk_slices,
    coverage_mask,
    to_list_array,
    lengths_to_segment_ids,
    concat_ranges,
    split_words,
    bytes_to_texts,
)
from laurelmart.scratch import stage

SHARD_BYTES = 4 * 2**20
BENCHMARK_BLOCK_BYTES = 8 * 2**20

# Byte lookup table that lowercases A-Z and maps non-alphanumeric ASCII characters to a space.
_NORMALIZED_BYTES = np.array(
    [
        ord(chr(b).lower() if chr(b).isalnum() else " ") if b < 128 else b
        for b in range(256)
    ],
    np.uint8,
)

# Columns accumulated across benchmark blocks. {id} is a placeholder for the item_id type.
_MATCH_COLUMN_TYPES = {
    "hit_words": "array<int>",
    "item_ids": "array<{id}>",
    "longest_match": "struct<words: bigint, start: bigint, item_id: {id}, item_start: bigint>",
}


class _BenchmarkBlock(NamedTuple):
    """The ids and tokenised texts of one block of benchmark items."""

    ids: pa.Array
    words: Words


class _ConcatenatedTexts(NamedTuple):
    """Sentinel-terminated texts concatenated into ``symbols``, with the text index and word offset of each position."""

    symbols: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with ``benchmark``.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. The added columns are:

    - ``n_words`` and ``hit_words``: the word count and the zero-based indices of words covered by a matching window;
    - ``item_ids``: the distinct non-null ids of items with a matching window, in ascending order;
    - ``longest_match``: the length and the document and item offsets of the longest match containing a window, or null;
    - ``contaminated``: true if any words match and they make up at least ``min_percent`` percent of the document.

    A null text has no words and is not contaminated. Rows are evaluated independently, so duplicates are preserved.
    """
    column_types = {
        name: dtype.format(id=_get_item_id_type(benchmark))
        for name, dtype in _MATCH_COLUMN_TYPES.items()
    }
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {"n_words": "bigint", **column_types}.items()
    )
    previous_columns = [F.lit(None).cast(dtype) for dtype in column_types.values()]
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        search = partial(_search_shard, items=items, window=window)
        docs = with_arrow_columns(
            stage(docs) if block_index else docs,
            search,
            schema,
            "text",
            *previous_columns,
            chunk_bytes=SHARD_BYTES,
        )
        previous_columns = list(_MATCH_COLUMN_TYPES)
    hit_count = F.size("hit_words").cast("bigint")
    return docs.withColumn(
        "contaminated",
        (hit_count > 0) & (100 * hit_count >= min_percent * F.col("n_words")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: float = 5
) -> DataFrame:
    """Drop the rows of ``docs`` that ``with_contamination`` flags and return the rest unchanged."""
    flagged_df = with_contamination(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, window, min_percent
    )
    return flagged_df.where(~F.col("contaminated")).select("row.*")


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BENCHMARK_BLOCK_BYTES
) -> DataFrame:
    """Find the longest verbatim prefix match in ``docs`` for each benchmark suffix (``item_id``, ``item_start``).

    ``words`` is the match length, and ``doc_id`` and ``start`` locate one occurrence. Suffixes whose
    first word is not in the corpus are omitted.
    """

    def find_shard_matches(
        batches: Iterator[pa.RecordBatch], items: _BenchmarkBlock
    ) -> Iterator[pa.RecordBatch]:
        for shard in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"], SHARD_BYTES)
        ):
            corpus, query_texts, suffix_array = _build_shard_index(shard["text"], items)
            lengths, positions = np.zeros((2, len(query_texts.symbols)), np.int64)
            for matches in search_suffixes(
                corpus.symbols, suffix_array, query_texts.symbols
            ):
                lengths[matches.queries], positions[matches.queries] = (
                    matches.length,
                    suffix_array[matches.low],
                )
            matched_queries = np.flatnonzero(lengths)
            yield pa.record_batch(
                {
                    "item_id": items.ids.take(query_texts.owners[matched_queries]),
                    "item_start": query_texts.offsets[matched_queries],
                    "words": lengths[matched_queries],
                    "doc_id": shard["doc_id"].take(
                        corpus.owners[positions[matched_queries]]
                    ),
                    "start": corpus.offsets[positions[matched_queries]],
                }
            )

    def find_corpus_matches(items: _BenchmarkBlock) -> DataFrame:
        schema = f"item_id {_get_item_id_type(benchmark)}, item_start bigint, words bigint, doc_id bigint, start bigint"
        texts_df = docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text")
        )
        shard_matches_df = texts_df.mapInArrow(
            partial(find_shard_matches, items=items), schema
        )
        longest = F.max(F.struct("words", "doc_id", "start"))
        return stage(
            shard_matches_df.groupBy("item_id", "item_start").agg(longest.alias("at"))
        )

    matches_df = reduce(
        DataFrame.union,
        map(find_corpus_matches, _iter_benchmark_blocks(benchmark, block_bytes)),
    )
    return (
        matches_df.groupBy("item_id", "item_start")
        .agg(F.max("at").alias("at"))
        .select("item_id", "item_start", "at.*")
    )


def _get_item_id_type(benchmark: DataFrame) -> str:
    return (
        "bigint"
        if isinstance(benchmark.select("item_id").schema[0].dataType, IntegralType)
        else "string"
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Deduplicate the benchmark items and hash-partition them into blocks of about ``block_bytes``."""
    items_df = (
        benchmark.select(F.col("item_id").cast(_get_item_id_type(benchmark)), "text")
        .toDF("item_id", "text")
        .distinct()
    )
    total_bytes = (
        items_df.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 16)).first()[0] or 0
    )
    num_blocks = total_bytes // block_bytes + 1
    for block_index in range(num_blocks):
        table = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_index
        ).toArrow()
        table = table.sort_by([("item_id", "ascending"), ("text", "ascending")])
        yield _BenchmarkBlock(
            table["item_id"].combine_chunks(), _words(table["text"].combine_chunks())
        )


def _words(texts: pa.Array) -> Words:
    data, bounds = texts_to_bytes(texts)
    return split_words(bytes_to_texts(_NORMALIZED_BYTES[data], bounds))


def _build_shard_index(
    texts: pa.Array, items: _BenchmarkBlock
) -> tuple[_ConcatenatedTexts, _ConcatenatedTexts, np.ndarray]:
    """Return the encoded shard, the items encoded with the shard's vocabulary, and the shard's suffix array.

    Each sentinel in the shard is unique, so matches cannot cross text boundaries.
    """

    def concatenate_texts(
        words: Words, symbols: np.ndarray, sentinels: np.ndarray | int
    ) -> _ConcatenatedTexts:
        lengths = words.counts + 1
        return _ConcatenatedTexts(
            np.insert(symbols, words.bounds[1:], sentinels),
            lengths_to_segment_ids(lengths),
            concat_ranges(0 * lengths, lengths),
        )

    words = _words(texts)
    corpus = concatenate_texts(
        words, words.ids, len(words.vocabulary) + np.arange(len(texts))
    )
    shard_word_ids = np.asarray(
        pc.index_in(items.words.vocabulary, words.vocabulary).fill_null(-1)
    )
    return (
        corpus,
        concatenate_texts(items.words, shard_word_ids[items.words.ids], -1),
        build_suffix_array(corpus.symbols),
    )


def _search_shard(
    texts: pa.Array,
    hit_words: pa.Array,
    item_ids: pa.Array,
    longest: pa.Array,
    items: _BenchmarkBlock,
    window: int,
) -> dict[str, pa.Array]:
    """Search one shard for a block of items and merge the matches with those from previous blocks."""
    corpus, query_texts, suffix_array = _build_shard_index(texts, items)
    window_sizes = np.minimum(items.words.counts, window)[query_texts.owners]
    lengths, query_positions = np.zeros((2, len(suffix_array)), np.int64)
    doc_item_pairs = [
        pa.table(
            {"doc": pc.list_parent_indices(item_ids), "item_id": item_ids.flatten()}
        )
    ]
    for matches in search_suffixes(corpus.symbols, suffix_array, query_texts.symbols):
        qualifying_matches = _filter_matches(
            matches, window_sizes[matches.queries] <= matches.length
        )
        ranks, first_indices = _get_matched_ranks(qualifying_matches)
        lengths[suffix_array[ranks]], query_positions[suffix_array[ranks]] = (
            matches.length,
            qualifying_matches.queries[first_indices],
        )

        window_matches = _filter_matches(
            matches, window_sizes[matches.queries] == matches.length
        )
        if len(window_matches.queries):
            ranks, first_indices = _get_matched_ranks(window_matches)
            window_docs = pd.DataFrame(
                {
                    "window": window_matches.low[first_indices],
                    "doc": corpus.owners[suffix_array[ranks]],
                }
            )
            window_items = pd.DataFrame(
                {
                    "window": window_matches.low,
                    "item": query_texts.owners[window_matches.queries],
                }
            )
            new_pairs = (
                window_docs.drop_duplicates()
                .merge(window_items.drop_duplicates())[["doc", "item"]]
                .drop_duplicates()
            )
            doc_item_pairs.append(
                pa.table(
                    {
                        "doc": new_pairs["doc"].values,
                        "item_id": items.ids.take(new_pairs["item"].values),
                    }
                )
            )

    doc_starts = np.flatnonzero(corpus.offsets == 0)
    is_hit = coverage_mask(lengths)
    is_hit[
        doc_starts[pc.list_parent_indices(hit_words)] + np.asarray(hit_words.flatten())
    ] = True
    distinct_pairs = (
        pa.concat_tables(doc_item_pairs)
        .drop_null()
        .group_by(["doc", "item_id"], use_threads=False)
        .aggregate([])
    )
    sorted_pairs = distinct_pairs.sort_by(
        [("doc", "ascending"), ("item_id", "ascending")]
    )

    match_starts = np.flatnonzero(lengths)
    longest_matches = longest.to_pylist()
    for doc, position in (
        pd.Series(lengths[match_starts], match_starts)
        .groupby(corpus.owners[match_starts])
        .idxmax()
        .items()
    ):
        if (
            longest_matches[doc] is None
            or lengths[position] > longest_matches[doc]["words"]
        ):
            longest_matches[doc] = {
                "words": lengths[position],
                "start": corpus.offsets[position],
                "item_id": items.ids[
                    query_texts.owners[query_positions[position]]
                ].as_py(),
                "item_start": query_texts.offsets[query_positions[position]],
            }
    return {
        "n_words": np.bincount(corpus.owners) - 1,
        "hit_words": to_list_array(
            corpus.offsets[is_hit],
            np.bincount(corpus.owners[is_hit], minlength=len(texts)),
        ),
        "item_ids": to_list_array(
            sorted_pairs["item_id"].combine_chunks(),
            np.bincount(sorted_pairs["doc"], minlength=len(texts)),
        ),
        "longest_match": longest_matches,
    }


def _filter_matches(matches: Matches, mask: np.ndarray) -> Matches:
    return Matches(
        matches.length, matches.queries[mask], matches.low[mask], matches.high[mask]
    )


def _get_matched_ranks(matches: Matches) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ranks of the matched suffixes and the index of the first query matching each."""
    range_starts, first_indices = np.unique(matches.low, return_index=True)
    range_sizes = matches.high[first_indices] - range_starts
    return concat_ranges(range_starts, range_sizes), np.repeat(
        first_indices, range_sizes
    )
