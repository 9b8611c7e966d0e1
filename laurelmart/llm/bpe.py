"""Vectorized byte-level BPE that applies merges across a corpus shard instead of word by word.

Each task concatenates the distinct words of a shard into one linked list of tokens. An inverted
index tracks the positions of each mergeable token pair. Merges are processed in rank order, each
is applied at all of its positions at once, and only the pairs adjacent to a merged token are
reindexed. Each word is tokenized independently, so no shuffle is needed.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelmart.llm.frames import with_arrow_columns
from laurelmart.llm.texts import (
    Words,
    lengths_to_offsets,
    texts_to_bytes,
    iter_group_indices,
    to_list_array,
    iter_strings,
    segment_sums,
    bytes_to_texts,
)

# Pre-tokenization regex used with the public byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

SHARD_BYTES = 8 * 2**20
PAIR_BATCH_SIZE = 2**18
LIST_BATCH_SIZE = 256
NONE = -1

OUTPUT_TYPES = {"token_ids": "array<int>", "packed_ids": "binary", "decoded": "binary"}


@dataclass(frozen=True)
class Tokenizer:
    """A ranked BPE vocabulary. A token's ID is its rank, and two tokens merge if their concatenation is a token."""

    pattern: str
    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Build a tokenizer from ``ranks``, which must contain all 256 single-byte tokens."""
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        pair_keys, merged_ids = np.array([*merges, (2**63 - 1, NONE)]).T
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(
            pattern, tokens, byte_ids, pair_keys.copy(), merged_ids.astype(np.int32)
        )

    @classmethod
    def from_file(
        cls, name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a file with one base64 token and its rank per line. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as rank_file:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, rank_file)
            }
        return cls.from_ranks(ranks, pattern)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token ID for each pair, or ``NONE`` if the pair cannot be merged."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(self.pairs[indices] == pair_keys, self.merged[indices], NONE)

    def decode(self, lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        chunks = [pa.array([], pa.binary())]
        for batch in (
            lists.slice(start, LIST_BATCH_SIZE)
            for start in range(0, len(lists), LIST_BATCH_SIZE)
        ):
            token_bytes = self.tokens.take(batch.flatten())
            if token_bytes.null_count:
                raise ValueError("a token id is null or not in the vocabulary")
            data, offsets = texts_to_bytes(token_bytes)
            chunks.append(
                bytes_to_texts(
                    data,
                    offsets[lengths_to_offsets(batch.value_lengths().fill_null(0))],
                ).cast(pa.binary())
            )
        return pa.concat_arrays(chunks)


def with_token_ids(
    docs: DataFrame, tokenizer: Tokenizer, outputs: Sequence[str] = ("token_ids",)
) -> DataFrame:
    """Tokenize each document and add the columns named in ``outputs``.

    The available columns are ``token_ids`` (an array), ``packed_ids`` (the same IDs as little-endian
    32-bit integers) and ``decoded`` (the IDs decoded back to bytes). Each match of the split pattern is
    encoded separately, with no special tokens. Null or empty text yields no tokens. Every row is
    encoded, including duplicates.
    """

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        words = _pretokenize(texts, tokenizer.pattern)
        word_tokens = apply_merges(words.vocabulary, tokenizer).take(words.ids)
        doc_tokens = pa.ListArray.from_arrays(
            word_tokens.offsets.take(words.bounds), word_tokens.values
        )
        converters = {
            "token_ids": lambda ids: ids,
            "packed_ids": _pack_token_ids,
            "decoded": tokenizer.decode,
        }
        return {name: converters[name](doc_tokens) for name in outputs}

    schema = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    return with_arrow_columns(docs, encode, schema, "text", chunk_bytes=SHARD_BYTES)


def decoded(token_ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode a column of token ID lists to bytes. Null lists yield empty bytes; out-of-vocabulary IDs raise."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return tokenizer.decode(lists)

    return decode(token_ids)


def apply_merges(words: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    """Return the token IDs for each of the non-empty ``words``. A word in the vocabulary maps to a single token."""
    data, offsets = texts_to_bytes(words)
    whole_word_ids = np.asarray(
        pc.index_in(words.cast(pa.large_binary()), tokenizer.tokens).fill_null(NONE)
    )
    # Append a sentinel slot with no token. The NONE (-1) links at word boundaries point to it.
    tokens = np.append(tokenizer.byte_ids[data], np.int32(NONE))
    tokens[:-1][np.repeat(whole_word_ids != NONE, np.diff(offsets))] = NONE
    tokens[offsets[:-1][whole_word_ids != NONE]] = whole_word_ids[
        whole_word_ids != NONE
    ]
    next_pos, prev_pos = (
        np.arange(step, len(tokens) + step, dtype=np.int32) for step in (1, -1)
    )
    next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = next_pos[NONE] = NONE

    merge_rank_at = np.full(len(tokens), NONE, np.int32)
    positions_by_rank: dict[int, list[np.ndarray]] = {}
    rank_heap: list[int] = []

    def index_pairs_at(positions: np.ndarray) -> None:
        merge_rank_at[positions] = merge_ranks = tokenizer.merge_of(
            tokens[positions], tokens[next_pos[positions]]
        )
        positions = positions[merge_ranks != NONE]
        for rank, group_indices in iter_group_indices(merge_ranks[merge_ranks != NONE]):
            if rank not in positions_by_rank:
                heapq.heappush(rank_heap, rank)
            positions_by_rank.setdefault(rank, []).append(positions[group_indices])

    for batch in np.array_split(
        np.flatnonzero(tokens != NONE).astype(np.int32),
        len(tokens) // PAIR_BATCH_SIZE + 1,
    ):
        index_pairs_at(batch)
    while rank_heap:
        rank = heapq.heappop(rank_heap)
        positions = np.concatenate(positions_by_rank.pop(rank))
        left_pos = _select_non_overlapping(
            np.sort(positions[merge_rank_at[positions] == rank]), next_pos
        )
        if len(left_pos):
            right_pos = next_pos[left_pos]
            tokens[left_pos], tokens[right_pos], merge_rank_at[right_pos] = (
                rank,
                NONE,
                NONE,
            )
            next_pos[left_pos] = next_pos[right_pos]
            prev_pos[next_pos[left_pos]] = left_pos
            predecessors = prev_pos[left_pos]
            index_pairs_at(
                np.concatenate(
                    [
                        left_pos,
                        predecessors[:1],
                        predecessors[1:][predecessors[1:] != left_pos[:-1]],
                    ]
                )
            )
    return to_list_array(
        tokens[tokens != NONE], segment_sums(tokens[:-1] != NONE, offsets)
    )


def _pretokenize(texts: pa.Array, pattern: str) -> Words:
    word_to_id = defaultdict(count().__next__)
    word_ids = array("i")
    word_counts = []
    for words in map(regex.compile(pattern).findall, iter_strings(texts)):
        word_ids.extend(map(word_to_id.__getitem__, words))
        word_counts.append(len(words))
    return Words(
        np.asarray(word_ids),
        pa.array(list(word_to_id), pa.large_string()),
        lengths_to_offsets(word_counts),
    )


def _pack_token_ids(lists: pa.Array) -> pa.Array:
    data = np.asarray(lists.values, "<u4").view(np.uint8)
    byte_offsets = 4 * np.asarray(lists.offsets, np.int64)
    return bytes_to_texts(data, byte_offsets).cast(pa.binary())


def _select_non_overlapping(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Filter sorted ``positions``, keeping every other pair from the left in overlapping runs such as ``aaaa``."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return positions[(indices - run_starts) % 2 == 0]
