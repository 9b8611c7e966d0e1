"""Text utilities for use within a Spark task: chunking, tokenization, and offset and segment operations."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Matches the seed of Spark's xxhash64, so hashes computed in Python equal those computed in SQL.
HASH_SEED = 42


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` has ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_segment_ids(self.counts)

    def total(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, one number or flag per vocabulary entry, over the words of each text."""
        return segment_sums(np.asarray(vocab_values)[self.ids], self.bounds)


def iter_chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Slice ``texts`` into evenly sized chunks of whole texts. A chunk may exceed ``max_bytes`` by less than its last text."""
    offsets = lengths_to_offsets(np.asarray(pc.binary_length(texts).fill_null(0)) + 1)
    num_chunks = -(-offsets[-1] // max_bytes)
    boundaries = np.unique(
        np.searchsorted(offsets, np.linspace(0, offsets[-1], num_chunks + 1))
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from the bytes of ``data`` between consecutive ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a Python string. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary())
    )


def matching(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the texts containing a match for the RE2 ``pattern``. Runs in linear time."""
    return np.asarray(pc.match_substring_regex(texts, pattern).fill_null(False))


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace (space and U+0009 to U+000D). Nulls have no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    non_empty = pc.greater(pc.binary_length(tokens.values), 0)
    encoded = tokens.values.filter(non_empty).dictionary_encode()
    return Words(
        np.asarray(encoded.indices),
        encoded.dictionary,
        lengths_to_offsets(np.asarray(non_empty))[tokens.offsets],
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each text."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(HASH_SEED)), np.uint64, len(texts)
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``values`` in order of appearance, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return np.asarray(encoded.dictionary), np.asarray(encoded.indices)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these ``lengths``, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the ``lengths`` of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``offsets``, which must run from 0 to ``len(values)``."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def coverage_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any span, given the length of the span starting at each position."""
    positions = np.arange(len(lengths))
    return np.maximum.accumulate(positions + lengths) > positions


def find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def take_or_zero(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values`` at the ``indices`` from ``find_sorted_indices``, with 0 for missing entries."""
    return (
        np.where(indices >= 0, values[indices], 0)
        if len(values)
        else np.zeros(len(indices), values.dtype)
    )


def iter_group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer key, in ascending order, with the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    boundaries = (
        [
            0,
            *(np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]) + 1).tolist(),
            len(keys),
        ]
        if len(keys)
        else []
    )
    return (
        (int(sorted_keys[start]), order[start:end])
        for start, end in zip(boundaries, boundaries[1:])
    )


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into an Arrow list array with the given list ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
