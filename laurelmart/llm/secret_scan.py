"""Secret detection in documents using fixed patterns and a conditional random field (CRF).

A token is an alphanumeric run or a single other non-whitespace character. The CRF assigns each token
a BIO tag (begin, inside or outside a secret). Its features are the shapes of the token and its
neighbours, the surrounding words, the file extension and the file's proportion of code syntax.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelmart.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf, viterbi
from laurelmart.llm.frames import with_arrow_columns
from laurelmart.llm.secret_patterns import SPANS, TAGGED, Span, pattern_spans
from laurelmart.llm.texts import (
    lengths_to_offsets,
    texts_to_bytes,
    iter_group_indices,
    hash_texts,
    lengths_to_segment_ids,
    segment_sums,
    bytes_to_texts,
)

# Context window offsets. Texts are separated by enough padding that a window never reaches another text.
NEIGHBOUR_OFFSETS = (-4, -3, -2, -1, 0, 1, 2)
PADDING_TOKENS = 4

MIN_WORD_COUNT = 5
LENGTH_BIN_EDGES = (2, 3, 5, 7, 9, 12, 16, 20, 28, 36)
NUM_MARK_SHAPES = 128
NUM_SHAPES = NUM_MARK_SHAPES + 16 * 3 * (len(LENGTH_BIN_EDGES) + 1)
NUM_EXTENSION_BUCKETS = 256
CHUNK_BYTES = 2**18

SPACE, MARK, LOWER, UPPER, DIGIT = range(5)
_BYTE_CLASSES = np.full(256, MARK, np.uint8)
_BYTE_CLASSES[list(b" \t\n\v\f\r")], _BYTE_CLASSES[ord("0") : ord("9") + 1] = (
    SPACE,
    DIGIT,
)
(
    _BYTE_CLASSES[ord("A") : ord("Z") + 1],
    _BYTE_CLASSES[ord("a") : ord("z") + 1],
    _BYTE_CLASSES[128:],
) = (UPPER, LOWER, LOWER)
_IS_HEX = np.isin(np.arange(256), list(b"0123456789abcdefABCDEF"))
_IS_SYNTAX = np.isin(np.arange(NUM_SHAPES), list(b'=:;{}[]_"/'))


@dataclass(frozen=True)
class SecretTagger:
    """A trained CRF and the lexicon of lower-case words it has weights for."""

    crf: Crf
    lexicon: pa.Array


class _Tokens(NamedTuple):
    """A tokenized batch of texts, with ``PADDING_TOKENS`` tokens of id -1 after each text.

    ``starts`` and ``ends`` are code point offsets within the text. A gap is 0 if the token directly
    follows the previous one, 2 if it begins a line, and 1 otherwise.
    """

    vocabulary: pa.Array
    owners: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    gaps: np.ndarray


def fit_secret_tagger(
    labelled_df: DataFrame, max_bytes: int = 8 * 2**20
) -> SecretTagger:
    """Train a tagger on rows of ``text``, ``path`` and secret ``spans``, such as those from ``generate_secret_examples``.

    The CRF is fitted in a single process, so input totalling more than ``max_bytes`` is rejected.
    """
    total_bytes = (
        labelled_df.agg(
            F.sum(F.zeroifnull(F.octet_length("text")) + PADDING_TOKENS)
        ).first()[0]
        or 0
    )
    if not 0 < total_bytes <= max_bytes:
        raise ValueError(
            f"the labelled texts must have 1 to {max_bytes} bytes, not {total_bytes}"
        )
    table = (
        labelled_df.select("text", "path", "spans")
        .toArrow()
        .sort_by([("text", "ascending"), ("path", "ascending")])
    )
    tokens = _tokenize(table["text"].combine_chunks())
    tags = np.full(len(tokens.ids), OUTSIDE)
    for (_, indices), spans in zip(
        iter_group_indices(tokens.owners), table["spans"].to_pylist()
    ):
        for span in spans or ():
            overlapping = indices[
                (tokens.ends[indices] > span["start"])
                & (tokens.starts[indices] < span["end"])
            ]
            tags[overlapping], tags[overlapping[:1]] = INSIDE, BEGIN

    word_counts = pc.value_counts(
        pc.ascii_lower(tokens.vocabulary).take(tokens.ids[tokens.ids >= 0])
    )
    lexicon = word_counts.field("values").filter(
        pc.greater_equal(word_counts.field("counts"), MIN_WORD_COUNT)
    )
    features, num_features = _extract_features(
        tokens, table["path"].combine_chunks(), lexicon
    )
    return SecretTagger(fit_crf(features, tags, num_features), lexicon)


def with_secrets(
    docs: DataFrame, tagger: SecretTagger, path: Column | str | None = None
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` (in code points) of each secret in the full text.

    All fixed-pattern matches are included. A span of kind ``tagged`` is added wherever the CRF
    detects a secret that they do not fully cover. Spans are sorted by start, then by kind in pattern
    order. ``path`` is the optional file name column. Null text has no secrets, and each row is
    scanned independently.
    """

    def scan_batch(texts: pa.Array, paths: pa.Array) -> dict[str, list]:
        tokens = _tokenize(texts)
        spans = pattern_spans(texts)
        emissions = tagger.crf.emissions(
            _extract_features(tokens, paths, tagger.lexicon)[0]
        )
        emissions[BEGIN:, tokens.ids < 0] = -np.inf
        tags = viterbi(emissions, tagger.crf.transitions)
        first_tokens = np.flatnonzero(
            (tags == BEGIN) | (tags == INSIDE) & (np.roll(tags, 1) == OUTSIDE)
        )
        last_tokens = np.flatnonzero((tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE))
        for row, indices in iter_group_indices(tokens.owners[first_tokens]):
            covered = {
                position
                for _, start, end in spans[row]
                for position in range(start, end)
            }
            tagged = zip(
                tokens.starts[first_tokens[indices]], tokens.ends[last_tokens[indices]]
            )
            spans[row] += [
                Span(TAGGED, start, end)
                for start, end in tagged
                if not covered.issuperset(range(start, end))
            ]
        return {
            "secrets": [
                sorted(row_spans, key=attrgetter("start")) for row_spans in spans
            ]
        }

    paths = F.lit(None).cast("string") if path is None else path
    return with_arrow_columns(
        docs, scan_batch, f"secrets {SPANS}", "text", paths, chunk_bytes=CHUNK_BYTES
    )


def _tokenize(texts: pa.Array) -> _Tokens:
    data, offsets = texts_to_bytes(texts)
    prev_bytes = np.append(np.uint8(ord("\n")), data)
    prev_bytes[offsets] = ord("\n")
    classes = _BYTE_CLASSES[data]
    prev_classes = _BYTE_CLASSES[prev_bytes[:-1]]
    byte_starts = np.flatnonzero(
        (classes == MARK) | (classes > MARK) & (prev_classes <= MARK)
    )
    non_space = classes != SPACE
    encoded = bytes_to_texts(
        data[non_space],
        lengths_to_offsets(non_space)[np.append(byte_starts, len(data))],
    ).dictionary_encode()
    ids = np.asarray(encoded.indices)

    token_offsets = np.searchsorted(byte_starts, offsets)
    code_points = lengths_to_offsets(data & 0xC0 != 0x80)
    counts = np.diff(token_offsets)
    starts = code_points[byte_starts] - np.repeat(code_points[offsets[:-1]], counts)
    ends = starts + np.asarray(pc.utf8_length(encoded.dictionary))[ids]
    gaps = (prev_classes[byte_starts] == SPACE) * 1 + (
        prev_bytes[byte_starts] == ord("\n")
    )

    pad_indices = np.repeat(token_offsets[1:], PADDING_TOKENS)
    padded = (
        np.insert(values, pad_indices, pad_value)
        for values, pad_value in ((ids, -1), (starts, 0), (ends, 0), (gaps, 2))
    )
    return _Tokens(
        encoded.dictionary, lengths_to_segment_ids(counts + PADDING_TOKENS), *padded
    )


def _compute_token_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Return shape ids: the byte value for punctuation; character classes, alternation rate and length for words."""
    data, offsets = texts_to_bytes(vocabulary)
    classes = _BYTE_CLASSES[data]
    lengths = np.diff(offsets)
    class_masks = (classes == LOWER, classes == UPPER, classes == DIGIT, ~_IS_HEX[data])
    class_bits = sum(
        (segment_sums(mask, offsets) > 0) << bit for bit, mask in enumerate(class_masks)
    )
    cum_changes = lengths_to_offsets(classes[1:] != classes[:-1])
    alternation = np.digitize(
        (cum_changes[offsets[1:] - 1] - cum_changes[offsets[:-1]] - 1) / lengths,
        (0.01, 0.36),
    )
    word_shapes = (
        NUM_MARK_SHAPES
        + (np.digitize(lengths, LENGTH_BIN_EDGES) * 3 + alternation) * 16
        + class_bits
    )
    return np.where(classes[offsets[:-1]] == MARK, data[offsets[:-1]], word_shapes)


def _extract_features(
    tokens: _Tokens, paths: pa.Array, lexicon: pa.Array
) -> tuple[list[np.ndarray], int]:
    """Return the per-token feature indices for each feature template, and the total number of features."""
    shapes = np.append(_compute_token_shapes(tokens.vocabulary), ord("\n"))[tokens.ids]
    lexicon_indices = np.asarray(
        pc.index_in(pc.ascii_lower(tokens.vocabulary), lexicon).fill_null(-1)
    )
    word_ids = np.append(lexicon_indices + 2, 0)[tokens.ids]
    syntax_bins = np.digitize(
        np.bincount(tokens.owners, _IS_SYNTAX[shapes]) / np.bincount(tokens.owners),
        (0.03, 0.15),
    )
    extensions = pc.replace_substring_regex(
        pc.ascii_lower(paths.fill_null("")), r"(?s)^.*[./]", ""
    )
    adjacency = (tokens.gaps == 0) * 2 + (np.roll(tokens.gaps, -1) == 0)
    shapes_without_length = np.append(
        np.full(NUM_MARK_SHAPES, 48), np.arange(NUM_SHAPES - NUM_MARK_SHAPES) % 48
    )[shapes]

    templates = [
        *(
            (np.roll(word_ids, -offset), len(lexicon) + 2)
            for offset in NEIGHBOUR_OFFSETS
        ),
        *((np.roll(shapes, -offset), NUM_SHAPES) for offset in (-2, -1, 0, 1, 2)),
        (shapes * 4 + adjacency, NUM_SHAPES * 4),
        (shapes_without_length * 3 + tokens.gaps, 49 * 3),
        (syntax_bins[tokens.owners], 3),
        (
            (hash_texts(extensions) % NUM_EXTENSION_BUCKETS).astype(np.intp)[
                tokens.owners
            ],
            NUM_EXTENSION_BUCKETS,
        ),
    ]
    offsets = lengths_to_offsets([size for _, size in templates])
    return [
        np.add(values, start, out=values)
        for (values, _), start in zip(templates, offsets)
    ], int(offsets[-1])
