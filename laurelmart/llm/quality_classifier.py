"""A weakly supervised quality classifier that needs no labelled documents.

Heuristic labelling functions vote on every document, and expectation-maximisation over the votes
estimates each function's accuracy. The resulting posteriors are the soft labels for a logistic
regression on hashed features, which can also score documents on which every function abstains.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelmart.llm.descent import sigmoid, minimise_with_adam
from laurelmart.llm.frames import bounded_sample, with_arrow_columns
from laurelmart.llm.labellers import (
    LABELLING_FUNCTIONS,
    LabellingFunctions,
    estimate_accuracies,
    compute_posteriors,
    votes,
    with_signals,
)
from laurelmart.llm.texts import (
    lengths_to_offsets,
    texts_to_bytes,
    hash_texts,
    to_list_array,
    split_words,
    segment_sums,
)

FEATURE_BITS = 18
L2_PENALTY = 0.05

# Each labelling function casts one fixed vote or abstains, so this limit allows at most 65,536 vote patterns.
MAX_LABELLING_FUNCTIONS = 16

# Byte classes for word shapes: uppercase, lowercase or non-ASCII, and digit. Other bytes map to themselves.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("a") : ord("z") + 1], _BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord(
    "a"
), ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1], _BYTE_CLASSES[128:] = ord("0"), ord("a")

# Fibonacci hashing multiplier: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityModel:
    """Estimated labelling function accuracies and regression weights (one per hashed feature, then the bias)."""

    accuracies: dict[str, float]
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labelling_functions: LabellingFunctions = LABELLING_FUNCTIONS,
    sample_docs: int = 6_000,
) -> QualityModel:
    """Estimate the accuracies on all ``docs``, and fit the scorer on at most ``sample_docs`` distinct texts.

    If every labelling function abstains on the whole sample, every text with words scores 0.5.
    """
    if not 0 < len(labelling_functions) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"there must be 1 to {MAX_LABELLING_FUNCTIONS} labellers")
    texts = docs.select("text")
    votes_col = votes(labelling_functions).alias("votes")
    pattern_counts = sorted(
        with_signals(texts).select(votes_col).groupBy("votes").count().collect()
    )
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, len(labelling_functions)
    )
    counts = np.array([count for _, count in pattern_counts], float)
    accuracies = estimate_accuracies(patterns, counts)

    sample = with_signals(bounded_sample(texts, sample_docs, int(counts.sum())))
    labelled = sample.select(
        "text", votes_col, F.xxhash64("text").alias("digest")
    ).filter("exists(votes, vote -> vote != 0)")
    features = with_arrow_columns(
        labelled, _extract_feature_lists, "slots array<int>, sizes array<float>", "text"
    )
    examples = features.drop("text").toArrow().sort_by("digest")
    labels = compute_posteriors(
        pc.list_flatten(examples["votes"])
        .to_numpy()
        .reshape(-1, len(labelling_functions)),
        accuracies,
    )
    return QualityModel(
        dict(zip(labelling_functions, accuracies.tolist())),
        _fit_scorer(examples, labels),
    )


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score``, the probability that the whole text is high quality, and a ``kept`` flag.

    ``kept`` is true if the score is at least ``threshold``. Null texts and texts without words
    score 0. Duplicate rows get the same score.
    """
    weights = model.weights

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        indices, values, counts = _extract_features(texts)
        margins = (
            segment_sums(weights[indices] * values, lengths_to_offsets(counts))
            + weights[-1]
        )
        return {"quality_score": np.where(counts > 0, sigmoid(margins), 0)}

    scored = with_arrow_columns(docs, score_batch, "quality_score double", "text")
    return scored.withColumn("kept", F.col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose quality score is at least ``threshold``, with their original columns."""
    return (
        with_quality(docs.select(F.struct("*").alias("row"), "text"), model, threshold)
        .filter("kept")
        .select("row.*")
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened sparse feature indices and values, and the number of features per text.

    Each word contributes three features: its lowercased form, its shape (the classes of its first two
    and last two bytes), and the log2-bucketed distance to its previous occurrence. A feature's value
    is ``sqrt(feature count / word count)``.
    """
    words = split_words(texts)
    data, offsets = texts_to_bytes(words.vocabulary)
    first, last = offsets[:-1], offsets[1:] - 1
    shape_positions = (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    )
    shapes = sum(
        _BYTE_CLASSES[data[positions]] << 8 * (i + 1)
        for i, positions in enumerate(shape_positions)
    )

    word_rows = words.owners
    occurrences = np.sort(words.ids.astype(np.int64) << 32 | np.arange(len(word_rows)))
    positions = occurrences & 2**32 - 1
    gaps = np.diff(occurrences, prepend=-(2**32))
    is_repeat = gaps <= positions - words.bounds[word_rows[positions]]
    recency = np.zeros(len(word_rows), np.uint64)
    recency[positions[is_repeat]] = np.frexp(gaps[is_repeat])[1]

    feature_groups = (
        hash_texts(pc.ascii_lower(words.vocabulary))[words.ids],
        shapes[words.ids],
        recency,
    )
    hashed_groups = (
        group * _HASH_MULTIPLIER >> 64 - FEATURE_BITS for group in feature_groups
    )
    keys = np.concatenate(
        [
            word_rows << FEATURE_BITS | indices.view(np.int64)
            for indices in hashed_groups
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    rows = keys >> FEATURE_BITS
    return (
        keys % 2**FEATURE_BITS,
        np.sqrt(counts / words.counts[rows]),
        np.bincount(rows, minlength=len(texts)),
    )


def _extract_feature_lists(texts: pa.Array) -> dict[str, pa.Array]:
    indices, values, counts = _extract_features(texts)
    return {
        "slots": to_list_array(indices, counts),
        "sizes": to_list_array(values.astype(np.float32), counts),
    }


def _fit_scorer(examples: pa.Table, labels: np.ndarray) -> np.ndarray:
    """Minimise the cross-entropy against the soft ``labels``, with an L2 penalty."""
    indices, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("slots", "sizes")
    )
    lengths = pc.list_value_length(examples["slots"]).to_numpy()
    offsets, indices = lengths_to_offsets(lengths), indices.astype(np.intp)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = (
            sigmoid(segment_sums(weights[indices] * values, offsets) + weights[-1])
            - labels
        )
        feature_gradient = np.bincount(
            indices, np.repeat(errors, lengths) * values, 2**FEATURE_BITS
        )
        return np.append(feature_gradient, errors.sum()) + L2_PENALTY * weights

    return minimise_with_adam(
        compute_gradient, np.zeros(2**FEATURE_BITS + 1), steps=80, rate=0.3
    )
