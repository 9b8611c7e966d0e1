"""Heuristic labelling functions for text quality, with accuracies estimated without ground truth.

Each function votes 1 for good, -1 for bad, or 0 to abstain. The label model assumes that they are
conditionally independent given the true label, each with its own accuracy (Dawid and Skene, 1979;
Ratner et al., "Data Programming", 2016). Accuracies are inferred from agreement on overlapping votes.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelmart.llm.descent import sigmoid
from laurelmart.llm.frames import with_arrow_columns
from laurelmart.llm.texts import matching, split_words, segment_sums

GOOD, BAD = 1, -1

# Maps each labelling function to its vote and the SQL condition on ``with_signals`` columns that triggers it.
LABELLING_FUNCTIONS = {
    "decorated": (BAD, "with_symbols > 0.2"),
    "garbled": (BAD, "plain < 0.6 AND n_words >= 4"),
    "shouting": (BAD, "in_capitals > 0.4"),
    "stuttering": (BAD, "echoes > 0.3 AND n_words >= 4"),
    "looping": (BAD, "fresh_pairs < 0.4 AND n_words > 0"),
    "dominated": (BAD, "top_word > 0.3 AND n_words >= 15"),
    "plain_and_varied": (GOOD, "plain > 0.85 AND fresh_pairs > 0.7 AND echoes < 0.1"),
    "function_words": (GOOD, "function_words BETWEEN 0.12 AND 0.6 AND echoes < 0.2"),
    "sentences": (
        GOOD,
        "sentence_breaks BETWEEN 0.03 AND 0.4 AND top_word < 0.25 AND fresh_pairs > 0.5",
    ),
}

# The most frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for was on with as
    der die und den von zu das mit sich des auf für ist nicht
    de la le et les en un du une que est pour dans
    el y los las se del por con no una su para
""".split()

# Accuracy prior for each labelling function, as pseudo-counts: 7 correct votes out of 10.
PRIOR_RIGHT, PRIOR_VOTES = 7, 10
MAX_ITERATIONS = 2_000

# RE2 patterns for word categories. "plain" allows only ordinary punctuation.
_WORD_PATTERNS = {
    "with_symbols": r"[#*$%&|<>^~]|[!?]{2}",
    "plain": r"""^\pP?[\pL\pM\pN]+(\pP{1,2}[\pL\pM\pN]+)*\pP?[\p{Pe}\p{Pf}"'.,]?$""",
    "in_capitals": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
}
_RATIO_COLUMNS = (
    *_WORD_PATTERNS,
    "function_words",
    "sentence_breaks",
    "echoes",
    "fresh_pairs",
    "top_word",
)

LabellingFunctions = Mapping[str, tuple[int, str]]


def with_signals(docs: DataFrame) -> DataFrame:
    """Add ``n_words`` and the word ratios used by the labelling functions. All are 0 for a text with no words.

    ``echoes`` measures consecutive repeated words, ``fresh_pairs`` distinct bigrams, and
    ``top_word`` occurrences of the most frequent word.
    """
    schema = ", ".join(
        ["n_words bigint", *(f"{name} double" for name in _RATIO_COLUMNS)]
    )
    return with_arrow_columns(docs, _compute_signals, schema, "text")


def votes(labellers: LabellingFunctions) -> Column:
    """Build an array column with one vote per labelling function. Requires the ``with_signals`` columns."""
    return F.array(
        *(
            F.when(F.expr(condition), vote).otherwise(0)
            for vote, condition in labellers.values()
        )
    )


def compute_posteriors(vote_matrix: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the posterior probability of ``GOOD`` for each row of votes, or 0.5 if all functions abstain."""
    return sigmoid(vote_matrix @ np.log(accuracies / (1 - accuracies)))


def estimate_accuracies(
    vote_matrix: np.ndarray, counts: np.ndarray, tolerance: float = 1e-8
) -> np.ndarray:
    """Estimate accuracies by expectation-maximisation over distinct vote rows, weighted by document ``counts``."""
    accuracies = np.full(vote_matrix.shape[1], PRIOR_RIGHT / PRIOR_VOTES)
    for _ in range(MAX_ITERATIONS):
        p_good = compute_posteriors(vote_matrix, accuracies)[:, None]
        n_correct = counts @ (
            (vote_matrix == GOOD) * p_good + (vote_matrix == BAD) * (1 - p_good)
        )
        previous = accuracies
        accuracies = (n_correct + PRIOR_RIGHT) / (
            counts @ (vote_matrix != 0) + PRIOR_VOTES
        )
        if np.abs(accuracies - previous).max() < tolerance:
            break
    return accuracies


def _compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    vocabulary = words.vocabulary
    word_ids = words.ids
    doc_indices = words.owners
    prev_ids = np.roll(word_ids, 1)
    has_prev = np.diff(doc_indices, prepend=-1) == 0
    ends_sentence = matching(vocabulary, r"[^.!?][.!?]$")
    starts_sentence = matching(vocabulary, r"^\p{Lu}\p{Ll}")

    doc_word_keys, inverse, counts = np.unique(
        doc_indices << 32 | word_ids, return_inverse=True, return_counts=True
    )
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, doc_word_keys >> 32, counts)
    bigram_keys = np.sort(inverse << 32 | np.where(has_prev, prev_ids + 1, 0))
    totals = {
        name: words.total(matching(vocabulary, pattern))
        for name, pattern in _WORD_PATTERNS.items()
    } | {
        "function_words": words.total(
            pc.is_in(pc.ascii_lower(vocabulary), pa.array(FUNCTION_WORDS))
        ),
        "sentence_breaks": segment_sums(
            has_prev & ends_sentence[prev_ids] & starts_sentence[word_ids], words.bounds
        ),
        "echoes": segment_sums(has_prev & (word_ids == prev_ids), words.bounds),
        "fresh_pairs": segment_sums(
            np.diff(bigram_keys, prepend=-1) != 0, words.bounds
        ),
        "top_word": top_word_counts,
    }
    return {"n_words": words.counts} | {
        name: total / np.maximum(words.counts, 1) for name, total in totals.items()
    }
