"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, after an escape from each longer one. Escapes use method C, with
exclusion of bytes that a longer context would have predicted. Counts are not updated during
encoding, so a text's code length is exact and independent of every other text.

An n-gram is a context plus the next byte, packed into an integer below a leading sentinel 1 bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laurelmart.llm.frames import CHUNK_BYTES, with_arrow_columns
from laurelmart.llm.texts import (
    texts_to_bytes,
    iter_chunk_slices,
    matching,
    factorize,
    find_sorted_indices,
    segment_sums,
    take_or_zero,
)
from laurelmart.operators.joins import lookup_join
from laurelmart.scratch import stage

UNDETERMINED = "und"
MAX_ORDER = 6


@dataclass(frozen=True)
class ContextTree:
    """PPM model for one language: sorted ``grams``, their ``counts``, and sorted ``contexts``.

    For each context, ``total`` is its count and ``variety`` is the number of distinct next bytes.
    ``shadow`` is the count of those bytes in the next shorter context, which is excluded after an escape.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    variety: np.ndarray
    shadow: np.ndarray

    @classmethod
    def of(
        cls, ngrams: np.ndarray, orders: np.ndarray, counts: np.ndarray
    ) -> ContextTree:
        """Build a tree from sorted ``ngrams``, where ``orders`` gives each context length in bytes."""
        contexts, context_indices = np.unique(ngrams >> 8, return_inverse=True)
        backoff_counts = take_or_zero(
            counts, find_sorted_indices(ngrams, _truncate_ngrams(ngrams, orders - 1))
        )
        context_stats = (
            np.bincount(context_indices, weights)
            for weights in (counts, None, backoff_counts)
        )
        return cls(ngrams, counts, contexts, *context_stats)

    def code_lengths(self, full_ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding ``order`` bytes."""
        bits = np.zeros(len(full_ngrams))
        pending = np.arange(len(full_ngrams))
        excluded_count = excluded_bytes = np.zeros(len(pending))
        for context_length in range(order, -1, -1):
            ngrams = _truncate_ngrams(full_ngrams[pending], context_length)
            context_indices = find_sorted_indices(self.contexts, ngrams >> 8)
            n_distinct = take_or_zero(self.variety, context_indices)
            escape_counts = n_distinct - excluded_bytes
            totals = (
                take_or_zero(self.total, context_indices)
                - excluded_count
                + escape_counts
            )
            counts = take_or_zero(self.counts, find_sorted_indices(self.grams, ngrams))
            bits[pending] += np.log2(
                np.maximum(totals, 1)
                / np.where(counts > 0, counts, np.maximum(escape_counts, 1))
            )
            escaped = counts == 0
            pending = pending[escaped]
            excluded_bytes = n_distinct[escaped]
            excluded_count = take_or_zero(self.shadow, context_indices[escaped])
        bits[pending] += np.log2(256 - excluded_bytes)
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """Context trees with up to ``order`` bytes of context, keyed by language in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) under each language (columns)."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        unique_ngrams, inverse = factorize(ngrams)
        sort_indices = np.argsort(unique_ngrams)
        lengths = np.zeros((len(texts), len(self.trees)))
        bits = np.zeros(len(unique_ngrams))
        for lang_index, tree in enumerate(self.trees.values()):
            bits[sort_indices] = tree.code_lengths(
                unique_ngrams[sort_indices], self.order
            )
            lengths[:, lang_index] = segment_sums(bits[inverse], offsets)
        return lengths


def fit_language_models(
    labelled_docs: DataFrame, order: int = 4, max_grams: int = 2_000_000
) -> LanguageModels:
    """Fit models by counting n-grams in the full text of every row with a ``lang``. Rows are not deduplicated.

    The model is sent to every task, so it is capped at ``max_grams`` n-grams, split evenly across
    languages. Larger trees have their rarest branches pruned, and those bytes back off to shorter contexts.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in iter_chunk_slices(texts, 2 * CHUNK_BYTES):
                    ngrams, counts = np.unique(
                        _extract_ngrams(texts[chunk], order)[0], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    texts = labelled_docs.select("lang", "text").toDF("lang", "text").dropna()
    total_count = F.sum("count").alias("count")
    ngram_counts = stage(
        texts.mapInArrow(count_ngrams, "lang string, gram bigint, count bigint")
        .groupBy("lang", "gram")
        .agg(total_count)
        .withColumn("length", F.explode(F.sequence(F.lit(0), F.lit(order))))
        .withColumn(
            "gram",
            F.expr("gram % shiftleft(256L, 8 * length) + shiftleft(256L, 8 * length)"),
        )
        .groupBy("lang", "gram", "length")
        .agg(total_count)
    )
    table = _prune_ngrams(ngram_counts, max_grams).toArrow().sort_by("gram")
    trees = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        rows = table.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree.of(
            *(
                rows[name].to_numpy().astype(np.int64)
                for name in ("gram", "length", "count")
            )
        )
    return LanguageModels(order, trees)


def with_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, the language that encodes the text in the fewest ``bits``, and its ``score``.

    The score is that language's posterior probability under a uniform prior. Ties are broken
    alphabetically. Null texts and texts without letters get ``und`` with score 0 and null bits,
    as do all texts if ``models`` contains no languages.
    """
    languages = np.array([*models.trees, UNDETERMINED], object)

    def predict(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        lengths = (
            models.code_lengths(texts) if models.trees else np.zeros((len(texts), 1))
        )
        is_classifiable = matching(texts, r"\pL") & bool(models.trees)
        min_bits = lengths.min(axis=1)
        return {
            "lang_pred": languages[
                np.where(is_classifiable, lengths.argmin(axis=1), -1)
            ],
            "score": is_classifiable / np.exp2(min_bits[:, None] - lengths).sum(axis=1),
            "bits": pa.array(min_bits, mask=~is_classifiable),
        }

    return with_arrow_columns(
        docs, predict, "lang_pred string, score double, bits double", "text"
    )


def _prune_ngrams(ngram_counts: DataFrame, max_grams: int) -> DataFrame:
    """Keep each language's most frequent n-grams, in whole frequency bands, within its share of ``max_grams``.

    An n-gram is never more frequent than its suffix, so the result is still a valid tree.
    """
    quota = max_grams // max(ngram_counts.select("lang").distinct().count(), 1)
    banded = ngram_counts.withColumn("band", F.floor(4 * F.log2("count")))
    running_total = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("band"))
    )
    bands = (
        banded.groupBy("lang", "band")
        .count()
        .withColumn("so_far", running_total)
        .filter(F.col("so_far") <= quota)
    )
    return lookup_join(
        banded, stage(bands.select("lang", "band")), ["lang", "band"], "left_semi"
    ).drop("band")


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte with ``order`` bytes of context, and the text offsets. Texts are left-padded with newlines."""
    data, offsets = texts_to_bytes(texts)
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    ngrams = (
        np.ndarray(len(data), ">i8", padded, offset=1 if len(data) else 0, strides=1)
        & (256 << 8 * order) - 1
    )
    for n_bytes in range(1, order + 1):
        indices = offsets[:-1][np.diff(offsets) >= n_bytes] + n_bytes - 1
        ngrams[indices] = (
            ngrams[indices] % 256**n_bytes
            + int.from_bytes(b"\n" * (order + 1 - n_bytes)) * 256**n_bytes
        )
    return ngrams, offsets


def _truncate_ngrams(ngrams: np.ndarray, order: np.ndarray | int) -> np.ndarray:
    """Truncate each n-gram's context to its last ``order`` bytes."""
    sentinel_bit = np.int64(1) << 8 * (order + 1)
    return ngrams & sentinel_bit - 1 | sentinel_bit
