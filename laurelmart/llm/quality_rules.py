"""Quality rules with adaptive thresholds per language and source.

Each document's metrics are aggregated into quantile sketches by language and source. A sketch counts
values in logarithmic buckets (Masson et al., "DDSketch", 2019), so it is a small table, has bounded
relative error, and can be merged by adding counts. The thresholds are interquartile range (IQR) fences
for each group: unlike a fixed percentile cutoff, they remove nothing from a clean source.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurelmart.llm.frames import (
    with_lookup_value,
    unused_column_name,
    with_arrow_columns,
)
from laurelmart.llm.texts import (
    Words,
    texts_to_bytes,
    coverage_mask,
    split_words,
    segment_sums,
)
from laurelmart.operators.joins import lookup_join
from laurelmart.scratch import stage

# Hard limits for every source: minimum word count, and maximum percentage of words in repeated 8-grams.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Ratio between adjacent sketch buckets; quantile estimates are within 1% of the true value.
BUCKET_RATIO = 1.02


class Rule(NamedTuple):
    """A rule on the ratio ``count / per``. ``least_spread`` is the minimum IQR, applied even if all values are equal."""

    count: str
    per: str
    least_spread: float
    has_lower_limit: bool = False


RULES = {
    "word_length": Rule("word_chars", "n_words", 0.4, has_lower_limit=True),
    "symbols": Rule("n_symbols", "n_words", 0.02),
    "capitals": Rule("n_capital_words", "n_words", 0.04),
    "duplicate_lines": Rule("n_dup_lines", "n_lines", 0.12),
    "repeated_words": Rule("n_repeat_words", "n_words", 0.08),
}

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capital_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the rules (all 0 for a null text) and a ``base_failed`` flag.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts characters in ``#*$%&|<>``.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words in an 8-gram that occurs more than once in the text.
    ``base_failed`` marks texts that are too short or too repetitive for any source.
    """
    metrics = with_arrow_columns(
        docs,
        _compute_metrics,
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
        "text",
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    return metrics.withColumn(
        "base_failed",
        (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words),
    )


def build_metric_sketches(metrics: DataFrame) -> DataFrame:
    """Count documents by ``lang``, ``source``, ``measure`` and ``bucket``, skipping texts without words.

    The value 0 maps to a null bucket. Sketches of different corpora can be merged with a union.
    """
    values = {name: _ratio(rule) for name, rule in RULES.items()} | {
        "words": F.col("n_words").cast("double")
    }
    buckets = (
        F.ceil(F.log(BUCKET_RATIO, value)).alias(name) for name, value in values.items()
    )
    bucketed = metrics.filter("n_words > 0").select("lang", "source", *buckets)
    unpivoted = bucketed.unpivot(["lang", "source"], list(values), "measure", "bucket")
    return unpivoted.groupBy("lang", "source", "measure", "bucket").count()


def compute_group_quartiles(sketches: DataFrame, min_docs: int = 50) -> DataFrame:
    """Compute the ``quartiles`` of every metric for each ``lang`` and ``source``.

    A source with fewer than ``min_docs`` texts falls back to its language's merged sketches, and a
    language with too few falls back to the whole corpus. A null language or source is a regular group.
    """
    scopes = F.array(*(_scope_key(depth) for depth in range(3)))
    merged = (
        sketches.withColumn("scope", F.explode(scopes))
        .groupBy("scope", "measure", "bucket")
        .sum("count")
    )
    sketch_window = Window.partitionBy("scope", "measure")
    cumulative = merged.toDF("scope", "measure", "bucket", "count").withColumns(
        {
            "below": F.sum("count").over(sketch_window.orderBy("bucket")),
            "docs": F.sum("count").over(sketch_window),
        }
    )
    bucket_value = F.zeroifnull(2 * F.pow(BUCKET_RATIO, "bucket") / (BUCKET_RATIO + 1))

    def estimate_quartiles(metric: str) -> Column:
        conditions = [
            (F.col("measure") == metric) & (4 * F.col("below") >= n * F.col("docs"))
            for n in (1, 2, 3)
        ]
        return F.array(
            *(F.min(F.when(condition, bucket_value)) for condition in conditions)
        ).alias(metric)

    eligible = cumulative.filter(
        (F.col("docs") >= min_docs) | (F.col("scope.depth") == 0)
    )
    scope_quartiles = stage(
        eligible.groupBy("scope").agg(
            F.struct(*map(estimate_quartiles, [*RULES, "words"])).alias("quartiles")
        )
    )
    groups = stage(
        sketches.select("lang", "source")
        .distinct()
        .withColumn("scope", F.explode(scopes))
    )
    most_specific = F.max_by("quartiles", "scope.depth").alias("quartiles")
    return (
        lookup_join(groups, scope_quartiles, ["scope"])
        .groupBy("lang", "source")
        .agg(most_specific)
    )


def apply_quality_rules(
    metrics: DataFrame, quartiles: DataFrame, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Add ``broken_rules`` and ``kept``, which is true if no rule is violated and ``base_failed`` is false.

    A value violates a rule if it is more than ``iqr_multiplier`` times the IQR beyond the quartiles.
    Ratios vary more in short texts, so below the group's median word count the margin is scaled by
    ``sqrt(median / n_words)``. Groups without quartiles have no violations.
    """
    group_key = F.struct("lang", "source")
    temp_col = unused_column_name(metrics)
    lookup = stage(
        quartiles.select(group_key.alias("key"), F.col("quartiles").alias("value"))
    )
    group_quartiles = F.col(temp_col)
    scaled_multiplier = iqr_multiplier * F.sqrt(
        F.greatest(F.try_divide(group_quartiles["words"][1], "n_words"), F.lit(1.0))
    )

    def check_rule(metric: str, rule: Rule) -> Column:
        q1 = group_quartiles[metric][0]
        q3 = group_quartiles[metric][2]
        value = _ratio(rule)
        margin = scaled_multiplier * F.greatest(q3 - q1, F.lit(rule.least_spread))
        return F.when(
            (value > q3 + margin) | (value < q1 - margin) & rule.has_lower_limit, metric
        )

    violations = F.array_compact(
        F.array(*(check_rule(metric, rule) for metric, rule in RULES.items()))
    )
    evaluated = (
        with_lookup_value(metrics, group_key, lookup, temp_col)
        .withColumn("broken_rules", violations)
        .drop(temp_col)
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )


def evaluate_documents(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_docs: int = 50
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source``, metrics and rule results, with thresholds fitted on all rows.

    The texts are read once. Duplicate rows are counted separately, and each gets its own result.
    """
    metrics = stage(
        with_quality_metrics(docs.select("doc_id", "lang", "source", "text")).drop(
            "text"
        )
    )
    return apply_quality_rules(
        metrics,
        compute_group_quartiles(stage(build_metric_sketches(metrics)), min_docs),
        iqr_multiplier,
    )


def drop_outliers(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_docs: int = 50
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` keeps, with their original columns.

    Metrics are computed twice to avoid shuffling the texts.
    """
    metrics = with_quality_metrics(
        docs.select(F.struct("*").alias("row"), "lang", "source", "text")
    )
    quartiles = compute_group_quartiles(stage(build_metric_sketches(metrics)), min_docs)
    return (
        apply_quality_rules(metrics, quartiles, iqr_multiplier)
        .filter("kept")
        .select("row.*")
    )


def _ratio(rule: Rule) -> Column:
    return F.try_divide(rule.count, rule.per)


def _scope_key(depth: int) -> Column:
    """Build the grouping key for a rollup level: corpus (0), language (1), or language and source (2)."""
    fields = (
        F.when(F.lit(i < depth), F.col(name)).alias(name)
        for i, name in enumerate(("lang", "source"))
    )
    return F.struct(F.lit(depth).alias("depth"), *fields)


def _compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, (data, offsets) = split_words(texts), texts_to_bytes(texts)
    lengths = np.asarray(pc.utf8_length(words.vocabulary))
    is_all_caps = np.asarray(pc.ascii_is_upper(words.vocabulary)) & (lengths > 2)
    lines = pc.split_pattern(texts, "\n")
    has_word = (
        np.asarray(pc.binary_length(pc.ascii_ltrim_whitespace(lines.flatten()))) > 0
    )
    line_ids = np.asarray(lines.flatten().dictionary_encode().indices)[has_word]
    line_rows = np.asarray(pc.list_parent_indices(lines))[has_word]
    n_lines = np.bincount(line_rows, minlength=len(texts))
    return {
        "n_words": words.counts,
        "word_chars": words.total(lengths),
        "n_symbols": segment_sums(_IS_SYMBOL[data], offsets),
        "n_capital_words": words.total(is_all_caps),
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(
            np.unique(line_rows << 32 | line_ids) >> 32, minlength=len(texts)
        ),
        "n_repeat_words": segment_sums(_in_repeated_window(words), words.bounds),
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an 8-gram that occurs more than once in the same text.

    Uses prefix doubling: an n-gram repeats only if both halves do, so each round checks fewer positions.
    """
    positions = np.arange(len(words.ids))
    text_ends = np.repeat(words.bounds[1:], words.counts)
    keys = words.owners << 32 | words.ids
    for width in (1, 2, 4, 8):
        _, key_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        ngram_ids = np.full(len(text_ends), -1)
        ngram_ids[positions] = np.where(counts[key_ids] > 1, key_ids, -1)
        positions = positions[
            (ngram_ids[positions] >= 0)
            & (positions + 2 * width <= text_ends[positions])
        ]
        positions = positions[ngram_ids[positions + width] >= 0]
        keys = ngram_ids[positions] << 32 | ngram_ids[positions + width]
    return coverage_mask(np.where(ngram_ids >= 0, width, 0))
