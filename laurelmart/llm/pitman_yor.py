"""A hierarchical Pitman-Yor bigram language model (Teh, 2006): distributed training and perplexity scoring.

The model uses the Chinese restaurant representation. Each context word has a restaurant whose customers
are the words that follow it. Every table adds a customer to a shared parent restaurant, whose base
distribution is uniform over the vocabulary plus one unknown token. Gibbs sweeps resample the table
counts at both levels, and burn-in sweeps also resample each level's discount and strength. A token's
probability is the mean of its predictive probabilities over the sweeps after burn-in.

Neither the vocabulary nor the model is ever broadcast or collected. Words are hash-partitioned into
``side`` shards, and the bigram (context, word) belongs to cell (context shard, word shard) of a square
grid. This spreads a frequent word over a whole row and column, and each cell needs only two shards of
per-word totals. Bigram counts are pre-aggregated before the shuffle.

A token is an ASCII-lowercased word or the end-of-text marker; null is treated as an empty text. Tokens
are identified by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.functions.aggregates import total
from laurelmart.functions.literals import collection_literal
from laurelmart.llm.frames import CHUNK_BYTES
from laurelmart.llm.parcels import (
    MESSAGE_SCHEMA,
    Arrays,
    NamedMessages,
    make_message,
    apply_per_slot,
)
from laurelmart.llm.seating import (
    DISCOUNTS,
    Prior,
    dish_log_likelihood,
    restaurant_log_likelihood,
)
from laurelmart.llm.texts import (
    iter_chunk_slices,
    iter_group_indices,
    hash_texts,
    lengths_to_segment_ids,
    find_sorted_indices,
    split_words,
)
from laurelmart.operators.joins import lookup_join
from laurelmart.operators.rows import observe_metrics
from laurelmart.scratch import eager_shuffle_cleanup, stage
from laurelmart.session import configured

# Bytes of text per pre-aggregation block, and per grid cell.
BLOCK_BYTES = 16 * 2**20
CELL_BYTES = 32 * 2**20
MIN_GRID_SIDE = 2

# Number of partial counts a task buffers before merging them.
MAX_PENDING_COUNTS = 2**19

# Key of the end-of-text token, which is also the initial context of the next text.
BOUNDARY = 0

# Additive smoothing constant for the unigram baseline.
SMOOTHING = 0.1

# Log likelihoods are quantized to integer multiples of this, so that their sum is order-independent.
EVIDENCE_UNIT = 1e-3

# Per-document partial sums from each cell: three counts, and two floats shuffled as int64 bit patterns.
_SUM_COLUMNS = ("ends", "n_tokens", "n_known", "base_score", "score")

_EMPTY_ARRAY = np.zeros(0)


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings: the priors of both levels and the numbers of burn-in and sampling sweeps.

    If ``learns_priors`` is set, the priors are resampled after each burn-in sweep and then held fixed.
    """

    contexts: Prior = Prior(discount=0.85, strength=10.0)
    parent: Prior = Prior(discount=0.7, strength=10.0)
    burn_in: int = 4
    samples: int = 4
    seed: int = 0
    learns_priors: bool = True

    def __post_init__(self) -> None:
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError("at least one sweep must be averaged")

    def learns_from(self, sweep: int) -> bool:
        """Return whether the priors are resampled after the given sweep."""
        return self.learns_priors and 0 < sweep <= self.burn_in

    def random(self, purpose: str, sweep: int, slot: int = 0) -> np.random.Generator:
        """Return a random generator that is deterministic across tasks and task retries."""
        return np.random.default_rng(
            [self.seed, int.from_bytes(purpose.encode()), sweep, slot]
        )


class ParentState(NamedTuple):
    """Customer and table counts of the shared parent restaurant after a sweep."""

    customers: int
    tables: int


@dataclass(frozen=True)
class ModelSummary:
    """Lightweight model metadata needed by every task."""

    sampler: SamplerConfig
    side: int
    vocabulary_size: int
    train_tokens: int

    def unseated_share(self, parent: ParentState) -> float:
        """Return the weight that each token, known or unknown, gets from the parent's base distribution."""
        return self.sampler.parent.unseated(parent.tables) / (self.vocabulary_size + 1)


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model, with the parent state of each sampling sweep.

    ``parcels`` holds the staged token and table counts as messages keyed by cell.
    ``slots_of`` maps each heavily skewed cell to the task slots that its scoring is split across.
    """

    summary: ModelSummary
    parents: list[ParentState]
    parcels: DataFrame
    slots_of: dict[int, list[int]]


def fit_pitman_yor(
    docs: DataFrame,
    sampler: SamplerConfig = SamplerConfig(),
    cell_bytes: int = CELL_BYTES,
) -> PitmanYorModel:
    """Fit the model on every token in ``docs``, including duplicate rows.

    The result depends only on the texts and the parameters, not on partitioning or task retries.
    """
    texts = docs.select("text").toDF("text")
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    side = max(math.isqrt(total_bytes // cell_bytes) + 1, MIN_GRID_SIDE)
    is_named = F.col("name").isNotNull()

    with _low_resource_settings(docs.sparkSession):
        word_counts = texts.mapInArrow(partial(_count_words, side=side), MESSAGE_SCHEMA)
        vocabulary, metrics = _stage_messages(
            apply_per_slot(word_counts, side, _merge_words)
        )
        summary = ModelSummary(sampler, side, *metrics)
        shards = _replicate_to_cells(vocabulary, side, "vocabulary")
        pair_counts = texts.mapInArrow(partial(_count_pairs, side=side), MESSAGE_SCHEMA)
        cell_state = stage(
            apply_per_slot(
                pair_counts.union(shards), side**2, partial(_merge_pairs, side=side)
            )
        )
        pairs = cell_state.filter(is_named)
        customer_counts = vocabulary.withColumns(
            {"name": F.lit("customers"), "arrays": F.slice("arrays", 2, 1)}
        )

        model_parts, parents, parent = (
            [shards, pairs],
            [],
            ParentState(0, summary.vocabulary_size),
        )
        n_sweeps = sampler.burn_in + sampler.samples
        for sweep in range(n_sweeps + 1):
            reseat_parent = partial(
                _reseat_parent, summary=summary, sweep=sweep, before=parent
            )
            totals, metrics = _stage_messages(
                apply_per_slot(
                    cell_state.filter(~is_named).union(customer_counts),
                    side,
                    reseat_parent,
                )
            )
            parent = ParentState(*metrics)
            if sampler.learns_from(sweep) and parent.customers:
                summary = replace(
                    summary, sampler=_resample_priors(sampler, totals, parent, sweep)
                )
            if sweep > sampler.burn_in:
                tables = cell_state.filter(is_named).withColumn(
                    "name", F.lit(f"tables {len(parents)}")
                )
                model_parts += [
                    tables,
                    _route_totals_to_cells(totals, side, f"totals {len(parents)}"),
                ]
                parents.append(parent)
            if sweep < n_sweeps:
                reseat_contexts = partial(
                    _reseat_contexts, summary=summary, sweep=sweep, parent=parent
                )
                unnamed_pairs = pairs.withColumn("name", F.lit(None).cast("string"))
                cell_state = stage(
                    apply_per_slot(
                        unnamed_pairs.union(
                            _route_totals_to_cells(totals, side, "totals")
                        ),
                        side**2,
                        reseat_contexts,
                    )
                )
    return PitmanYorModel(
        summary,
        parents,
        reduce(DataFrame.union, model_parts),
        _assign_skewed_cell_slots(pairs, summary),
    )


def score_documents(
    docs: DataFrame, model: PitmanYorModel, passes: int | None = None
) -> DataFrame:
    """Return the ``doc_id`` and language model scores for each row of ``docs``, including duplicates.

    ``n_tokens`` includes the end-of-text token, and ``n_known`` counts the tokens seen in training.
    ``score`` is the text's log10 probability, and ``perplexity`` is ``10 ** (-score / n_tokens)``.
    ``base_score`` is the log10 probability under a smoothed unigram baseline.

    Each token costs from 7 bytes of shuffle on a small grid to 35 on a large one. Rows are therefore scored
    in several ``passes`` (by default up to six for a large grid), each of which frees its shuffle files.
    """
    keyed_docs = docs.select("doc_id", F.xxhash64("doc_id", "text"), "text").toDF(
        "doc_id", "key", "text"
    )
    passes = passes or min(model.summary.side // 8 + 1, 6)
    with _low_resource_settings(docs.sparkSession):
        splits = (
            keyed_docs.filter(F.pmod("key", F.lit(passes)) == pass_index).drop("doc_id")
            for pass_index in range(passes)
        )
        scores = reduce(
            DataFrame.union, [stage(_score_by_key(split, model)) for split in splits]
        )
    scored = lookup_join(stage(keyed_docs.drop("text")), scores, ["key"]).drop("key")
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _score_by_key(texts: DataFrame, model: PitmanYorModel) -> DataFrame:
    side = model.summary.side
    slots_of = model.slots_of
    requests = texts.mapInArrow(
        partial(_request_scores, side=side, slots_of=slots_of), MESSAGE_SCHEMA
    )
    replica_slots = F.try_element_at(
        collection_literal(slots_of, "map<string,array<int>>"),
        F.col("slot").cast("string"),
    )
    replicated_model = model.parcels.withColumn(
        "slot", F.explode(F.coalesce(replica_slots, F.array("slot")))
    )
    n_slots = side**2 + sum(len(cell_slots) - 1 for cell_slots in slots_of.values())
    score_cell = partial(_score_cell, summary=model.summary, parents=model.parents)
    cell_scores = apply_per_slot(requests.union(replicated_model), n_slots, score_cell)
    sums = apply_per_slot(
        cell_scores,
        side**2,
        _sum_scores,
        ", ".join(["key bigint", *(f"{name} double" for name in _SUM_COLUMNS)]),
    )
    # Duplicate rows share a key, and each contributes exactly one end-of-text token.
    n_copies = F.sum("ends")
    return sums.groupBy("key").agg(
        *(
            (F.sum(name) / n_copies).cast("bigint").alias(name)
            for name in ("n_tokens", "n_known")
        ),
        *((F.sum(name) / n_copies).alias(name) for name in ("base_score", "score")),
    )


@contextmanager
def _low_resource_settings(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to ``BLOCK_BYTES`` and delete each step's shuffle files when it finishes."""
    with eager_shuffle_cleanup(spark), configured(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BLOCK_BYTES)
    ):
        yield


def _stage_messages(messages: DataFrame) -> tuple[DataFrame, list[int]]:
    """Stage ``messages`` and return them with the totals of the first two ``figures`` entries."""
    observed, observation = observe_metrics(
        messages, first=total(F.get("figures", 0)), second=total(F.get("figures", 1))
    )
    return stage(observed), [observation.get["first"], observation.get["second"]]


def _resample_priors(
    sampler: SamplerConfig, totals: DataFrame, parent: ParentState, sweep: int
) -> SamplerConfig:
    """Sum the per-shard log likelihoods in ``figures[2:]`` of ``totals`` and sample new priors from them."""
    summed = (
        totals.select(F.posexplode("figures"))
        .filter("pos >= 2")
        .groupBy("pos")
        .sum("col")
    )
    log_likelihood = EVIDENCE_UNIT * np.array(
        [value for _, value in sorted(summed.collect())]
    ).reshape(len(DISCOUNTS), -1)
    parent_log_likelihood = log_likelihood[:, -1:] + restaurant_log_likelihood(
        np.array([parent.customers]), np.array([parent.tables])
    )
    rng = sampler.random("priors", sweep)
    return replace(
        sampler,
        contexts=Prior.drawn(log_likelihood[:, :-1], rng),
        parent=Prior.drawn(parent_log_likelihood, rng),
    )


def _quantize_evidence(log_likelihood: np.ndarray) -> np.ndarray:
    return np.rint(log_likelihood / EVIDENCE_UNIT).astype(np.int64)


def _replicate_to_cells(shards: DataFrame, side: int, name: str) -> DataFrame:
    """Replicate each shard's message across its grid row as ``context <name>`` and its column as ``word <name>``."""
    shard, other_shard = F.col("slot"), F.col("other")
    destinations = F.array(
        F.struct(
            (shard * side + other_shard).alias("slot"),
            F.lit(f"context {name}").alias("name"),
        ),
        F.struct(
            (other_shard * side + shard).alias("slot"),
            F.lit(f"word {name}").alias("name"),
        ),
    )
    shard_ids = F.explode(F.sequence(F.lit(0), F.lit(side - 1)))
    return shards.withColumn("other", shard_ids).select(
        F.inline(destinations), "figures", "arrays"
    )


def _route_totals_to_cells(totals: DataFrame, side: int, name: str) -> DataFrame:
    """Send each grid row only its per-context table counts, and each column only its per-word parent counts."""
    required_arrays = F.when(
        F.col("name").startswith("context"), F.slice("arrays", 1, 1)
    ).otherwise(F.slice("arrays", 2, 2))
    return _replicate_to_cells(totals, side, name).withColumn("arrays", required_arrays)


def _assign_skewed_cell_slots(
    pairs: DataFrame, summary: ModelSummary
) -> dict[int, list[int]]:
    """Assign each skewed cell one task slot per multiple of the average cell's token count."""
    slots_by_cell, next_slot = {}, summary.side**2
    skew_factors = pairs.select(
        "slot",
        F.floor(F.get("figures", 0) / max(summary.train_tokens / next_slot, 1)).alias(
            "shares"
        ),
    )
    for cell, n_slots in sorted(skew_factors.filter("shares > 1").collect()):
        slots_by_cell[cell] = [cell, *range(next_slot, next_slot + n_slots - 1)]
        next_slot += n_slots - 1
    return slots_by_cell


def _iter_token_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each batch with its flattened token keys and per-row token counts."""
    for batch in batches:
        keys, counts = [], []
        for chunk in iter_chunk_slices(batch["text"], CHUNK_BYTES):
            words = split_words(pc.ascii_lower(batch["text"][chunk]))
            keys.append(
                np.insert(
                    hash_texts(words.vocabulary).view(np.int64)[words.ids],
                    words.bounds[1:],
                    BOUNDARY,
                )
            )
            counts.append(words.counts + 1)
        keys = np.concatenate(keys)
        counts = np.concatenate(counts)
        yield batch, keys, counts


def _group_by_cell(
    tokens: np.ndarray, side: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each cell with its token positions, distinct contexts, distinct words and encoded bigrams."""
    shards = (tokens % side).astype(np.min_scalar_type(side**2))
    for cell, positions in iter_group_indices(np.roll(shards, 1) * side + shards):
        contexts, context_ids = np.unique(tokens[positions - 1], return_inverse=True)
        words, word_ids = np.unique(tokens[positions], return_inverse=True)
        yield cell, positions, contexts, words, _encode_pairs(context_ids, word_ids)


def _encode_pairs(context_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Pack each context ID and word ID into one integer, which is negative if either ID is."""
    return context_ids << 32 | word_ids


def _run_length_encode_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compress sorted pairs into per-context run lengths and word IDs."""
    return np.bincount(pairs >> 32), pairs & 2**32 - 1


def _sum_by_key(
    parts: Iterator[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate (keys, values) chunks into sorted distinct keys and their sums."""

    def merge_pending() -> None:
        keys, counts = map(np.concatenate, zip(*pending))
        pending.clear()
        counts = counts[np.argsort(keys, kind="stable")]
        keys.sort(kind="stable")
        group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        pending.append((keys[group_starts], np.add.reduceat(counts, group_starts)))

    pending: list[tuple[np.ndarray, np.ndarray]] = []
    n_pending = 0
    for keys, counts in parts:
        pending.append((keys, counts))
        n_pending += counts.size
        if n_pending > MAX_PENDING_COUNTS:
            merge_pending()
            n_pending = 0
    merge_pending()
    return pending[0]


def _count_words(
    batches: Iterator[pa.RecordBatch], side: int
) -> Iterator[pa.RecordBatch]:
    for _, tokens, _ in _iter_token_blocks(batches):
        words, counts = np.unique(tokens, return_counts=True)
        for shard, indices in iter_group_indices(words % side):
            yield make_message(shard, words[indices], counts[indices])


def _merge_words(
    shard: int, _: NamedMessages, stream: Iterator[Arrays]
) -> Iterator[pa.RecordBatch]:
    words, counts = _sum_by_key(stream)
    yield make_message(shard, words, counts, figures=(len(words), counts.sum()))


def _count_pairs(
    batches: Iterator[pa.RecordBatch], side: int
) -> Iterator[pa.RecordBatch]:
    for _, tokens, _ in _iter_token_blocks(batches):
        for cell, _, contexts, words, pairs in _group_by_cell(tokens, side):
            distinct_pairs, counts = np.unique(pairs, return_counts=True)
            yield make_message(
                cell, contexts, words, *_run_length_encode_pairs(distinct_pairs), counts
            )


def _make_pair_reindexer(
    held: NamedMessages,
) -> Callable[..., tuple[np.ndarray, np.ndarray]]:
    """Return a function that maps a block's pairs to indices in the cell's two vocabulary shards (-1 if unknown)."""
    known_contexts = held.array("context vocabulary")
    known_words = held.array("word vocabulary")

    def reindex(
        contexts: np.ndarray,
        words: np.ndarray,
        run_lengths: np.ndarray,
        word_ids: np.ndarray,
    ) -> tuple:
        return (
            np.repeat(find_sorted_indices(known_contexts, contexts), run_lengths),
            find_sorted_indices(known_words, words)[word_ids],
        )

    return reindex


def _merge_pairs(
    cell: int, held: NamedMessages, stream: Iterator[Arrays], side: int
) -> Iterator[pa.RecordBatch]:
    """Merge the cell's bigram counts and initialize the Gibbs chain with one table per distinct bigram."""
    reindex = _make_pair_reindexer(held)
    pairs, customers = _sum_by_key(
        (_encode_pairs(*reindex(*pair_arrays)), counts)
        for *pair_arrays, counts in stream
    )
    run_lengths, words = _run_length_encode_pairs(pairs)
    yield make_message(
        cell, run_lengths, words, customers, name="pairs", figures=[customers.sum()]
    )
    yield from _emit_table_counts(cell, side, pairs >> 32, words, None)


def _emit_table_counts(
    cell: int,
    side: int,
    contexts: np.ndarray,
    words: np.ndarray,
    tables: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    """Emit the cell's per-context table counts to its row shard and its per-word ones to its column shard."""
    yield make_message(
        cell // side, np.bincount(contexts, tables), _EMPTY_ARRAY, _EMPTY_ARRAY
    )
    yield make_message(
        cell % side, _EMPTY_ARRAY, np.bincount(words, tables), _EMPTY_ARRAY
    )


def _reseat_parent(
    shard: int,
    held: NamedMessages,
    stream: Iterator[Arrays],
    summary: ModelSummary,
    sweep: int,
    before: ParentState,
) -> Iterator[pa.RecordBatch]:
    """Sum the cells' table counts into parent customer counts and resample the parent's tables for one shard.

    The log likelihood matrix has one row per discount. It has a context-level column for each strength,
    followed by one column for the parent's dishes.
    """

    def add_padded(acc: np.ndarray, values: np.ndarray) -> np.ndarray:
        size = max(len(acc), len(values))
        return np.pad(acc.astype(np.int64), (0, size - len(acc))) + np.pad(
            values, (0, size - len(values))
        )

    context_tables, customers, dish_evidence = reduce(
        lambda acc, arrays: list(map(add_padded, acc, arrays)), stream
    )
    sampler = summary.sampler
    rate = sampler.parent.draw_unseated(
        before.tables, sampler.random("base", sweep)
    ) / (summary.vocabulary_size + 1)
    tables = sampler.parent.draw_tables(
        customers, np.full(len(customers), rate), sampler.random("top", sweep, shard)
    )
    metrics = [customers.sum(), tables.sum()]
    if sampler.learns_from(sweep):
        context_evidence = (
            _quantize_evidence(
                restaurant_log_likelihood(held.array("customers"), context_tables)
            )
            + dish_evidence[:, None]
        )
        metrics += (
            np.column_stack(
                [
                    context_evidence,
                    _quantize_evidence(dish_log_likelihood(customers, tables)),
                ]
            )
            .ravel()
            .tolist()
        )
    yield make_message(shard, context_tables, customers, tables, figures=metrics)


def _reseat_contexts(
    cell: int,
    held: NamedMessages,
    stream: Iterator[Arrays],
    summary: ModelSummary,
    sweep: int,
    parent: ParentState,
) -> Iterator[pa.RecordBatch]:
    """Resample the cell's per-bigram table counts. All cells in a row or column draw the same values for its shard.

    The parent's table weights are also sampled; its total and base distribution weights are fixed at their means.
    """
    sampler, (row, column) = summary.sampler, divmod(cell, summary.side)
    backoff_weights = sampler.contexts.draw_unseated(
        held.array("context totals"), sampler.random("row", sweep, row)
    )
    customers = held.array("word totals")
    tables = held.array("word totals", 1)
    weights = sampler.random("column", sweep, column).standard_gamma(
        customers - sampler.parent.discount * tables
    )
    parent_probs = (weights + summary.unseated_share(parent)) / (
        sampler.parent.strength + parent.customers
    )

    [(run_lengths, words, customers)] = stream
    contexts = lengths_to_segment_ids(run_lengths)
    rates = np.maximum(
        backoff_weights[contexts] * parent_probs[words], np.finfo(float).tiny
    )
    tables = sampler.contexts.draw_tables(
        customers, rates, sampler.random("cell", sweep, cell)
    )
    yield make_message(cell, tables, name="tables")
    yield from _emit_table_counts(cell, summary.side, contexts, words, tables)
    if sampler.learns_from(sweep + 1):
        yield make_message(
            row,
            _EMPTY_ARRAY,
            _EMPTY_ARRAY,
            _quantize_evidence(dish_log_likelihood(customers, tables)),
        )


def _request_scores(
    batches: Iterator[pa.RecordBatch], side: int, slots_of: dict[int, list[int]]
) -> Iterator[pa.RecordBatch]:
    """Route each token to its cell, along with the slot that aggregates this partition's document scores."""
    partition_id = TaskContext.get().partitionId()
    reduce_slot = np.array([partition_id % side**2])
    for batch, tokens, counts in _iter_token_blocks(batches):
        token_rows = lengths_to_segment_ids(counts)
        keys = np.asarray(batch["key"])
        for cell, positions, contexts, words, pairs in _group_by_cell(tokens, side):
            order = np.argsort(pairs, kind="stable")
            rows, row_ids = np.unique(token_rows[positions], return_inverse=True)
            slots = slots_of.get(cell, [cell])
            slot = slots[partition_id % len(slots)]
            yield make_message(
                slot,
                contexts,
                words,
                *_run_length_encode_pairs(pairs[order]),
                row_ids[order],
                keys[rows],
                reduce_slot,
            )


def _score_cell(
    _: int,
    held: NamedMessages,
    stream: Iterator[Arrays],
    summary: ModelSummary,
    parents: list[ParentState],
) -> Iterator[pa.RecordBatch]:
    """Sum the log probabilities of one cell's tokens by document."""

    def get_padded(name: str, index: int = 0) -> np.ndarray:
        """Return a model array with a trailing 0, so that unknown entries (index -1) read as 0."""
        return np.pad(held.array(name, index), (0, 1))

    context_prior = summary.sampler.contexts
    parent_prior = summary.sampler.parent
    reindex = _make_pair_reindexer(held)
    context_counts = get_padded("context vocabulary", 1)
    word_counts = get_padded("word vocabulary", 1)
    pairs = _encode_pairs(
        lengths_to_segment_ids(held.array("pairs")), held.array("pairs", 1)
    )
    discounted_counts = get_padded("pairs", 2).astype(float)
    backoffs = []
    for sample, parent in enumerate(parents):
        discounted_counts -= (
            context_prior.discount / len(parents) * get_padded(f"tables {sample}")
        )
        weights = get_padded(
            f"word totals {sample}"
        ) - parent_prior.discount * get_padded(f"word totals {sample}", 1)
        parent_probs = (weights + summary.unseated_share(parent)) / (
            parent_prior.strength + parent.customers
        )
        backoffs.append((get_padded(f"context totals {sample}"), parent_probs))
    smoothed_total = summary.train_tokens + SMOOTHING * (summary.vocabulary_size + 1)

    for (
        context_keys,
        word_keys,
        run_lengths,
        word_ids,
        rows,
        keys,
        (reduce_slot,),
    ) in stream:
        contexts, words = reindex(context_keys, word_keys, run_lengths, word_ids)
        backoff_mass = sum(
            context_prior.unseated(tables[contexts]) * parent_probs[words]
            for tables, parent_probs in backoffs
        )
        bigram_weights = discounted_counts[
            find_sorted_indices(pairs, _encode_pairs(contexts, words))
        ] + backoff_mass / len(parents)
        unigram_probs = (word_counts[words] + SMOOTHING) / smoothed_total
        probs_by_model = (
            unigram_probs,
            bigram_weights / (context_prior.strength + context_counts[contexts]),
        )
        counts = (
            np.bincount(rows, mask)
            for mask in (word_keys[word_ids] == BOUNDARY, None, words >= 0)
        )
        log_prob_bits = (
            np.bincount(rows, np.log10(probs)).view(np.int64)
            for probs in probs_by_model
        )
        yield make_message(reduce_slot, keys, *counts, *log_prob_bits)


def _sum_scores(
    _: int, __: NamedMessages, stream: Iterator[Arrays]
) -> Iterator[pa.RecordBatch]:
    keys, sums = _sum_by_key(
        (
            keys,
            np.column_stack(
                [
                    *counts,
                    *(
                        bits.astype(np.int64).view(float)
                        for bits in (base_score, score)
                    ),
                ]
            ),
        )
        for keys, *counts, base_score, score in stream
    )
    yield pa.record_batch([keys.astype(np.int64), *sums.T], ["key", *_SUM_COLUMNS])
