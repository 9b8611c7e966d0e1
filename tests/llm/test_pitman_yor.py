from __future__ import annotations

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from laurelmart.llm import jobs
from laurelmart.llm.pitman_yor import SamplerConfig, fit_pitman_yor, score_documents
from laurelmart.llm.seating import (
    DISCOUNTS,
    STRENGTHS,
    Prior,
    dish_log_likelihood,
    log_stirling,
    restaurant_log_likelihood,
)
from tests.llm import plain_versions
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_id, documents, collect_records
from tests.llm.statements import assert_matches_reference_sql

FAST_SAMPLER = SamplerConfig(burn_in=0, samples=2)


def seatings(customers: int) -> list[list[int]]:
    """Return the table sizes of every Chinese restaurant process seating of ``customers`` distinct customers."""
    if customers == 1:
        return [[1]]
    previous = seatings(customers - 1)
    at_existing_table = [
        [n + (i == table) for i, n in enumerate(sizes)]
        for sizes in previous
        for table in range(len(sizes))
    ]
    return at_existing_table + [[*sizes, 1] for sizes in previous]


def compute_seating_weight(sizes: list[int], discount: float) -> float:
    return math.prod(seated - discount for size in sizes for seated in range(1, size))


def test_single_restaurant_sampler_matches_exact_posterior():
    prior = Prior(0.6, 1.5)
    customers = np.array([5, 3, 1])
    parent_probs = np.array([0.3, 0.1, 0.2])
    exact = Counter()
    for dishes in product(*map(seatings, customers)):
        tables = tuple(map(len, dishes))
        new_table_weight = math.prod(
            prior.unseated(num_tables) for num_tables in range(sum(tables))
        ) * np.prod(parent_probs**tables)
        exact[tables] += new_table_weight * math.prod(
            compute_seating_weight(sizes, prior.discount) for sizes in dishes
        )

    num_chains, rng = 40_000, np.random.default_rng(1)
    tables = np.ones((num_chains, 3), int)
    for _ in range(15):
        rates = np.outer(prior.draw_unseated(tables.sum(axis=1), rng), parent_probs)
        tables = prior.draw_tables(
            np.tile(customers, num_chains), rates.ravel(), rng
        ).reshape(num_chains, 3)
    state_counts = Counter(map(tuple, tables))
    assert (
        sum(
            abs(state_counts[state] / num_chains - weight / exact.total())
            for state, weight in exact.items()
        )
        < 0.025
    )


@pytest.mark.parametrize("discount", [0.3, 0.85])
@pytest.mark.parametrize("rate", [1e-4, 0.5, 5, 200, 50_000])
def test_table_sampling_approximates_exact_conditional_for_large_counts(discount, rate):
    customers, table_counts = 900, np.arange(1, 901)
    log_weights = log_stirling(discount, customers)[
        customers, 1:
    ] + table_counts * np.log(rate)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ table_counts
    std = math.sqrt(probs @ (table_counts - mean) ** 2)
    samples = Prior(discount, 1).draw_tables(
        np.full(5_000, customers), np.full(5_000, rate), np.random.default_rng(2)
    )
    assert (
        abs(samples.mean() - mean) < 0.5 + 0.25 * std
        and abs(samples.std() - std) < 0.5 + 0.2 * std
    )


def test_hyperparameter_likelihood_matches_enumerated_seatings():
    customers = np.array([5, 3, 1])
    tables = np.array([2, 3, 1])
    log_likelihood = (
        restaurant_log_likelihood(np.array([9]), np.array([6]))
        + dish_log_likelihood(customers, tables)[:, None]
    )
    for (row, discount), (column, strength) in product(
        enumerate(DISCOUNTS), enumerate(STRENGTHS)
    ):
        prob = np.prod(strength + discount * np.arange(6)) / np.prod(
            strength + np.arange(9)
        )
        for num_customers, num_tables in zip(customers, tables):
            prob *= sum(
                compute_seating_weight(sizes, discount)
                for sizes in seatings(num_customers)
                if len(sizes) == num_tables
            )
        assert log_likelihood[row, column] == pytest.approx(math.log(prob))


@pytest.mark.parametrize("tables", [1, 40, 400, 899, 900])
def test_dish_log_likelihood_approximates_exact_value_for_large_counts(tables):
    exact = np.array(
        [log_stirling(discount, 900)[900, tables] for discount in DISCOUNTS]
    )
    assert np.ptp(dish_log_likelihood(np.array([900]), np.array([tables])) - exact) < 3


def test_fit_recovers_hyperparameters_of_synthetic_corpus(spark):
    true_prior = Prior(0.4, 3.0)
    rng = np.random.default_rng(6)
    restaurants = [([], []) for _ in range(1_000)]
    words = [0]
    for _ in range(60_000):
        dishes, sizes = restaurants[words[-1]]
        cum_weights = np.cumsum(
            [
                *(size - true_prior.discount for size in sizes),
                true_prior.unseated(len(sizes)),
            ]
        )
        table = np.searchsorted(cum_weights, rng.random() * cum_weights[-1])
        if table == len(sizes):
            dishes.append(rng.integers(1_000))
            sizes.append(0)
        sizes[table] += 1
        words.append(dishes[table])
    corpus = documents(spark, [" ".join(map(str, words))])
    fitted_prior = fit_pitman_yor(
        corpus, SamplerConfig(burn_in=3, samples=1)
    ).summary.sampler.contexts
    assert (
        fitted_prior.discount == pytest.approx(true_prior.discount, abs=0.051)
        and 1 < fitted_prior.strength < 10
    )


def test_sample_matches_reference_sql_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    result = jobs.pitman_yor_scores(spark, sample_dir).toArrow()
    assert_matches_reference_sql(result, "unigram_scores", sample_dir)
    held_out = [row for row in result.to_pylist() if row["held_out"]]
    assert sum(row["score"] - row["base_score"] for row in held_out) > 0.3 * sum(
        row["n_tokens"] for row in held_out
    )
    assert all(
        row["perplexity"] == pytest.approx(10 ** (-row["score"] / row["n_tokens"]))
        for row in held_out
    )


def test_probabilities_sum_to_one_with_skewed_bigram_counts(spark):
    model = fit_pitman_yor(
        documents(spark, ["a " * 3_000 + "b", "b c a", "c", "a b", "", "b b a c"] * 2),
        FAST_SAMPLER,
        2_000,
    )
    assert model.summary.side == 3 and max(map(len, model.slots_of.values())) > 5

    words = ["a", "b", "c", "unknown"]
    texts = ["", *words, *map(" ".join, product(words, words))]
    scores = collect_by_id(score_documents(documents(spark, texts), model))
    probs = {text: 10 ** scores[doc_id]["score"] for doc_id, text in enumerate(texts)}
    # A text's probability is the product over its bigrams divided by the product over its interior words,
    # so the sum over all texts is a geometric series in the transition matrix.
    transitions = np.array(
        [
            [probs[f"{first} {second}"] / probs[first] for second in words]
            for first in words
        ]
    )
    non_empty_prob = np.array([probs[word] for word in words]) @ np.linalg.solve(
        np.eye(4) - transitions, np.ones(4)
    )
    assert probs[""] + non_empty_prob == pytest.approx(1)


def test_edge_case_scores_are_independent_of_partitioning_and_passes(odd_docs):
    sampler = SamplerConfig(burn_in=1, samples=1)
    scored = collect_records(
        score_documents(odd_docs, fit_pitman_yor(odd_docs, sampler))
    )
    token_counts = [
        (doc_id, len(plain_versions.words(text)) + 1) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter((row["doc_id"], row["n_tokens"]) for row in scored) == Counter(
        token_counts
    )
    assert all(row["n_known"] == row["n_tokens"] and row["score"] < 0 for row in scored)
    rescored = collect_records(
        score_documents(
            odd_docs, fit_pitman_yor(odd_docs.repartition(5), sampler), passes=2
        )
    )
    assert sorted(row["score"] for row in rescored) == pytest.approx(
        sorted(row["score"] for row in scored)
    )


def test_model_fitted_on_empty_corpus_has_no_known_tokens(spark):
    model = fit_pitman_yor(documents(spark, []), SamplerConfig(burn_in=1, samples=1))
    (row,) = collect_records(score_documents(documents(spark, ["some words"]), model))
    assert (row["n_tokens"], row["n_known"], row["score"], row["base_score"]) == (
        3,
        0,
        0,
        0,
    )
    assert score_documents(documents(spark, []), model).isEmpty()
