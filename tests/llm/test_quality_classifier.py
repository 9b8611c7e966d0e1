from __future__ import annotations

import numpy as np
import pytest

from laurelmart.llm import jobs
from laurelmart.llm.labellers import BAD, LABELLING_FUNCTIONS, estimate_accuracies
from laurelmart.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    with_quality,
)
from tests.llm.corpora import (
    collect_and_check_passthrough,
    collect_by_id,
    documents,
    prose,
    collect_records,
)
from tests.llm.plain_versions import words
from tests.support import to_row_multiset


def spoiled(seed: int) -> str:
    """Generate prose corrupted with symbols, all-caps exclamations or word repetition, depending on ``seed``."""
    tokens = prose(seed).split()
    return " ".join(
        [
            [f"{word}$$$" for word in tokens],
            [f"{word.upper()}!!" for word in tokens],
            tokens[:1] * 90,
        ][seed % 3]
    )


def test_recovers_simulated_labeller_accuracies_from_votes_alone():
    rng = np.random.default_rng(5)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55, 0.3])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.6)
    assert estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.015)


def test_sample_predictions_match_held_out_labels(
    spark, sample_dir, sample_docs, quality_labels
):
    result = collect_by_id(jobs.weak_label_quality(spark, sample_dir))
    assert result.keys() == sample_docs.keys()
    for is_good, min_recall in ((True, 0.99), (False, 0.95)):
        predictions = [
            result[doc_id]["kept"]
            for doc_id, label in quality_labels.items()
            if label == is_good
        ]
        assert predictions.count(is_good) >= min_recall * len(predictions)


def test_downweights_random_labeller_and_classifies_unseen_texts(spark):
    corpus = documents(spark, [*map(prose, range(150)), *map(spoiled, range(150, 200))])
    model = fit_quality_model(
        corpus,
        LABELLING_FUNCTIONS | {"guessing": (BAD, "crc32(text) % 2 = 0")},
        sample_docs=120,
    )
    assert model.accuracies["guessing"] < 0.4 and model.accuracies["decorated"] > 0.9
    unseen_df = documents(
        spark, [*map(prose, range(500, 510)), *map(spoiled, range(510, 520))]
    )
    assert set(collect_by_id(drop_low_quality(unseen_df, model))) == set(range(10))


def test_keeps_all_documents_in_clean_corpus(spark):
    corpus = documents(spark, [prose(seed, 1 + 3 * seed) for seed in range(100)])
    assert drop_low_quality(corpus, fit_quality_model(corpus)).count() == 100


def test_handles_edge_case_rows(odd_docs):
    model = fit_quality_model(odd_docs)
    result = collect_and_check_passthrough(
        with_quality(odd_docs, model), odd_docs, "quality_score", "kept"
    )
    assert all((row["quality_score"] > 0) == bool(words(row["text"])) for row in result)
    filtered = drop_low_quality(odd_docs, model).toArrow()
    assert not to_row_multiset(filtered) - to_row_multiset(
        odd_docs
    ) and filtered.num_rows == sum(row["kept"] for row in result)


def test_model_fitted_on_empty_corpus_gives_neutral_score(spark):
    model = fit_quality_model(documents(spark, []))
    assert [
        row["quality_score"]
        for row in collect_records(
            with_quality(documents(spark, ["words", None]), model)
        )
    ] == [0.5, 0]
