from __future__ import annotations

from random import Random

import numpy as np
import pytest

from laurelmart.llm import jobs
from laurelmart.llm.quality_rules import (
    drop_outliers,
    compute_group_quartiles,
    evaluate_documents,
    build_metric_sketches,
    with_quality_metrics,
)
from tests.llm.corpora import collect_by_id, documents, prose, collect_records
from tests.llm.plain_versions import compute_text_metrics
from tests.llm.statements import assert_matches_reference_sql
from tests.support import to_row_multiset, create_df


def with_symbols(seed: int, symbol_rate: float) -> str:
    rng = Random(seed)
    return " ".join(
        word + "#" * (rng.random() < symbol_rate)
        for word in prose(seed, 100 + seed % 50).split()
    )


def create_docs_with_source(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_df(
        spark, "doc_id bigint, lang string, source string, text string", rows_with_ids
    )


def test_sample_matches_reference_sql_and_quality_labels(
    spark, sample_dir, quality_labels
):
    result = jobs.adaptive_quality_rules(spark, sample_dir).toArrow()
    assert_matches_reference_sql(result, "text_measures", sample_dir)
    assert not any(row["kept"] for row in result.to_pylist() if row["base_failed"])
    labelled_rows = [
        row
        for row in result.to_pylist()
        if not row["base_failed"] and row["doc_id"] in quality_labels
    ]
    for is_good, min_recall in ((True, 0.99), (False, 0.9)):
        assert (
            np.mean(
                [
                    row["kept"] == is_good
                    for row in labelled_rows
                    if quality_labels[row["doc_id"]] == is_good
                ]
            )
            >= min_recall
        )


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark, odd_docs):
    rng = Random(6)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randint(0, 60)))
        for _ in range(300)
    ]
    for row in collect_records(with_quality_metrics(odd_docs)) + collect_records(
        with_quality_metrics(documents(spark, repetitive_texts))
    ):
        assert compute_text_metrics(row["text"]).items() <= row.items()


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(
    spark, as_if_large
):
    source_profiles = [("en", "news", 0.0), ("en", "markup", 0.5), ("de", None, 0.5)]
    probes = [("en", "news"), ("en", "markup"), ("de", "tiny"), ("de", None)]
    rows = [(lang, source, with_symbols(1, 0.5)) for lang, source in probes]
    rows += [
        (lang, source, with_symbols(seed, symbol_rate))
        for lang, source, symbol_rate in source_profiles
        for seed in range(60)
    ]
    rows += [("fr", "news", prose(seed)) for seed in range(400)]
    violations = {
        doc_id: row["broken_rules"]
        for doc_id, row in collect_by_id(
            evaluate_documents(create_docs_with_source(spark, rows))
        ).items()
    }
    assert violations == dict.fromkeys(range(len(rows)), []) | {0: ["symbols"]}


def test_merged_sketches_match_quartiles_of_full_dataset(spark):
    texts = [prose(seed, 20 + seed * 3) for seed in range(100)]
    metrics_df = with_quality_metrics(
        create_docs_with_source(spark, [("en", "web", text) for text in texts])
    )
    sketches_df = build_metric_sketches(metrics_df.filter("doc_id < 30")).union(
        build_metric_sketches(metrics_df.filter("doc_id >= 30"))
    )
    (row,) = collect_records(compute_group_quartiles(sketches_df))
    exact = np.quantile(
        [len(text.split()) for text in texts], [0.25, 0.5, 0.75], method="inverted_cdf"
    )
    assert row["quartiles"]["words"] == pytest.approx(exact, rel=0.01)


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs):
    filtered = drop_outliers(odd_docs).toArrow()
    assert not to_row_multiset(filtered) - to_row_multiset(odd_docs)
    assert filtered.num_rows == sum(
        not compute_text_metrics(row["text"])["base_failed"]
        for row in collect_records(odd_docs)
    )
    assert evaluate_documents(create_docs_with_source(spark, [])).isEmpty()
    assert not collect_records(
        evaluate_documents(create_docs_with_source(spark, [(None, None, None)]))
    )[0]["kept"]
