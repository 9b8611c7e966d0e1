from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from laurelmart.llm import jobs
from laurelmart.llm.language_id import fit_language_models, with_language
from tests.llm.corpora import (
    collect_and_check_passthrough,
    collect_by_id,
    documents,
    prose,
    collect_records,
)
from tests.llm.plain_versions import ppm_bits
from tests.support import create_df

TRAINING_TEXTS = {
    "aa": [prose(1), prose(2), "abracadabra", ""],
    "ru": ["Привет, мир! Это пример текста."] * 2,
}


def create_training_df(spark, texts_by_lang=TRAINING_TEXTS):
    rows = [(lang, text) for lang, texts in texts_by_lang.items() for text in texts]
    return create_df(
        spark, "lang string, text string", [*rows, (None, "not labelled"), ("zz", None)]
    ).coalesce(2)


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_ppm(spark, order):
    texts = [prose(3, 40), "", "a", "abracadabra!", "мир 😀", "\n\nab"]
    expected = [
        [ppm_bits(corpus, text, order) for corpus in TRAINING_TEXTS.values()]
        for text in texts
    ]
    assert fit_language_models(create_training_df(spark), order).code_lengths(
        pa.array(texts)
    ) == pytest.approx(np.array(expected))


def test_pruned_tree_satisfies_kraft_inequality(spark):
    models = fit_language_models(create_training_df(spark), order=3, max_grams=400)
    assert all(0 < len(tree.grams) <= 200 for tree in models.trees.values())
    for context in (b"the", b"a b", b"???"):
        ngrams = int.from_bytes(context) * 256 + np.arange(256)
        assert (
            0.5 < np.exp2(-models.trees["aa"].code_lengths(ngrams, 3)).sum() <= 1 + 1e-9
        )


def test_predicts_language_of_held_out_sample_documents(spark, sample_dir, sample_docs):
    actual = collect_by_id(jobs.document_languages(spark, sample_dir))
    held_out = [
        doc_id for doc_id in sample_docs if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    assert actual.keys() == sample_docs.keys() and held_out == sorted(
        key for key in actual if actual[key]["held_out"]
    )
    assert (
        np.mean(
            [
                actual[doc_id]["lang_pred"] == sample_docs[doc_id]["lang"]
                for doc_id in held_out
            ]
        )
        > 0.98
    )
    assert all(0.25 <= row["score"] <= 1 for row in actual.values())


def test_handles_edge_case_rows_and_tied_scores(spark, odd_docs):
    tied_models = fit_language_models(
        create_training_df(spark, {"b": ["same"], "a": ["same"]})
    )
    for row in collect_and_check_passthrough(
        with_language(odd_docs, tied_models), odd_docs, "lang_pred", "score", "bits"
    ):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"], row["score"]) == (
            ("a", 0.5) if has_letter else ("und", 0)
        )
    assert list(fit_language_models(odd_docs).trees) == ["en"]


def test_language_is_undetermined_without_training_labels(spark):
    models = fit_language_models(create_training_df(spark, {}))
    assert (
        collect_records(with_language(documents(spark, ["words"]), models))[0][
            "lang_pred"
        ]
        == "und"
    )
    assert with_language(documents(spark, []), models).isEmpty()
