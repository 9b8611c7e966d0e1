"""End-to-end tests for the corpus pipeline. The email address in the test documents is fictitious."""

from __future__ import annotations

import corpus_pipeline
from laurelmart.llm.cli import main
from laurelmart.llm.jobs import RANK_FILE
from laurelmart.scratch import stage
from tests.llm.corpora import collect_by_id, documents, prose, collect_records
from tests.llm.plain_versions import load_tiktoken_encoding
from tests.support import create_df, rows


def write_tables(spark, directory, docs_df, items=()) -> str:
    docs_df.write.parquet(f"{directory}/documents.parquet")
    create_df(spark, "item_id bigint, text string", enumerate(items)).write.parquet(
        f"{directory}/benchmark.parquet"
    )
    return str(directory)


def test_pipeline_filters_bad_documents_and_masks_pii(spark, tmp_path):
    clean = [prose(seed) for seed in range(60)]
    item = prose(99, 30)
    low_quality = [
        " ".join(f"{word}###" for word in prose(seed).split())
        for seed in range(100, 110)
    ]
    dirty = [
        f"{prose(70)} jo@example.org",
        clean[0],
        f"  {clean[1].lower()}",
        f"{prose(71)} {item}",
        None,
        *low_quality,
    ]
    input_dir = write_tables(spark, tmp_path, documents(spark, clean + dirty), [item])

    actual = collect_by_id(corpus_pipeline.run(spark, input_dir))
    assert sorted(actual) == list(range(61)) and all(
        row["round_trip"] for row in actual.values()
    )
    *unchanged, masked = (
        load_tiktoken_encoding(RANK_FILE).decode(actual[doc_id]["token_ids"])
        for doc_id in range(61)
    )
    assert (
        unchanged == clean
        and masked.startswith(prose(70))
        and "@" in masked
        and "jo@example" not in masked
    )


def test_stages_handle_edge_case_rows_and_preserve_schema_until_tokenization(
    spark, odd_docs, tmp_path
):
    input_dir = write_tables(spark, tmp_path, odd_docs, [None, ""])
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for _, transform in filters:
        assert stage(transform(spark, odd_docs, input_dir)).dtypes == odd_docs.dtypes
    assert [
        row["round_trip"]
        for row in collect_records(tokenize(spark, odd_docs, input_dir))
    ] == [True] * odd_docs.count()


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, []))
    ).isEmpty()


def test_cli_runs_single_job(spark, tmp_path):
    input_dir = write_tables(
        spark,
        tmp_path,
        documents(spark, ["a short item", "other text"]),
        ["A short item."],
    )
    main(
        [
            "benchmark_contamination",
            "--inputs",
            input_dir,
            "--output",
            f"{input_dir}/out",
        ]
    )
    assert rows(spark.read.parquet(f"{input_dir}/out"), "doc_id", "contaminated") == [
        (0, True),
        (1, False),
    ]
