"""Pipeline that turns raw documents into token IDs for language model training.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

The input folder contains ``documents.parquet`` and ``benchmark.parquet``. Each stage reads the full
output of the previous stage and is materialized to shared storage before the next one starts, so
losing an executor only requires recomputing part of a single stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.llm.bpe import Tokenizer, with_token_ids
from laurelmart.llm.decontamination import drop_contaminated
from laurelmart.llm.jobs import RANK_FILE, read_table, get_surrogate_key
from laurelmart.llm.pseudonyms import with_surrogates
from laurelmart.llm.quality_classifier import drop_low_quality, fit_quality_model
from laurelmart.llm.simhash import drop_near_duplicates
from laurelmart.scratch import scratch_scope, eager_shuffle_cleanup, create_temp_folder
from laurelmart.session import create_spark_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty and low-quality documents using a classifier trained on weak labels from the same corpus."""
    return drop_low_quality(docs, fit_quality_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark passages. Empty documents are kept."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in every document with surrogate values. Null text stays null."""
    return with_surrogates(docs, get_surrogate_key(spark), spans=None)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids`` (empty for null text) and whether they decode to the original text."""
    return with_token_ids(
        docs, Tokenizer.from_file(RANK_FILE), ("token_ids", "decoded")
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", remove_benchmark_text),
    ("pii_surrogates", replace_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the documents in ``sf_dir`` and return the tokenized output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_dir = create_temp_folder(spark)
        with scratch_scope(), eager_shuffle_cleanup(spark):
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.mode("append").parquet(stage_dir)
        docs = spark.read.schema(stage_df.schema).parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, pseudonymise and tokenize."
    )
    parser.add_argument(
        "inputs", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    options = parser.parse_args()
    run(create_spark_session(), options.inputs).write.parquet(options.output)
