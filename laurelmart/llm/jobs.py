"""Jobs that run each operator on a directory of tables with its production parameters.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html), each stored as ``<table>.parquet``. When an operator returns large
arrays, its job outputs their sizes and hashes so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.llm.bpe import Tokenizer, with_token_ids
from laurelmart.llm.decontamination import with_contamination
from laurelmart.llm.extraction import (
    fit_extractor,
    build_training_pages,
    with_main_text,
)
from laurelmart.llm.language_id import fit_language_models, with_language
from laurelmart.llm.pitman_yor import fit_pitman_yor, score_documents
from laurelmart.llm.pseudonyms import with_surrogates
from laurelmart.llm.quality_classifier import fit_quality_model, with_quality
from laurelmart.llm.quality_rules import evaluate_documents
from laurelmart.llm.secret_examples import generate_secret_examples
from laurelmart.llm.secret_patterns import PATTERNS, TAGGED
from laurelmart.llm.secret_scan import fit_secret_tagger, with_secrets
from laurelmart.llm.simhash import near_duplicate_groups
from laurelmart.operators.sizes import repartition_for_parsing
from laurelmart.reporting import logger, report_metrics

RANK_FILE = "byte_bpe_50k.tiktoken"

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_CONF = "spark.laurelmart.surrogates.secret"
INSECURE_DEFAULT_KEY = "for trial runs only"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table, repartitioned to use all cores even if it is a single small file."""
    return repartition_for_parsing(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the key set in ``SURROGATE_KEY_CONF``, or log a warning and fall back to the public default."""
    if not (key := spark.conf.get(SURROGATE_KEY_CONF, None)):
        logger.warning(
            "%s is not set; with the public trial key, anyone can test guesses of originals",
            SURROGATE_KEY_CONF,
        )
    return (key or INSECURE_DEFAULT_KEY).encode()


def pitman_yor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity with a model trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=10)
    model = fit_pitman_yor(docs.filter(~is_held_out))
    report_metrics(
        "language model priors",
        contexts=model.summary.sampler.contexts,
        parent=model.summary.sampler.parent,
    )
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.summary.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark overlap: matched words, matched items and the longest match."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return with_contamination(
        read_table(spark, data_dir, "documents"), benchmark
    ).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        F.col("longest_match.words").alias("longest_words"),
        F.col("longest_match.start").alias("longest_start"),
        F.col("longest_match.item_id").alias("longest_item_id"),
    )


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, returning the new text and the surrogate spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_surrogates(docs, get_surrogate_key(spark)).select(
        "doc_id",
        "text",
        _array_size("replaced").alias("n_replaced"),
        _listed("replaced").alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the lowest id among its near-duplicates."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    extracted = with_main_text(pages, fit_extractor(build_training_pages(pages)))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on the labels of two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions = with_language(docs, fit_language_models(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against the thresholds for its language and source."""
    return evaluate_documents(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning the match count per fixed pattern and all detected spans."""
    docs = read_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return with_secrets(docs, fit_secret_tagger(generate_secret_examples(docs))).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(_listed(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        _listed("secrets").alias("spans"),
        _array_size(filter_by_kind(TAGGED)).alias("n_tagged"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = Tokenizer.from_file(RANK_FILE)
    return with_token_ids(docs, tokenizer, ("packed_ids", "decoded")).select(
        "doc_id",
        (F.octet_length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and ``kept`` flag from a model trained only on heuristic labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs)
    report_metrics(
        "labeller accuracies",
        **{name: round(accuracy, 3) for name, accuracy in model.accuracies.items()},
    )
    return with_quality(docs, model).select("doc_id", "quality_score", "kept")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` among ``of`` folds. Rows with a null id are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(True))


def _array_size(array_col: Column | str) -> Column:
    return F.size(array_col).cast("bigint")


def _listed(spans: Column | str) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )
