"""Detect schema drift in API responses before it breaks the award schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.functions.text import comma_listed
from laurelmart.schemas import STANDARD_HEADER
from laurelmart.sources.answers import get_successful_calls
from laurelmart.sources.inputs import Inputs


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Summarize each header list: when it was seen, missing and extra headers, and entries of the wrong length.

    Order, case and duplicate names are significant. Lists are CSV-encoded, so each ``layout`` is unique.
    """
    header_count = F.size("headers")
    expected_headers = F.lit(list(STANDARD_HEADER))
    calls = get_successful_calls(responses).select(
        "response_id",
        "requested_at",
        "headers",
        F.size(F.filter("entries", lambda entry: F.size(entry) < header_count)).alias(
            "short"
        ),
        F.size(F.filter("entries", lambda entry: F.size(entry) > header_count)).alias(
            "long"
        ),
    )
    return (
        calls.distinct()
        .groupBy("headers")
        .agg(
            comma_listed(F.col("headers")).alias("layout"),
            F.count("*").alias("calls"),
            F.min("requested_at").alias("first_seen"),
            F.max("requested_at").alias("last_seen"),
            comma_listed(F.array_except(expected_headers, "headers")).alias(
                "missing_headers"
            ),
            comma_listed(
                F.sort_array(F.array_except("headers", expected_headers))
            ).alias("extra_headers"),
            F.sum("short").alias("short_entries"),
            F.sum("long").alias("long_entries"),
        )
        .drop("headers")
    )


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every schema seen in the API responses, with its missing and extra headers."""
    return detect_schema_drift(Inputs(spark, data_dir).api_responses)
