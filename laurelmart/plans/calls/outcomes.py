"""Classify API calls by outcome and route each to the corresponding table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart import schemas
from laurelmart.functions.times import elapsed_seconds
from laurelmart.reporting import Report, report_metrics
from laurelmart.scratch import stage
from laurelmart.session import run_concurrently
from laurelmart.sources.answers import explode_awards, parse_calls
from laurelmart.sources.inputs import Inputs
from laurelmart.sources.warehouse import Table, Warehouse

_CALL_KEY_SCHEMA = schemas.select_fields(
    schemas.API_RESPONSES, ["response_id", "player_id"]
)

ANSWERED_AWARDS = Table(
    "answered_awards",
    schemas.schema(
        schemas.schema(
            response_id=schemas.BIGINT,
            entry_no=schemas.INT,
            player_id=schemas.BIGINT,
            requested_at=schemas.TIMESTAMP,
        ),
        schemas.RAW_AWARDS,
    ),
)
EMPTY_CALLS = Table("empty_calls", _CALL_KEY_SCHEMA, sparse=True)
FAILED_CALLS = Table(
    "failed_calls",
    schemas.schema(schemas.API_RESPONSES, failure=schemas.STRING),
    sparse=True,
)


def _failure_reason() -> Column:
    status = F.col("http_status")
    reason = (
        F.when(status.isNull(), "no_answer")
        .when(status != 200, "http_status")
        .otherwise("bad_payload")
    )
    return F.when(F.col("failed"), reason)


def classify_calls(responses: DataFrame) -> DataFrame:
    """Parse and deduplicate calls, adding ``outcome`` and ``failure``. Only failed calls keep their payload."""
    outcome = (
        F.when(F.col("failed"), "error")
        .when(F.col("award_rows") > 0, "ok")
        .otherwise("empty")
    )
    return (
        parse_calls(responses)
        .withColumn("payload", F.when(F.col("failed"), F.col("payload")))
        .dropDuplicates(["response_id"])
        .withColumns({"outcome": outcome, "failure": _failure_reason()})
    )


def answered_awards(calls: DataFrame) -> DataFrame:
    """Explode ``calls`` into one row per award, with the call's metadata and the award's position in the response."""
    return explode_awards(calls, keep=["response_id", "player_id", "requested_at"])


def route_calls(warehouse: Warehouse, responses: DataFrame) -> tuple[DataFrame, Report]:
    """Publish awards for the store, empty calls for the cache and failed calls for retry.

    Returns one row per call with its outcome, and a report of the row counts.
    """
    calls = stage(classify_calls(responses))
    outcome = F.col("outcome")
    with warehouse.change() as transaction:
        award_count, empty_count, failed_count = run_concurrently(
            warehouse.spark,
            lambda: transaction.replace(
                ANSWERED_AWARDS, answered_awards(calls.filter(outcome == "ok"))
            ),
            lambda: transaction.replace(EMPTY_CALLS, calls.filter(outcome == "empty")),
            lambda: transaction.replace(FAILED_CALLS, calls.filter(outcome == "error")),
        )
    elapsed = elapsed_seconds(F.col("requested_at"), F.col("finished_at")).alias(
        "elapsed_s"
    )
    outcomes = calls.select(
        "response_id", "player_id", "outcome", "failure", "award_rows", elapsed
    )
    return outcomes, report_metrics(
        "call routing",
        awards=award_count,
        empty_calls=empty_count,
        failed_calls=failed_count,
    )


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded call's outcome (ok, empty or error) and any failure reason."""
    outcomes, _ = route_calls(
        Warehouse.fresh(spark), Inputs(spark, data_dir).api_responses
    )
    return outcomes
