"""Download session analysis: where limits would have stopped each session, and API failure streaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.functions.aggregates import total
from laurelmart.operators.ordering import with_preceding_aggregates
from laurelmart.plans.harvest.limits import DOWNLOAD_LIMITS, UNLIMITED, Limits
from laurelmart.sources.answers import CALL_ORDER, summarize_calls
from laurelmart.sources.inputs import Inputs


def _is_below_limit(count_col: str, limit: int) -> Column:
    return F.lit(True) if limit == UNLIMITED else F.col(count_col) < limit


def apply_limits(calls: DataFrame, limits: Limits = DOWNLOAD_LIMITS) -> DataFrame:
    """Compute the metrics and stop reason each session would have had under ``limits``."""
    failed = F.col("failed")
    award_rows = F.col("award_rows")
    with_running_counts = with_preceding_aggregates(
        calls,
        ["session_id"],
        CALL_ORDER,
        sums={"calls_before": F.lit(1), "failures_before": failed.cast("int")},
    )
    is_processed = _is_below_limit("calls_before", limits.players) & _is_below_limit(
        "failures_before", limits.errors
    )
    stop_reason = (
        F.when(F.col("processed") == F.col("calls"), "finished")
        .when(F.col("processed") == limits.players, "player_limit")
        .otherwise("error_limit")
    )
    return (
        with_running_counts.groupBy("session_id")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(is_processed).alias("processed"),
            F.count_if(is_processed & (award_rows > 0)).alias("with_awards"),
            F.count_if(is_processed & (award_rows == 0)).alias("empty_calls"),
            F.count_if(is_processed & failed).alias("errors"),
            total(award_rows, where=is_processed).alias("award_rows"),
            F.max_by("response_id", F.when(is_processed, F.col("calls_before"))).alias(
                "last_response_id"
            ),
        )
        .withColumn("stop_reason", stop_reason)
    )


def find_failure_streaks(calls: DataFrame) -> DataFrame:
    """Return one row per maximal run of consecutive failed calls within a session.

    Uses gaps-and-islands grouping: the calls in a streak and the successful call that ends it
    have the same number of preceding successful calls.
    """
    failed = F.col("failed")
    with_running_counts = with_preceding_aggregates(
        calls,
        ["session_id"],
        CALL_ORDER,
        sums={"calls_before": F.lit(1), "good_before": (~failed).cast("int")},
    )
    return (
        with_running_counts.groupBy("session_id", "good_before")
        .agg(
            F.min_by("response_id", "calls_before").alias("first_response_id"),
            F.min("requested_at").alias("began_at"),
            F.max(F.when(failed, F.col("requested_at"))).alias("last_failed_at"),
            F.count_if(failed).alias("failures"),
            F.count_distinct(F.when(failed, F.col("player_id"))).alias("players"),
            F.max(F.when(~failed, F.col("requested_at"))).alias("recovered_at"),
        )
        .filter(F.col("failures") > 0)
        .drop("good_before")
    )


def session_error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where a limit of 500 players or 10 errors would have stopped each download session."""
    return apply_limits(summarize_calls(Inputs(spark, data_dir).api_responses))


def api_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report awards API outages, defined as runs of consecutive failed calls within a session."""
    return find_failure_streaks(summarize_calls(Inputs(spark, data_dir).api_responses))
