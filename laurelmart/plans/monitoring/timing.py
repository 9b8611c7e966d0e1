"""Step duration metrics: daily statistics, approximate quantiles and a regression on row count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laurelmart.functions.aggregates import total
from laurelmart.operators.joins import lookup_join
from laurelmart.plans.monitoring.events import (
    TIMEOUT_SECONDS,
    duration,
    elapsed,
    failed,
    succeeded,
)
from laurelmart.schemas import SECONDS
from laurelmart.scratch import stage
from laurelmart.sources.inputs import Inputs

STEP_KEY = ("step", "run_mode")

QUANTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# Minimum number of events required to report regression coefficients.
MIN_EVENTS_TO_FIT = 10


def compute_daily_timing(
    events: DataFrame, timeout_seconds: float = TIMEOUT_SECONDS
) -> DataFrame:
    """Compute attempts, failures and the total, lower median and max elapsed time per day, step and mode.

    The exact median is computed from a histogram with one row per distinct elapsed time (0.01 s
    resolution), so the window partition size does not grow with the number of attempts.
    """
    group_cols = ["run_day", *STEP_KEY]
    seconds = F.col("seconds")
    attempts = F.col("attempts")
    histogram = (
        events.select(
            "event_id",
            F.col("started").cast("date").alias("run_day"),
            *STEP_KEY,
            failed().alias("failed"),
            F.when(succeeded(), elapsed()).alias("seconds"),
        )
        .distinct()
        .groupBy(*group_cols, "seconds")
        .agg(F.count("*").alias("attempts"), F.count_if("failed").alias("failures"))
    )
    timed_attempts = F.sum(F.when(seconds.isNotNull(), attempts))
    window = Window.partitionBy(*group_cols)
    return (
        histogram.withColumn(
            "past_middle",
            2 * timed_attempts.over(window.orderBy(seconds))
            >= timed_attempts.over(window),
        )
        .groupBy(*group_cols)
        .agg(
            total(attempts).alias("attempts"),
            total("failures").alias("failures"),
            total(attempts - F.col("failures"), where=seconds.isNull()).alias("killed"),
            total(attempts, where=seconds > timeout_seconds).alias("over_threshold"),
            F.sum(seconds * attempts).cast(SECONDS).alias("total_s"),
            F.min(F.when(F.col("past_middle"), seconds)).alias("median_s"),
            F.max(seconds).alias("max_s"),
        )
    )


def _get_event_durations(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated successful events with their exact duration in ``seconds``, excluding negative durations."""
    return (
        events.filter(succeeded() & (F.col("ended") >= F.col("started")))
        .select(
            "event_id",
            *STEP_KEY,
            *extra_cols,
            duration().cast("double").alias("seconds"),
        )
        .distinct()
    )


def estimate_duration_quantiles(events: DataFrame) -> DataFrame:
    """Estimate median and tail durations per step and mode using mergeable quantile sketches."""
    quantiles = F.percentile_approx(
        "seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _get_event_durations(events)
        .groupBy(*STEP_KEY)
        .agg(
            F.count("*").alias("events"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
            F.max("seconds").alias("max_s"),
        )
    )


def fit_duration_model(
    events: DataFrame, timeout_seconds: float = TIMEOUT_SECONDS
) -> DataFrame:
    """Fit a least-squares regression of duration on row count per step and mode, and count slow outliers."""
    samples = stage(
        _get_event_durations(
            events.filter(F.col("rows_handled").isNotNull()), "rows_handled"
        ).drop("event_id")
    )
    can_fit = (F.count("*") >= MIN_EVENTS_TO_FIT) & (
        F.min("rows_handled") < F.max("rows_handled")
    )
    coefficients = stage(
        samples.groupBy(*STEP_KEY).agg(
            F.count("*").alias("events"),
            F.when(can_fit, F.regr_intercept("seconds", "rows_handled")).alias(
                "base_s"
            ),
            F.when(can_fit, F.regr_slope("seconds", "rows_handled")).alias("per_row_s"),
        )
    )
    residual = F.col("seconds") - (
        F.col("base_s") + F.col("per_row_s") * F.col("rows_handled")
    )
    return (
        lookup_join(samples, coefficients, STEP_KEY)
        .groupBy(*coefficients.columns)
        .agg(
            F.sqrt(F.avg(residual * residual)).alias("rmse_s"),
            F.sum((residual > timeout_seconds).cast("bigint")).alias("slow_events"),
        )
    )


def step_timing_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report durations, failures and attempts over the timeout threshold per day and step."""
    return compute_daily_timing(Inputs(spark, data_dir).run_events)


def approx_step_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each step's median and tail durations to help choose a timeout threshold."""
    return estimate_duration_quantiles(Inputs(spark, data_dir).run_events)


def step_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each step's duration as a linear function of row count, so timeouts can scale with load size."""
    return fit_duration_model(Inputs(spark, data_dir).run_events)
