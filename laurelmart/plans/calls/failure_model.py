"""Predict API call failures so that a download can pause before it exhausts its error budget.

Failures occur in bursts, recur for certain players and are more common at some times of day. The
features capture these three patterns using only the call's timestamp and the preceding calls.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.functions.times import timestamp_ntz_literal
from laurelmart.operators.ordering import with_preceding_aggregates
from laurelmart.operators.rates import OutcomeCounts, mean_squared_error
from laurelmart.reporting import Report, report_metrics
from laurelmart.scratch import stage
from laurelmart.sources.answers import CALL_ORDER, summarize_calls
from laurelmart.sources.inputs import Inputs
from laurelmart.sources.warehouse import Warehouse

MODEL_NAME = "fetch_failure_model"
FEATURES = ("previous_failed", "player_record", "part_of_day")
TRAIN_UNTIL = datetime(2024, 5, 1)


def build_call_features(calls: DataFrame) -> DataFrame:
    """Return the :data:`FEATURES` of each distinct call, along with its ID, timestamp and outcome."""
    failed = F.col("failed")
    session_history = with_preceding_aggregates(
        calls, ["session_id"], CALL_ORDER, latest={"previous_failed": failed}
    )
    player_history = with_preceding_aggregates(
        session_history,
        ["player_id"],
        CALL_ORDER,
        sums={
            "player_failures": failed.cast("int"),
            "player_answers": (~failed).cast("int"),
        },
    )
    # Cap the player's prior failure count at three; any prior success overrides it.
    capped_failures = F.least("player_failures", F.lit(3)).cast("string")
    player_status = F.when(F.col("player_answers") > 0, "answered").otherwise(
        capped_failures
    )
    return player_history.select(
        *CALL_ORDER,
        "failed",
        "previous_failed",
        player_status.alias("player_record"),
        F.floor(F.hour("requested_at") / 6).alias("part_of_day"),
    )


def predict_failures(
    warehouse: Warehouse, calls: DataFrame, train_until: datetime
) -> tuple[DataFrame, Report]:
    """Train on the calls before ``train_until``, save the model, and score the remaining calls.

    Returns their ``fail_probability`` and a report comparing the model's error with a baseline that
    uses only the outcome of the session's previous call.
    """
    features_df = stage(build_call_features(calls))
    is_training = F.col("requested_at") < timestamp_ntz_literal(train_until)
    model = OutcomeCounts.of(
        features_df.filter(is_training), "failed", FEATURES
    ).model()
    model.save(warehouse, MODEL_NAME)
    test_df = features_df.filter(~is_training)
    metrics_df = test_df.agg(
        mean_squared_error(model.probability(), "failed").alias("model_error"),
        mean_squared_error(model.baseline().probability(), "failed").alias(
            "baseline_error"
        ),
    )
    predictions = test_df.select(
        "response_id", "failed", model.probability().alias("fail_probability")
    )
    return predictions, report_metrics(
        "fetch failure model", **metrics_df.first().asDict()
    )


def fetch_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability of each call from May 2024 onwards, training on earlier calls."""
    calls = summarize_calls(Inputs(spark, data_dir).api_responses)
    predictions, _ = predict_failures(Warehouse.fresh(spark), calls, TRAIN_UNTIL)
    return predictions
