"""Predict active status from award history, for players with no dimension record or no ``is_active`` flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.functions.numbers import start_year
from laurelmart.operators.rates import DEFAULT_PRIOR, OutcomeCounts, mean_squared_error
from laurelmart.plans.ingest.cleaning import filter_valid_id_awards
from laurelmart.reporting import Report, report_metrics
from laurelmart.scratch import stage
from laurelmart.sources.inputs import Inputs
from laurelmart.sources.warehouse import Warehouse

MODEL_NAME = "player_active_model"
FEATURES = ("honoured_recently", "last_year")

# An award is recent if its season began in this year or later.
RECENT_FROM = 2022

# Labelled players whose id is divisible by this value are held out of training for evaluation.
HOLDOUT_MODULUS = 5


def build_player_features(
    awards: DataFrame, cutoff_year: int = RECENT_FROM
) -> DataFrame:
    """Build :data:`FEATURES` for each player with awards, clipping years to a range around ``cutoff_year``."""
    last_year = F.least(
        F.greatest("last_year", F.lit(cutoff_year - 10)), F.lit(cutoff_year + 5)
    )
    return (
        filter_valid_id_awards(awards)
        .groupBy("player_id")
        .agg(F.max(start_year(F.col("season"))).alias("last_year"))
        .withColumns(
            {"honoured_recently": last_year >= cutoff_year, "last_year": last_year}
        )
    )


def predict_activity(
    warehouse: Warehouse, awards: DataFrame, players: DataFrame
) -> tuple[DataFrame, Report]:
    """Train on labelled players outside the holdout set, save the model, and score all players with awards.

    Returns each player's ``active_probability`` and a report comparing the model's holdout MSE with
    that of a baseline using only the ``honoured_recently`` feature.
    """
    labels = players.groupBy(F.col("id").alias("player_id")).agg(
        F.max("is_active").alias("is_active")
    )
    has_label = F.col("is_active").isNotNull()
    features = stage(
        build_player_features(awards)
        .join(labels, "player_id", "left")
        .withColumn("held_out", has_label & (F.col("player_id") % HOLDOUT_MODULUS == 0))
    )
    counts = OutcomeCounts.of(
        features.filter(has_label & ~F.col("held_out")), "is_active", FEATURES
    )
    model = counts.model(unseen=DEFAULT_PRIOR)
    model.save(warehouse, MODEL_NAME)
    metrics = features.filter("held_out").agg(
        mean_squared_error(model.probability(), "is_active").alias("model_error"),
        mean_squared_error(model.baseline().probability(), "is_active").alias(
            "baseline_error"
        ),
    )
    scored = features.select(
        "player_id",
        "is_active",
        "held_out",
        model.probability().alias("active_probability"),
    )
    return scored, report_metrics("player activity model", **metrics.first().asDict())


def player_active_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each player with awards is active, using only award features."""
    inputs = Inputs(spark, data_dir)
    scored, _ = predict_activity(
        Warehouse.fresh(spark), inputs.raw_awards, inputs.players
    )
    return scored
