"""Pre-load validation of price bars."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart.operators.joins import lookup_join
from laurelmart.operators.ordering import with_row_numbers
from laurelmart.plans.prices.history import current_bars
from laurelmart.sources.inputs import Inputs

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")


def check_bars(bars: DataFrame) -> DataFrame:
    """Count refetched, missing, incomplete and invalid bars per symbol.

    A date counts as a trading day if any symbol has a bar for it.
    """
    calendar = with_row_numbers(
        bars.select("bar_date").distinct(), "trading_day", order=["bar_date"]
    )
    is_incomplete = reduce(
        operator.or_,
        (F.isnull(name) | F.isnan(name) for name in PRICE_COLUMNS),
        F.isnull("volume"),
    )
    is_invalid = (
        (F.least(*PRICE_COLUMNS) <= 0)
        | (F.col("volume") < 0)
        | (F.least("open_price", "close_price") < F.col("low_price"))
        | (F.greatest("open_price", "close_price") > F.col("high_price"))
    )
    return (
        lookup_join(current_bars(bars), calendar, ["bar_date"])
        .groupBy("symbol")
        .agg(
            F.count("*").alias("bars"),
            F.min("bar_date").alias("first_date"),
            F.max("bar_date").alias("last_date"),
            F.count_if("refetched").alias("refetched_bars"),
            (F.max("trading_day") - F.min("trading_day") + 1 - F.count("*")).alias(
                "missing_days"
            ),
            F.count_if(is_incomplete).alias("incomplete_bars"),
            F.count_if(~is_incomplete & is_invalid).alias("impossible_bars"),
        )
    )


def price_bar_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report corrections, missing days, missing values and invalid bars for each symbol."""
    return check_bars(Inputs(spark, data_dir).price_bars)
