"""Streaming upserts of new and corrected bars into the price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laurelmart import schemas
from laurelmart.plans.prices.history import BAR_KEY, current_bars
from laurelmart.sources.inputs import Inputs
from laurelmart.sources.warehouse import Transaction, Table, Warehouse
from laurelmart.streaming.replay import replay_as_stream
from laurelmart.streaming.runner import process_available_batches

CURRENT_BARS = Table("current_bars", schemas.PRICE_BARS, sort_by=BAR_KEY)


def upsert_bars(warehouse: Warehouse, bars: DataFrame) -> None:
    """Upsert the most recently fetched bar for each symbol and date.

    Only the keys present in a batch are rewritten. The output is range-partitioned by date, so later
    batches, which rarely correct an old bar, can skip those files.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        updates_df = current_bars(batch_df).drop("refetched")
        txn.merge(
            CURRENT_BARS,
            batch_df.select("bar_date", "symbol").distinct(),
            lambda existing_df: current_bars(
                existing_df.unionByName(updates_df).repartitionByRange(
                    "bar_date", "symbol"
                )
            ),
        )

    process_available_batches(warehouse, "current_bars", bars, process_batch)


def price_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all fetched bars as a stream and return the merged price history."""
    warehouse = Warehouse.fresh(spark)
    replay_as_stream(
        Inputs(spark, data_dir),
        "price_bars",
        lambda stream: upsert_bars(warehouse, stream),
    )
    return warehouse.read(CURRENT_BARS)
