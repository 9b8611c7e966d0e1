"""Load the trailing history of daily share prices."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart import schemas
from laurelmart.functions.times import timestamp_ntz_literal
from laurelmart.reporting import Report, report_metrics
from laurelmart.session import create_literal_df
from laurelmart.sources.inputs import DEFAULT_RUN_TIME, Inputs
from laurelmart.sources.warehouse import Table, Warehouse

BAR_KEY = ("symbol", "bar_date")

# Sentinel values for the marker row that each load appends per symbol, timestamped with the run time.
MARKER_BAR = {
    "open_price": 2,
    "high_price": 3,
    "low_price": 4,
    "close_price": 5,
    "volume": 6,
    "dividends": 7,
    "stock_splits": 8,
}

PRICE_HISTORY = Table(
    "price_history",
    schemas.select_fields(schemas.PRICE_BARS, ["symbol", *MARKER_BAR, "bar_date"]),
    BAR_KEY,
)

DEFAULT_AS_OF = datetime(2024, 6, 14)


def current_bars(bars: DataFrame) -> DataFrame:
    """Return the latest fetched bar per symbol and date; ``refetched`` flags bars with an earlier fetch.

    Rows for a key from the same fetch are exact duplicates, so a per-column ``max_by`` cannot mix
    values from different bars, and it lets Spark use hash aggregation.
    """
    return bars.groupBy(*BAR_KEY).agg(
        *(F.max_by(name, "fetched_at").alias(name) for name in MARKER_BAR),
        F.max("fetched_at").alias("fetched_at"),
        (F.min("fetched_at") < F.max("fetched_at")).alias("refetched"),
    )


def load_history(
    warehouse: Warehouse,
    bars: DataFrame,
    as_of: datetime,
    run_time: datetime,
    months: int = 12,
    symbols: Sequence[str] | None = None,
) -> Report:
    """Overwrite the history of ``symbols`` (default: all) with the trailing ``months`` up to ``as_of``.

    Also appends one marker row per loaded symbol.
    """
    start_time = timestamp_ntz_literal(as_of) - F.make_ym_interval(
        F.lit(0), F.lit(months)
    )
    filtered_bars = bars.filter(
        (F.col("bar_date") > start_time)
        & (F.col("bar_date") <= timestamp_ntz_literal(as_of))
    )
    with warehouse.change() as txn:
        if symbols is None:
            txn.recreate(PRICE_HISTORY)
        else:
            filtered_bars = filtered_bars.filter(F.col("symbol").isin(*symbols))
            keys = [{"symbol": symbol} for symbol in set(symbols)]
            txn.delete(
                PRICE_HISTORY,
                create_literal_df(
                    warehouse.spark, keys, schemas.schema(symbol=schemas.STRING)
                ),
            )
        bar_count = txn.append(PRICE_HISTORY, current_bars(filtered_bars))
        marker = {name: F.lit(value) for name, value in MARKER_BAR.items()} | {
            "bar_date": timestamp_ntz_literal(run_time)
        }
        symbol_count = txn.append(
            PRICE_HISTORY, filtered_bars.select("symbol").distinct().withColumns(marker)
        )
    return report_metrics("price history", symbols=symbol_count, bars=bar_count)


def price_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return each symbol's trailing year of daily bars, plus its load marker row."""
    warehouse = Warehouse.fresh(spark)
    load_history(
        warehouse, Inputs(spark, data_dir).price_bars, DEFAULT_AS_OF, DEFAULT_RUN_TIME
    )
    return warehouse.read(PRICE_HISTORY)
