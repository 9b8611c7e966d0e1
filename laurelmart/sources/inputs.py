"""Access to a folder of input tables, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from laurelmart import filesystem, schemas
from laurelmart.sources.csv import read_awards_csv

# Fixed run time for jobs given only an input folder, so their results are reproducible.
DEFAULT_RUN_TIME = datetime(2024, 7, 1)


class Dimensions(NamedTuple):
    """The player and team dimension tables that a load uses to look up names."""

    players: DataFrame
    teams: DataFrame


def _table_property(name: str, schema: StructType) -> property:
    def read(inputs: Inputs) -> DataFrame:
        return inputs.spark.read.schema(schema).parquet(inputs.path(name))

    return property(read)


@dataclass(frozen=True)
class Inputs:
    """Input tables read with their declared schemas. Accessing a missing table raises immediately."""

    spark: SparkSession
    folder: str

    teams = _table_property("teams", schemas.TEAMS)
    players = _table_property("players", schemas.PLAYERS)
    award_csv_lines = _table_property("award_csv_lines", schemas.AWARD_CSV_LINES)
    no_award_players = _table_property("no_award_players", schemas.NO_AWARD_PLAYERS)
    api_responses = _table_property("api_responses", schemas.API_RESPONSES)
    stored_facts = _table_property("stored_facts", schemas.STORED_FACTS)
    run_events = _table_property("run_events", schemas.RUN_EVENTS)
    alert_subscriptions = _table_property(
        "alert_subscriptions", schemas.ALERT_SUBSCRIPTIONS
    )
    price_bars = _table_property("price_bars", schemas.PRICE_BARS)

    @property
    def raw_awards(self) -> DataFrame:
        """The raw awards. In place of Parquet, they may come as header CSV in ``raw_awards.csv``."""
        parquet_path = self.path("raw_awards")
        csv_path = f"{self.folder}/raw_awards.csv"
        if not filesystem.exists(self.spark, parquet_path) and filesystem.exists(
            self.spark, csv_path
        ):
            return read_awards_csv(self.spark, csv_path)
        return self.spark.read.schema(schemas.RAW_AWARDS).parquet(parquet_path)

    @property
    def members(self) -> Dimensions:
        """The player and team dimension tables."""
        return Dimensions(self.players, self.teams)

    def path(self, name: str) -> str:
        """Return the Parquet path of the table ``name``."""
        return f"{self.folder}/{name}.parquet"
