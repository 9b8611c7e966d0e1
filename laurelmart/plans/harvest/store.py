"""Persisted download state: the award store and the cache of players without awards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelmart import schemas
from laurelmart.functions.numbers import integer_or_null
from laurelmart.operators.rows import union_by_name
from laurelmart.reporting import Report
from laurelmart.session import run_concurrently
from laurelmart.sources.answers import explode_awards
from laurelmart.sources.inputs import Inputs
from laurelmart.sources.warehouse import Transaction, Table, Warehouse

AWARDS = Table("award_store", schemas.RAW_AWARDS)
CACHE = Table("no_award_cache", schemas.NO_AWARD_PLAYERS)
AWARDS_AS_CSV = Table(
    "award_store_csv", schemas.RAW_AWARDS, csv_header=schemas.STANDARD_HEADER
)
CACHE_AS_CSV = Table("no_award_cache_csv", schemas.NO_AWARD_PLAYERS, csv_header=("ID",))


def standings(players: DataFrame, awards: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the download status (``listed``, ``award_rows``, ``cached``) of each player ID in any input."""
    combined = union_by_name(
        players.select(F.col("id").alias("player_id"), F.lit(True).alias("listed")),
        awards.select(
            integer_or_null(F.col("person_id")).alias("player_id"),
            F.lit(True).alias("awarded"),
        ),
        cache.select(F.col("id").alias("player_id"), F.lit(True).alias("cached")),
    )
    return (
        combined.groupBy("player_id")
        .agg(
            (F.count("listed") > 0).alias("listed"),
            F.count("awarded").alias("award_rows"),
            (F.count("cached") > 0).alias("cached"),
        )
        .filter(F.col("player_id").isNotNull())
    )


def get_pending_players(player_status: DataFrame) -> DataFrame:
    """Return the IDs of listed players who have neither awards nor a cache entry."""
    return player_status.filter(
        F.col("listed") & (F.col("award_rows") == 0) & ~F.col("cached")
    ).select("player_id")


def harvest_state(award_count: Column) -> Column:
    """Derive a player's download state from their award count, which is null while unknown."""
    return (
        F.when(award_count > 0, "awards")
        .when(award_count == 0, "no_awards")
        .otherwise("pending")
    )


def awards_to_store(responses: DataFrame) -> DataFrame:
    """Explode ``responses`` into award rows, setting ``person_id`` to the requested player ID."""
    return explode_awards(responses).withColumn(
        "person_id", F.col("player_id").cast("string")
    )


def players_to_cache(responses: DataFrame) -> DataFrame:
    """Return the ``id`` of each player whose response has no awards."""
    return responses.filter(F.col("award_rows") == 0).select(
        F.col("player_id").alias("id")
    )


@dataclass(frozen=True)
class HarvestStore:
    """The award and cache tables in ``warehouse``, committed atomically so they stay consistent if interrupted."""

    warehouse: Warehouse
    awards: Table = AWARDS
    cache: Table = CACHE

    @classmethod
    def as_csv(cls, warehouse: Warehouse) -> HarvestStore:
        """Create a store backed by CSV files with headers, for exchange with other tools."""
        return cls(warehouse, AWARDS_AS_CSV, CACHE_AS_CSV)

    @classmethod
    def copy_of(cls, inputs: Inputs) -> HarvestStore:
        """Create a store seeded from the ``raw_awards`` and ``no_award_players`` inputs."""
        paths = {
            AWARDS: inputs.path("raw_awards"),
            CACHE: inputs.path("no_award_players"),
        }
        return cls(Warehouse.starting_with(inputs.spark, paths))

    def saved_awards(self) -> DataFrame:
        """Read the awards downloaded so far. Raises FileNotFoundError if no download has been saved here."""
        snapshot = self.warehouse.change()
        if not snapshot.has(self.awards):
            raise FileNotFoundError(f"{self.warehouse.root} has no award store")
        return snapshot.read(self.awards)

    def standings(self, players: DataFrame) -> DataFrame:
        """Compute :func:`standings` for ``players`` and all other players in the saved tables."""
        snapshot = self.warehouse.change()
        return standings(players, snapshot.read(self.awards), snapshot.read(self.cache))

    def standings_since(
        self, base_snapshot: Transaction, player_status: DataFrame
    ) -> DataFrame:
        """Update ``player_status`` incrementally, reading only the files appended since ``base_snapshot``."""
        snapshot = self.warehouse.change()
        awards, cache = (
            snapshot.appended_since(base_snapshot, table)
            for table in (self.awards, self.cache)
        )
        return (
            union_by_name(player_status, standings(cache.limit(0), awards, cache))
            .groupBy("player_id")
            .agg(
                *(F.max(name).alias(name) for name in ("listed", "cached")),
                F.sum("award_rows").alias("award_rows"),
            )
        )

    def take_over(self, awards: DataFrame, no_award_ids: DataFrame) -> None:
        """Seed the store with the results of earlier downloads, unless it is already initialized."""
        if not self.warehouse.change().has(self.awards):
            self.add(awards, no_award_ids)

    def add(self, awards: DataFrame, no_award_ids: DataFrame) -> Report:
        """Append raw ``awards`` to the store and ``no_award_ids`` to the cache."""
        with self.warehouse.change() as txn:
            awards_saved, players_cached = run_concurrently(
                txn.spark,
                lambda: txn.append(self.awards, awards),
                lambda: txn.append(self.cache, no_award_ids),
            )
        return {"awards_saved": awards_saved, "players_cached": players_cached}

    def save(self, responses: DataFrame) -> Report:
        """Store the awards in ``responses``, and cache the players who have none."""
        return self.add(awards_to_store(responses), players_to_cache(responses))
