"""Transformations from awards to fact rows, shared by all loads.

To keep shuffles small, awards are reduced to their grain: two ids and six award columns. Dimension
attributes depend only on the ids, so they are joined last, or once rows are already partitioned by player.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelmart.functions.aggregates import total
from laurelmart.functions.numbers import cleaned_rank, integer_or_null
from laurelmart.functions.text import overlong_columns
from laurelmart.functions.times import timestamp_ntz_literal
from laurelmart.operators.joins import lookup_join, prefilter_by_keys
from laurelmart.operators.ordering import with_row_numbers_and_count
from laurelmart.operators.rows import observe_metrics
from laurelmart.operators.sizes import is_small
from laurelmart.plans.facts.tables import (
    PLAYER_COLUMN_MAPPING,
    STORAGE_ORDER,
    get_rejects_table,
)
from laurelmart.plans.ingest.cleaning import QUARANTINED_AWARDS
from laurelmart.reporting import Report
from laurelmart.schemas import AWARD_DETAILS, GRAIN, DIMENSION_COLUMNS
from laurelmart.scratch import stage
from laurelmart.sources.inputs import Dimensions
from laurelmart.sources.warehouse import Transaction, Table


class FactTableStats(NamedTuple):
    """Row count and maximum id (0 if empty) of a fact table."""

    rows: int
    highest_id: int


def totals(facts: DataFrame) -> FactTableStats:
    """Compute the row count and maximum id, reading only the id column."""
    return FactTableStats(*facts.agg(F.count("*"), F.zeroifnull(F.max("id"))).first())


def get_table_stats(txn: Transaction, table: Table) -> FactTableStats:
    """Return the stats cached by the last load, falling back to a scan of the id column."""
    if table.name not in txn.notes:
        txn.notes[table.name] = (
            list(totals(txn.read(table, ["id"]))) if txn.paths(table) else [0, 0]
        )
    return FactTableStats(*txn.notes[table.name])


def delete_facts(txn: Transaction, table: Table, keys: DataFrame) -> int:
    """Delete the facts matching the distinct ``keys`` and return the number of rows deleted.

    Cached stats are kept up to date unless the maximum id is deleted.
    """
    cached_stats = txn.notes.get(table.name)
    rows_deleted = txn.delete(table, keys)
    if (
        cached_stats
        and rows_deleted
        and txn.read(table, ["id"], where=F.col("id") == cached_stats[1]).count()
    ):
        txn.notes[table.name] = [cached_stats[0] - rows_deleted, cached_stats[1]]
    return rows_deleted


def insert_facts(txn: Transaction, table: Table, facts: DataFrame) -> int:
    """Append ``facts`` and return their row count. Their ids must follow the table's maximum id without gaps."""
    stats_before = get_table_stats(txn, table)
    rows_added = txn.append(table, facts)
    txn.notes[table.name] = [
        stats_before.rows + rows_added,
        stats_before.highest_id + rows_added,
    ]
    return rows_added


def select_player_columns(players: DataFrame) -> DataFrame:
    """Project ``players`` to the fact table's column names, without deduplicating."""
    columns = [
        F.col(source).alias(target) for target, source in PLAYER_COLUMN_MAPPING.items()
    ]
    return players.select(F.col("id").alias("player_id"), *columns)


def build_player_dimension(players: DataFrame) -> DataFrame:
    """Return one row per player, using the fact table's column names."""
    return select_player_columns(players).distinct()


def prune_players_for_join(df: DataFrame, players: DataFrame) -> DataFrame:
    """Prefilter a large ``players`` table to the ids in a small ``df`` to avoid a shuffle; otherwise return it as is."""
    if is_small(df) and not is_small(players):
        return prefilter_by_keys(
            players, df.select(F.col("player_id").alias("id")).distinct()
        )
    return players


def build_team_dimension(teams: DataFrame, upper_case: bool = True) -> DataFrame:
    """Return one row per team, using the fact table's column names. A null founding year defaults to 0."""
    return teams.select(
        F.col("id").alias("team_id"),
        (F.upper("full_name") if upper_case else F.col("full_name")).alias("team"),
        F.col("abbreviation").alias("team_abb"),
        F.col("city").alias("team_city"),
        F.col("state").alias("team_state"),
        F.zeroifnull("year_founded").alias("team_year_founded"),
    ).distinct()


def group_teams_by_name(teams: DataFrame) -> DataFrame:
    """Return the ``team_count`` and the minimum and maximum team id for each upper-cased ``team`` name."""
    return (
        build_team_dimension(teams)
        .filter(F.col("team").isNotNull())
        .groupBy("team")
        .agg(
            F.count("*").alias("team_count"),
            F.min("team_id").alias("first_team_id"),
            F.max("team_id").alias("last_team_id"),
        )
    )


def match_teams(awards: DataFrame, teams: DataFrame) -> DataFrame:
    """Join awards to teams by case-insensitive name and return one grain row per match. Ranks must be numeric."""
    renamed = awards.withColumnsRenamed(
        {"subtype1": "award_subtype1", "subtype2": "award_subtype2"}
    )
    normalized = renamed.select(
        "player_id", F.upper("team").alias("team"), *AWARD_DETAILS
    )
    return lookup_join(
        normalized, build_team_dimension(teams).select("team", "team_id"), ["team"]
    ).select(*GRAIN)


def extract_grains(awards: DataFrame, teams: DataFrame) -> DataFrame:
    """Extract grain rows, keeping duplicates, from ``awards`` with a ``player_id`` and otherwise raw string columns."""
    with_parsed_rank = awards.withColumn(
        "all_nba_team_number", cleaned_rank(F.col("all_nba_team_number"))
    )
    return match_teams(with_parsed_rank, teams)


def build_numbered_grains(awards: DataFrame, teams: DataFrame) -> tuple[DataFrame, int]:
    """Return the staged, deduplicated grain rows of ``awards`` with an ``id`` starting at 1, and their count."""
    return with_row_numbers_and_count(extract_grains(awards, teams).distinct(), "id")


def with_player_columns(df: DataFrame, players: DataFrame) -> DataFrame:
    """Left-join the player name and flag columns, which are null for unknown players. ``df`` is read twice."""
    return lookup_join(
        df,
        build_player_dimension(prune_players_for_join(df, players)),
        ["player_id"],
        "left",
    )


def join_dimensions(
    grains: DataFrame, members: Dimensions, clustered: bool = False
) -> DataFrame:
    """Join the dimensions to staged ``grains`` to produce the 16 business columns.

    If ``clustered``, :func:`by_season` repartitions right after the last shuffle join, while rows are as
    narrow as possible. Range partitioning reads its input twice, first to sample it, so the output of
    that join is staged. The player join is skipped if ``grains`` already has the player columns.
    """
    teams = build_team_dimension(members.teams)
    has_player_columns = set(PLAYER_COLUMN_MAPPING) <= set(grains.columns)
    steps = [
        lambda df: (
            df if has_player_columns else with_player_columns(df, members.players)
        ),
        lambda df: lookup_join(df, teams, ["team_id"], "left"),
    ]
    if clustered:
        repartition_index = (
            2
            if not is_small(teams)
            else 0 if has_player_columns or is_small(members.players) else 1
        )
        steps[repartition_index:repartition_index] = (
            [stage, by_season] if repartition_index else [by_season]
        )
    return reduce(lambda df, step: step(df), steps, grains)


def build_fact_rows(
    numbered_grains: DataFrame,
    members: Dimensions,
    run_time: datetime,
    after_id: int = 0,
    clustered: bool = False,
) -> DataFrame:
    """Build facts from grain rows numbered from 1, with ids offset by ``after_id`` and ``run_time`` as the load time."""
    audit_columns = {
        "id": F.col("id") + after_id,
        "fh_proceso": timestamp_ntz_literal(run_time),
    }
    return join_dimensions(numbered_grains, members, clustered).withColumns(
        audit_columns
    )


def by_season(facts: DataFrame) -> DataFrame:
    """Range-partition ``facts`` evenly by season and player so that readers can skip most files.

    A salt spreads a skewed player across partitions. It hashes the row together with its
    source partition id, so that duplicate rows can be spread too.
    """
    salt = F.xxhash64(
        F.spark_partition_id(),
        *(name for name in facts.columns if name not in DIMENSION_COLUMNS),
    )
    return (
        facts.withColumn("_tie", salt)
        .repartitionByRange(*STORAGE_ORDER, "_tie")
        .drop("_tie")
    )


def validate_awards(txn: Transaction, awards: DataFrame, teams: DataFrame) -> Report:
    """Quarantine raw awards without a parseable person_id, and return validation and team match metrics."""
    team_counts = group_teams_by_name(teams).select(
        F.col("team").alias("_team"), "team_count"
    )
    has_valid_id = integer_or_null(F.col("person_id")).isNotNull()
    validated, observation = observe_metrics(
        lookup_join(
            awards.withColumn("_team", F.upper("team")), team_counts, ["_team"], "left"
        ).withColumn("_ok", has_valid_id),
        awards_read=F.count("*"),
        awards_without_team=F.count_if(F.col("_ok") & F.col("team_count").isNull()),
        candidates=total("team_count", where=F.col("_ok")),
    )
    quarantined_count = txn.replace(QUARANTINED_AWARDS, validated.filter(~F.col("_ok")))
    return {**observation.get, "awards_quarantined": quarantined_count}


def split_by_byte_limits(df: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows within the byte limits of ``table`` and rejected rows with their ``reasons``."""
    validated = df.withColumn("reasons", overlong_columns(table.byte_limits))
    return validated.filter(F.col("reasons").isNull()).drop(
        "reasons"
    ), validated.filter(F.col("reasons").isNotNull())


def append_with_rejects(txn: Transaction, table: Table, df: DataFrame) -> Report:
    """Append the rows of ``df`` that are within the byte limits of ``table``. Ids must already be assigned.

    The remaining rows are written, untruncated, to the rejects table in the same pass.
    """
    stats_before = get_table_stats(txn, table)
    is_rejected = F.col("reasons").isNotNull()
    validated, observation = observe_metrics(
        df.withColumn("reasons", overlong_columns(table.byte_limits)),
        highest_id=F.coalesce(
            F.max(F.when(~is_rejected, F.col("id"))), F.lit(stats_before.highest_id)
        ),
    )
    rows_stored, rows_rejected = txn.append_apart(
        table, get_rejects_table(table), validated, aside=is_rejected
    )
    txn.notes[table.name] = [
        stats_before.rows + rows_stored,
        observation.get["highest_id"],
    ]
    return {
        "rows_stored": rows_stored,
        "rows_refused": rows_rejected,
        **observation.get,
    }


def overwrite_with_rejects(txn: Transaction, table: Table, df: DataFrame) -> Report:
    """Recreate ``table`` and its rejects table, then load ``df`` with :func:`append_with_rejects`."""
    txn.recreate(table)
    txn.recreate(get_rejects_table(table))
    return append_with_rejects(txn, table, df)
