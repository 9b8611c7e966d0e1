"""Load raw source data into landing tables: teams, players and each player's awards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart import schemas
from laurelmart.reporting import Report, report_metrics
from laurelmart.session import run_concurrently
from laurelmart.sources.answers import explode_awards
from laurelmart.sources.database import Database
from laurelmart.sources.inputs import Inputs, Dimensions
from laurelmart.sources.service import AwardsService, RecordedService
from laurelmart.sources.warehouse import Table, Warehouse

LANDED_TEAMS = Table("teams", schemas.TEAMS)
LANDED_PLAYERS = Table("players", schemas.PLAYERS)

# In this table, id is the award's zero-based position in the player's API response.
LANDED_AWARDS = Table(
    "landed_awards",
    schemas.schema(
        schemas.schema(player_id=schemas.BIGINT, id=schemas.BIGINT), schemas.RAW_AWARDS
    ),
)


def land_source(
    warehouse: Warehouse,
    service: AwardsService,
    members: Dimensions,
    team_mirrors: Sequence[Warehouse | Database] = (),
) -> Report:
    """Overwrite the team and player tables and append the awards from each successful response.

    The committed team table is then replicated to each of the ``team_mirrors``.
    """

    def land_awards() -> tuple[int, int]:
        responses = service.ask(
            members.players.select(F.col("id").alias("player_id")).distinct()
        )
        award_count = txn.append(
            LANDED_AWARDS, explode_awards(responses).withColumnRenamed("entry_no", "id")
        )
        return award_count, responses.filter(F.col("award_rows") > 0).count()

    with warehouse.change() as txn:
        (award_count, players_with_awards), team_count, player_count = run_concurrently(
            warehouse.spark,
            land_awards,
            lambda: txn.replace(LANDED_TEAMS, members.teams.distinct()),
            lambda: txn.replace(LANDED_PLAYERS, members.players.distinct()),
        )
    for mirror in team_mirrors:
        mirror.replace(LANDED_TEAMS, txn.read(LANDED_TEAMS))
    return report_metrics(
        "landing",
        teams=team_count,
        players=player_count,
        players_with_awards=players_with_awards,
        awards=award_count,
    )


def land_raw_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and return the awards from each listed player's earliest response, with their positions."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    land_source(
        warehouse,
        RecordedService(inputs.api_responses),
        inputs.members,
        [Warehouse.fresh(spark)],
    )
    return warehouse.read(LANDED_AWARDS)
