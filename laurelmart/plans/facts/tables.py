"""Fact table definitions and related helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from laurelmart import schemas
from laurelmart.sources.inputs import Inputs
from laurelmart.sources.warehouse import Table, Warehouse

# Cluster rows by season, and sort by ascending player ID within each season.
STORAGE_ORDER = ("season", "player_id")


def season_folder(season: Column | str = "season") -> Column:
    """Map any season to a partition directory name. Files retain the season, so null and empty stay distinct."""
    valid_season = F.nullif(
        F.regexp_extract(season, r"\A[0-9]{4}(-[0-9]{2})?\z", 0), F.lit("")
    )
    return F.coalesce(
        valid_season, F.concat(F.lit("other-"), F.md5(season)), F.lit("unknown")
    )


# One row per distinct award for a player and team, with its load timestamp.
FACTS = Table(
    "facts",
    schemas.STORED_FACTS,
    STORAGE_ORDER,
    byte_limits=schemas.BYTE_LIMITS,
    folder_of=season_folder,
)

# One row per award occurrence, so that weekly and monthly awards can be counted.
OCCURRENCE_FACTS = Table(
    "occurrence_facts",
    schemas.select_fields(schemas.STORED_FACTS, ["id", *schemas.BUSINESS_COLUMNS]),
    STORAGE_ORDER,
    byte_limits=schemas.BYTE_LIMITS,
)

# Maps denormalized fact columns to their names in the player dimension.
PLAYER_COLUMN_MAPPING = {
    "player_fst_name": "first_name",
    "player_lst_name": "last_name",
    "player_is_active": "is_active",
}

# One row per API response entry, with or without a known team.
DEFAULT_TEAM_FACTS = Table(
    "default_team_facts",
    schemas.rename_fields(OCCURRENCE_FACTS.schema, PLAYER_COLUMN_MAPPING),
    STORAGE_ORDER,
    byte_limits={
        PLAYER_COLUMN_MAPPING.get(name, name): limit
        for name, limit in schemas.BYTE_LIMITS.items()
    },
)

# The team_id of facts that have no known team.
UNKNOWN_TEAM_ID = 0


def get_rejects_table(table: Table) -> Table:
    """Return the rejects table for ``table``. Its ``reasons`` column lists the columns that failed validation."""
    return Table(
        f"{table.name}_rejects",
        schemas.schema(table.schema, reasons=schemas.STRING),
        sparse=True,
    )


def create_seeded_warehouse(inputs: Inputs, table: Table = FACTS) -> Warehouse:
    """Create a warehouse with ``table`` seeded from the ``stored_facts`` input."""
    return Warehouse.starting_with(inputs.spark, {table: inputs.path("stored_facts")})
