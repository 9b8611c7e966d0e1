"""Input table schemas and fact table column groups."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
SECONDS = DecimalType(18, 2)
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(source: StructType, names: Iterable[str]) -> StructType:
    """Return a schema with the named fields of ``source``, in the given order."""
    return StructType([source[name] for name in names])


def rename_fields(source: StructType, name_mapping: Mapping[str, str]) -> StructType:
    """Return ``source`` with fields renamed according to ``name_mapping``."""
    return schema(
        **{name_mapping.get(field.name, field.name): field.dataType for field in source}
    )


TEAMS = schema(
    id=BIGINT,
    full_name=STRING,
    abbreviation=STRING,
    city=STRING,
    state=STRING,
    year_founded=INT,
)

PLAYERS = schema(id=BIGINT, first_name=STRING, last_name=STRING, is_active=BOOLEAN)

# Maps each award column to its source name in CSV headers and API responses.
AWARD_HEADER = {
    "person_id": "PERSON_ID",
    "first_name": "FIRST_NAME",
    "last_name": "LAST_NAME",
    "team": "TEAM",
    "description": "DESCRIPTION",
    "all_nba_team_number": "ALL_NBA_TEAM_NUMBER",
    "season": "SEASON",
    "award_month": "MONTH",
    "award_week": "WEEK",
    "conference": "CONFERENCE",
    "award_type": "TYPE",
    "subtype1": "SUBTYPE1",
    "subtype2": "SUBTYPE2",
    "subtype3": "SUBTYPE3",
}
AWARD_COLUMNS = tuple(AWARD_HEADER)
STANDARD_HEADER = tuple(AWARD_HEADER.values())

RAW_AWARDS = schema(**dict.fromkeys(AWARD_COLUMNS, STRING))

AWARD_CSV_LINES = schema(file_name=STRING, line_no=INT, line_text=STRING)

NO_AWARD_PLAYERS = schema(id=BIGINT)

PLAYER_IDS = schema(player_id=BIGINT)

API_RESPONSES = schema(
    response_id=BIGINT,
    session_id=BIGINT,
    player_id=BIGINT,
    requested_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    http_status=INT,
    payload=STRING,
    error_text=STRING,
)

STORED_FACTS = schema(
    id=BIGINT,
    player_id=BIGINT,
    player_fst_name=STRING,
    player_lst_name=STRING,
    player_is_active=BOOLEAN,
    team_id=BIGINT,
    team=STRING,
    team_abb=STRING,
    team_city=STRING,
    team_state=STRING,
    team_year_founded=INT,
    description=STRING,
    all_nba_team_number=INT,
    season=STRING,
    award_type=STRING,
    award_subtype1=STRING,
    award_subtype2=STRING,
    fh_proceso=TIMESTAMP,
)

RUN_EVENTS = schema(
    event_id=BIGINT,
    run_id=BIGINT,
    step=STRING,
    run_mode=STRING,
    player_id=BIGINT,
    attempt=INT,
    started=TIMESTAMP,
    ended=TIMESTAMP,
    rows_handled=BIGINT,
    error_text=STRING,
)

ALERT_SUBSCRIPTIONS = schema(
    subscription_id=BIGINT, alert_types=STRING, recipients=STRING
)

PRICE_BARS = schema(
    symbol=STRING,
    bar_date=TIMESTAMP,
    open_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close_price=DOUBLE,
    volume=BIGINT,
    dividends=DOUBLE,
    stock_splits=DOUBLE,
    fetched_at=TIMESTAMP,
)

FACT_COLUMNS = tuple(STORED_FACTS.names)

# All fact columns except the surrogate key (id) and the load time (fh_proceso).
BUSINESS_COLUMNS = FACT_COLUMNS[1:-1]

# Fact columns sourced from the award record.
AWARD_DETAILS = (
    "description",
    "all_nba_team_number",
    "season",
    "award_type",
    "award_subtype1",
    "award_subtype2",
)

# Natural key of an award in the fact table, compared with null-safe equality.
GRAIN = ("player_id", "team_id", *AWARD_DETAILS)

# Fact columns denormalized from the player and team dimensions; functionally dependent on the grain.
DIMENSION_COLUMNS = tuple(name for name in BUSINESS_COLUMNS if name not in GRAIN)

# Maximum string length, in UTF-8 bytes, that the SQL warehouse accepts for each fact column.
BYTE_LIMITS = {
    "player_fst_name": 100,
    "player_lst_name": 100,
    "team": 256,
    "team_abb": 10,
    "team_city": 100,
    "team_state": 100,
    "description": 256,
    "season": 10,
    "award_type": 25,
    "award_subtype1": 25,
    "award_subtype2": 25,
}
