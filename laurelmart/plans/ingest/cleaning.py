"""Clean raw, string-typed awards into a typed staging table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart import schemas
from laurelmart.functions.numbers import cleaned_rank, integer_or_null
from laurelmart.functions.times import date_or_null
from laurelmart.operators.grouping import distinct_rows
from laurelmart.operators.rows import observe_metrics
from laurelmart.reporting import Report, report_metrics
from laurelmart.session import run_concurrently
from laurelmart.sources.csv import stage_if_csv
from laurelmart.sources.inputs import Inputs
from laurelmart.sources.warehouse import Table, Warehouse

# Raw awards that cannot be matched to a player because their person_id is not a 64-bit integer.
QUARANTINED_AWARDS = Table("quarantined_awards", schemas.RAW_AWARDS, sparse=True)

_COLUMN_TYPES = {
    "person_id": schemas.BIGINT,
    "all_nba_team_number": schemas.INT,
    "award_month": schemas.TIMESTAMP,
    "award_week": schemas.TIMESTAMP,
}

TYPED_AWARDS = Table(
    "typed_awards",
    schemas.schema(
        **{
            name: _COLUMN_TYPES.get(name, schemas.STRING)
            for name in schemas.AWARD_COLUMNS
        }
    ),
)


def filter_valid_id_awards(awards: DataFrame) -> DataFrame:
    """Return the raw awards with a valid person_id, adding its parsed value as ``player_id``."""
    return awards.withColumn("player_id", integer_or_null(F.col("person_id"))).filter(
        F.col("player_id").isNotNull()
    )


def filter_invalid_id_awards(awards: DataFrame) -> DataFrame:
    """Return the raw awards whose person_id is not a 64-bit integer."""
    return awards.filter(integer_or_null(F.col("person_id")).isNull())


def is_unparsable_date(text: Column) -> Column:
    """Check whether ``text`` is non-empty and cannot be parsed as a date."""
    return (text != "") & date_or_null(text).isNull()


def typed_awards(awards: DataFrame) -> DataFrame:
    """Cast the award columns and drop rows with an invalid person_id. Invalid ranks become 0 and invalid dates null."""
    parsed_awards = awards.select(*schemas.AWARD_COLUMNS).withColumns(
        {
            "person_id": integer_or_null(F.col("person_id")),
            "all_nba_team_number": cleaned_rank(F.col("all_nba_team_number")),
            "award_month": date_or_null(F.col("award_month")),
            "award_week": date_or_null(F.col("award_week")),
        }
    )
    return parsed_awards.filter(F.col("person_id").isNotNull())


def clean_awards(warehouse: Warehouse, awards: DataFrame) -> Report:
    """Overwrite the staging table with typed, deduplicated awards, and quarantine rows with an invalid person_id."""
    awards, has_valid_id = (
        stage_if_csv(awards),
        integer_or_null(F.col("person_id")).isNotNull(),
    )
    observed_awards, observation = observe_metrics(
        awards,
        awards_read=F.count("*"),
        unparsable_months=F.count_if(
            is_unparsable_date(F.col("award_month")) & has_valid_id
        ),
        unparsable_weeks=F.count_if(
            is_unparsable_date(F.col("award_week")) & has_valid_id
        ),
    )
    with warehouse.change() as txn:
        quarantined_count, written_count = run_concurrently(
            warehouse.spark,
            lambda: txn.replace(
                QUARANTINED_AWARDS, observed_awards.filter(~has_valid_id)
            ),
            lambda: txn.replace(TYPED_AWARDS, distinct_rows(typed_awards(awards))),
        )
    return report_metrics(
        "award cleaning",
        **observation.get,
        awards_quarantined=quarantined_count,
        duplicates_removed=observation.get["awards_read"]
        - quarantined_count
        - written_count,
        rows_written=written_count,
    )


def clean_raw_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw awards and return the typed, deduplicated staging table."""
    warehouse = Warehouse.fresh(spark)
    clean_awards(warehouse, Inputs(spark, data_dir).raw_awards)
    return warehouse.read(TYPED_AWARDS)
