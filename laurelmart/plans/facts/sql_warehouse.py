"""Load facts into a SQL database table."""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart import schemas
from laurelmart.plans.facts import build
from laurelmart.plans.facts.daily import DailyLoad
from laurelmart.plans.facts.tables import FACTS, get_rejects_table
from laurelmart.plans.facts.targets import DatabaseTarget
from laurelmart.reporting import Report, report_metrics
from laurelmart.scratch import stage
from laurelmart.session import run_concurrently
from laurelmart.sources.database import Database, embedded_database
from laurelmart.sources.inputs import DEFAULT_RUN_TIME, Inputs
from laurelmart.sources.warehouse import Warehouse

# Spark config key for the JDBC URL. Using a config keeps the password off the command line.
DATABASE_URL_KEY = "spark.laurelmart.database.url"

CONTROL_TOTALS_SCHEMA = schemas.schema(
    team_id=schemas.BIGINT,
    row_count=schemas.BIGINT,
    players=schemas.BIGINT,
    null_seasons=schemas.BIGINT,
    max_id=schemas.BIGINT,
    last_loaded=schemas.TIMESTAMP,
)


def highest_id(database: Database, table_name: str) -> int:
    """Query the database for the table's maximum id, or 0 if it is empty. Read errors propagate."""
    return (
        database.query(f"SELECT MAX(id) AS max_id FROM {table_name}")
        .select(F.zeroifnull("max_id"))
        .first()[0]
    )


def query_control_totals(database: Database, table_name: str) -> DataFrame:
    """Compute per-team control totals in the database, for reconciliation with the source data."""
    sql = f"""
        SELECT team_id, COUNT(*) AS row_count, COUNT(DISTINCT player_id) AS players,
               COUNT(*) - COUNT(season) AS null_seasons, MAX(id) AS max_id, MAX(fh_proceso) AS last_loaded
        FROM {table_name}
        GROUP BY team_id
    """
    return database.query(sql).to(CONTROL_TOTALS_SCHEMA)


def append_facts(
    database: Database,
    table_name: str,
    facts: DataFrame,
    rejects_warehouse: Warehouse,
    overwrite: bool = False,
) -> Report:
    """Append ``facts`` to the table, or overwrite it. Rows over the byte limits go to ``rejects_warehouse``."""
    table = replace(FACTS, name=table_name)
    write = database.replace if overwrite else database.append
    valid_facts, rejected_facts = build.split_by_byte_limits(facts, table)
    with rejects_warehouse.change() as txn:
        if overwrite:
            txn.recreate(get_rejects_table(table))
        appended_count, rejected_count = run_concurrently(
            database.spark,
            lambda: write(table, valid_facts),
            lambda: txn.append(get_rejects_table(table), rejected_facts),
        )
    return report_metrics(
        "database append",
        rows_appended=appended_count,
        rows_refused=rejected_count,
        highest_id=highest_id(database, table_name),
    )


def _open_session_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Open the database configured in the session, falling back to an embedded one."""
    url = spark.conf.get(DATABASE_URL_KEY, None)
    return nullcontext(Database(spark, url)) if url else embedded_database(spark)


def warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored facts to a SQL database and return its control totals."""
    facts = Inputs(spark, data_dir).stored_facts
    with _open_session_database(spark) as database:
        append_facts(database, "award_facts", facts, Warehouse.fresh(spark))
        return stage(query_control_totals(database, "award_facts"))


def warehouse_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a scheduled rebuild and a next-day refresh against a SQL database, and return the fact table."""
    inputs = Inputs(spark, data_dir)
    with _open_session_database(spark) as database:
        target_factory = partial(DatabaseTarget, database, "daily_facts")
        log_warehouse = Warehouse.fresh(spark)
        load = DailyLoad(
            log_warehouse,
            inputs.members,
            inputs.alert_subscriptions,
            DEFAULT_RUN_TIME,
            target=target_factory,
        )
        load.rebuild(inputs.raw_awards)
        replace(load, run_time=DEFAULT_RUN_TIME + timedelta(days=1)).refresh(
            lambda: inputs.api_responses
        )
        return stage(database.read(replace(FACTS, name="daily_facts"), split_by="id"))
