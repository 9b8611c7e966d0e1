"""Process a backlog of API responses in monthly batches that can be safely interrupted and resumed."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart import schemas
from laurelmart.operators.joins import prefilter_by_keys, anti_join
from laurelmart.operators.rows import last_per_key, union_by_name
from laurelmart.plans.facts.refresh import replace_players
from laurelmart.plans.facts.tables import create_seeded_warehouse
from laurelmart.reporting import Report, report_metrics
from laurelmart.scratch import scratch_scope, stage
from laurelmart.session import create_literal_df, run_concurrently
from laurelmart.sources.answers import CALL_ORDER, get_successful_calls
from laurelmart.sources.inputs import DEFAULT_RUN_TIME, Inputs, Dimensions
from laurelmart.sources.warehouse import Transaction, Table, Warehouse

LOAD_LOG = Table(
    "backlog_log",
    schemas.schema(
        batch_month=schemas.DATE,
        players_refreshed=schemas.BIGINT,
        rows_deleted=schemas.BIGINT,
        rows_added=schemas.BIGINT,
        rows_after=schemas.BIGINT,
    ),
)

# All calls processed by committed batches. A player's facts reflect their latest applied call.
BACKLOG_CALLS = Table(
    "backlog_calls",
    schemas.schema(
        schemas.select_fields(schemas.API_RESPONSES, ["player_id", *CALL_ORDER]),
        applied=schemas.BOOLEAN,
    ),
)


def _get_pending_calls(
    txn: Transaction, responses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the unprocessed calls and the snapshots to apply from them.

    A snapshot is a player's latest successful call in a month, kept only if it is newer than their last applied call.
    Both results are sorted by ``batch_month`` so that each batch can skip the row groups of other months.
    """
    month = F.trunc(F.col("requested_at").cast("date"), "month")
    order_key = F.struct(*CALL_ORDER)
    processed = txn.read(BACKLOG_CALLS)
    pending = anti_join(
        responses.select("player_id", *CALL_ORDER).distinct(),
        processed.select("response_id").distinct(),
    )
    pending = stage(
        pending.withColumn("batch_month", month).sortWithinPartitions("batch_month")
    )

    successful = get_successful_calls(
        prefilter_by_keys(responses, pending.select("response_id"))
    ).withColumn("batch_month", month)
    watermarks = (
        processed.filter("applied")
        .groupBy("player_id")
        .agg(F.max(order_key).alias("newest_applied"))
    )
    latest = last_per_key(successful, ["batch_month", "player_id"], CALL_ORDER).join(
        watermarks, "player_id", "left"
    )
    snapshots = latest.filter(
        F.col("newest_applied").isNull() | (order_key > F.col("newest_applied"))
    )
    return pending, stage(snapshots.sortWithinPartitions("batch_month"))


def process_backlog(
    warehouse: Warehouse,
    responses: DataFrame,
    members: Dimensions,
    run_time: datetime,
    should_stop: Callable[[int], bool] = lambda batches_left: False,
) -> Report:
    """Refresh the facts in one batch per calendar month of calls, skipping calls already committed.

    A late-arriving call for a committed month creates another batch for that month, and is applied unless
    a newer call for the same player already was. A batch's facts, calls and log entry commit atomically.
    ``should_stop`` is called after each batch is written but before it is committed, with the number of
    remaining batches including the current one. If it returns True, the batch is abandoned as in a crash.
    """

    def write_batch(txn: Transaction, month: date, player_count: int) -> None:
        in_month = F.col("batch_month") == month
        counts, _ = run_concurrently(
            txn.spark,
            lambda: replace_players(txn, snapshots.filter(in_month), members, run_time),
            lambda: txn.append(BACKLOG_CALLS, calls.filter(in_month)),
        )
        log_entry = {"batch_month": month, "players_refreshed": player_count, **counts}
        txn.append(
            LOAD_LOG, create_literal_df(warehouse.spark, [log_entry], LOAD_LOG.schema)
        )

    pending, snapshots = _get_pending_calls(warehouse.change(), responses)
    calls = union_by_name(pending, snapshots.withColumn("applied", F.lit(True)))
    batches = sorted(calls.groupBy("batch_month").agg(F.count("applied")).collect())
    committed_count = 0
    for month, player_count in batches:
        txn = warehouse.change()
        with scratch_scope():
            write_batch(txn, month, player_count)
        if should_stop(len(batches) - committed_count):
            break
        txn.publish()
        committed_count += 1
    return report_metrics(
        "backlog",
        batches_published=committed_count,
        batches_left=len(batches) - committed_count,
    )


def fact_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash in the last backlog batch, restart the job and return the load log."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs)
    process_backlog(
        warehouse,
        inputs.api_responses,
        inputs.members,
        DEFAULT_RUN_TIME,
        lambda remaining: remaining == 1,
    )
    reopened_warehouse = Warehouse(spark, warehouse.root)
    process_backlog(
        reopened_warehouse, inputs.api_responses, inputs.members, DEFAULT_RUN_TIME
    )
    return reopened_warehouse.read(LOAD_LOG)
