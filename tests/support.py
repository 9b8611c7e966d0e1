"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from laurelmart import schemas
from laurelmart.operators import joins, sizes
from laurelmart.session import create_literal_df

INPUT_SCHEMAS = {
    "teams": schemas.TEAMS,
    "players": schemas.PLAYERS,
    "raw_awards": schemas.RAW_AWARDS,
    "award_csv_lines": schemas.AWARD_CSV_LINES,
    "no_award_players": schemas.NO_AWARD_PLAYERS,
    "api_responses": schemas.API_RESPONSES,
    "stored_facts": schemas.STORED_FACTS,
    "run_events": schemas.RUN_EVENTS,
    "alert_subscriptions": schemas.ALERT_SUBSCRIPTIONS,
    "price_bars": schemas.PRICE_BARS,
}

NOON = datetime(2024, 1, 15, 12)

Record = Mapping | Sequence


def _rows_to_mappings(rows: Iterable[Record], schema: StructType) -> list[Mapping]:
    return [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Record]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Mappings may omit null columns."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_literal_df(spark, _rows_to_mappings(rows, schema), schema)


def write_parquet(path: Path, schema: StructType, rows: Iterable[Record]) -> str:
    """Write ``rows`` to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(_rows_to_mappings(rows, schema), to_arrow_schema(schema)),
        path,
    )
    return str(path)


def write_inputs(
    input_dir: Path, tables: Mapping[str, Sequence[Record]], files: int = 2
) -> str:
    """Write each input table as ``files`` Parquet files. Tables missing from ``tables`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        for part in range(files):
            write_parquet(
                input_dir / f"{name}.parquet" / f"{part}.parquet",
                schema,
                tables.get(name, [])[part::files],
            )
    return str(input_dir)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the input tables in ``input_dir``."""
    with duckdb.connect(config={"threads": 1}) as conn:
        # DuckDB converts case one character at a time; the jobs use full Unicode case mapping, as Python does.
        for name, convert_case in {
            "upper": lambda text: text.upper(),
            "lower": lambda text: text.lower(),
        }.items():
            conn.create_function(f"full_{name}", convert_case, ["VARCHAR"], "VARCHAR")
            conn.execute(f"CREATE MACRO {name}(text) AS full_{name}(text)")
        for name in INPUT_SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.8g}")
    return value


def to_row_multiset(table: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows of ``table`` as a multiset of tuples, with floats rounded to eight significant digits."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    values = [
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    ]
    return Counter(zip(*values, strict=True))


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows of ``table`` in ascending order, nulls first."""
    return sorted(
        to_row_multiset(table, *columns).elements(),
        key=lambda row: [(value is not None, value) for value in row],
    )


def values(table: DataFrame | pa.Table, column: str) -> list:
    """Return the values of ``column`` in ascending order, nulls first."""
    return [value for (value,) in rows(table, column)]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    unexpected = to_row_multiset(actual) - to_row_multiset(expected)
    missing = to_row_multiset(expected) - to_row_multiset(actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected.most_common(3)}\nmissing: {missing.most_common(3)}"


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config values and restore them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def treated_as_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-input code paths: disable broadcast joins and partition coalescing, and salt hot keys."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides), patch.object(
        sizes, "TINY_BYTES", -1
    ), patch.object(joins, "ROWS_PER_SALT", 10):
        yield


def build_response_body(*awards: tuple[str, str]) -> str:
    """Build a valid API response body from (team, description) award tuples."""
    return json.dumps(
        {"resultSets": [{"headers": ["TEAM", "DESCRIPTION"], "rowSet": awards}]}
    )


def call(
    response_id: int,
    player_id: int,
    payload: str | None,
    days: float = 0,
    session_id: int = 1,
) -> dict:
    """Build an API call record dated ``days`` after :data:`NOON`. A null or empty payload gives HTTP status 503."""
    return {
        "response_id": response_id,
        "session_id": session_id,
        "player_id": player_id,
        "requested_at": NOON + timedelta(days=days),
        "http_status": 200 if payload else 503,
        "payload": payload,
    }


def calls(spark: SparkSession, *records: dict) -> DataFrame:
    """Create a DataFrame of API call records."""
    return create_df(spark, schemas.API_RESPONSES, records)


def awards(spark: SparkSession, *records: tuple[str, str, str]) -> DataFrame:
    """Create a raw awards DataFrame from (person_id, team, description) tuples."""
    return create_df(
        spark,
        schemas.RAW_AWARDS,
        [dict(zip(("person_id", "team", "description"), row)) for row in records],
    )


def facts(spark: SparkSession, *records: tuple[int, int, int]) -> DataFrame:
    """Create a facts DataFrame from (id, player_id, team_id) tuples."""
    return create_df(
        spark,
        schemas.STORED_FACTS,
        [dict(zip(("id", "player_id", "team_id"), row)) for row in records],
    )


def fail_on_read(table: DataFrame) -> DataFrame:
    """Wrap ``table`` so that any task that reads it fails."""
    return table.repartition(1).where(
        F.assert_true(F.spark_partition_id() < 0, "broken on purpose").isNull()
    )


def plan_of(table: DataFrame) -> str:
    """Return the physical plan as a string."""
    return table._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_writes() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written as Parquet inside the block, whether staged or published."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield written_dfs


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the Spark metrics for each of its stages."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = sc.dagScheduler().nextJobId()
    action()
    sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, range(first_job_id, sc.dagScheduler().nextJobId()))
    stage_ids = {
        stage_id
        for job in jobs
        if job
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle records written."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance with the standard dynamic programming algorithm."""
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right, 1):
            costs.append(
                min(
                    prev_costs[column] + 1,
                    costs[-1] + 1,
                    prev_costs[column - 1] + (left_char != right_char),
                )
            )
    return costs[-1]


def clusters(nodes: Iterable, edges: Iterable[tuple]) -> dict[object, set]:
    """Map each node to its connected component by merging sets along ``edges``."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
