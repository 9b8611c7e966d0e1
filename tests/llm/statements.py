"""Compare a job's output with its reference SQL query, which may cover only a subset of the columns."""

from __future__ import annotations

import duckdb
import pyarrow as pa

from laurelmart.statements import load_statement
from tests.support import assert_same_rows


def assert_matches_reference_sql(result: pa.Table, name: str, input_dir: str) -> None:
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(load_statement(name)).to_arrow_table()
    assert_same_rows(result.select(expected.column_names), expected)
