from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import create_edge_case_documents


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def quality_labels(sample_dir) -> dict[int, bool]:
    return {
        row["doc_id"]: bool(row["quality"])
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return create_edge_case_documents(spark)
