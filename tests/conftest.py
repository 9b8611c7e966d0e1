from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from laurelmart import schemas
from laurelmart.session import create_spark_session
from laurelmart.sources.inputs import Dimensions
from laurelmart.sources.warehouse import Warehouse
from tests.awkward_inputs import generate_edge_case_tables
from tests.support import create_df, treated_as_large, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = create_spark_session(
        "local[8]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the input directories, keyed by dataset name."""
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "awkward": write_inputs(
            tmp_path_factory.mktemp("awkward inputs"), generate_edge_case_tables()
        ),
        "empty": write_inputs(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with treated_as_large(spark):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def members(spark) -> Dimensions:
    """Return dimension tables with three players and two teams (Owls and Foxes)."""
    players = [(7, "Ann", "Lee", True), (8, "Bo", "Ray", False), (9, "Cy", "Orr", None)]
    teams = [
        (1, "Owls", "OWL", "Owlton", "North", 1950),
        (2, "Foxes", "FOX", "Foxley", None, None),
    ]
    return Dimensions(
        create_df(spark, schemas.PLAYERS, players),
        create_df(spark, schemas.TEAMS, teams),
    )
