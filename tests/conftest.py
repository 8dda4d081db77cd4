import os
from pathlib import Path

import pytest

from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import write_tables
from tillhouse.plans.setup import adopt_tables, create_tables
from tillhouse.schemas import EXPORTED_TABLES, JOB_LOG
from tillhouse.session import build_session
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.warehouse import Warehouse


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder below TEST_DATA_DIR to run the queries on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone far from UTC to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(request) -> str:
    """Directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--sample", "sf0.01")
    )


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Directory of small synthetic edge-case tables with nulls, ties, extreme values and corrupt files."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def inputs(spark, odd) -> Inputs:
    return Inputs(spark, odd)


@pytest.fixture
def empty_warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "empty"))


@pytest.fixture
def warehouse(spark, inputs, tmp_path) -> Warehouse:
    """Warehouse seeded with the edge-case tables."""
    return create_tables(
        adopt_tables(
            Warehouse(spark, str(tmp_path / "warehouse")),
            inputs,
            *EXPORTED_TABLES,
            JOB_LOG
        )
    )


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
