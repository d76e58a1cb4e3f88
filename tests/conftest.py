"""Fixtures for a shared Spark session and three datasets: sampled real data, edge cases and empty."""

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import HEADER, generate_edge_case_tables, write_dataset
from thermocline import Lake, build_session, settings

DATASETS = ("sample", "awkward", "empty")

# Limits are low enough that a few thousand rows exercise every code path meant for very large
# groups. The time zone has a half-hour offset and observes daylight saving time.
STRESS_CONFIG = {
    settings.SLICE_ROWS.key: "13",
    settings.GROUP_ROWS.key: "45",
    settings.BROADCAST_BYTES.key: "300",
    settings.TILE_MACHINES.key: "2",
    settings.MAX_AMENDMENTS.key: "1",
    "spark.sql.session.timeZone": "America/St_Johns",
}


def get_env_dir_or_skip(env_var: str) -> str:
    return os.environ.get(env_var) or pytest.skip(f"{env_var} is not set")


@contextmanager
def configured(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "thermocline tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Disable the optimising JIT compiler, which does not benefit thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def deliver(tmp_path):
    def write_csv(lines: str, name: str = "delivery.csv", header: str = HEADER) -> str:
        (tmp_path / name).write_text(f"{header}\n{lines}")
        return str(tmp_path / name)

    return write_csv


@pytest.fixture
def strained(spark) -> Iterator[None]:
    with configured(spark, STRESS_CONFIG):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{get_env_dir_or_skip('TEST_DATA_DIR')}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{get_env_dir_or_skip('TEST_DATA_DIR')}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=DATASETS)
def data_dir(request) -> str:
    """Provide each dataset directory, applying ``STRESS_CONFIG`` for the edge-case dataset."""
    if request.param == "awkward":
        request.getfixturevalue("strained")
    return request.getfixturevalue(f"{request.param}_dir")
