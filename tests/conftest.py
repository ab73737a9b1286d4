"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from reelhouse.session import build_session
from tests.odd_tables import write_edge_case_tables

# Each Hypothesis example runs a Spark job, so use a few examples with many values each.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "tests",
        {
            "spark.master": "local[8]",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session configs for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

    def apply_overrides(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure: Callable[[dict], None]) -> None:
    """Simulate large tables by disabling automatic broadcast joins and shuffle partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 5,
        }
    )


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to sample extracts containing a few thousand movies."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to small extracts consisting mostly of edge-case values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-tables"))
