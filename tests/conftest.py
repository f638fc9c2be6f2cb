"""Shared SparkSession and data directory fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.samples import copy_with_edge_cases
from tillsight.session import SETTING_PREFIX, session_builder

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    # A time zone with DST exposes code that applies the session time zone to timezone-naive timestamps.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    # The tests run many small jobs, for which the optimising JIT compiler (C2) costs more than it saves.
    settings["spark.driver.extraJavaOptions"] = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    settings |= {
        "spark.driver.memory": "4g",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    # Retry failed tasks once, to mirror task retries on a cluster.
    session = (
        session_builder("tests").master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    return copy_with_edge_cases(
        Path(os.environ["TEST_DATA_DIR"], "sf0.001"), tmp_path_factory.mktemp("data")
    )


@pytest.fixture(scope="session")
def larger_data_dir(tmp_path_factory):
    return copy_with_edge_cases(
        Path(os.environ["TEST_DATA_DIR"], "sf0.01"), tmp_path_factory.mktemp("data")
    )


@pytest.fixture
def set_limits(spark):
    """Override size limits for one test, so that small inputs exercise the large-input code paths."""
    overridden_keys = []

    def override_limits(**limits):
        for name, value in limits.items():
            spark.conf.set(SETTING_PREFIX + name, value)
            overridden_keys.append(SETTING_PREFIX + name)

    yield override_limits
    for key in overridden_keys:
        spark.conf.unset(key)
