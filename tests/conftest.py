"""Shared fixtures: one local Spark session and the folder of input tables.

The input tables live in the folder named by the TEST_DATA_DIR environment variable, which holds one
sub-folder per scale (sf0.001, sf0.01, sf0.1) and a small ``odd`` copy with nulls and repeated keys.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="lakeshore-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("lakeshore-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", f"{work}/warehouse")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{work}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    """The smallest scale: about 4,000 landing lines and 1,000 fact rows."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")
