"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


def data_folders(*scales: str) -> list[str]:
    """Names of scale folders under TEST_DATA_DIR, plus ``odd`` (the copy with
    nulls, repeated rows and repeated keys) when it is there."""
    root = os.environ.get("TEST_DATA_DIR", "").rstrip("/")
    out = list(scales)
    if root and os.path.isdir(os.path.join(root, "odd")):
        out.append("odd")
    return out


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reelstat-test-")
    session = (SparkSession.builder.master("local[*]")
               .appName("reelstat-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="reelstat-case-")
