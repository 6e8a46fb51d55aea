"""Shared Spark session and helpers for the test suite."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from zonescore.session import WORKSPACE_CONF, configure


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("zonescore-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    session.conf.set(WORKSPACE_CONF, tempfile.mkdtemp(prefix="zonescore-tests-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's tables."""
    return tempfile.mkdtemp(prefix="zonescore-test-")


def data_dir(scale: str) -> str:
    """Folder of the shared tables at ``scale`` (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def _coarse(value):
    if isinstance(value, float):
        return float(f"{value:.6g}")
    return value


def assert_same_rows(got, expected, rel=1e-9):
    """Two collections of rows are equal as multisets, floats within ``rel``."""
    import math

    got = sorted((tuple(r) for r in got), key=lambda r: repr(tuple(_coarse(v) for v in r)))
    expected = sorted((tuple(r) for r in expected), key=lambda r: repr(tuple(_coarse(v) for v in r)))
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-12) or (math.isnan(a) and math.isnan(b)), (g, e)
            else:
                assert a == b, (g, e)
