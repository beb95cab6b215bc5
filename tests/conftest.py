import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import make_edge_case_tables
from tests.helpers import write_tables
from tests.planted_tables import make_synthetic_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("footfall-tests")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample():
    """Return the path to the smallest sample dataset."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample():
    """Return the path to a sample dataset with enough held-out slots to measure model accuracy."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write small edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def planted(tmp_path_factory):
    """Write small synthetic tables with a learnable pattern and some edge cases, and return their directory."""
    return write_tables(tmp_path_factory.mktemp("planted"), **make_synthetic_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Write empty tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def apply_overrides(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
