"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import pytest

from tallyhouse import build_session
from tests import datasets


@pytest.fixture(scope="session")
def spark():
    """Provide a session with DST and a half-hour UTC offset to expose time zone dependence."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "4g",
            # Skip checksum files to reduce the overhead of the many small writes.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Provide a function that overrides Spark config values until the end of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory):
    return datasets.write(tmp_path_factory.mktemp("tiny"), datasets.TINY_DATASET)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return datasets.write(
        tmp_path_factory.mktemp("awkward"), datasets.generate_edge_case_dataset()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_dir():
    return datasets.sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return datasets.sample_folder("sf0.1")
