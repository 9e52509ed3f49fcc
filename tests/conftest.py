"""Shared fixtures. TEST_DATA_DIR points to the directory containing sf0.001, sf0.01 and sf0.1."""

import json
import logging
import os

import pytest

from tallyhouse.operators.skew import HOT_KEY_ROWS_SETTING
from tallyhouse.schemas import TABLE_SCHEMAS
from tallyhouse.session import build_session
from tests.build import RawTables, make_dirty_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Allow one failure per task so tests can exercise retries.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the path to the smallest sample of the raw tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample():
    """Return the path to a sample large enough for evaluating estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough(spark, sample, tmp_path_factory):
    """Return the path to a shuffled copy of the smallest sample with extra nulls and duplicates."""
    tables = RawTables(tmp_path_factory.mktemp("rough"))
    for name in TABLE_SCHEMAS:
        tables.add(name, make_dirty_rows(sample, name))
    return tables.path


@pytest.fixture
def tables(spark, tmp_path):
    return RawTables(tmp_path / "tables")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["whole keys", "sliced keys"])
def any_key_size(request, configure):
    """Run a test twice: with default settings, and with keys of six or more rows split as hot keys."""
    if request.param == "sliced keys":
        configure(
            {
                HOT_KEY_ROWS_SETTING: "6",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )


@pytest.fixture
def events(caplog):
    """Return a function that lists the logged events with a given name."""
    caplog.set_level(logging.INFO, "tallyhouse")

    def get_events(event_name):
        entries = [
            json.loads(record.message)
            for record in caplog.records
            if record.name == "tallyhouse"
        ]
        return [entry for entry in entries if entry["event"] == event_name]

    return get_events
