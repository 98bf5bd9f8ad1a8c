"""Shared fixtures for the Spark session, business date, empty warehouse and edge-case tables."""

import pytest

from tests.builders import AS_OF
from tests.odd_tables import write_edge_case_tables
from tillhouse.clock import pin_today
from tillhouse.session import CHECKPOINT_SETTING, build_session
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("scratch")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def business_date():
    """Pin the business date to the last day of the sample data before each test."""
    pin_today(AS_OF)


@pytest.fixture
def configure(spark):
    """Yield a function that sets session options, and restore the original values after the test."""
    original_conf = {}

    def set_option(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))
