"""Shared fixtures for the text operator tests."""

import pytest

from assayer.functions.joins import BROADCAST_ROWS_CONF_KEY


@pytest.fixture
def no_broadcasts(spark):
    """Treat every table as too large to broadcast, to simulate a large corpus."""
    spark.conf.set(BROADCAST_ROWS_CONF_KEY, "-1")
    yield
    spark.conf.unset(BROADCAST_ROWS_CONF_KEY)
