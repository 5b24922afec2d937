"""Shared fixtures for the corpus operator tests."""

import pytest

from tillbook.operators.lookups import BROADCAST_BYTES_KEY
from tillbook.session import using_settings


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark):
    """Run the test twice: with broadcast joins enabled, and with them disabled to simulate large tables."""
    no_broadcast_conf = {
        BROADCAST_BYTES_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with using_settings(
        spark, no_broadcast_conf if request.param == "shuffled" else {}
    ):
        yield
