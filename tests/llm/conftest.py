import pytest

from aeromart.llm import lookup
from tests.support import settings


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    """Disable broadcast joins to force the shuffle joins used for large lookup tables."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
