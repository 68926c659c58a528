import pytest

from tests.helpers import settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Simulate large, skewed inputs: disable broadcast joins and partition coalescing, and treat keys as hot."""
    monkeypatch.setattr("patchmine.llm.joins.MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr("patchmine.llm.joins.PIECE_ROWS", 2)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield
