import pytest

from tests.support import settings


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Keep small tables in several partitions and disable auto-broadcast, to mimic large ones."""
    if "spark" not in request.fixturenames:
        yield
        return
    overrides = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.leafNodeDefaultParallelism": 3,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
    }
    with settings(request.getfixturevalue("spark"), overrides):
        yield
