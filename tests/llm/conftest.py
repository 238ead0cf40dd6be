import pytest

from tests.running import create_isolated_session


@pytest.fixture
def no_broadcasts(spark):
    """Disable size-based broadcasts to simulate a large corpus."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def tight_session(spark):
    """Return a session that plans broadcasts as usual but fails if one exceeds 100 MB in memory."""
    return create_isolated_session(spark, {"spark.sql.maxBroadcastTableSize": "100m"})
