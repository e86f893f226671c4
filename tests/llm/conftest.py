import pytest

from tests.support import session_conf


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use few shuffle partitions for the tiny inputs while still testing multiple partitions."""
    with session_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def spread_out(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic large inputs."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_conf(spark, conf):
        yield


@pytest.fixture(scope="session")
def small_corpus(small_book) -> str:
    """Return the path to a sample corpus of 200 documents."""
    return small_book


@pytest.fixture(scope="session")
def medium_corpus(medium_book) -> str:
    """Return the path to a sample corpus of 1,000 documents, 400 of them labelled."""
    return medium_book
