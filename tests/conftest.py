import os

import pytest

from duecast.session import get_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a DST time zone; results must not depend on the time zone."""
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_folder(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def small_book() -> str:
    """Return the path to a sample dataset of about 200 loans."""
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_book() -> str:
    """Return the path to a sample dataset of about 2,000 loans, enough to train the models."""
    return get_sample_folder("sf0.01")
