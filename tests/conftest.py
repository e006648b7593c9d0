import os
from contextlib import contextmanager

import pytest

from searoom.session import build_session
from tests.awkward import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a non-UTC time zone with daylight saving, to expose time zone dependencies."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor (0.001, 0.01 or 0.1) to its sample data path."""
    return lambda scale: f"{os.environ['TEST_DATA_DIR']}/sf{scale}"


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory, sample_dir):
    """Return the path to a copy of the smallest sample with edge-case rows appended to every table."""
    return write_data_folder(tmp_path_factory.mktemp("data"), base=sample_dir(0.001))


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark settings."""

    @contextmanager
    def override_conf(settings: dict[str, object]):
        previous = {key: spark.conf.get(key) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def tiny_batches(configured):
    """Split small inputs across many tasks and Arrow batches to simulate large inputs."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(settings):
        yield
