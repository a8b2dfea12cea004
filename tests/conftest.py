import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest

from shelfledger.session import get_local_session
from shelfledger.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_local_session(
        cores=4,
        overrides={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A half-hour UTC offset and a March DST transition check that results are time zone independent.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "4000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stop_at_commit():
    """Return a context manager that injects a failure just before or after a job publishes its nth commit."""

    @contextmanager
    def inject_failure(nth=1, published=False):
        original_commit = Store.commit
        call_counter = count(1)

        def commit_or_fail(store):
            should_fail = next(call_counter) == nth
            if published or not should_fail:
                original_commit(store)
            if should_fail:
                raise OSError("stopped for the test")

        with patch.object(Store, "commit", commit_or_fail), pytest.raises(
            Exception, match="stopped for the test"
        ):
            yield

    return inject_failure
