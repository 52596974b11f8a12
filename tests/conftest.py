import pytest

from tests.support import settings
from txrisk.session import BROADCAST_BYTES_KEY, MIN_TASK_ROWS_KEY, build_session


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # All tests share one session, so the code cache must hold the generated code for all their stages.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m",
    }
    session = build_session("txrisk tests", "local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Lower the thresholds so a few hundred rows trigger the large-data paths: hot-key splitting and shuffle joins."""
    with settings(spark, {MIN_TASK_ROWS_KEY: 10, BROADCAST_BYTES_KEY: 1_000}):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
