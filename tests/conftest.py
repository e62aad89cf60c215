import itertools
import os
from contextlib import contextmanager

import pytest

from orderloom.plans.workspace import Workspace
from orderloom.session import build_session
from tests.builders import TopicFixture, session_setting, write_dataset
from tests.odd_data import write_edge_case_dataset


@pytest.fixture(scope="session")
def shared_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, shared_dir):
    session = build_session(
        # Retry failed tasks once to mimic a cluster.
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(shared_dir),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast and partition coalescing to plan small inputs like large ones."""
    with (
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


@pytest.fixture
def splits_a_hot_join(spark, as_if_large):
    """Lower AQE thresholds and yield a function that runs a DataFrame and detects a skew join."""

    def uses_skew_join(df) -> bool:
        df.collect()
        return "skew=true" in df._jdf.queryExecution().executedPlan().toString()

    with (
        session_setting(spark, "spark.sql.shuffle.partitions", "24"),
        session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1"),
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1"
        ),
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2"
        ),
    ):
        yield uses_skew_join


@pytest.fixture
def log(spark, tmp_path):
    return TopicFixture(spark, tmp_path / "topic")


@pytest.fixture
def work(spark):
    yield Workspace(spark)
    for query in spark.streams.active:
        query.stop()


@pytest.fixture
def table(work):
    return work.table("result")


@pytest.fixture
def settings(work):
    return work.stream_settings("job")


@pytest.fixture
def fail_at(monkeypatch):
    """Return a context manager that fails a function's nth call and expects that error."""

    @contextmanager
    def inject_failure(target, name, call=1):
        original = getattr(target, name)
        call_counter = itertools.count(1)

        def fail_on_nth_call(*args, **kwargs):
            if next(call_counter) == call:
                raise OSError("planted failure")
            return original(*args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="planted failure"
        ):
            patch.setattr(target, name, fail_on_nth_call)
            yield

    return inject_failure
