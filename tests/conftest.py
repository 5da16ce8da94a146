from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from factorloom.session import (
    BROADCAST_ROWS_KEY,
    CHECKPOINT_DIR_KEY,
    ROWS_PER_TASK_KEY,
    build_session,
)
from factorloom.sources.tables import ParquetTable

pytest.register_assert_rewrite("tests.compare")

_OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local SparkSession that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@contextmanager
def configured(spark: SparkSession, settings: dict[str, int]) -> Iterator[None]:
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


_LOW_THRESHOLD_CONF = {
    ROWS_PER_TASK_KEY: 10,
    BROADCAST_ROWS_KEY: 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Lower the size thresholds so that small inputs exercise the code paths for very large data."""
    with configured(spark, _LOW_THRESHOLD_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def at_any_size(spark, request) -> Iterator[None]:
    """Run a test with both the default and the lowered size thresholds."""
    with configured(spark, _LOW_THRESHOLD_CONF if request.param == "huge" else {}):
        yield


@pytest.fixture
def new_table(spark, tmp_path):
    """Return a factory that creates tables in the test's temporary directory."""

    def make_table(
        name, schema, date_column="trade_date", *, partitioned=True
    ) -> ParquetTable:
        return ParquetTable(
            spark, str(tmp_path / name), schema, date_column, partitioned=partitioned
        )

    return make_table


@pytest.fixture
def side_by_side(request) -> Callable[[Callable[..., None]], None]:
    """Run a check concurrently for all selected cases of a parametrized test, reporting each result separately.

    A single small query leaves most cores idle. Streaming cases run serially because they share a callback channel.
    """

    def run(check: Callable[..., None]) -> None:
        if _OUTCOME_KEY not in request.node.stash:
            with ThreadPoolExecutor(4) as batch_pool, ThreadPoolExecutor(
                1
            ) as stream_pool:
                for case in (
                    item
                    for item in request.session.items
                    if item.function is request.function
                ):
                    pool = stream_pool if "[stream" in case.name else batch_pool
                    case.stash[_OUTCOME_KEY] = pool.submit(
                        check, **case.callspec.params
                    )
        request.node.stash[_OUTCOME_KEY].result()

    return run
