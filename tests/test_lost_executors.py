"""Executor loss causes task retries and drops cached blocks. Neither should affect results."""

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf
from factorloom.plans.monthly import rebuild_features
from factorloom.schemas import FEATURE_TABLE, RAW
from factorloom.sources.database import DatabaseTable, create_embedded_database
from tests import brute_force
from tests.builders import make_random_history, make_raw_df
from tests.compare import assert_rows_equal


def _inject_first_attempt_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail the first attempt of any task when it reaches ticker T3."""

    def fail_on_first_attempt(ticker):
        if ticker == "T3" and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task killed by the test")
        return True

    return df.repartition(2, "ticker").filter(
        udf(fail_on_first_attempt, "boolean").asNondeterministic()("ticker")
    )


def test_task_retries_do_not_drop_or_duplicate_rows(spark, new_table):
    history = make_random_history(flawed=False)
    flaky_df = _inject_first_attempt_failure(make_raw_df(spark, history))
    for raw_table in (
        new_table("raw", RAW),
        DatabaseTable(spark, create_embedded_database(spark), "history", RAW),
    ):
        assert raw_table.append(flaky_df) == len(history)
        assert_rows_equal(raw_table.read(), history)
    feature_table = new_table("features", FEATURE_TABLE)
    rebuild_features(flaky_df, feature_table)
    assert_rows_equal(feature_table.read(), brute_force.features(history))
