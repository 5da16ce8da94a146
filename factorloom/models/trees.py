"""Partitioning, fitting and scoring for the random forest and gradient-boosted trees."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from math import ceil
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from factorloom.models.bagging import Forest
from factorloom.models.boosting import Booster
from factorloom.models.settings import DEFAULT_SETTINGS, ModelSettings
from factorloom.operators.lookups import create_local_df
from factorloom.schemas import FEATURES, KEY, LABEL
from factorloom.session import cached

Item = TypeVar("Item")
Result = TypeVar("Result")

# A forest stores a sample count per tree for each cached row, so cap the partition size to limit memory use.
_MAX_PARTITION_ROWS = 500_000
_MIN_PARTITION_ROWS = 5_000

# Run fits that saturate the cluster one at a time. If run concurrently, one would cache its blocks on the few
# cores that the other leaves free, and all its later passes would be bottlenecked on those cores.
_LARGE_FIT_LOCK = Lock()


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Assemble the seven features into an MLlib vector column named ``features``."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


def make_random_forest(settings: ModelSettings) -> Forest:
    """Create a random forest estimator that considers every feature at each split."""
    return Forest(settings)


def make_booster(settings: ModelSettings) -> Booster:
    """Create a gradient boosting estimator with squared-error loss."""
    return Booster(settings)


def fit_trees(
    training_df: DataFrame,
    row_count: int,
    estimators: Mapping[str, Estimator],
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> dict[str, Model]:
    """Fit the estimators on the same ``row_count`` rows, using each estimator's key as its prediction column.

    Rows are sampled per partition, so the data is repartitioned and sorted by key first. This makes the
    models deterministic regardless of input partitioning or executor loss.
    """
    spark = training_df.sparkSession
    num_partitions = settings.training_partitions or _partition_count(row_count)
    partitioned_df = training_df.repartition(num_partitions, *KEY).sortWithinPartitions(
        *KEY
    )

    def fit(name: str) -> Model:
        with (
            _LARGE_FIT_LOCK
            if num_partitions > spark.sparkContext.defaultParallelism
            else nullcontext()
        ):
            return estimators[name].fit(cached_df)

    with cached(partitioned_df.select(*FEATURES, LABEL)) as cached_df:
        cached_df.count()
        models = run_concurrently(spark, fit, estimators, settings.parallel_fits)
    return {
        name: model.setPredictionCol(name) for name, model in zip(estimators, models)
    }


def _partition_count(row_count: int) -> int:
    """Return a few partitions for small inputs, otherwise a multiple of eight so the last wave of tasks is full."""
    return min(
        ceil(row_count / _MIN_PARTITION_ROWS),
        8 * ceil(row_count / (8 * _MAX_PARTITION_ROWS)),
    )


def with_tree_scores(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add each model's score column.

    Repartitions by key first, because evaluating hundreds of trees costs far more per row than a shuffle
    and one month's rows are often concentrated in a few input partitions.
    """
    scored_df = df.repartition(*KEY)
    for model in models.values():
        scored_df = model.transform(scored_df)
    return scored_df


def compute_feature_importances(
    training_df: DataFrame, estimator: Estimator
) -> DataFrame:
    """Fit the estimator and return each feature's share of the total split gain, along with the model size."""
    row_count, importances = training_df.count(), []
    if row_count:
        model = fit_trees(training_df, row_count, {"score": estimator})["score"]
        model_stats = (model.getNumTrees, model.totalNumNodes, row_count)
        importances = [
            (name, float(share), *model_stats)
            for name, share in zip(FEATURES, model.featureImportances.toArray())
        ]
    schema = "feature_name STRING, gain_share DOUBLE, tree_count INT, node_count INT, training_rows BIGINT"
    return create_local_df(training_df.sparkSession, importances, schema)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so one fit's Spark jobs can use cores that another leaves idle."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
