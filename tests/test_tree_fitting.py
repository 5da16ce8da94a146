"""Tests that trees trained on compact blocks match MLlib's given the same rows and seed."""

import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from factorloom.models import histograms, trees
from factorloom.models.histograms import Tree, add_tree_predictions
from factorloom.models.settings import ModelSettings
from factorloom.schemas import FEATURES, KEY, LABEL
from factorloom.session import cached
from tests.builders import make_feature_df, month, make_random_features
from tests.conftest import configured
from tests.metering import metered

SETTINGS = ModelSettings(forest_trees=5, boosted_trees=6, boosted_depth=3)


@pytest.mark.parametrize(("tickers", "partitions"), [(1, 9), (100, 1), (4_500, 2)])
def test_forest_and_booster_match_mllib(spark, tickers, partitions):
    common_params = {"labelCol": LABEL, "predictionCol": "expected", "seed": 123}
    mllib_forest = RandomForestRegressor(
        numTrees=5,
        maxDepth=7,
        minInstancesPerNode=20,
        featureSubsetStrategy="all",
        **common_params,
    )
    mllib_gbt = GBTRegressor(
        maxIter=6, maxDepth=3, stepSize=0.025, subsamplingRate=0.6, **common_params
    )
    features_df = make_feature_df(
        spark,
        [
            (*row[:4], float(round(row[4])), *row[5:])
            for row in make_random_features(tickers)
        ],
    )
    with cached(
        features_df.repartition(partitions, *KEY)
        .sortWithinPartitions(*KEY)
        .select(*FEATURES, LABEL)
    ) as train_df:
        vector_df = trees.with_feature_vector(train_df)
        for estimator, mllib_estimator in (
            (trees.make_random_forest(SETTINGS), mllib_forest),
            (trees.make_booster(SETTINGS), mllib_gbt),
        ):
            model, mllib_model = estimator.fit(vector_df), mllib_estimator.fit(
                vector_df
            )
            predictions_df = mllib_model.transform(model.transform(vector_df))
            assert (
                predictions_df.selectExpr("max(abs(prediction - expected))").first()[0]
                < 1e-12
            )
            assert model.totalNumNodes == mllib_model.totalNumNodes
            assert model.featureImportances.toArray() == pytest.approx(
                mllib_model.featureImportances.toArray()
            )


def test_forest_reads_about_one_byte_per_row_per_tree(spark):
    features_df = make_feature_df(spark, make_random_features(tickers=800))
    with metered(spark) as metrics:
        trees.fit_trees(
            features_df,
            4800,
            {"score": trees.make_random_forest(ModelSettings(forest_depth=2))},
        )
    assert 100 * 4800 < metrics.largest_read_bytes < 200 * 4800


def test_histogram_subtraction_matches_full_histogram_using_at_most_half_the_rows():
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 32, (len(FEATURES), 40_000), np.uint8)
    all_rows_mask = np.ones(40_000, bool)
    targets = bins[:4].sum(axis=0) + rng.normal(size=40_000)
    tree = Tree()
    histogram = tree.histogram(bins, 32, targets, None)
    for _ in range(4):
        tree = tree.deepened(histogram, leaf_rows=20)
        row_indices = tree.rows_to_count(bins, all_rows_mask)
        histogram = tree.completed(
            tree.histogram(bins[:, row_indices], 32, targets[row_indices], None)
            + tree.inherited(histogram)
        )
        assert len(row_indices) <= 20_000
        np.testing.assert_allclose(
            histogram, tree.histogram(bins, 32, targets, None), rtol=1e-10
        )


def _make_random_df(spark, row_count, partitions):
    feature_exprs = (
        f"rand({1000 * i}) AS {name}" for i, name in enumerate(FEATURES, 1)
    )
    label_expr = f"{FEATURES[0]} * {FEATURES[3]} - {FEATURES[6]} + randn(0) AS {LABEL}"
    return (
        spark.range(0, row_count, 1, partitions)
        .selectExpr(*feature_exprs)
        .selectExpr("*", label_expr)
    )


def test_models_trained_on_multiple_large_blocks_match_mllib(spark):
    common_params = {"labelCol": LABEL, "predictionCol": "expected", "seed": 123}
    mllib_forest = RandomForestRegressor(
        numTrees=2,
        maxDepth=7,
        minInstancesPerNode=20,
        featureSubsetStrategy="all",
        **common_params,
    )
    mllib_gbt = GBTRegressor(
        maxIter=10, maxDepth=2, stepSize=0.025, subsamplingRate=0.6, **common_params
    )
    settings = ModelSettings(forest_trees=2, boosted_trees=10)
    with cached(_make_random_df(spark, 140_000, 1)) as train_df:
        vector_df = trees.with_feature_vector(train_df)
        for estimator, mllib_estimator in (
            (trees.make_random_forest(settings), mllib_forest),
            (trees.make_booster(settings), mllib_gbt),
        ):
            predictions_df = mllib_estimator.fit(vector_df).transform(
                estimator.fit(vector_df).transform(vector_df)
            )
            assert (
                predictions_df.selectExpr("max(abs(prediction - expected))").first()[0]
                < 1e-12
            )


def test_arrow_batch_config_does_not_change_predictions(spark):
    df = _make_random_df(spark, 500, 2)
    settings = ModelSettings(forest_trees=2, forest_depth=2, boosted_trees=2)
    arrow_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        "spark.sql.execution.arrow.useLargeVarTypes": True,
    }
    for estimator in (trees.make_random_forest(settings), trees.make_booster(settings)):
        expected = estimator.fit(df).transform(df).toPandas().prediction
        with configured(spark, arrow_conf):
            np.testing.assert_allclose(
                estimator.fit(df).transform(df).toPandas().prediction,
                expected,
                atol=1e-12,
            )


def test_histogram_aggregates_two_features_per_pass_on_large_input(monkeypatch):
    rng = np.random.default_rng(1)
    original_bincount = np.bincount
    calls = []
    bins = rng.integers(0, 32, (len(FEATURES), 40_000), np.uint8)
    targets = rng.random(40_000)
    expected = [
        [[original_bincount(feature_bins, targets**power) for feature_bins in bins]]
        for power in range(3)
    ]
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(args) or original_bincount(*args)
    )
    np.testing.assert_allclose(
        Tree().histogram(bins, 32, targets, None), expected, rtol=1e-12
    )
    assert len(calls) == 12


def test_histogram_without_squares_takes_four_passes(monkeypatch):
    rng = np.random.default_rng(3)
    original_cell_sums = histograms._cell_sums
    calls = []
    bins = rng.integers(0, 32, (len(FEATURES), 40_000), np.uint8)
    targets = rng.random(40_000)
    sample_weights = rng.integers(1, 5, 40_000).astype(float)
    expected = Tree().histogram(bins, 32, targets, sample_weights)[:2]
    monkeypatch.setattr(
        histograms,
        "_cell_sums",
        lambda *args: calls.append(args) or original_cell_sums(*args),
    )
    np.testing.assert_allclose(
        Tree().histogram(bins, 32, targets, sample_weights, squares=False),
        expected,
        rtol=1e-12,
    )
    assert len(calls) == 4


def test_pure_nodes_are_not_split_when_histogram_omits_squares():
    bins = np.random.default_rng(4).integers(0, 32, (len(FEATURES), 200_000), np.uint8)
    tree = Tree()
    for _ in range(2):
        histogram = tree.histogram(
            bins, 32, np.where(bins[2] > 9, 0.1, -7.3), None, squares=False
        )
        tree = tree.deepened(histogram, leaf_rows=1)
    assert tree.splits == [(0, 2, 9)]


@pytest.mark.parametrize("width", [1, 2, 6, 7, 33, 40])
def test_pairwise_histograms_match_first_two_levels_for_any_split_feature(width):
    rng = np.random.default_rng(5)
    bins = rng.integers(0, width, (len(FEATURES), 3_000), np.uint8)
    for feature_bins in bins:
        targets = feature_bins + rng.random(3_000)
        tree = Tree()
        pair_histograms = histograms.pairwise_histograms(
            zip(np.split(bins, [0, 900], axis=1), np.split(targets, [0, 900])), width
        )
        for _ in range(2):
            expected = tree.histogram(bins, width, targets, None)
            np.testing.assert_allclose(
                tree.histogram_from_pairs(pair_histograms), expected[:2], rtol=1e-12
            )
            tree = tree.deepened(expected, leaf_rows=1)


def test_worker_converts_all_batches_before_emitting_any(spark):
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        converted_rdd = histograms.convert_batches(
            spark.range(0, 12, 1, 1), lambda batch: (time.time(), bytes(4_000_000))
        )
        converted_at, received_at = zip(
            *converted_rdd.map(lambda record: (record[0], time.time())).collect()
        )
    assert len(converted_at) == 12 and max(converted_at) <= min(received_at)


def test_booster_scans_large_input_once_per_tree(spark):
    def count_scanned_blocks(tree_count):
        with metered(spark) as metrics:
            model = trees.make_booster(ModelSettings(boosted_trees=tree_count)).fit(
                train_df
            )
        assert [tree.depth for tree in model.trees] == [2] * tree_count
        return metrics.scanned

    with cached(_make_random_df(spark, 120_000, 3)) as train_df:
        train_df.count()
        assert count_scanned_blocks(6) - count_scanned_blocks(1) == 5 * 3


@pytest.mark.parametrize("width", [2, 16, 256, 300])
def test_deep_tree_routes_rows_to_correct_leaves(width):
    rng, tree = np.random.default_rng(2), Tree()
    bins = rng.integers(0, width, (len(FEATURES), 5_003), np.min_scalar_type(width))
    targets = rng.random(5_003)
    for _ in range(10):
        tree = tree.deepened(
            tree.histogram(bins, width, targets + bins.sum(axis=0), None), leaf_rows=1
        )
    node_ids = np.zeros(len(targets), int)
    for split_index, (node_id, feature, threshold) in enumerate(tree.splits):
        node_ids = np.where(
            node_ids == node_id,
            2 * split_index + 1 + (bins[feature] > threshold),
            node_ids,
        )
    assert (
        add_tree_predictions(0.0, [tree], bins).tolist()
        == tree.steps[node_ids].tolist()
    )
    assert np.bincount(node_ids)[node_ids].tolist() == tree.totals[node_ids, 0].tolist()


@pytest.mark.parametrize(
    "row_count", [1, 700_000, 4_000_000, 7_000_000, 42_000_000, 10**10]
)
def test_rows_per_training_partition_are_bounded(row_count):
    assert row_count / trees._partition_count(row_count) <= 500_000
