"""Queries for model training, walk-forward validation, tuning and inspection. All read the stored features."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from factorloom.models import confidence, ensemble, holdout, linear, trees, walk_forward
from factorloom.models.settings import DEFAULT_SETTINGS
from factorloom.models.splits import split_at_latest, union_splits
from factorloom.operators.lookups import create_local_df
from factorloom.plans.model_store import model_to_df, export_splits
from factorloom.queries.sandbox import HOLDOUT_START, Sandbox
from factorloom.schemas import FEATURES, KEY, LABEL, MODEL_INPUTS
from factorloom.sources.feeds import read_feed


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "stored_features")


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training and scoring sets and return their union."""
    sandbox = Sandbox(spark, data_dir)
    training_table, scoring_table = (
        sandbox.table(name, MODEL_INPUTS, None)
        for name in ("training_set", "scoring_set")
    )
    export_splits(_read_features(spark, data_dir), training_table, scoring_table)
    return union_splits(training_table.read(), scoring_table.read()).selectExpr(
        *KEY, "split_name", *FEATURES, LABEL
    )


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model on all months before the latest and return its coefficients."""
    training_df, _ = split_at_latest(_read_features(spark, data_dir))
    return model_to_df(
        spark,
        linear.fit_ridge(
            linear.compute_moments(training_df), DEFAULT_SETTINGS.ridge_penalty
        ),
    )


def ridge_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's signals using only the ridge model."""
    return ensemble.ridge_signals(_read_features(spark, data_dir))


def ridge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training rows and the latest month with the ridge model."""
    return ensemble.ridge_scores(_read_features(spark, data_dir))


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training rows and the latest month with the random forest."""
    return ensemble.tree_scores(
        _read_features(spark, data_dir), trees.make_random_forest(DEFAULT_SETTINGS)
    )


def boosted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training rows and the latest month with the gradient-boosted model."""
    return ensemble.tree_scores(
        _read_features(spark, data_dir), trees.make_booster(DEFAULT_SETTINGS)
    )


def _fit_and_summarize_trees(
    spark: SparkSession, data_dir: str, estimator: Estimator
) -> DataFrame:
    training_df, _ = split_at_latest(_read_features(spark, data_dir))
    return trees.compute_feature_importances(training_df, estimator)


def forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the random forest and return its size and gain-based feature importances."""
    return _fit_and_summarize_trees(
        spark, data_dir, trees.make_random_forest(DEFAULT_SETTINGS)
    )


def boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the gradient-boosted model and return its size and gain-based feature importances."""
    return _fit_and_summarize_trees(
        spark, data_dir, trees.make_booster(DEFAULT_SETTINGS)
    )


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three model scores and their mean for the latest month."""
    return ensemble.score_latest(_read_features(spark, data_dir)).scores


def signal_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's signals with a measure of how strongly the three models support each label."""
    return confidence.signals_with_confidence(model_scores(spark, data_dir))


def _solution_to_df(
    spark: SparkSession, solution: tuple[linear.LinearModel, float] | None
) -> DataFrame:
    rows = []
    if solution:
        model, objective = solution
        rows = [(*term, objective, model.training_rows) for term in model.terms()]
    return create_local_df(
        spark,
        rows,
        "term STRING, coefficient DOUBLE, objective_value DOUBLE, training_rows BIGINT",
    )


def robust_regression(
    spark: SparkSession, data_dir: str, threshold: float = 0.1
) -> DataFrame:
    """Fit a Huber regression on the unwinsorized return, with linear loss for residuals beyond ``threshold``."""
    training_df, _ = split_at_latest(_read_features(spark, data_dir), "target_raw")
    return _solution_to_df(
        spark, linear.fit_huber(training_df, "target_raw", threshold)
    )


def sparse_regression(
    spark: SparkSession, data_dir: str, penalty: float = 0.02
) -> DataFrame:
    """Fit a lasso model, which shrinks the coefficients of uninformative features to zero."""
    training_df, _ = split_at_latest(_read_features(spark, data_dir))
    return _solution_to_df(
        spark, linear.fit_lasso(linear.compute_moments(training_df), penalty)
    )


def ridge_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample signals for each month from a ridge model trained on the preceding months."""
    return walk_forward.ridge_walk_forward(_read_features(spark, data_dir))


def ensemble_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample scores from the three models, retrained each year."""
    return walk_forward.ensemble_walk_forward(_read_features(spark, data_dir))


def monthly_factor_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's factor premium with one cross-sectional regression per month."""
    return walk_forward.monthly_regressions(_read_features(spark, data_dir))


def ridge_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation error of each ridge penalty, using yearly walk-forward folds."""
    return walk_forward.ridge_penalty_search(_read_features(spark, data_dir))


def tree_depth_search(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return the holdout error of both tree models at three depths each."""
    return holdout.tree_depth_search(_read_features(spark, data_dir), holdout_start)


def feature_importance(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return the holdout error with each feature ablated in turn."""
    return holdout.feature_importance(_read_features(spark, data_dir), holdout_start)


def boosting_early_stopping(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return the error after each boosting iteration and the number of trees selected by early stopping."""
    return holdout.boosting_early_stopping(
        _read_features(spark, data_dir), holdout_start
    )
