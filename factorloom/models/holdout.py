"""Tuning and diagnostics for the tree models, evaluated on the months from ``holdout_start`` onward.

Every report is empty if either the training set or the holdout set is empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from factorloom.functions.scalars import double
from factorloom.models.ensemble import fit_ensemble
from factorloom.models.settings import DEFAULT_SETTINGS, ModelSettings
from factorloom.models.splits import split_at_date
from factorloom.models.trees import (
    make_booster,
    fit_trees,
    make_random_forest,
    with_tree_scores,
)
from factorloom.operators.grouping import aggregate
from factorloom.operators.lookups import create_local_df
from factorloom.operators.signals import PREDICTION_COL
from factorloom.schemas import FEATURES, KEY, LABEL


def _mean_squared_error(score_expr: str) -> str:
    return f"avg(pow({LABEL} - {score_expr}, 2))"


def tree_depth_search(
    features: DataFrame,
    holdout_start: date,
    settings: ModelSettings = DEFAULT_SETTINGS,
    forest_depths: Sequence[int] = (3, 5, 7),
    boosted_depths: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Return the holdout MSE of each tree model at each depth, with the training mean as a baseline predictor."""
    schema = """model_name STRING, max_depth INT, holdout_rows BIGINT, baseline_mse DOUBLE, holdout_mse DOUBLE,
                is_best BOOLEAN"""
    training_df, holdout_df = split_at_date(features, holdout_start)
    row_count, training_mean = training_df.selectExpr(
        "count(*)", f"avg({LABEL})"
    ).first()
    if not row_count or holdout_df.isEmpty():
        return create_local_df(features.sparkSession, [], schema)

    estimators = {
        f"boosted_{depth}": make_booster(replace(settings, boosted_depth=depth))
        for depth in boosted_depths
    }
    if forest_depths:
        estimators["forest"] = make_random_forest(
            replace(settings, forest_depth=max(forest_depths))
        )
    models = fit_trees(training_df, row_count, estimators, settings)
    # Truncating the deepest forest yields every shallower one, so a single fit covers all depths.
    deepest_forest = models.pop("forest", None)
    for depth in forest_depths:
        models[f"forest_{depth}"] = deepest_forest.cut_to(depth).setPredictionCol(
            f"forest_{depth}"
        )
    scored_df = with_tree_scores(holdout_df, models)
    metrics = scored_df.selectExpr(
        "count(*) AS holdout_rows",
        f"{_mean_squared_error(double(training_mean))} AS baseline",
        *(f"{_mean_squared_error(name)} AS {name}" for name in models),
    ).first()
    report_rows = []
    for model_name, depths in (("forest", forest_depths), ("boosted", boosted_depths)):
        mse_by_depth = {
            depth: metrics[f"{model_name}_{depth}"] for depth in sorted(depths)
        }
        for depth, mse in mse_by_depth.items():
            is_best = depth == min(mse_by_depth, key=mse_by_depth.get)
            report_rows.append(
                (
                    model_name,
                    depth,
                    metrics.holdout_rows,
                    metrics.baseline,
                    mse,
                    is_best,
                )
            )
    return create_local_df(features.sparkSession, report_rows, schema)


def feature_importance(
    features: DataFrame, holdout_start: date, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the holdout MSE of the ridge model and the ensemble with each feature ablated in turn.

    A feature is ablated by setting it to its mean of 0. The 'none' row is the baseline without ablation.
    """
    training_df, holdout_df = split_at_date(features, holdout_start)
    ensemble = None if holdout_df.isEmpty() else fit_ensemble(training_df, settings)
    if ensemble is None:
        return create_local_df(
            features.sparkSession,
            [],
            "blanked_feature STRING, ridge_mse DOUBLE, ensemble_mse DOUBLE",
        )
    ablations = ", ".join(f"'{name}'" for name in ("none", *FEATURES))
    # Repartition by key before the explode so that scoring doesn't have to shuffle the exploded rows.
    ablated_df = (
        holdout_df.repartition(*KEY)
        .selectExpr("*", f"explode(array({ablations})) AS blanked_feature")
        .selectExpr(
            *KEY,
            "blanked_feature",
            LABEL,
            *(
                f"IF(blanked_feature = '{name}', 0D, {name}) AS {name}"
                for name in FEATURES
            ),
        )
    )
    return aggregate(
        ensemble.score(ablated_df),
        ["blanked_feature"],
        f"{_mean_squared_error('ridge_score')} AS ridge_mse",
        f"{_mean_squared_error(PREDICTION_COL)} AS ensemble_mse",
    )


def truncate_at_early_stop(errors: Sequence[float], patience: int) -> Sequence[float]:
    """Truncate ``errors`` after ``patience`` consecutive steps without improvement."""
    best_step = 0
    for step, error in enumerate(errors):
        if error < errors[best_step]:
            best_step = step
        elif step - best_step >= patience:
            return errors[: step + 1]
    return errors


def boosting_early_stopping(
    features: DataFrame,
    holdout_start: date,
    settings: ModelSettings = DEFAULT_SETTINGS,
    patience: int = 10,
) -> DataFrame:
    """Return the training and holdout MSE of the boosted model after each tree.

    ``is_best`` marks the tree count with the lowest holdout MSE before early stopping, which triggers after
    ``patience`` consecutive trees without improvement. Trees past that point are flagged ``after_stop``.
    The first k trees of a fit equal a k-tree model, so both curves need only one fit and one scan per split.
    """
    schema = """tree_count INT, training_mse DOUBLE, holdout_mse DOUBLE, holdout_rows BIGINT, is_best BOOLEAN,
                after_stop BOOLEAN"""
    training_df, holdout_df = split_at_date(features, holdout_start)
    training_count = training_df.count()
    holdout_count = holdout_df.count()
    if not training_count or not holdout_count:
        return create_local_df(features.sparkSession, [], schema)

    model = fit_trees(
        training_df, training_count, {"score": make_booster(settings)}, settings
    )["score"]
    training_errors, holdout_errors = (
        model.errors_by_tree(df) for df in (training_df, holdout_df)
    )
    errors_until_stop = list(truncate_at_early_stop(holdout_errors, patience))
    best_step = errors_until_stop.index(min(errors_until_stop))
    learning_curve = [
        (
            step + 1,
            training_errors[step],
            error,
            holdout_count,
            step == best_step,
            step >= len(errors_until_stop),
        )
        for step, error in enumerate(holdout_errors)
    ]
    return create_local_df(features.sparkSession, learning_curve, schema)
