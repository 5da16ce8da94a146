from dataclasses import replace

import numpy as np
import pytest

from factorloom.models import holdout, trees
from factorloom.models.confidence import signals_with_confidence
from factorloom.models.settings import ModelSettings
from factorloom.models.splits import split_at_date
from factorloom.models.walk_forward import ensemble_walk_forward
from factorloom.operators.lookups import create_local_df
from factorloom.operators.signals import with_ensemble_mean
from factorloom.schemas import SCORES, SIGNALS
from tests import brute_force
from tests.builders import (
    SMALL_ENSEMBLE_SETTINGS,
    make_feature_df,
    month,
    make_random_features,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.metering import metered

# A few trees with a high learning rate are enough to fit the strong signal in ``make_random_features``.
FAST_SETTINGS = ModelSettings(forest_trees=10, boosted_trees=12, learning_rate=0.4)
LOW_NOISE_ROWS = make_random_features(tickers=200, noise=0.3)


def test_boosting_step_adds_fitted_residual_scaled_by_learning_rate(spark):
    feature_grid = [(a, b) for a in (0.0, 1.0) for b in (0.0, 1.0)]
    features_df = make_feature_df(
        spark,
        [
            (month(1), f"{a}{b}", 0.0, a, b, *[0.0] * 5, 10 * a + 2 * b)
            for a, b in feature_grid
        ],
    )
    two_stump_booster = trees.make_booster(
        ModelSettings(boosted_trees=2, boosted_depth=1, boosted_row_share=1.0)
    )
    scored_df = trees.with_tree_scores(
        features_df, trees.fit_trees(features_df, 4, {"score": two_stump_booster})
    )
    assert_rows_equal(
        scored_df.select("score"),
        [(10 * a + 1 + 0.05 * (2 * b - 1),) for a, b in feature_grid],
    )


def test_yearly_refits_train_only_on_prior_years(spark):
    rows = [
        (month(8 * row[0].month), *row[1:]) for row in make_random_features(months=4)
    ]
    relabelled_rows = [
        (*row[:10], -row[10]) if row[0].year >= 2021 else row for row in rows
    ]
    scores_df, relabelled_scores_df = (
        ensemble_walk_forward(
            make_feature_df(spark, input_rows), SMALL_ENSEMBLE_SETTINGS
        )
        for input_rows in (rows, relabelled_rows)
    )
    assert_rows_equal(
        scores_df.where("year(trade_date) = 2021"),
        relabelled_scores_df.where("year(trade_date) = 2021"),
    )
    coefs_by_year = {
        year: brute_force.fit_reference_ridge(
            [row for row in rows if row[0].year < year]
        )
        for year in (2021, 2022)
    }
    expected = [
        (*row[:2], float(coefs_by_year[row[0].year] @ [1.0, *row[3:10]]))
        for row in rows
        if row[0].year in coefs_by_year
    ]
    assert_rows_equal(scores_df.select("trade_date", "ticker", "ridge_score"), expected)


def test_depth_search_selects_lowest_holdout_mse(spark):
    report = holdout.tree_depth_search(
        make_feature_df(spark, LOW_NOISE_ROWS), month(5), FAST_SETTINGS, (1, 4), (1, 2)
    ).toPandas()
    train_labels, holdout_labels = (
        np.array(
            [row[10] for row in LOW_NOISE_ROWS if (row[0] >= month(5)) == is_holdout]
        )
        for is_holdout in (False, True)
    )
    assert np.allclose(
        report.baseline_mse, ((holdout_labels - train_labels.mean()) ** 2).mean()
    )
    assert (report.holdout_rows == 400).all() and (
        report.holdout_mse < report.baseline_mse
    ).all()
    assert set(report.index[report.is_best]) == set(
        report.groupby("model_name").holdout_mse.idxmin()
    )
    assert report.query("model_name == 'forest' and is_best").max_depth.tolist() == [4]


def test_ablation_increases_mse_only_for_predictive_features(spark):
    report = (
        holdout.feature_importance(
            make_feature_df(spark, LOW_NOISE_ROWS), month(5), FAST_SETTINGS
        )
        .toPandas()
        .set_index("blanked_feature")
    )
    for mse in (report.ridge_mse, report.ensemble_mse):
        assert set(mse.index[mse > 1.2 * mse["none"]]) == {"mom_12m_z", "rev_1m_z"}
    x, y = brute_force.build_design_matrix(
        [row for row in LOW_NOISE_ROWS if row[0] >= month(5)]
    )
    x[:, 5] = 0
    expected = (
        (
            y
            - x
            @ brute_force.fit_reference_ridge(
                [row for row in LOW_NOISE_ROWS if row[0] < month(5)]
            )
        )
        ** 2
    ).mean()
    assert len(report) == 8 and report.ridge_mse["mom_12m_z"] == pytest.approx(expected)


def test_holdout_rows_are_shuffled_once_across_all_ablated_features(spark):
    report_df = holdout.feature_importance(
        make_feature_df(spark, LOW_NOISE_ROWS), month(5), SMALL_ENSEMBLE_SETTINGS
    )
    with metered(spark) as metrics:
        assert len(report_df.collect()) == 8
    assert 400 <= metrics.shuffled <= 400 + 8 * 8


def test_early_stopping_mse_matches_refit_with_best_tree_count(spark):
    features_df = make_feature_df(spark, make_random_features(tickers=30))
    overfit_settings = ModelSettings(
        boosted_trees=14, boosted_depth=1, learning_rate=1.0
    )
    loss_curve = (
        holdout.boosting_early_stopping(
            features_df, month(4), overfit_settings, patience=4
        )
        .orderBy("tree_count")
        .collect()
    )
    [best] = [row for row in loss_curve if row.is_best]
    assert [row.tree_count for row in loss_curve if not row.after_stop] == list(
        range(1, best.tree_count + 5)
    )
    assert (
        loss_curve[-1].training_mse < best.training_mse
        and loss_curve[-1].holdout_mse > best.holdout_mse
    )

    train_df, holdout_df = split_at_date(features_df, month(4))
    refit_models = trees.fit_trees(
        train_df,
        90,
        {
            "score": trees.make_booster(
                replace(overfit_settings, boosted_trees=best.tree_count)
            )
        },
    )
    mse = (
        trees.with_tree_scores(holdout_df, refit_models)
        .selectExpr("avg(pow(target_z - score, 2))")
        .first()[0]
    )
    assert mse == pytest.approx(best.holdout_mse)


def test_patience_counts_iterations_since_last_improvement():
    assert holdout.truncate_at_early_stop([5, 4, 4, 3, 3, 6, 1], patience=2) == [
        5,
        4,
        4,
        3,
        3,
        6,
    ]
    assert holdout.truncate_at_early_stop([3, 2, 1], patience=2) == [3, 2, 1]


@pytest.mark.parametrize(
    "report",
    [
        holdout.tree_depth_search,
        holdout.feature_importance,
        holdout.boosting_early_stopping,
    ],
)
def test_holdout_reports_are_empty_when_either_split_is_empty(spark, report):
    features_df = make_feature_df(spark, make_random_features(months=2))
    assert (
        report(features_df, month(1)).isEmpty()
        and report(features_df, month(3)).isEmpty()
    )


def test_confidence_increases_with_margin_and_decreases_with_model_disagreement(spark):
    scores_by_ticker = {
        "FAR": (4.0, 5.0, 6.0),
        "DISPUTED": (-5.0, 5.0, 15.0),
        "NEAR": (0.0, 1.0, 2.0),
        "UNANIMOUS": (-1.0, -1.0, -1.0),
    }
    rows = [
        (month(1), ticker, *model_scores)
        for ticker, model_scores in scores_by_ticker.items()
    ] + [(month(2), "ALONE", 1.0, 2.0, 9.0)]
    result_df = signals_with_confidence(
        with_ensemble_mean(create_local_df(spark, rows, SCORES)), top_n=3
    )
    confidence = dict(collect_sorted_rows(result_df, "ticker", "confidence_score"))

    t_samples = np.random.default_rng(6).standard_t(2, 1_000_000)
    for ticker in ("FAR", "DISPUTED", "NEAR"):
        simulated_means = np.mean(scores_by_ticker[ticker]) + t_samples * np.std(
            scores_by_ticker[ticker], ddof=1
        ) / np.sqrt(3)
        assert confidence[ticker] == pytest.approx(
            (simulated_means > 0).mean(), abs=0.002
        )
    assert confidence["DISPUTED"] < confidence["NEAR"] < confidence["FAR"] < 1
    assert confidence["UNANIMOUS"] == confidence["ALONE"] == 1
