import numpy as np
import pytest

from factorloom.models import linear, walk_forward
from factorloom.plans.model_store import load_model, save_model
from factorloom.queries import models
from factorloom.queries.shared_sql import HAS_FEATURES, STORED, query
from factorloom.schemas import COEFFICIENTS
from tests import brute_force
from tests.builders import make_feature_df, month, make_random_features
from tests.compare import assert_rows_equal, connect_duckdb


def _replace_fields(row: tuple, **by_position) -> tuple:
    overrides = {int(name[1:]): value for name, value in by_position.items()}
    return tuple(overrides.get(position, value) for position, value in enumerate(row))


ROWS = make_random_features()
TRAINING_SETS = {
    "ordinary": ROWS,
    "one row": ROWS[:1],
    "fewer rows than terms": ROWS[:4],
    "constant label": [_replace_fields(row, p2=0.3, p10=3.0) for row in ROWS],
    "twin and constant features": [
        _replace_fields(row, p3=row[7], p4=2.0) for row in ROWS
    ],
    "wild labels": [
        _replace_fields(row, p2=500.0, p10=500.0) if n < 30 else row
        for n, row in enumerate(ROWS)
    ],
}


@pytest.mark.parametrize("name", TRAINING_SETS)
def test_ridge_matches_penalized_least_squares(spark, name):
    rows = TRAINING_SETS[name]
    moments = linear.compute_moments(make_feature_df(spark, rows))
    for penalty in (1.0, 100.0):
        model = linear.fit_ridge(moments, penalty)
        assert model.coefficients == pytest.approx(
            brute_force.fit_reference_ridge(rows, penalty), abs=1e-9
        )
        assert model.training_rows == len(rows)


def _assert_lasso_minimum(rows, coefficients, objective, penalty):
    x, y = brute_force.build_design_matrix(rows)
    residuals = y - x @ coefficients
    weights = np.array(coefficients[1:])
    intercept_neg_gradient, *neg_gradients = x.T @ residuals / len(rows)
    assert intercept_neg_gradient == pytest.approx(0, abs=1e-9)
    for weight, neg_gradient in zip(weights, neg_gradients):
        assert (
            abs(neg_gradient) <= penalty + 1e-9
            if weight == 0
            else neg_gradient == pytest.approx(penalty * np.sign(weight), abs=1e-9)
        )
    assert objective == pytest.approx(
        (residuals**2).mean() / 2 + penalty * np.abs(weights).sum(), abs=1e-9
    )


def _assert_huber_minimum(rows, coefficients, objective):
    x, y = brute_force.build_design_matrix(rows, label_position=2)
    residuals = y - x @ coefficients
    weights = np.array([0.0, *coefficients[1:]])
    assert x.T @ np.clip(residuals, -0.1, 0.1) == pytest.approx(weights, abs=1e-6)
    losses = np.where(abs(residuals) <= 0.1, residuals**2, 0.2 * abs(residuals) - 0.01)
    assert objective == pytest.approx(
        losses.sum() + weights @ weights, rel=1e-10, abs=1e-10
    )


@pytest.mark.parametrize("name", TRAINING_SETS)
def test_lasso_satisfies_optimality_conditions(spark, name):
    model, objective = linear.fit_lasso(
        linear.compute_moments(make_feature_df(spark, TRAINING_SETS[name])), 0.15
    )
    _assert_lasso_minimum(TRAINING_SETS[name], model.coefficients, objective, 0.15)
    if name == "ordinary":
        assert [term for term, value in model.terms()[1:] if value != 0] == [
            "rev_1m_z",
            "mom_12m_z",
        ]


@pytest.mark.parametrize("name", TRAINING_SETS)
def test_huber_satisfies_optimality_conditions(spark, name):
    model, objective = linear.fit_huber(
        make_feature_df(spark, TRAINING_SETS[name]), "target_raw", 0.1
    )
    _assert_huber_minimum(TRAINING_SETS[name], model.coefficients, objective)


@pytest.mark.parametrize(
    ("fit", "label"),
    [(models.sparse_regression, "target_z"), (models.robust_regression, "target_raw")],
)
def test_regression_queries_satisfy_optimality_conditions_on_stored_features(
    spark, data_dir, fit, label
):
    training_date_filter = "trade_date < (SELECT max(trade_date) FROM stored)"
    with connect_duckdb(data_dir) as connection:
        sql = query(
            STORED,
            f"SELECT * FROM stored WHERE {HAS_FEATURES} AND {label} IS NOT NULL AND {training_date_filter}",
        )
        rows = connection.sql(sql).fetchall()
    rows_by_term = {row.term: row for row in fit(spark, data_dir).collect()}
    solution = [rows_by_term[term].coefficient for term in linear.TERMS], rows_by_term[
        "intercept"
    ].objective_value
    assert rows_by_term["intercept"].training_rows == len(rows)
    if label == "target_z":
        _assert_lasso_minimum(rows, *solution, 0.02)
    else:
        _assert_huber_minimum(rows, *solution)


def test_walk_forward_matches_expanding_window_refits(spark):
    rows = [
        _replace_fields(row, p10=None) if row[0] == month(3) else row for row in ROWS
    ]
    rows += [
        _replace_fields(rows[-1], p1="TWIN"),
        _replace_fields(rows[-1], p1="INCOMPLETE", p5=None),
    ]
    expected = [
        signal
        for m in range(1, 7)
        for signal in brute_force.ridge_signals([r for r in rows if r[0] <= month(m)])
    ]
    result_df = walk_forward.ridge_walk_forward(make_feature_df(spark, rows))
    assert_rows_equal(result_df.drop("training_rows"), expected)
    assert_rows_equal(
        result_df.selectExpr("month(trade_date)", "training_rows").distinct(),
        [(2, 40), (3, 80), (4, 80), (5, 120), (6, 160)],
    )


def test_penalty_search_breaks_ties_by_smallest_penalty(spark):
    zero_feature_rows = [(month(m), "A", 0.0, *[0.0] * 7, float(m)) for m in (1, 13)]
    assert_rows_equal(
        walk_forward.ridge_penalty_search(
            make_feature_df(spark, zero_feature_rows), [10, 1]
        ),
        [(1, 1, 144.0, True), (10, 1, 144.0, False)],
    )
    assert walk_forward.ridge_penalty_search(
        make_feature_df(spark, zero_feature_rows[:1])
    ).isEmpty()


def test_model_save_and_load_round_trip(spark, new_table):
    model = linear.fit_ridge(linear.compute_moments(make_feature_df(spark, ROWS)))
    table = new_table("model", COEFFICIENTS, None)
    with pytest.raises(ValueError, match="must have the terms"):
        load_model(table)
    save_model(spark, model, table)
    assert load_model(table) == model
