from datetime import timedelta

import numpy as np
import pytest

from factorloom.operators.cleaning import nullify_non_finite
from factorloom.operators.lookups import create_local_df
from factorloom.operators.quantiles import exact_quantiles, expanding_quantiles
from factorloom.operators.winsorize import Bounds, winsorize, winsorize_point_in_time
from tests.builders import INF, NAN, month, make_raw_df, make_raw_row
from tests.compare import assert_rows_equal

RNG = np.random.default_rng(3)
PROBABILITIES = [0.0, 0.01, 0.5, 0.99, 1.0]
VALUE_CASES = {
    "one value": [7.5],
    "two values": [1.0, 2.0],
    "all equal": [3.0] * 500,
    "signed zeros": [0.0, -0.0] * 50 + [-1.0, 1.0],
    "heavy tails": RNG.standard_cauchy(40_000).tolist(),
    "a third equal": [0.0] * 10_000 + RNG.normal(size=20_000).tolist(),
    "few distinct": RNG.integers(0, 5, 20_000).astype(float).tolist(),
    "tiny spread": (1 + 1e-12 * RNG.random(20_000)).tolist(),
}


@pytest.mark.parametrize("name", VALUE_CASES)
def test_exact_quantiles_match_numpy(spark, at_any_size, name):
    df = create_local_df(
        spark, [(value,) for value in [*VALUE_CASES[name], None]], "x DOUBLE"
    )
    expected = np.quantile(VALUE_CASES[name], PROBABILITIES)
    assert exact_quantiles(df, "x", PROBABILITIES) == pytest.approx(
        expected, rel=1e-15, abs=1e-15
    )


def test_exact_quantiles_return_none_for_all_null_column(spark):
    assert exact_quantiles(
        create_local_df(spark, [(None,)], "x DOUBLE"), "x", [0.01, 0.99]
    ) == [None, None]


def test_expanding_quantiles_include_current_and_prior_dates(spark, at_any_size):
    values_by_month = {
        1: [None],
        2: [5.0],
        3: RNG.normal(size=3000).tolist(),
        4: [None, None],
        5: [-2.3] * 3000,
        6: RNG.normal(8, 3, size=3000).round(1).tolist(),
    }
    df = create_local_df(
        spark,
        [(month(m), x) for m, values in values_by_month.items() for x in values],
        "trade_date DATE, x DOUBLE",
    )
    expected = []
    for end_month in range(2, 7):
        window_values = [
            x
            for m in range(1, end_month + 1)
            for x in values_by_month[m]
            if x is not None
        ]
        expected.append(
            (month(end_month), *np.quantile(window_values, [0.01, 0.99]).tolist())
        )
    assert_rows_equal(
        expanding_quantiles(df, "x", {"low": 0.01, "high": 0.99}), expected
    )


def test_expanding_quantiles_handle_single_ticker_with_thousands_of_dates(spark):
    values = np.random.default_rng(8).normal(size=3000).cumsum().tolist()
    dates = [month(1) + timedelta(days=n) for n in range(len(values))]
    df = create_local_df(spark, zip(dates, values), "trade_date DATE, x DOUBLE")
    expected = [
        (trade_date, float(np.quantile(values[: n + 1], 0.99)))
        for n, trade_date in enumerate(dates)
    ]
    assert_rows_equal(expanding_quantiles(df, "x", {"high": 0.99}), expected)


def test_winsorize_interpolates_bounds_and_preserves_nulls(spark):
    returns = [1.0, 2.0, 3.0, 4.0, 100.0, None, NAN, -INF]
    raw_df = nullify_non_finite(
        make_raw_df(
            spark,
            [make_raw_row(month(1), str(i), value) for i, value in enumerate(returns)],
        )
    )
    expected = [1.04, 2.0, 3.0, 4.0, 96.16, None, None, None]
    assert_rows_equal(
        winsorize(raw_df).select("ticker", "clipped_return"),
        [(str(i), x) for i, x in enumerate(expected)],
    )


def test_winsorize_does_not_clip_with_null_bounds(spark):
    raw_df = make_raw_df(spark, [make_raw_row(month(1), "A", 50.0)])
    assert winsorize(raw_df, Bounds(None, None)).first().clipped_return == 50.0


def test_point_in_time_bounds_are_null_before_first_return(spark):
    raw_df = make_raw_df(
        spark,
        [
            make_raw_row(month(1), "A", None),
            make_raw_row(month(2), "A", 1.0),
            make_raw_row(month(3), "A", 101.0),
        ],
    )
    assert_rows_equal(
        winsorize_point_in_time(raw_df).select(
            "trade_date", "lower_bound", "upper_bound", "clipped_return"
        ),
        [
            (month(1), None, None, None),
            (month(2), 1.0, 1.0, 1.0),
            (month(3), 2.0, 100.0, 100.0),
        ],
    )
