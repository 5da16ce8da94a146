"""Tests that sketch estimates stay within their documented error bounds of the exact results."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from factorloom.operators import sketches
from factorloom.operators.lookups import create_local_df
from factorloom.queries import quality
from factorloom.schemas import FEATURES, QUOTES
from factorloom.sources.feeds import read_feed
from tests.builders import month, make_quote, make_raw_df, make_raw_row
from tests.compare import assert_rows_equal


def _assert_within_rank_error(
    values, estimate: float, probability: float, tolerance: float
) -> None:
    values = np.asarray(values)
    assert estimate in values
    assert (values < estimate).mean() <= probability + tolerance and (
        values <= estimate
    ).mean() >= probability - tolerance


def test_approx_winsor_bounds_are_within_rank_error(spark, data_dir):
    values = (
        read_feed(spark, data_dir, "raw_market_data")
        .toPandas()
        .return_adj_generic.dropna()
    )
    result = quality.approx_winsor_bounds(spark, data_dir).first()
    assert result.value_count == len(values)
    _assert_within_rank_error(values, result.lower_bound, 0.01, 0.0005)
    _assert_within_rank_error(values, result.upper_bound, 0.99, 0.0005)


def test_all_null_returns_yield_single_row_with_null_bounds(spark):
    assert_rows_equal(
        sketches.approx_return_bounds(
            make_raw_df(spark, [make_raw_row(month(1), "A", None)])
        ),
        [(0, None, None)],
    )


def test_approx_feature_quantiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for row in read_feed(spark, data_dir, "stored_features").collect():
        for feature in FEATURES:
            if row[feature] is not None:
                groups[row.trade_date, feature].append(row[feature])
    result = quality.approx_feature_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.value_count for row in result} == {
        key: len(values) for key, values in groups.items()
    }
    for row in result:
        for estimate, probability in zip(row[3:], (0.01, 0.5, 0.99)):
            _assert_within_rank_error(groups[row[:2]], estimate, probability, 0.002)


@pytest.fixture(scope="module")
def long_tail():
    """Return quotes with far more distinct symbols than a sketch can hold.

    One hot symbol accounts for a third of the rows, and two others are near the frequency thresholds.
    """
    symbols = (
        ["HOT"] * 30_000
        + [""] * 901
        + ["JUST_UNDER"] * 449
        + [f"S{n}" for n in range(58_650)]
        + [None] * 500
    )
    np.random.default_rng(7).shuffle(symbols)
    return [
        make_quote(n, symbol, f"2020-0{1 + n // 40_000}-15 10:00", None)
        for n, symbol in enumerate(symbols)
    ]


def test_approx_frequent_symbols_finds_heavy_hitters_in_long_tail(spark, long_tail):
    exact_counts = Counter(row[1] for row in long_tail)
    result = sketches.approx_frequent_symbols(
        create_local_df(spark, long_tail, QUOTES)
    ).collect()
    assert {row.symbol for row in result} == {"HOT", ""}
    assert all(
        row.total_rows == 90_000
        and abs(row.row_estimate - exact_counts[row.symbol]) <= 450
        for row in result
    )


def test_approx_symbol_coverage_is_within_five_percent(spark, long_tail):
    result = sketches.approx_symbol_coverage(
        create_local_df(spark, long_tail, QUOTES)
    ).collect()
    assert len(result) == 3
    for row in result:
        cumulative_quotes = [
            (quoted_at.month, symbol)
            for _, symbol, quoted_at, *_ in long_tail
            if symbol is not None and quoted_at.month <= row.month_start.month
        ]
        month_symbols = [
            symbol
            for quote_month, symbol in cumulative_quotes
            if quote_month == row.month_start.month
        ]
        assert row.row_count == len(month_symbols)
        assert row.symbol_estimate == pytest.approx(len(set(month_symbols)), rel=0.05)
        assert row.cumulative_estimate == pytest.approx(
            len({symbol for _, symbol in cumulative_quotes}), rel=0.05
        )


def test_empty_feed_yields_no_frequent_symbols_or_coverage_rows(spark):
    empty_df = create_local_df(spark, [], QUOTES)
    assert (
        sketches.approx_frequent_symbols(empty_df).isEmpty()
        and sketches.approx_symbol_coverage(empty_df).isEmpty()
    )
