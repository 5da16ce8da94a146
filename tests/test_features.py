from datetime import date

import numpy as np
import pytest

from factorloom.operators.features import (
    find_affected_dates,
    calendar_features,
    engineer_features,
    engineer_features_for_dates,
    unscaled_features,
)
from factorloom.operators.lookups import create_local_df
from factorloom.operators.standardize import (
    compute_cross_section_stats,
    with_iterated_zscores,
    with_zscores,
)
from factorloom.operators.winsorize import Bounds
from factorloom.plans.incremental import build_features, update_features
from factorloom.schemas import CLIP_BOUNDS, FEATURE_TABLE, RAW
from tests import brute_force
from tests.builders import month, make_random_history, make_raw_df, make_raw_row
from tests.compare import assert_rows_equal, collect_sorted_rows

NO_CLIP_BOUNDS = Bounds(None, None)
DATED_VALUES_SCHEMA = "trade_date DATE, x DOUBLE"


def _build_sequential_return_features(
    spark, builder=unscaled_features, hole=None, months=range(1, 16)
):
    """Return date-ordered feature rows for one ticker whose n-th return is n, or null when n equals `hole`."""
    rows = [
        make_raw_row(month(m), "A", None if n == hole else float(n))
        for n, m in enumerate(months, 1)
    ]
    return (
        builder(make_raw_df(spark, rows), NO_CLIP_BOUNDS)
        .orderBy("trade_date")
        .collect()
    )


def _get_non_null_row_numbers(rows, column) -> list[int]:
    return [n for n, row in enumerate(rows, 1) if row[column] is not None]


@pytest.mark.parametrize("builder", [unscaled_features, calendar_features])
def test_factors_require_full_window(spark, builder):
    rows = _build_sequential_return_features(spark, builder)
    columns = ("target", "rev_1m", "mom_6m", "mom_12m", "vol_3m", "vol_6m")
    assert [rows[12][column] for column in columns] == pytest.approx(
        [14, 12, 45, 66, 1, 1.8708286933869707]
    )
    assert [_get_non_null_row_numbers(rows, column)[0] for column in columns] == [
        1,
        2,
        7,
        13,
        4,
        7,
    ]
    assert rows[-1].target is None


def test_factors_are_null_when_window_contains_null_return(spark):
    rows = _build_sequential_return_features(spark, hole=5)
    assert _get_non_null_row_numbers(rows, "vol_3m") == [4, 5, *range(9, 16)]
    assert _get_non_null_row_numbers(rows, "mom_12m") == []


def test_missing_month_is_skipped_by_row_windows_but_nulls_calendar_windows(spark):
    months = [m for m in range(1, 17) if m != 8]
    assert _build_sequential_return_features(spark, months=months)[12].mom_12m == 66
    calendar_rows = _build_sequential_return_features(
        spark, calendar_features, months=months
    )
    assert _get_non_null_row_numbers(calendar_rows, "mom_12m") == []
    assert (
        calendar_rows[6].target,
        calendar_rows[7].rev_1m,
        calendar_rows[7].mom_6m,
    ) == (None, None, 3 + 4 + 5 + 6 + 7)


def test_log_size_requires_positive_traded_value(spark):
    trades = {
        "A": (10.0, 100),
        "B": (10.0, 0),
        "C": (-1.0, 5),
        "D": (None, 5),
        "E": (-2.0, -5),
    }
    raw_df = make_raw_df(
        spark,
        [
            make_raw_row(month(1), ticker, 0.0, *trade)
            for ticker, trade in trades.items()
        ],
    )
    assert_rows_equal(
        unscaled_features(raw_df, NO_CLIP_BOUNDS).select("ticker", "log_size"),
        [("A", np.log(1000)), ("B", None), ("C", None), ("D", None), ("E", np.log(10))],
    )


def test_zscores_require_two_distinct_values(spark, at_any_size):
    rows = [
        (month(1), 1.0),
        (month(1), 2.0),
        (month(1), 3.0),
        (month(1), None),
        (month(2), 5.0),
    ] + [(month(3), 0.1)] * 23
    df = create_local_df(spark, rows, DATED_VALUES_SCHEMA)
    zscores = [-1.0, 0.0, 1.0] + [None] * 25
    assert_rows_equal(
        with_zscores(df, ["x"]), [(*row, z) for row, z in zip(rows, zscores)]
    )
    assert [
        row[-1] for row in collect_sorted_rows(compute_cross_section_stats(df, ["x"]))
    ] == [1.0, None, 0.0]


@pytest.mark.parametrize(
    "values",
    [
        np.random.default_rng(5).lognormal(0, 2, 200),
        np.array([1000.1] * 5000 + [1001.0]),
    ],
    ids=["long tail", "all equal but one"],
)
def test_iterated_zscores_match_repeated_clipping(spark, values):
    z = (values - values.mean()) / values.std(ddof=1)
    for _ in range(10):
        z = np.clip(z, -3, 3)
        z = (z - z.mean()) / z.std(ddof=1)
    null_zscore_rows = [
        (month(1), None),
        (month(2), 4.0),
        (month(2), 4.0),
        (month(3), 1.0),
    ]
    df = create_local_df(
        spark, [(month(1), x) for x in values] + null_zscore_rows, DATED_VALUES_SCHEMA
    )
    expected = [(month(1), *pair) for pair in zip(values.tolist(), z.tolist())] + [
        (*row, None) for row in null_zscore_rows
    ]
    assert_rows_equal(with_iterated_zscores(df, ["x"]), expected)


def test_fifteen_months_yield_two_feature_rows_per_ticker(spark):
    raw_df = make_raw_df(
        spark, make_random_history(tickers=3, months=15, flawed=False)
    ).drop("security_type")
    features_df = engineer_features(raw_df)
    assert features_df.columns == FEATURE_TABLE.names
    assert_rows_equal(
        features_df.select("trade_date"), [(month(13),), (month(14),)] * 3
    )
    assert_rows_equal(
        engineer_features(raw_df, keep_unlabeled=True).select("trade_date"),
        [(month(m),) for m in (13, 14, 15)] * 3,
    )


def test_short_history_tickers_contribute_to_mean_before_being_dropped(spark):
    full_history_rows = [
        make_raw_row(month(m), f"T{volume}", 0.01 * m * volume, volume=volume)
        for volume in (1, 2)
        for m in range(1, 15)
    ]
    raw_df = make_raw_df(
        spark, [*full_history_rows, make_raw_row(month(13), "YOUNG", volume=3)]
    )
    assert_rows_equal(
        engineer_features(raw_df).select("ticker", "turnover_z"),
        [("T1", -1.0), ("T2", 0.0)],
    )


def test_features_match_brute_force_on_dirty_unsorted_history(spark, at_any_size):
    history = make_random_history(tickers=20, months=30)
    expected = brute_force.features(history)
    assert len(expected) > 150
    assert_rows_equal(
        engineer_features(make_raw_df(spark, history[::-1]).repartition(5)), expected
    )


def test_incremental_update_rewrites_only_affected_dates(spark, new_table):
    raw_table = new_table("raw", RAW)
    feature_table = new_table("features", FEATURE_TABLE)
    bounds_table = new_table("bounds", CLIP_BOUNDS, None)
    history = [
        row
        for row in make_random_history(8, 32, flawed=False)
        if not (row[1] == "T0" and month(27) < row[0] < month(32))
    ]
    latest_rows = [row for row in history if row[0] == month(32)]
    late_arriving_rows = [row for row in history if row[:2] == (month(15), "T1")]
    raw_table.append(
        make_raw_df(
            spark,
            [row for row in history if row not in latest_rows + late_arriving_rows],
        )
    )
    build_features(raw_table, feature_table, bounds_table)
    bounds = tuple(bounds_table.read().first())

    def append_and_verify_update(rows) -> list[date]:
        raw_table.append(make_raw_df(spark, rows))
        previous_version = feature_table.version()
        updated_dates = update_features(raw_table, feature_table, bounds_table)
        assert {
            row.trade_date
            for row in feature_table.written_since(previous_version).collect()
        } == set(updated_dates)
        assert_rows_equal(
            feature_table.read(),
            brute_force.features(collect_sorted_rows(raw_table.read()), bounds),
        )
        return updated_dates

    raw_table.append(make_raw_df(spark, latest_rows))
    assert update_features(raw_table, feature_table, bounds_table) == [
        month(27),
        month(31),
        month(32),
    ]
    assert append_and_verify_update([]) == []
    assert append_and_verify_update(late_arriving_rows) == [
        month(m) for m in range(14, 28)
    ]


def test_recompute_looks_back_across_multi_year_gap(spark, at_any_size):
    history = [
        row
        for row in make_random_history(4, 60, flawed=False)
        if row[1] != "T0" or not month(14) < row[0] < month(59)
    ]
    expected = [
        row for row in brute_force.features(history, (-1.0, 1.0)) if row[0] == month(59)
    ]
    assert len(expected) == 4
    raw_df = make_raw_df(spark, history)
    assert_rows_equal(
        engineer_features_for_dates(raw_df, Bounds(-1.0, 1.0), [month(59)]), expected
    )
    assert find_affected_dates(
        raw_df, raw_df.filter(raw_df.trade_date == month(59))
    ) == [month(m) for m in (14, 58, 59, 60)]


def test_incremental_update_requires_initial_build(new_table):
    with pytest.raises(ValueError, match="build the feature table"):
        update_features(
            new_table("raw", RAW),
            new_table("features", FEATURE_TABLE),
            new_table("bounds", CLIP_BOUNDS, None),
        )
