"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql import DataFrame

from factorloom.operators.returns import compute_monthly_delta
from factorloom.queries import features, models, quality, signals, steps
from factorloom.queries.sandbox import AS_OF, read_downloads_and_universe
from factorloom.schemas import RAW
from factorloom.sources.feeds import read_feed
from tests.metering import metered


def _build_monthly_delta(spark, data_dir: str) -> DataFrame:
    return compute_monthly_delta(*read_downloads_and_universe(spark, data_dir), AS_OF)


def _get_executed_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _capture_explain_output(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def _extract_shuffle_keys(plan: str) -> list[str]:
    matches = re.findall(r"[-:] Exchange hashpartitioning\((.*?), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


@pytest.mark.parametrize(
    "query",
    [
        _build_monthly_delta,
        quality.constraint_check,
        features.engineered_features,
        features.calendar_features,
        models.ridge_walk_forward,
        signals.signal_decay,
        signals.signal_turnover,
        signals.feature_correlations,
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_or_nested_loop_joins(
    spark, small_data_dir, query
):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        _get_executed_plan(query(spark, small_data_dir)),
    )


def test_engineered_features_shuffle_history_once(spark, data_dir):
    features_df = features.engineered_features(spark, data_dir)
    features_df.collect()
    plan = _get_executed_plan(features_df)
    assert (
        sorted(_extract_shuffle_keys(plan)) == ["ticker", "trade_date"]
        and "ReusedExchange" in plan
    )
    assert re.search(
        r"Exchange hashpartitioning\(trade_date.*\n.*HashAggregate.*partial_", plan
    )


def test_engineered_features_scan_history_three_times(spark, data_dir):
    with metered(spark) as metrics:
        features.engineered_features(spark, data_dir).collect()
    assert metrics.scanned == 3 * read_feed(spark, data_dir, "raw_market_data").count()


def test_calendar_features_shuffle_and_sort_once(spark, small_data_dir):
    plan = _get_executed_plan(features.calendar_features(spark, small_data_dir))
    assert _extract_shuffle_keys(plan) == ["ticker"] and plan.count("Sort [") == 1


def test_run_date_and_lookback_filters_are_pushed_down(spark, small_data_dir, capsys):
    plan = _capture_explain_output(_build_monthly_delta(spark, small_data_dir), capsys)
    assert (
        "EqualTo(run_date,2025-01-03)" in plan
        and "GreaterThan(trade_date,2024-11-03)" in plan
    )


def test_single_factor_query_prunes_unused_columns(spark, small_data_dir, capsys):
    assert (
        "struct<trade_date:date,ticker:string,return_adj_generic:double>"
        in _capture_explain_output(steps.mom_6m(spark, small_data_dir), capsys)
    )


def test_date_filter_prunes_table_partitions(spark, small_data_dir, new_table, capsys):
    raw_table = new_table("raw", RAW)
    raw_table.append(read_feed(spark, small_data_dir, "raw_market_data"))
    assert re.search(
        r"PartitionFilters: .*trade_date.* = 2024-12-01",
        _capture_explain_output(
            raw_table.read().where("trade_date = '2024-12-01'"), capsys
        ),
    )
    assert len(raw_table.read([raw_table.latest_date()]).inputFiles()) == 1


def test_top_signals_apply_window_group_limit_before_shuffle(spark, small_data_dir):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        _get_executed_plan(signals.top_signals(spark, small_data_dir)),
    )


def test_large_inputs_sort_each_date_in_slices_without_broadcast(
    spark, small_data_dir, as_if_huge
):
    plan = _get_executed_plan(signals.ensemble_ranking(spark, small_data_dir))
    assert (
        set(_extract_shuffle_keys(plan)) == {"trade_date, slice, part"}
        and "Broadcast" not in plan
    )
    assert "Broadcast" not in _get_executed_plan(
        features.engineered_features(spark, small_data_dir)
    )
