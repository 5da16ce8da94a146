"""Tests that each stream converges to the batch result regardless of arrival order or which write is interrupted."""

import os
import time
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from factorloom import schemas
from factorloom.models.linear import LinearModel, compute_moments, fit_ridge
from factorloom.operators.cleaning import nullify_non_finite
from factorloom.operators.features import compute_latest_factors
from factorloom.operators.grouping import newest_rows
from factorloom.operators.lookups import create_local_df
from factorloom.operators.quotes import BAR_COLUMNS
from factorloom.operators.winsorize import Bounds
from factorloom.plans.model_store import save_model
from factorloom.plans.writes import refresh_keys
from factorloom.session import get_shared_dir
from factorloom.sources.folders import Folder
from factorloom.streaming.deliveries import (
    ingest_deliveries,
    refresh_signals,
    upsert_deliveries,
)
from factorloom.streaming.features import maintain_newest_factors, score_features
from factorloom.streaming.inbox import Inbox
from factorloom.streaming.prices import maintain_latest_returns, maintain_monthly_bars
from tests import brute_force
from tests.builders import (
    NAN,
    make_bar,
    make_delivery_df,
    make_feature_df,
    month,
    make_quote,
    make_random_features,
    make_random_history,
    make_raw_df,
    make_raw_row,
    make_delivery_record,
)
from tests.compare import assert_rows_equal
from tests.metering import metered


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a runner that feeds batches to a stream one at a time and returns the number of injected crashes.

    The stream is crashed after every commit and restarted until it completes. Set ``rewrites_on_replay`` for a
    stream that rewrites a table on replay instead of skipping it, so that it crashes only once per table and batch.
    """
    inbox = Inbox(str(tmp_path / "inbox"), str(tmp_path / "progress"), max_files=2)
    batch_ids = count()
    original_create_text = Folder.create_text

    def run_until_complete(start_stream, rewrites_on_replay: bool) -> int:
        crashed_paths = []

        def commit_then_crash(folder, *args):
            result = original_create_text(folder, *args)
            if rewrites_on_replay and folder.path in crashed_paths:
                return result
            crashed_paths.append(folder.path)
            raise OSError("killed by the test")

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "create_text", commit_then_crash)
            while True:
                try:
                    start_stream(inbox).awaitTermination()
                    return len(crashed_paths)
                except StreamingQueryException as error:
                    assert (
                        "killed by the test" in str(error) and len(crashed_paths) < 15
                    )

    def run_batches(
        start_stream, schema, *batches, num_files=2, rewrites_on_replay=False
    ) -> int:
        crash_count = 0
        for rows in batches:
            create_local_df(spark, rows, schema).repartition(num_files).write.parquet(
                f"{inbox.folder}/{next(batch_ids)}"
            )
            crash_count += run_until_complete(start_stream, rewrites_on_replay)
        return crash_count

    return run_batches


@pytest.fixture
def quarantine(new_table):
    return new_table("quarantine", schemas.DELIVERIES, "run_date")


def test_deliveries_are_appended_atomically_in_order_and_exactly_once(
    feed, new_table, quarantine
):
    raw_table = new_table("raw", schemas.RAW_BY_RUN)
    first_delivery = [
        make_delivery_record(n, month(2, 3), month(1), f"T{n}", NAN) for n in range(6)
    ]
    invalid_record = make_delivery_record(10, month(2, 3), month(9), None)
    late_record, superseded_record, correction = (
        make_delivery_record(n, month(3, 3), month(m), "A", float(n))
        for n, m in ((11, 1), (12, 2), (13, 2))
    )
    closed_month_record = make_delivery_record(14, month(3, 4), month(2), "B")
    batches = (
        [*first_delivery, invalid_record],
        [closed_month_record, late_record, correction, superseded_record, correction],
        [*first_delivery, invalid_record],
    )

    start_stream = partial(ingest_deliveries, raw=raw_table, quarantine=quarantine)
    assert feed(start_stream, schemas.DELIVERIES, *batches, num_files=5) == 3
    expected = [(*make_raw_row(month(1), f"T{n}", None), month(2, 3)) for n in range(6)]
    assert_rows_equal(
        raw_table.read(), [*expected, (*make_raw_row(month(2), "A", 13.0), month(3, 3))]
    )
    assert_rows_equal(quarantine.read(), [invalid_record])


def test_upsert_does_not_overwrite_newer_version_with_older(
    spark, feed, new_table, quarantine
):
    new_table("raw", schemas.RAW).append(
        make_raw_df(
            spark, [make_raw_row(month(1), "A"), make_raw_row(month(1), "KEPT")]
        )
    )
    raw_table = new_table("raw", schemas.RAW_BY_RECORD)
    newer_records = [
        make_delivery_record(2, month(4, 3), month(1), "A", None),
        make_delivery_record(5, month(3, 3), month(2), "B", 5.0),
    ]
    older_records = [
        make_delivery_record(9, month(3, 3), month(1), "A", 9.0),
        make_delivery_record(4, month(3, 3), month(2), "B", 4.0),
    ]

    start_stream = partial(upsert_deliveries, raw=raw_table, quarantine=quarantine)
    assert (
        feed(
            start_stream,
            schemas.DELIVERIES,
            newer_records,
            older_records,
            rewrites_on_replay=True,
        )
        == 2
    )
    assert_rows_equal(
        raw_table.read().select("ticker", "return_generic", "record_id"),
        [("A", None, 2), ("B", 5.0, 5), ("KEPT", 0.0, None)],
    )


def test_quotes_are_deduplicated_across_batches(feed, new_table):
    bars_table = new_table("bars", schemas.MERGEABLE_BARS)
    seen_table = new_table("seen", schemas.SEEN_QUOTES)
    open_quote, middle_quote, close_quote = (
        make_quote(n, "A", f"2020-01-{n}0 10:00", float(n), 10**n) for n in (1, 2, 3)
    )
    batches = (
        [middle_quote, close_quote, middle_quote],
        [close_quote, open_quote, make_quote(4, "A", "2020-02-01 00:00", 4.0, None)],
        [open_quote],
    )

    assert (
        feed(
            partial(maintain_monthly_bars, bars=bars_table, seen=seen_table),
            schemas.QUOTES,
            *batches,
        )
        == 4
    )
    assert_rows_equal(
        bars_table.read().select(*BAR_COLUMNS),
        [
            ("A", month(1), 1.0, 3.0, 1.0, 3.0, 3.0, 1110, 3),
            ("A", month(2), 4.0, 4.0, 4.0, 4.0, 4.0, None, 1),
        ],
    )


def test_latest_returns_order_by_date_and_download_id_not_arrival(
    spark, feed, new_table
):
    recent_table = new_table("recent", schemas.RECENT_BARS, None)
    returns_table = new_table("returns", schemas.LATEST_RETURNS, None)
    universe_df = create_local_df(
        spark, [("A", "ZZ1"), ("SHORT", None)], schemas.UNIVERSE
    )
    run_date = month(5, 3)
    batches = (
        [
            (
                5,
                run_date,
                month(4),
                [make_bar("A", 30.0), make_bar("A", None), make_bar("SHORT", 1.0)],
            ),
            (1, run_date, month(1), [make_bar("A", 1.0)]),
        ],
        [
            (4, run_date, month(4), [make_bar("A", 99.0), make_bar("OTHER", 1.0)]),
            (4, run_date, month(3), [make_bar("A", 20.0), make_bar("OTHER", 2.0)]),
        ],
    )

    start_stream = partial(
        maintain_latest_returns,
        universe=universe_df,
        recent=recent_table,
        returns=returns_table,
    )
    assert feed(start_stream, schemas.DOWNLOADS, *batches, rewrites_on_replay=True) == 4
    assert_rows_equal(
        returns_table.read(), [("A", "ZZ1", month(4), month(3), 30.0, 0.5, 0.5)]
    )


def test_newest_factors_retain_thirteen_rows_per_ticker_and_handle_late_data(
    spark, feed, new_table
):
    recent_table = new_table("recent", schemas.RAW, None)
    factors_table = new_table("factors", schemas.LATEST_FACTORS, None)
    history = make_random_history(tickers=6, months=30)
    bounds = Bounds(-0.05, 0.05)

    start_stream = partial(
        maintain_newest_factors,
        bounds=bounds,
        recent=recent_table,
        factors=factors_table,
    )
    assert (
        feed(
            start_stream,
            schemas.RAW,
            history[::2],
            history[1::2],
            rewrites_on_replay=True,
        )
        == 4
    )
    assert_rows_equal(
        factors_table.read(),
        compute_latest_factors(nullify_non_finite(make_raw_df(spark, history)), bounds),
    )
    assert recent_table.read().count() == 6 * 13


def test_month_split_across_batches_is_ranked_in_full(spark, feed, new_table):
    model_table = new_table("model", schemas.COEFFICIENTS, None)
    signals_table = new_table("signals", schemas.SIGNALS)
    rows = make_random_features(tickers=30, months=3)
    save_model(
        spark,
        fit_ridge(compute_moments(make_feature_df(spark, rows[:60]))),
        model_table,
    )
    incomplete_row = (month(3), "INCOMPLETE", 0.0, NAN, *rows[0][4:])

    start_stream = partial(score_features, model=model_table, signals=signals_table)
    assert (
        feed(
            start_stream,
            schemas.FEATURE_TABLE,
            rows[60:75],
            [*rows[70:], incomplete_row],
            rewrites_on_replay=True,
        )
        == 2
    )
    assert_rows_equal(signals_table.read(), brute_force.ridge_signals(rows))


def test_refresh_keys_shuffles_state_only_for_keys_in_batch(spark, new_table):
    state_table = new_table("state", schemas.RAW, None)
    latest_table = new_table("newest", schemas.RAW, None)
    transforms = partial(newest_rows, series="ticker", count=2), partial(
        newest_rows, series="ticker", count=1
    )
    history = [make_raw_row(month(1 + i % 2), f"T{i // 2}") for i in range(2000)]
    refresh_keys(
        state_table, latest_table, make_raw_df(spark, history), "ticker", *transforms
    )
    with metered(spark) as metrics:
        refresh_keys(
            state_table,
            latest_table,
            make_raw_df(spark, [make_raw_row(month(3), "T0")]),
            "ticker",
            *transforms,
        )
    assert 0 < metrics.shuffled < 50
    assert_rows_equal(state_table.read(), [make_raw_row(month(3), "T0"), *history[1:]])
    assert_rows_equal(
        latest_table.read(), [make_raw_row(month(3), "T0"), *history[3::2]]
    )


def test_running_stream_reloads_model_and_cleans_up_scratch_data(
    spark, tmp_path, new_table, as_if_huge
):
    model_table = new_table("model", schemas.COEFFICIENTS, None)
    signals_table = new_table("signals", schemas.SIGNALS)
    rows = make_random_features(tickers=30, months=2)
    landing_dir = tmp_path / "inbox"
    shared_dir = Folder(spark, get_shared_dir(spark))
    landing_dir.mkdir()
    scratch_before = shared_dir.names()
    stream = score_features(
        Inbox(str(landing_dir), str(tmp_path / "progress"), "200 milliseconds"),
        model_table,
        signals_table,
    )
    try:
        for batch_id in (1, 2):
            save_model(
                spark, LinearModel((float(batch_id), *[0.0] * 7), 1), model_table
            )
            make_feature_df(
                spark, [row for row in rows if row[0] == month(batch_id)]
            ).write.parquet(str(tmp_path / "out"))
            (tmp_path / "out").rename(landing_dir / str(batch_id))
            deadline = time.monotonic() + 120
            while signals_table.version() < batch_id and time.monotonic() < deadline:
                stream.processAllAvailable()
    finally:
        stream.stop()
    scores_df = (
        signals_table.read().select("trade_date", "predicted_return_z").distinct()
    )
    assert_rows_equal(scores_df, [(month(1), 1.0), (month(2), 2.0)])
    assert shared_dir.names() == scratch_before


def test_each_delivery_publishes_point_in_time_signals(
    spark, feed, new_table, quarantine
):
    raw_table, features_table, signals_table = (
        new_table(name, schema)
        for name, schema in (
            ("raw", schemas.RAW),
            ("features", schemas.FEATURE_TABLE),
            ("signals", schemas.SIGNALS_BY_RUN),
        )
    )
    history = make_random_history(tickers=14, months=20, flawed=False)
    raw_table.append(
        make_raw_df(spark, [row for row in history if row[0] <= month(18)])
    )
    late_records = [make_delivery_record(0, month(19, 3), month(18), "LATE")]
    new_records = [
        (n, month(row[0].month + 13, 3), *row)
        for n, row in enumerate(history, 1)
        if row[0] > month(18)
    ]

    start_stream = partial(
        refresh_signals,
        raw=raw_table,
        features=features_table,
        signals=signals_table,
        quarantine=quarantine,
    )
    assert feed(start_stream, schemas.DELIVERIES, late_records + new_records) == 8
    expected = [
        (*signal, month(end_month + 1, 3))
        for end_month in (18, 19, 20)
        for signal in brute_force.ridge_signals(
            brute_force.features([row for row in history if row[0] <= month(end_month)])
        )
    ]
    assert len(expected) == 3 * 14
    assert_rows_equal(signals_table.read(), expected)
    assert_rows_equal(features_table.read(), brute_force.features(history))


def test_refresh_signals_shuffles_history_but_not_features(
    spark, new_table, quarantine, monkeypatch
):
    raw_table = new_table("raw", schemas.RAW)
    features_table = new_table("features", schemas.FEATURE_TABLE)
    history = make_random_history(tickers=100, months=30, flawed=False)
    raw_table.append(make_raw_df(spark, history))
    batch_df = make_delivery_df(
        spark, [make_delivery_record(0, month(31, 3), month(30), "LATE")]
    )
    monkeypatch.setattr(
        "factorloom.streaming.deliveries.consume",
        lambda spark, inbox, schema, handle: handle(batch_df),
    )
    with metered(spark) as metrics:
        refresh_signals(
            Inbox("", ""),
            raw_table,
            features_table,
            new_table("signals", schemas.SIGNALS_BY_RUN),
            quarantine,
        )
    expected = brute_force.features(history)
    assert_rows_equal(features_table.read(), expected)
    assert metrics.shuffled < len(history) + len(expected)


def test_stream_with_trigger_interval_stays_active_and_ingests_files_of_any_age(
    spark, tmp_path, new_table, quarantine
):
    raw_table = new_table("raw", schemas.RAW_BY_RECORD)
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    stream = upsert_deliveries(
        Inbox(str(landing_dir), str(tmp_path / "progress"), "200 milliseconds"),
        raw_table,
        quarantine,
    )
    try:
        for batch_id, age_days in ((1, 0), (2, 400)):
            staging_dir = tmp_path / f"delivery-{batch_id}"
            make_delivery_df(
                spark,
                [make_delivery_record(batch_id, month(2, 3), month(1), f"T{batch_id}")],
            ).write.parquet(str(staging_dir))
            for part_file in staging_dir.iterdir():
                os.utime(part_file, (time.time() - age_days * 86_400,) * 2)
            staging_dir.rename(landing_dir / staging_dir.name)
            deadline = time.monotonic() + 120
            while raw_table.version() < batch_id and time.monotonic() < deadline:
                stream.processAllAvailable()
        assert stream.isActive
    finally:
        stream.stop()
    assert_rows_equal(raw_table.read().select("ticker"), [("T1",), ("T2",)])
