import json
import logging
from datetime import date

import pytest

from factorloom import StageFailed, Warehouse, run_month
from factorloom.cli import main
from factorloom.plans.imports import import_history
from factorloom.plans.monthly import rebuild_features
from factorloom.queries import monthly_sql, steps_sql
from factorloom.queries.sandbox import AS_OF, read_downloads_and_universe
from factorloom.schemas import FEATURE_TABLE, RAW, REJECTED_ROWS, SchemaMismatchError
from factorloom.sources.database import create_embedded_database
from factorloom.sources.feeds import get_feed_path, read_feed
from tests.builders import (
    SMALL_ENSEMBLE_SETTINGS,
    make_feature_df,
    month,
    make_random_features,
    make_raw_df,
    make_raw_row,
)
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_sorted_rows,
)


def _read_warehouse_tables(warehouse: Warehouse) -> list[list[tuple]]:
    return [
        collect_sorted_rows(table.read())
        for table in (warehouse.raw, warehouse.features, warehouse.signals)
    ]


def _assert_warehouse_equals(warehouse: Warehouse, expected: list[list[tuple]]) -> None:
    for actual_rows, expected_rows in zip(_read_warehouse_tables(warehouse), expected):
        assert_rows_equal(actual_rows, expected_rows)


@pytest.fixture(scope="module")
def with_history(spark, small_data_dir):
    def seed_warehouse(warehouse: Warehouse) -> Warehouse:
        warehouse.raw.append(read_feed(spark, small_data_dir, "raw_market_data"))
        return warehouse

    return seed_warehouse


@pytest.fixture(scope="module")
def feeds(spark, small_data_dir):
    return read_downloads_and_universe(spark, small_data_dir)


@pytest.fixture(scope="module")
def undisturbed(spark, tmp_path_factory, with_history, feeds):
    warehouse = with_history(
        Warehouse.in_folder(spark, str(tmp_path_factory.mktemp("warehouse")))
    )
    return (
        warehouse,
        run_month(*feeds, warehouse, AS_OF, SMALL_ENSEMBLE_SETTINGS),
        _read_warehouse_tables(warehouse),
    )


@pytest.fixture
def warehouse(spark, tmp_path, with_history):
    return with_history(Warehouse.in_folder(spark, str(tmp_path)))


def test_run_writes_each_stage_and_reports_row_counts(undisturbed, small_data_dir):
    warehouse, report, _ = undisturbed
    assert_matches_sql(warehouse.raw.read(), monthly_sql.MONTHLY_INGEST, small_data_dir)
    assert_matches_sql(
        warehouse.features.read(), steps_sql.FEATURES_AFTER_INGEST, small_data_dir
    )
    with connect_duckdb(small_data_dir) as connection:
        expected = {
            stage: row_count
            for stage, row_count, *_ in connection.sql(
                monthly_sql.STAGE_COUNTS
            ).fetchall()
        }
    assert report == tuple(
        expected[stage] for stage in ("appended", "features", "training", "scored")
    )
    assert warehouse.signals.dates() == {warehouse.features.latest_date()}
    assert warehouse.signals.latest_date() < warehouse.raw.latest_date()


def test_rerun_rebuilds_features_and_is_idempotent(undisturbed, feeds):
    warehouse, report, baseline_tables = undisturbed
    assert run_month(*feeds, warehouse, AS_OF, SMALL_ENSEMBLE_SETTINGS) == (
        0,
        report.engineered,
        0,
        0,
    )
    _assert_warehouse_equals(warehouse, baseline_tables)


@pytest.mark.parametrize(
    ("stage", "table"),
    [("ingest", "raw"), ("features", "features"), ("signals", "signals")],
)
def test_stage_failure_is_reported_and_retry_matches_baseline(
    undisturbed, warehouse, feeds, monkeypatch, caplog, stage, table
):
    with monkeypatch.context() as patch, pytest.raises(
        StageFailed
    ) as exc_info, caplog.at_level(logging.INFO, "factorloom"):
        patch.setattr(getattr(warehouse, table)._root, "create_text", lambda *_: 1 / 0)
        run_month(*feeds, warehouse, AS_OF, SMALL_ENSEMBLE_SETTINGS)
    assert (
        exc_info.value.stage == stage
        and "failed" in caplog.text
        and "succeeded" not in caplog.text
    )
    run_month(*feeds, warehouse, AS_OF, SMALL_ENSEMBLE_SETTINGS)
    _assert_warehouse_equals(warehouse, undisturbed[2])


def test_next_month_appends_signals_without_changing_previous_month(
    undisturbed, warehouse, feeds
):
    for as_of in (AS_OF, date(2025, 2, 3)):
        run_month(*feeds, warehouse, as_of, SMALL_ENSEMBLE_SETTINGS)
    first_date, _ = sorted(warehouse.signals.dates())
    assert_rows_equal(warehouse.signals.read([first_date]), undisturbed[2][2])


def test_score_newest_option_scores_latest_month(warehouse, feeds):
    run_month(
        *feeds, warehouse, AS_OF, SMALL_ENSEMBLE_SETTINGS, score_newest=True, top_n=2
    )
    assert warehouse.signals.dates() == {warehouse.raw.latest_date()}
    assert warehouse.signals.read().filter("signal_label = 'BUY'").count() == 2


def test_database_warehouse_matches_file_warehouse(
    spark, undisturbed, with_history, feeds
):
    warehouse = with_history(
        Warehouse.in_database(spark, create_embedded_database(spark))
    )
    assert (
        run_month(*feeds, warehouse, AS_OF, SMALL_ENSEMBLE_SETTINGS) == undisturbed[1]
    )
    _assert_warehouse_equals(warehouse, undisturbed[2])


def test_empty_history_leaves_feature_table_unchanged(spark, new_table):
    feature_table = new_table("features", FEATURE_TABLE)
    feature_table.replace(make_feature_df(spark, make_random_features(2, 1)))
    assert (
        rebuild_features(make_raw_df(spark, []), feature_table) == 0
        and feature_table.version() == 1
    )


def test_import_normalizes_column_names_and_validates_schema_and_keys(
    spark, tmp_path, new_table
):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "Ticker,TradeDate,SecurityType,Generic,Volume,ReturnGeneric,ReturnAdjGeneric,Note\n"
        "ZZ1,2020-01-31 00:00:00,Ordinary Shares,10.5,7,inf,0.25,made up\n"
    )
    history_df = spark.read.csv(str(export_path), header=True)
    raw_table = new_table("raw", RAW)
    with pytest.raises(SchemaMismatchError, match="volume"):
        import_history(history_df.drop("Volume"), raw_table)
    with pytest.raises(ValueError, match="repeated keys"):
        import_history(history_df.union(history_df), raw_table)
    assert import_history(history_df, raw_table) == (1, 0, 0)
    assert_rows_equal(
        raw_table.read(),
        [(date(2020, 1, 31), "ZZ1", "Ordinary Shares", 10.5, 7, None, 0.25)],
    )


def test_import_after_ingest_inserts_older_keys_and_quarantines_invalid_rows_once(
    spark, new_table
):
    raw_table = new_table("raw", RAW)
    rejected_table = new_table("refused", REJECTED_ROWS, None)
    existing_row = make_raw_row(month(9), "A", 1.0)
    older_row = make_raw_row(month(1), "A")
    raw_table.append(make_raw_df(spark, [existing_row]))
    export_df = make_raw_df(
        spark,
        [
            older_row,
            make_raw_row(month(9), "A", 2.0),
            make_raw_row(None, "B"),
            *[make_raw_row(month(2), "C")] * 2,
        ],
    )
    assert [import_history(export_df, raw_table, rejected_table) for _ in range(2)] == [
        (1, 1, 3),
        (0, 2, 3),
    ]
    assert_rows_equal(raw_table.read(), [existing_row, older_row])
    assert_rows_equal(
        rejected_table.read().select("ticker", "status"),
        [("B", "missing_key"), *[("C", "repeated_key")] * 2],
    )


def test_cli_runs_stages_individually(
    spark, undisturbed, small_data_dir, tmp_path, capsys
):
    def run_cli(*args: str) -> dict:
        main(args)
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    warehouse_args = ("--warehouse", str(tmp_path))
    feed_args = (
        "--downloads",
        get_feed_path(small_data_dir, "bar_downloads"),
        "--as-of",
        AS_OF.isoformat(),
    )
    feed_args += ("--symbols", get_feed_path(small_data_dir, "tracked_symbols"))
    _, report, baseline_tables = undisturbed
    assert run_cli("preview", *feed_args)["offered"] >= report.appended and not list(
        tmp_path.iterdir()
    )
    run_cli(
        "import-history",
        "--source",
        get_feed_path(small_data_dir, "raw_market_data"),
        *warehouse_args
    )
    counts = {
        **run_cli("ingest", *feed_args, *warehouse_args),
        **run_cli("rebuild-features", *warehouse_args),
        **run_cli(
            "publish-signals",
            *warehouse_args,
            "--models",
            json.dumps(vars(SMALL_ENSEMBLE_SETTINGS))
        ),
    }
    assert counts == report._asdict()
    assert run_cli("run", *feed_args, *warehouse_args)["saved"] == 0
    _assert_warehouse_equals(Warehouse.in_folder(spark, str(tmp_path)), baseline_tables)


def test_cli_rejects_schema_mismatch_and_logs_missing_downloads(
    spark, small_data_dir, tmp_path, caplog
):
    common_args = (
        "ingest",
        "--warehouse",
        str(tmp_path),
        "--symbols",
        get_feed_path(small_data_dir, "tracked_symbols"),
    )
    with pytest.raises(SchemaMismatchError, match="download_id"):
        main(
            [
                *common_args,
                "--as-of",
                "2025-01-03",
                "--downloads",
                get_feed_path(small_data_dir, "quotes"),
            ]
        )
    main(
        [
            *common_args,
            "--as-of",
            "2025-01-04",
            "--downloads",
            get_feed_path(small_data_dir, "bar_downloads"),
        ]
    )
    assert "No bars were downloaded on 2025-01-04" in caplog.text
