from datetime import date

from factorloom import schemas
from factorloom.operators.cleaning import nullify_non_finite
from factorloom.operators.downloads import (
    bars_to_download,
    find_bar_revisions,
    find_rejected_symbols,
    unpivot_downloads,
    unpivot_symbol_columns,
)
from factorloom.operators.lookups import create_local_df
from factorloom.operators.quotes import get_last_known_prices, build_monthly_bars
from factorloom.operators.returns import compute_monthly_delta, rekey_to_isin
from tests.builders import NAN, make_bar, month, make_quote, make_raw_df, make_raw_row
from tests.compare import assert_rows_equal

RUN_DATE = month(3, 3)


def _make_downloads_df(spark, rows):
    return create_local_df(
        spark,
        [
            (download_id, RUN_DATE, trade_date, bars)
            for download_id, trade_date, bars in rows
        ],
        schemas.DOWNLOADS,
    )


def _make_universe_df(spark, **isins):
    return create_local_df(spark, isins.items(), schemas.UNIVERSE)


def _compute_returns(spark, rows, **isins):
    return compute_monthly_delta(
        _make_downloads_df(spark, rows), _make_universe_df(spark, **isins), RUN_DATE
    ).select("ticker", "return_generic")


def test_monthly_delta_ignores_incomplete_and_out_of_window_bars(spark):
    rows = [
        (1, month(1, 3), [make_bar("A", 1.0), make_bar("B", 1.0)]),
        (1, month(2), [make_bar("A", 100.0, adj_close=50.0), make_bar("B", 2.0)]),
        (1, month(2, 15), [make_bar("A", 105.0, open_price=NAN)]),
        (1, month(3), [make_bar("A", 110.0, adj_close=60.0, volume=7)]),
        (1, month(3, 4), [make_bar("A", 999.0), make_bar("B", 3.0)]),
    ]
    delta_df = compute_monthly_delta(
        _make_downloads_df(spark, rows),
        _make_universe_df(spark, A="ZZ1", B="ZZ2"),
        RUN_DATE,
    )
    assert_rows_equal(
        delta_df, [(month(3), "ZZ1", "Ordinary Shares", 110.0, 7, 0.1, 0.2)]
    )


def test_deduplication_keeps_last_entry_of_latest_download_even_if_incomplete(spark):
    rows = [
        (1, month(2), [make_bar("A", 10.0), make_bar("B", 10.0)]),
        (2, month(3), [make_bar("A", 12.0), make_bar("A", 11.0), make_bar("B", None)]),
        (1, month(3), [make_bar("A", 99.0), make_bar("B", 99.0)]),
    ]
    assert_rows_equal(_compute_returns(spark, rows * 2, A=None, B=None), [("A", 0.1)])


def test_zero_previous_price_yields_null_return(spark):
    assert_rows_equal(
        _compute_returns(
            spark,
            [(1, month(2), [make_bar("A", 0.0)]), (1, month(3), [make_bar("A", 5.0)])],
            A=None,
        ),
        [("A", None)],
    )


def test_selects_lexicographically_first_symbol_with_return_per_isin(spark):
    rows = [
        (
            1,
            month(2),
            [
                make_bar("b", 1.0),
                make_bar("Z", 1.0),
                make_bar("É", 1.0),
                make_bar("UNTRACKED", 1.0),
            ],
        ),
        (
            1,
            month(3),
            [
                make_bar("A", 9.0),
                make_bar("b", 3.0),
                make_bar("Z", 2.0),
                make_bar("É", 4.0),
                make_bar("UNTRACKED", 5.0),
            ],
        ),
    ]
    assert_rows_equal(
        _compute_returns(spark, rows, A="ZZ1", b="ZZ1", Z="ZZ1", É="ZZ1"),
        [("ZZ1", 1.0)],
    )


def test_listings_with_different_latest_dates_yield_one_row_per_isin(spark):
    rows = [
        (1, month(2), [make_bar("A", 1.0), make_bar("B", 1.0)]),
        (1, month(3), [make_bar("A", 2.0)]),
        (1, month(3, 3), [make_bar("B", 5.0)]),
    ]
    assert_rows_equal(_compute_returns(spark, rows, A="ZZ1", B="ZZ1"), [("ZZ1", 1.0)])


def test_rejected_symbols_report_first_matching_reason(spark):
    rows = [
        (
            1,
            month(2),
            [make_bar("OK", 1.0), make_bar("SHORT", 1.0), make_bar("BROKEN", None)],
        ),
        (1, month(3), [make_bar("OK", 1.0)]),
    ]
    rejected_df = find_rejected_symbols(
        _make_downloads_df(spark, rows),
        _make_universe_df(spark, OK=None, SHORT=None, BROKEN=None, ABSENT=None),
    )
    assert_rows_equal(
        rejected_df.drop("run_date"),
        [
            ("SHORT", 1, 1, "short_history"),
            ("BROKEN", 1, 0, "no_complete_bar"),
            ("ABSENT", 0, 0, "not_delivered"),
        ],
    )


def test_unpivot_downloads_keeps_null_entries_and_drops_duplicate_rows(spark):
    rows = [(1, month(2), [make_bar("A", 1.0), None, make_bar("A", NAN)])] * 2 + [
        (2, month(2), None),
        (3, month(2), []),
    ]
    assert_rows_equal(
        unpivot_downloads(_make_downloads_df(spark, rows)).select(
            "entry_no", "symbol", "close_price", "is_complete"
        ),
        [(1, "A", 1.0, True), (2, None, None, False), (3, "A", None, False)],
    )


def test_unpivot_symbol_columns_converts_wide_format_to_bars(spark):
    struct_template = "named_struct('Open', 1D, 'High', 2D, 'Low', 0.5D, 'Close', {0}, 'Adj Close', 1.4D, 'Volume', {0})"
    complete_bar = struct_template.format("3D")
    incomplete_bar = struct_template.format("CAST('NaN' AS DOUBLE)")
    wide_df = spark.sql(
        f"SELECT TIMESTAMP_NTZ'2020-02-01 00:00:00' AS trade_date, {complete_bar} AS `AAA.ZQ`, {incomplete_bar} AS `B-B.ZX`"
    )
    assert_rows_equal(
        unpivot_symbol_columns(wide_df),
        [
            (month(2), "AAA.ZQ", 1.0, 2.0, 0.5, 3.0, 1.4, 3),
            (month(2), "B-B.ZX", 1.0, 2.0, 0.5, None, 1.4, None),
        ],
    )


def test_monthly_delta_accepts_bars_converted_to_download(spark):
    bars_df = create_local_df(
        spark,
        [(month(m), "A", 1.0, 1.0, 1.0, float(m), float(m), 9) for m in (2, 3, 4)],
        schemas.BARS,
    )
    delta_df = compute_monthly_delta(
        bars_to_download(bars_df, RUN_DATE), _make_universe_df(spark, A="ZZ1"), RUN_DATE
    )
    assert_rows_equal(
        delta_df, [(month(3), "ZZ1", "Ordinary Shares", 3.0, 9, 0.5, 0.5)]
    )


def test_bar_revisions_compare_first_and_last_download(spark):
    rows = [
        (download_id, month(2), [make_bar("A", a), make_bar("B", b), make_bar("C", c)])
        for download_id, a, b, c in (
            (1, 10.0, 5.0, 0.0),
            (2, 50.0, 6.0, None),
            (3, 11.0, 5.0, 2.0),
        )
    ]
    assert_rows_equal(
        find_bar_revisions(_make_downloads_df(spark, rows)).drop("trade_date"),
        [("A", 3, 10.0, 11.0, 0.1), ("C", 2, 0.0, 2.0, None)],
    )


def test_rekey_to_isin_is_not_transitive_and_prefers_existing_isin_row(spark):
    rows = [
        (1, "A", 1.0),
        (1, "B", 2.0),
        (2, "A", 3.0),
        (2, "ZZ1", 4.0),
        (3, "CHAIN", 5.0),
        (3, "SELF", 6.0),
    ]
    raw_df = make_raw_df(
        spark, [make_raw_row(month(m), ticker, value) for m, ticker, value in rows]
    )
    rekeyed_df = rekey_to_isin(
        raw_df, _make_universe_df(spark, A="ZZ1", B="ZZ1", CHAIN="A", SELF="SELF")
    )
    assert_rows_equal(
        rekeyed_df.select("ticker", "old_ticker", "return_generic"),
        [
            ("ZZ1", "A", 1.0),
            ("ZZ1", None, 4.0),
            ("A", "CHAIN", 5.0),
            ("SELF", None, 6.0),
        ],
    )


def test_monthly_bars_deduplicate_quotes_and_break_timestamp_ties_by_id(spark):
    rows = [
        *[make_quote(2, "A", "2020-01-02 09:00", 7.0, 10)] * 50,
        make_quote(1, "A", "2020-01-02 09:00", 8.0, None),
        make_quote(3, "A", "2020-01-31 23:59:59.999999", -1.0, 5),
        make_quote(4, "A", "2020-01-31 23:59:59.999999", NAN),
        make_quote(5, "A", "2020-02-01 00:00", 3.0, None),
        make_quote(6, None, "2020-01-05 10:00", 1.0),
        make_quote(7, "A", None, 1.0, published_at="2020-01-05 10:00"),
    ]
    assert_rows_equal(
        build_monthly_bars(
            nullify_non_finite(create_local_df(spark, rows, schemas.QUOTES))
        ),
        [
            ("A", month(1), 8.0, 8.0, -1.0, -1.0, -1.0, 15, 3),
            ("A", month(2), 3.0, 3.0, 3.0, 3.0, 3.0, None, 1),
        ],
    )


def test_last_known_prices_use_only_quotes_published_before_run_date(spark):
    rows = [
        make_quote(1, "A", "2020-01-10 12:00", 1.0),
        make_quote(2, "A", "2020-02-02 12:00", 2.0, published_at="2020-02-03 00:00"),
        make_quote(3, "A", "2020-01-20 12:00", 3.0, published_at="2020-03-20 12:00"),
    ]
    run_dates = [date(2020, m, 3) for m in (1, 2, 3, 4)]
    prices_df = get_last_known_prices(
        create_local_df(spark, rows, schemas.QUOTES),
        _make_universe_df(spark, A=None),
        run_dates,
    )
    assert_rows_equal(
        prices_df.drop("symbol"),
        [
            (run_dates[0], None, None, None),
            (run_dates[1], 1, 1.0, 24),
            (run_dates[2], 2, 2.0, 30),
            (run_dates[3], 2, 2.0, 61),
        ],
    )
