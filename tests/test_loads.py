from datetime import date

import pytest

from factorloom import schemas
from factorloom.operators.deliveries import find_constraint_violations
from factorloom.operators.lookups import create_local_df
from factorloom.operators.quotes import BAR_COLUMNS, build_monthly_bars
from factorloom.plans import bar_loads
from factorloom.plans.monthly import ingest
from factorloom.sources.bar_files import unpack_archived_lines, parse_lines, read_lines
from factorloom.sources.feeds import read_feed
from tests.builders import (
    make_delivery_df,
    month,
    make_quote,
    make_raw_df,
    make_raw_row,
    make_delivery_record,
)
from tests.compare import assert_rows_equal
from tests.metering import metered

LINES_SCHEMA = "file_name STRING, line_text STRING"

# Synthetic lines, most of them deliberately malformed.
EXPECTED_STATUS_BY_LINE = {
    "\ufeff2020-02-29,A,1,1,1,1,1,1": "bad_date",
    "2020-02-29,A,1,2.5,-3,NaN,,007": "ok",
    "2020-02-29, A ,1,1,1,1,1,": "ok",
    "2020-02-29,A,1,1,1,1,1," + "9" * 18: "ok",
    "2020-02-29,A,1,1,1,1,1," + "9" * 19: "bad_number",
    "2020-02-29,A,1,1,1,1,1,-1": "bad_number",
    "2020-02-29,A,1,1,1,1,1,1\r": "bad_number",
    "2020-02-29,A,1.,1,1,1,1,1": "bad_number",
    "2020-02-29,A,1e3,1,1,1,1,1": "bad_number",
    "2020-02-29,A,١,1,1,1,1,1": "bad_number",
    "2020-02-29,,N/A,1,1,1,1,1": "bad_symbol",
    "2021-02-29,,1,1,1,1,1,1": "bad_date",
    "2020-2-9,A,1,1,1,1,1,1": "bad_date",
    " 2020-02-29,A,1,1,1,1,1,1": "bad_date",
    '2020-02-29,"A,B",1,1,1,1,1,1': "bad_shape",
    "<p>" + "try again later " * 2000: "bad_shape",
    " ": "bad_shape",
    "<html>\n2020-02-29,A,1,1,1,1,1,1": "bad_date",
    "2020-02-29,A,1,1,1,1,1,1\n": "bad_number",
}


@pytest.mark.parametrize(
    "name", ["a b/001.csv", "é/" * 150], ids=["short name", "long name"]
)
def test_parse_lines_reports_first_validation_error_per_line(spark, tmp_path, name):
    lines = [*EXPECTED_STATUS_BY_LINE, None, "", "trade_date,symbol"]
    lines_df = unpack_archived_lines(
        create_local_df(spark, [(name, line) for line in lines], LINES_SCHEMA),
        str(tmp_path / "landing"),
    )
    assert_rows_equal(
        parse_lines(lines_df).select("file_name", "status", "bad_line"),
        [
            (name, status, None if status == "ok" else line)
            for line, status in EXPECTED_STATUS_BY_LINE.items()
        ],
    )
    assert not any(entry.is_dir() for entry in (tmp_path / "landing").iterdir())


def test_incremental_load_ingests_each_line_exactly_once(spark, tmp_path, new_table):
    landing_dir = tmp_path / "in"
    line = b"2020-02-29,A,1,2.5,-3,NaN,,007\r\n"
    bars_table = new_table("bars", schemas.BARS_BY_FILE)
    quarantine_table = new_table("bad", schemas.BAD_LINES, None)

    def write_file_and_load_twice(name: str, content: bytes) -> list[tuple[int, int]]:
        (landing_dir / name).write_bytes(content)
        return [
            bar_loads.load_bar_lines(
                read_lines(spark, str(landing_dir)), bars_table, quarantine_table
            )
            for _ in range(2)
        ]

    landing_dir.mkdir()
    assert write_file_and_load_twice(
        "bars.csv", b"trade_date,symbol\r\n" + line + b"cut off\r\n"
    ) == [(1, 1), (0, 0)]
    assert write_file_and_load_twice("later.csv", line) == [(1, 0), (0, 0)]
    assert write_file_and_load_twice("later.csv", line * 3) == [(2, 0), (0, 0)]
    expected_bar = (date(2020, 2, 29), "A", 1.0, 2.5, -3.0, None, None, 7)
    assert_rows_equal(
        bars_table.read(),
        [(*expected_bar, "bars.csv"), *[(*expected_bar, "later.csv")] * 3],
    )
    assert_rows_equal(quarantine_table.read(), [("bars.csv", "bad_shape", "cut off")])


def test_catch_up_matches_sequential_monthly_ingests(spark, small_data_dir, new_table):
    downloads_df, universe_df = (
        read_feed(spark, small_data_dir, name)
        for name in ("bar_downloads", "tracked_symbols")
    )
    run_dates = sorted(
        row.run_date for row in downloads_df.select("run_date").distinct().collect()
    )
    sequential_table = new_table("one_by_one", schemas.RAW)
    resumed_table = new_table("resumed", schemas.RAW)
    expected = {
        run_date: ingest(downloads_df, universe_df, sequential_table, run_date)
        for run_date in run_dates
    }

    initial_counts = bar_loads.catch_up(
        downloads_df.filter(downloads_df.run_date <= run_dates[1]),
        universe_df,
        resumed_table,
    )
    resumed_counts = bar_loads.catch_up(downloads_df, universe_df, resumed_table)
    assert {
        run_date: initial_counts.get(run_date, 0) + resumed_counts[run_date]
        for run_date in run_dates
    } == expected
    assert not any(
        bar_loads.catch_up(downloads_df, universe_df, resumed_table).values()
    )
    assert_rows_equal(resumed_table.read(), sequential_table.read())


def test_backfill_uses_latest_bar_version_and_skips_existing_keys(spark, new_table):
    versions = [
        (1, 1, 10.0),
        (2, 2, 99.0),
        (5, 2, 20.0),
        (3, 3, 25.0),
        (6, 3, None),
        (4, 6, 30.0),
    ]
    bars_df = create_local_df(
        spark,
        [
            (n, "A", month(m), 1.0, 1.0, 1.0, close, close, 100)
            for n, m, close in versions
        ],
        schemas.BAR_HISTORY,
    )
    raw_table = new_table("raw", schemas.RAW)
    universe_df = create_local_df(spark, [("A", None)], schemas.UNIVERSE)
    existing_rows = [make_raw_row(month(2), "A", 7.0), make_raw_row(month(9), "A")]
    raw_table.append(make_raw_df(spark, existing_rows))
    assert [bar_loads.backfill(bars_df, universe_df, raw_table) for _ in range(2)] == [
        1,
        0,
    ]
    assert_rows_equal(
        raw_table.read(), [*existing_rows, make_raw_row(month(6), "A", 0.5, price=30.0)]
    )


@pytest.fixture
def loads(new_table):
    return new_table("loads", schemas.BARS_BY_PUBLICATION, "published_month")


def test_merge_applies_late_arriving_quotes_and_is_idempotent(spark, new_table, loads):
    rows = [
        make_quote(2, "A", "2020-01-10 10:00", 5.0),
        make_quote(3, "B", "2020-01-10 10:00", 1.0),
        make_quote(4, "A", "2020-02-10 10:00", 6.0),
        *[make_quote(1, "A", "2020-01-02 10:00", 4.0, published_at="2020-02-01 00:00")]
        * 2,
    ]
    quotes_df = create_local_df(spark, rows, schemas.QUOTES)
    bars_table = new_table("bars", schemas.MERGEABLE_BARS)
    for _ in range(2):
        bar_loads.merge_published_months(quotes_df, bars_table, loads)
    assert bars_table.version() == 2
    assert_rows_equal(
        bars_table.read().select(*BAR_COLUMNS), build_monthly_bars(quotes_df)
    )
    assert_rows_equal(bars_table.read().select("load_count"), [(2,), (1,), (1,)])


def test_merge_completes_partial_month_and_rejects_month_with_fewer_quotes(
    spark, new_table, loads
):
    rows = [
        make_quote(1, "A", "2020-01-10 10:00", 5.0),
        make_quote(2, "A", "2020-02-10 10:00", 6.0),
        make_quote(3, "A", "2020-02-20 10:00", 7.0),
        make_quote(4, "A", "2020-01-31 10:00", 8.0, published_at="2020-02-21 00:00"),
    ]
    bars_table = new_table("bars", schemas.MERGEABLE_BARS)
    for batch in (rows[:2], rows[1:]):
        bar_loads.merge_published_months(
            create_local_df(spark, batch, schemas.QUOTES), bars_table, loads
        )
    with pytest.raises(ValueError, match="2020-02"):
        bar_loads.merge_published_months(
            create_local_df(spark, rows[2:], schemas.QUOTES), bars_table, loads
        )
    assert_rows_equal(
        bars_table.read().select(*BAR_COLUMNS),
        build_monthly_bars(create_local_df(spark, rows, schemas.QUOTES)),
    )


def test_merge_scans_multi_month_feed_once(spark, tmp_path, new_table, loads):
    rows = [make_quote(n, "A", f"2020-0{n % 5 + 1}-10 10:00", 5.0) for n in range(5000)]
    create_local_df(spark, rows, schemas.QUOTES).write.parquet(
        str(tmp_path / "quotes.parquet")
    )
    bars_table = new_table("bars", schemas.MERGEABLE_BARS)
    with metered(spark) as metrics:
        bar_loads.merge_published_months(
            read_feed(spark, str(tmp_path), "quotes"), bars_table, loads
        )
    assert bars_table.version() == 5 and 5000 <= metrics.scanned < 5500


FIRST, SECOND = month(4, 3), month(5, 3)
STORED_ROWS = [make_raw_row(month(2), "A", 0.0)]
RECORDS = [
    make_delivery_record(1, FIRST, month(2), "A", 1.0),
    make_delivery_record(2, FIRST, month(3), "A", 2.0),
    make_delivery_record(9, FIRST, month(3), "A", 3.0),
    make_delivery_record(4, SECOND, month(3), "A", None),
    make_delivery_record(5, SECOND, month(3), "B", 5.0),
    make_delivery_record(6, SECOND, month(4), "B", 6.0),
    make_delivery_record(7, FIRST, month(12), "X" * 51, 7.0),
    make_delivery_record(8, FIRST, None, "A", 8.0),
]


def test_constraints_measure_length_in_characters_and_detect_duplicate_keys(spark):
    records = [
        make_delivery_record(1, FIRST, month(3), "😀" * 50),
        make_delivery_record(2, FIRST, None, "é" * 51),
        *[make_delivery_record(3, FIRST, None, None)] * 2,
        *[make_delivery_record(4, FIRST, month(2), "A")] * 2,
        make_delivery_record(5, SECOND, month(3), "HOT"),
        make_delivery_record(6, FIRST, month(3), ""),
        *(make_delivery_record(n, FIRST, month(3), "HOT") for n in range(100, 400)),
    ]
    assert_rows_equal(
        find_constraint_violations(
            make_delivery_df(spark, records), make_raw_df(spark, STORED_ROWS)
        ).drop("run_date"),
        [
            *((2, rule) for rule in ("null_trade_date", "ticker_too_long")),
            *((3, rule) for rule in ("null_trade_date", "null_ticker")),
            *((4, rule) for rule in ("repeated_key", "key_stored")),
            *((n, "repeated_key") for n in range(100, 400)),
        ],
    )
