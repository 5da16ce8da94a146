"""Generate a small market data directory dense in ties, key collisions and missing values.

All rows are synthetic. Values are sampled from low-cardinality sets, so edge cases that are rare in
real data, such as two listings of one security with different dates, occur many times.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from factorloom.schemas import PRICES
from factorloom.sources.feeds import FEED_SCHEMAS, get_feed_path
from tests.builders import INF, NAN, month

SYMBOLS = ["A", "a", "A ", "", "É.ZQ", "ｚ", "😀", "ZZ1", "B-B.ZX", "C", "D", "L" * 51]
ISINS = ["ZZ1", "ZZ2", "ZZ3", "A", None, None]
TICKERS = [*SYMBOLS, "ZZ2", "ZZ3", *(f"T{number}" for number in range(8))]

# Month indices for December 2024 and the subsequent runs.
LAST_STORED_MONTH = 60
RUN_MONTHS = (61, 62, 63, 64)


class EdgeCaseMarketGenerator:
    """Generate market data feeds. Each feed has a method of the same name that returns its rows."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def write(self, output_dir: str) -> str:
        for name, schema in FEED_SCHEMAS.items():
            records = [
                dict(zip(schema.names, row, strict=True))
                for row in getattr(self, name)()
            ]
            self.rng.shuffle(records)
            pq.write_table(
                pa.Table.from_pylist(records, to_arrow_schema(schema)),
                get_feed_path(output_dir, name),
            )
        return output_dir

    def _pick(self, *choices):
        return self.rng.choice(choices)

    def _spoiled(self, value: float, invalid_rate: float = 0.04) -> float | None:
        return (
            self._pick(None, NAN, INF, -INF)
            if self.rng.random() < invalid_rate
            else value
        )

    def _price(self) -> float | None:
        return self._spoiled(self._pick(0.0, -0.0, -2.0, 1.0, 4.0, 4.0, 4.0, 4.0, 5.0))

    def _volume(self) -> int | None:
        return self._pick(None, 0, -3, *range(1, 12), 10**12)

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.rng.sample(rows, len(rows) // 5) + rows[:1] * 20

    def _panel(self, start_month: int, tickers=TICKERS) -> list[tuple[date, str]]:
        return [
            (month(month_index, day), ticker)
            for ticker in tickers
            for month_index in range(
                start_month + self._pick(0, 0, 9),
                LAST_STORED_MONTH + 1 - self._pick(0, 0, 0, 4),
            )
            for day, probability in ((1, 0.93), (3, 0.06))
            if self.rng.random() < probability
        ]

    def _raw_values(self) -> tuple:
        stored_return = self._spoiled(self._pick(0.0, 0.25, -1.0, -1.5))
        adjusted_return = self._spoiled(
            self.rng.gauss(0, 0.1) * self._pick(*[1] * 30, 50), 0.02
        )
        return (
            self._pick("Ordinary Shares", "", None),
            self._price(),
            self._volume(),
            stored_return,
            adjusted_return,
        )

    def tracked_symbols(self):
        return [(symbol, self._pick(*ISINS)) for symbol in SYMBOLS if symbol != "D"]

    def quotes(self):
        rows = []
        for quote_id in range(-100, 500):
            day = month(self._pick(58, 59, 60, 61, 62, 63), self._pick(1, 3))
            traded_at = datetime.combine(day, time()) - timedelta(
                microseconds=self._pick(0, 1)
            )
            published_at = traded_at + timedelta(days=self._pick(0, 0, 0, 2, 40, -1))
            trade = (
                self._pick(*SYMBOLS, None),
                self._pick(*[traded_at] * 20, None),
                self._price(),
                self._price(),
            )
            rows.append((quote_id, *trade, self._volume(), published_at))
        return self._with_copies(rows)

    def bar_downloads(self):
        def make_bar() -> dict | None:
            prices = {name: self._price() for name in PRICES}
            return self._pick(
                *[
                    {
                        "symbol": self._pick(*SYMBOLS, None),
                        **prices,
                        "volume": self._volume(),
                    }
                ]
                * 20,
                None,
            )

        rows = []
        for download_id in range(14):
            run_month = RUN_MONTHS[download_id % len(RUN_MONTHS)]
            for months_back, day in (
                (2, 3),
                (2, 4),
                (1, 1),
                (1, 15),
                (0, 1),
                (0, 3),
                (0, 4),
            ):
                bars = self._pick(
                    None, [], *[[make_bar() for _ in range(self.rng.randrange(9))]] * 8
                )
                rows.append(
                    (
                        download_id,
                        month(run_month, 3),
                        month(run_month - months_back, day),
                        bars,
                    )
                )
        return self._with_copies(rows)

    def price_bars(self):
        def make_bar(bar_id: int) -> tuple:
            bar_date = month(self.rng.randrange(20, 34))
            return (
                bar_id,
                self._pick(*SYMBOLS),
                bar_date,
                *(self._price() for _ in PRICES),
                self._volume(),
            )

        return self._with_copies([make_bar(bar_id) for bar_id in range(260)])

    def bar_lines(self):
        def make_line() -> str | None:
            fields = [
                "2024-02-29",
                self._pick(*SYMBOLS),
                "1",
                "-2.50",
                "NaN",
                "",
                "007.1",
                "12",
            ]
            bad_values = (
                "",
                " ",
                "N/A",
                "1,5",
                "-",
                "1.",
                ".5",
                "+1",
                "nan",
                "2025-02-29",
                "2025-1-1",
                "9" * 19,
                '"',
            )
            for _ in range(self._pick(0, 1, 1, 2)):
                fields[self.rng.randrange(8)] = self._pick(*bad_values)
            return self._pick(
                *[",".join(fields)] * 12, None, "", "trade_date,x", "trade_date", "a\rb"
            )

        return [
            (line_id, self._pick("a.csv", "b c%20.csv", "001", "_d=e/f"), make_line())
            for line_id in range(300)
        ]

    def raw_market_data(self):
        return [(*key, *self._raw_values()) for key in self._panel(25)]

    def raw_deliveries(self):
        def make_record(record_id: int) -> tuple:
            run_month = self._pick(*RUN_MONTHS)
            record_date = self._pick(
                *[month(run_month - 1)] * 12,
                month(run_month - 2),
                month(40),
                month(run_month - 1, 3),
                None,
            )
            return (
                record_id,
                month(run_month, self._pick(3, 3, 4)),
                record_date,
                self._pick(*TICKERS, "  ", None),
                *self._raw_values(),
            )

        return self._with_copies([make_record(record_id) for record_id in range(300)])

    def stored_features(self):
        def sample_feature() -> float | None:
            return self._spoiled(round(self.rng.gauss(0, 1), 1))

        rows = [
            (*key, *(sample_feature() for _ in range(9))) for key in self._panel(30)
        ]
        return rows + [(row[0], "TWIN", *row[2:]) for row in rows if row[1] == "C"]

    def score_history(self):
        def sample_score() -> float | None:
            return self._spoiled(self._pick(-0.5, -0.0, 0.0, 0.1, 0.2, 0.3))

        return [
            (*key, sample_score(), sample_score(), sample_score())
            for key in self._panel(44, [*TICKERS, "NO_HISTORY"])
        ]

    def history_export(self):
        def sample_timestamp() -> datetime | None:
            day = month(self.rng.randrange(40, 48), 28)
            return self._pick(
                *[datetime.combine(day, self._pick(time.min, time.max))] * 12, None
            )

        return [
            (
                row_id,
                self._pick(*TICKERS, None),
                sample_timestamp(),
                *self._raw_values(),
            )
            for row_id in range(150)
        ]
