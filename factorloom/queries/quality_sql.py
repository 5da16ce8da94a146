"""DuckDB SQL reference queries for the exact (non-approximate) results of ``factorloom.queries.quality``."""

from factorloom.queries.shared_sql import (
    DELIVERIES,
    ENTRIES,
    IS_COMPLETE,
    RAW,
    RUN_BARS,
    query,
)

_TICKER_WINDOW = "WINDOW t AS (PARTITION BY ticker ORDER BY trade_date)"

SYMBOL_REJECTS = query(
    ENTRIES,
    RUN_BARS,
    """expected AS (
    SELECT symbol, unnest((SELECT list(DISTINCT run_date) FROM bar_downloads)) AS run_date FROM tracked_symbols)""",
    f"""counted AS (
    SELECT run_date, symbol, count(trade_date) AS bar_count, count(*) FILTER (WHERE {IS_COMPLETE}) AS complete_count
    FROM expected LEFT JOIN run_bars USING (run_date, symbol) GROUP BY run_date, symbol)""",
    """SELECT *, CASE WHEN bar_count = 0 THEN 'not_delivered'
               WHEN complete_count = 0 THEN 'no_complete_bar' ELSE 'short_history' END AS reason
FROM counted WHERE complete_count < 2""",
)

CONSTRAINT_CHECK = query(
    "d AS (SELECT *, count(*) OVER (PARTITION BY run_date, trade_date, ticker) AS copies FROM raw_deliveries)",
    """SELECT record_id, 'null_trade_date' AS rule_name, run_date FROM d WHERE trade_date IS NULL
UNION SELECT record_id, 'null_ticker', run_date FROM d WHERE ticker IS NULL
UNION SELECT record_id, 'ticker_too_long', run_date FROM d WHERE length(ticker) > 50
UNION SELECT record_id, 'repeated_key', run_date FROM d
      WHERE copies > 1 AND trade_date IS NOT NULL AND ticker IS NOT NULL
UNION SELECT record_id, 'key_stored', run_date FROM d JOIN raw_market_data USING (trade_date, ticker)""",
)

QUALITY_GATE = query(
    DELIVERIES,
    """judged AS (
    SELECT DISTINCT record_id, run_date, concat_ws(',',
        CASE WHEN trade_date IS NULL OR trade_date > run_date THEN 'date' END,
        CASE WHEN ticker IS NULL OR replace(ticker, ' ', '') = '' OR length(ticker) > 50 THEN 'ticker' END,
        CASE WHEN generic IS NULL OR generic <= 0 THEN 'price' END,
        CASE WHEN volume IS NULL OR volume < 0 THEN 'volume' END,
        CASE WHEN return_generic IS NULL OR return_generic < -1
               OR return_adj_generic IS NULL OR return_adj_generic < -1 THEN 'return' END) AS failed_rules
    FROM deliveries)""",
    "SELECT record_id, run_date, failed_rules = '' AS passed, failed_rules FROM judged",
)

BAR_REVISIONS = query(
    ENTRIES,
    """versions AS (
    SELECT * FROM entries WHERE symbol IS NOT NULL AND close_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY download_id, trade_date, symbol ORDER BY entry_no DESC) = 1)""",
    """compared AS (
    SELECT symbol, trade_date, count(*) AS version_count,
           arg_min(close_price, download_id) AS first_close, arg_max(close_price, download_id) AS last_close
    FROM versions GROUP BY symbol, trade_date)""",
    """SELECT *, (last_close - first_close) / nullif(first_close, 0) AS revision
FROM compared WHERE first_close <> last_close""",
)

RAW_VALUE_PROFILE = " UNION ALL ".join(
    f"""SELECT trade_date, '{field}' AS field_name, count(*) AS row_count, count(*) - count(x) AS null_count,
       count(*) FILTER (WHERE NOT isfinite(x)) AS non_finite_count, count(*) FILTER (WHERE x = 0) AS zero_count,
       min(x) FILTER (WHERE isfinite(x)) AS min_value, max(x) FILTER (WHERE isfinite(x)) AS max_value
FROM (SELECT trade_date, CAST({field} AS DOUBLE) AS x FROM raw_market_data) GROUP BY trade_date"""
    for field in ("generic", "volume", "return_generic", "return_adj_generic")
)

HISTORY_GAPS = f"""SELECT *, CAST(date_diff('month', previous_date, next_date) - 1 AS INTEGER) AS missing_months
FROM (SELECT ticker, lag(trade_date) OVER t AS previous_date, trade_date AS next_date FROM raw_market_data {_TICKER_WINDOW})
WHERE date_diff('month', previous_date, next_date) > 1"""

PANEL_COVERAGE = query(
    f"""placed AS (
    SELECT *, min(month_start) OVER (PARTITION BY ticker) AS first_month,
           max(month_start) OVER (PARTITION BY ticker) AS last_month, row_number() OVER t - 1 AS earlier_rows
    FROM (SELECT *, CAST(date_trunc('month', trade_date) AS DATE) AS month_start FROM raw_market_data) {_TICKER_WINDOW})""",
    """SELECT month_start, count(DISTINCT trade_date) AS date_count, count(DISTINCT ticker) AS ticker_count,
       count(DISTINCT ticker) FILTER (WHERE month_start = first_month) AS new_count,
       count(DISTINCT ticker) FILTER (WHERE month_start = last_month) AS final_count,
       count(DISTINCT ticker) FILTER (WHERE earlier_rows >= 12) AS seasoned_count
FROM placed GROUP BY month_start""",
)

RETURN_RECONCILIATION = query(
    RAW,
    f"""implied AS (
    SELECT trade_date, ticker, lag(trade_date) OVER t AS previous_date, return_generic,
           (generic - lag(generic) OVER t) / nullif(lag(generic) OVER t, 0) AS implied_return
    FROM raw {_TICKER_WINDOW})""",
    "SELECT * FROM implied WHERE abs(return_generic - implied_return) > 0.0001",
)

STALE_PRICE_RUNS = query(
    RAW,
    f"""numbered AS (
    SELECT *, row_number() OVER t - row_number() OVER (PARTITION BY ticker, generic ORDER BY trade_date) AS island
    FROM raw {_TICKER_WINDOW})""",
    """SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date, generic AS price,
       count(*) AS row_count, count(*) FILTER (WHERE volume > 0) AS traded_count
FROM numbered WHERE generic IS NOT NULL GROUP BY ticker, generic, island HAVING count(*) >= 3""",
)
