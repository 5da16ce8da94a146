"""DuckDB SQL reference queries for ``factorloom.queries.loading``."""

from factorloom.queries.shared_sql import (
    IS_AFTER_WATERMARK,
    ALL_RETURNS,
    DELIVERIES,
    DELTAS,
    ENTRIES,
    IS_COMPLETE,
    LOADABLE,
    PRICES,
    RAW,
    RAW_LIST,
    TRADES,
    select_nonfinite_as_null,
    bar_returns_cte,
    query,
    monthly_bars_cte,
)

DOWNLOAD_UNPIVOT = query(
    ENTRIES, f"SELECT DISTINCT *, {IS_COMPLETE} AS is_complete FROM entries"
)

MONTHLY_CATCH_UP = query(
    RAW,
    DELTAS,
    f"""SELECT * FROM deltas d WHERE {IS_AFTER_WATERMARK}
    AND NOT EXISTS (SELECT 1 FROM deltas e WHERE e.run_date < d.run_date AND e.trade_date >= d.trade_date)""",
)

HISTORY_BACKFILL = query(
    RAW,
    f"""current_bars AS (
    {select_nonfinite_as_null('price_bars', *PRICES)}
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY bar_id DESC) = 1)""",
    bar_returns_cte("current_bars"),
    ALL_RETURNS,
    "SELECT * FROM all_returns ANTI JOIN raw USING (trade_date, ticker)",
)

_PRICE_FIELDS = dict(enumerate(PRICES, 3))
_PRICES_VALID_PREDICATE = " AND ".join(
    f"regexp_full_match(f[{i}], '(NaN|-?[0-9]+([.][0-9]+)?)?')" for i in _PRICE_FIELDS
)
_PRICE_CAST_EXPRS = ", ".join(
    f"try_cast(nullif(g[{i}], 'NaN') AS DOUBLE) AS {name}"
    for i, name in _PRICE_FIELDS.items()
)

BAR_FILE_LOAD = query(
    """split_lines AS (
    SELECT *, string_split(line_text, ',') AS f FROM bar_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, 'trade_date,'))""",
    f"""judged AS (
    SELECT *, CASE
        WHEN len(f) <> 8 THEN 'bad_shape'
        WHEN CAST(try_cast(f[1] AS DATE) AS VARCHAR) IS DISTINCT FROM f[1] OR length(f[1]) <> 10 THEN 'bad_date'
        WHEN f[2] = '' THEN 'bad_symbol'
        WHEN NOT ({_PRICES_VALID_PREDICATE} AND regexp_full_match(f[8], '[0-9]{{0,18}}')) THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM split_lines)""",
    f"""SELECT file_name, status, CAST(g[1] AS DATE) AS trade_date, g[2] AS symbol, {_PRICE_CAST_EXPRS},
       try_cast(g[8] AS BIGINT) AS volume, CASE WHEN status <> 'ok' THEN line_text END AS bad_line
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS g FROM judged)""",
)

MONTHLY_BARS = query(
    TRADES, monthly_bars_cte(), "SELECT * EXCLUDE (load_count) FROM rolled_up"
)

MERGED_BARS = query(TRADES, monthly_bars_cte(), "SELECT * FROM rolled_up")

QUOTE_INGEST = query(
    RAW,
    TRADES,
    monthly_bars_cte(
        "(SELECT * FROM trades WHERE published_at < DATE '2025-03-03' AND quoted_at < DATE '2025-03-01')"
    ),
    bar_returns_cte("rolled_up"),
    ALL_RETURNS,
    f"SELECT * FROM all_returns WHERE {IS_AFTER_WATERMARK}",
)

RUN_DAY_PRICES = query(
    TRADES,
    """runs AS (
    SELECT symbol,
           CAST(unnest(generate_series(DATE '2024-11-03', DATE '2025-04-03', INTERVAL 1 MONTH)) AS DATE) AS run_date
    FROM tracked_symbols)""",
    """SELECT run_date, r.symbol, quote_id, price, CAST(run_date - CAST(quoted_at AS DATE) AS INTEGER) AS age_days
FROM runs r LEFT JOIN (SELECT * FROM trades WHERE price IS NOT NULL) t
    ON t.symbol = r.symbol AND quoted_at < run_date AND published_at < run_date
QUALIFY row_number() OVER (PARTITION BY run_date, r.symbol ORDER BY quoted_at DESC, quote_id DESC) = 1""",
)

MERGED_RAW = f"""{RAW}, {DELIVERIES}, {LOADABLE},
winners AS (
    SELECT {RAW_LIST}, record_id FROM loadable
    QUALIFY row_number() OVER (PARTITION BY trade_date, ticker ORDER BY run_date DESC, record_id DESC) = 1),
merged AS (SELECT * FROM winners UNION ALL SELECT *, NULL FROM raw ANTI JOIN winners USING (trade_date, ticker))"""

RAW_UPSERT = query(
    MERGED_RAW,
    """SELECT m.* EXCLUDE (record_id),
       CASE WHEN record_id IS NULL THEN 'kept' WHEN r.ticker IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
FROM merged m LEFT JOIN raw r ON r.trade_date = m.trade_date AND r.ticker = m.ticker""",
)

LATE_ROW_REPAIR = query(
    RAW,
    DELIVERIES,
    LOADABLE,
    """inserted AS (
    SELECT * FROM loadable ANTI JOIN raw USING (trade_date, ticker)
    QUALIFY row_number() OVER (PARTITION BY trade_date, ticker ORDER BY run_date, record_id DESC) = 1)""",
    f"""SELECT {RAW_LIST}, run_date, NOT {IS_AFTER_WATERMARK}
       OR EXISTS (SELECT 1 FROM loadable e WHERE e.run_date < i.run_date AND e.trade_date >= i.trade_date) AS was_late
FROM inserted i""",
)

TICKER_REKEY = query(
    RAW,
    """moved AS (
    SELECT raw.* REPLACE (coalesce(isin, ticker) AS ticker),
           CASE WHEN isin <> raw.ticker THEN raw.ticker END AS old_ticker
    FROM raw LEFT JOIN tracked_symbols ON symbol = raw.ticker)""",
    """SELECT * FROM moved
QUALIFY row_number() OVER (PARTITION BY trade_date, ticker ORDER BY old_ticker NULLS FIRST) = 1""",
)

IMPORTED_HISTORY = query(
    f"""export AS (
    SELECT row_id, CAST(tradedate AS DATE) AS trade_date, ticker, securitytype AS security_type, generic, volume,
           returngeneric AS return_generic, returnadjgeneric AS return_adj_generic
    FROM ({select_nonfinite_as_null('history_export', 'generic', 'returngeneric', 'returnadjgeneric')}))""",
    """SELECT *, CASE WHEN trade_date IS NULL OR ticker IS NULL THEN 'missing_key'
               WHEN count(*) OVER (PARTITION BY trade_date, ticker) > 1 THEN 'repeated_key'
               ELSE 'imported' END AS status
FROM export""",
)

_IS_VALID_TICKER = "length(ticker) <= 50 AND NOT ends_with(ticker, ' ')"

KEYED_APPEND = (
    "WITH RECURSIVE"
    + query(
        RAW,
        DELIVERIES,
        f"history AS (SELECT * FROM raw WHERE {_IS_VALID_TICKER})",
        f"""offers AS (
    SELECT *, dense_rank() OVER (ORDER BY run_date) AS turn FROM deliveries
    WHERE {_IS_VALID_TICKER} AND trade_date > coalesce((SELECT max(trade_date) FROM history), DATE '-infinity')
    QUALIFY row_number() OVER (PARTITION BY run_date, trade_date, ticker ORDER BY record_id DESC) = 1)""",
        """clashes AS (
    SELECT a.turn, list(DISTINCT b.turn) AS rivals
    FROM offers a JOIN offers b USING (trade_date, ticker) GROUP BY 1)""",
        """progress(turn, stored) AS (
    SELECT CAST(0 AS BIGINT), CAST([] AS BIGINT[])
    UNION ALL
    SELECT c.turn, CASE WHEN list_has_any(stored, rivals) THEN stored ELSE list_append(stored, c.turn) END
    FROM progress p JOIN clashes c ON c.turn = p.turn + 1)""",
        f"""SELECT * FROM history UNION ALL
SELECT {RAW_LIST} FROM offers WHERE turn IN (SELECT unnest(stored) FROM progress)""",
    ).removeprefix("WITH")
)
