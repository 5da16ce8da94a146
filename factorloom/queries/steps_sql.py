"""DuckDB SQL equivalents of the queries in ``factorloom.queries.steps``."""

from factorloom.queries.shared_sql import (
    ALL_RETURNS,
    BAR_LIST,
    DELTAS,
    ENTRIES,
    FEATURE_LIST,
    FEATURES,
    IN_WINDOW,
    INGESTED,
    IS_CURRENT_RUN,
    PREDICTIONS,
    RAW,
    RUN_BARS,
    STANDARDIZED,
    STORED,
    UNSCALED,
    winsorize_ctes,
    engineered,
    bar_returns_cte,
    query,
    splits,
)

_BAR_CTES = (
    ENTRIES,
    RUN_BARS,
    f"bars AS (SELECT symbol, trade_date, {BAR_LIST} FROM run_bars WHERE {IS_CURRENT_RUN})",
)
_BAR_RETURN_CTES = (*_BAR_CTES, bar_returns_cte("bars"))
_FEATURE_VECTOR_EXPRS = ", ".join(f"{name} AS x{i}" for i, name in enumerate(FEATURES))


def _unscaled_feature_query(column: str) -> str:
    return query(
        RAW,
        winsorize_ctes(),
        UNSCALED,
        f"SELECT trade_date, ticker, {column} FROM unscaled",
    )


QUOTE_SCAN = query(
    ENTRIES, f"SELECT * FROM entries WHERE {IS_CURRENT_RUN} AND {IN_WINDOW}"
)
QUOTE_UNPIVOT = query(*_BAR_CTES, "SELECT * FROM bars")
TRADE_DATE_CAST = """SELECT quote_id, CAST(quoted_at AS DATE) AS quoted_on,
       CAST(date_trunc('month', quoted_at) AS DATE) AS trade_date FROM quotes"""
SYMBOL_TO_ISIN = query(
    *_BAR_CTES,
    "SELECT symbol, trade_date, coalesce(isin, symbol) AS ticker FROM bars LEFT JOIN tracked_symbols USING (symbol)",
)
UNIVERSE_FILTER = query(
    *_BAR_CTES, "SELECT * FROM bars SEMI JOIN tracked_symbols USING (symbol)"
)
COMPLETE_BARS = query(
    *_BAR_RETURN_CTES, f"SELECT symbol, trade_date, {BAR_LIST} FROM measured"
)
MIN_HISTORY = query(
    *_BAR_RETURN_CTES,
    f"""SELECT symbol, trade_date, {BAR_LIST}, count(*) OVER (PARTITION BY symbol) AS bar_count
FROM measured QUALIFY bar_count >= 2""",
)
PRICE_RETURN = query(
    *_BAR_RETURN_CTES,
    "SELECT symbol, trade_date, previous_date, close_price, return_generic FROM measured",
)
ADJUSTED_RETURN = query(
    *_BAR_RETURN_CTES,
    "SELECT symbol, trade_date, previous_date, adj_close, return_adj_generic FROM measured",
)
LATEST_BAR = query(
    *_BAR_RETURN_CTES,
    f"""SELECT symbol, trade_date, previous_date, {BAR_LIST}
FROM measured WHERE previous_date IS NOT NULL AND next_date IS NULL""",
)
RAW_RECORD = query(*_BAR_RETURN_CTES, ALL_RETURNS, "SELECT * FROM all_returns")
DELTA_PREVIEW = query(DELTAS, "SELECT * FROM delta ORDER BY ticker LIMIT 5")

TABLE_SCAN = query(RAW, "SELECT * FROM raw")
MAX_TRADE_DATE = "SELECT max(trade_date) AS latest_date FROM raw_market_data"
APPENDED_ROWS = query(INGESTED, "SELECT * FROM appended")
EMPTY_GUARD = query(
    INGESTED,
    "attempts AS (SELECT 1 AS attempt, count(*) AS appended_rows FROM appended UNION ALL SELECT 2, 0)",
    "SELECT *, appended_rows > 0 AS was_written, (SELECT count(*) FROM ingested) AS stored_rows FROM attempts",
)
PANEL_SORT = query(RAW, "SELECT * FROM raw ORDER BY ticker, trade_date")

RETURN_QUANTILES = query(RAW, winsorize_ctes(), "SELECT * FROM bounds")
SCALAR_COMPARE = query(
    RAW,
    winsorize_ctes(),
    """SELECT trade_date, ticker, return_adj_generic < lower_bound AS is_below,
       return_adj_generic > upper_bound AS is_above, trade_date = max(trade_date) OVER () AS is_latest
FROM clipped""",
)
CLIPPED_RETURNS = query(
    RAW,
    winsorize_ctes(),
    "SELECT trade_date, ticker, return_adj_generic, w AS clipped_return FROM clipped",
)
TRADED_VALUE = query(
    RAW,
    "SELECT trade_date, ticker, nullif(generic * volume, 0) AS traded_value FROM raw",
)
LOG_SIZE = _unscaled_feature_query("log_size")
TURNOVER = _unscaled_feature_query("turnover")
TARGET_RAW = _unscaled_feature_query("target_raw")
TARGET = _unscaled_feature_query("target")
REV_1M = _unscaled_feature_query("rev_1m")
MOM_6M = _unscaled_feature_query("mom_6m")
MOM_12M = _unscaled_feature_query("mom_12m")
VOL_3M = _unscaled_feature_query("vol_3m")
VOL_6M = _unscaled_feature_query("vol_6m")
CROSS_SECTION_ZSCORE = query(
    RAW, winsorize_ctes(), UNSCALED, STANDARDIZED, "SELECT * FROM standardized"
)
FEATURES_AFTER_INGEST = query(
    INGESTED, engineered("ingested"), "SELECT * FROM engineered"
)

TRAIN_SPLIT = query(
    STORED,
    splits(),
    f"SELECT trade_date, ticker, {FEATURE_LIST}, target_z FROM training",
)
SCORE_SPLIT = query(
    STORED, splits(), f"SELECT trade_date, ticker, {FEATURE_LIST} FROM scoring"
)
FEATURE_VECTORS = query(
    STORED,
    splits(),
    f"SELECT trade_date, ticker, {_FEATURE_VECTOR_EXPRS}, target_z FROM training",
)
PREDICTION_RANK = query(PREDICTIONS, "SELECT * EXCLUDE (signal_label) FROM signals")
SIGNAL_LABEL = query(PREDICTIONS, "SELECT * EXCLUDE (rank_order) FROM signals")
SIGNALS_SORTED = query(
    PREDICTIONS, "SELECT * FROM signals ORDER BY trade_date, rank_order, ticker"
)
