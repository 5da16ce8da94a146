"""DuckDB SQL queries that reproduce the final results of ``factorloom.queries.streams``."""

from factorloom.queries.loading_sql import MERGED_RAW
from factorloom.queries.shared_sql import (
    IS_AFTER_WATERMARK,
    DELIVERIES,
    ENTRIES,
    FACTORS,
    HAS_FEATURES,
    IS_COMPLETE,
    LOADABLE,
    RAW,
    RAW_LIST,
    STORED,
    UNSCALED,
    winsorize_ctes,
    engineered,
    bar_returns_cte,
    query,
    select_ranked_signals,
    ridge_ctes,
    ridge_prediction_subquery,
    splits,
)

APPENDED_DELIVERIES = query(
    RAW,
    DELIVERIES,
    LOADABLE,
    f"""SELECT {RAW_LIST}, run_date FROM loadable d
WHERE {IS_AFTER_WATERMARK}
  AND NOT EXISTS (SELECT 1 FROM loadable e WHERE e.run_date < d.run_date AND e.trade_date >= d.trade_date)
QUALIFY row_number() OVER (PARTITION BY run_date, trade_date, ticker ORDER BY record_id DESC) = 1""",
)

# Takes one bind parameter ($1): the delivery date.
SIGNALS_AFTER_DELIVERY = query(
    RAW,
    f"history AS (FROM raw UNION ALL SELECT {RAW_LIST} FROM ({APPENDED_DELIVERIES}) WHERE run_date <= $1)",
    engineered("history"),
    splits("engineered"),
    ridge_ctes(),
    select_ranked_signals(ridge_prediction_subquery("scoring")),
)

UPSERTED_RAW = query(MERGED_RAW, "SELECT * FROM merged")

LATEST_RETURNS = query(
    ENTRIES,
    f"""best AS (
    SELECT * FROM entries WHERE {IS_COMPLETE}
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY download_id DESC, entry_no DESC) = 1)""",
    bar_returns_cte("best"),
    """SELECT symbol, ticker, trade_date, previous_date, generic, return_generic, return_adj_generic
FROM measured WHERE previous_date IS NOT NULL AND next_date IS NULL""",
)

LATEST_FACTORS = query(
    RAW,
    winsorize_ctes(),
    UNSCALED,
    f"""SELECT ticker, trade_date, {', '.join(FACTORS)} FROM unscaled
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)""",
)

STREAMED_SIGNALS = query(
    STORED,
    f"""training AS (
    SELECT * FROM stored WHERE {HAS_FEATURES} AND target_z IS NOT NULL AND trade_date < DATE '2024-01-01')""",
    f"arriving AS (SELECT * FROM stored WHERE {HAS_FEATURES} AND trade_date >= DATE '2024-01-01')",
    ridge_ctes(),
    select_ranked_signals(ridge_prediction_subquery("arriving")),
)
