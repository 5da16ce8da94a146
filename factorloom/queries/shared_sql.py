"""DuckDB common table expressions (CTEs) shared by the ``_sql`` modules.

They are written for clarity rather than scalability, which makes them a useful reference
implementation for validating the Spark code.
"""

from __future__ import annotations

PRICES = ("open_price", "high_price", "low_price", "close_price", "adj_close")
FACTORS = ("log_size", "turnover", "rev_1m", "mom_6m", "mom_12m", "vol_3m", "vol_6m")
FEATURES = tuple(f"{factor}_z" for factor in FACTORS)
FEATURE_LIST = ", ".join(FEATURES)
BAR_LIST = ", ".join([*PRICES, "volume"])
RAW_LIST = "trade_date, ticker, security_type, generic, volume, return_generic, return_adj_generic"

IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in (*PRICES, "volume"))
HAS_FEATURES = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)


def query(*parts: str) -> str:
    """Build a ``WITH`` statement from CTEs followed by a final ``SELECT``."""
    *ctes, select = parts
    return "WITH " + ",\n".join(ctes) + "\n" + select


def select_nonfinite_as_null(source: str, *columns: str) -> str:
    """Build a ``SELECT *`` from ``source`` that replaces NaN and infinity in ``columns`` with null."""
    replacements = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )
    return f"SELECT * REPLACE ({replacements}) FROM {source}"


RAW = f"raw AS ({select_nonfinite_as_null('raw_market_data', 'generic', 'return_generic', 'return_adj_generic')})"
DELIVERIES = f"deliveries AS ({select_nonfinite_as_null('raw_deliveries', 'generic', 'return_generic', 'return_adj_generic')})"
LOADABLE = "loadable AS (SELECT * FROM deliveries WHERE trade_date IS NOT NULL AND length(ticker) <= 50)"
TRADES = f"trades AS (SELECT DISTINCT * FROM ({select_nonfinite_as_null('quotes', 'price', 'adj_price')}))"
STORED = f"stored AS ({select_nonfinite_as_null('stored_features', 'target_raw', *FEATURES, 'target_z')})"
SCORES = f"scores AS ({select_nonfinite_as_null('score_history', 'ridge_score', 'forest_score', 'boosted_score')})"

IS_AFTER_WATERMARK = "coalesce(trade_date > (SELECT max(trade_date) FROM raw), true)"

ENTRIES = f"""listed AS (
    SELECT download_id, trade_date, run_date, CAST(generate_subscripts(bars, 1) AS INTEGER) AS entry_no,
           unnest(bars) AS bar
    FROM bar_downloads),
entries AS ({select_nonfinite_as_null('(SELECT download_id, trade_date, entry_no, run_date, bar.* FROM listed)', *PRICES)})"""

IN_WINDOW = "trade_date > run_date - INTERVAL 2 MONTH AND trade_date <= run_date"
IS_CURRENT_RUN = "run_date = DATE '2025-01-03'"

RUN_BARS = f"""run_bars AS (
    SELECT * FROM entries WHERE {IN_WINDOW} AND symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, symbol, trade_date
                               ORDER BY download_id DESC, entry_no DESC) = 1)"""


def bar_returns_cte(bars: str, series: str = "symbol") -> str:
    """Build the ``measured`` CTE: complete ``bars`` of tracked symbols, with returns and the other raw table columns."""
    return f"""measured AS (
    SELECT *, coalesce(isin, symbol) AS ticker, 'Ordinary Shares' AS security_type, close_price AS generic,
           lag(trade_date) OVER w AS previous_date, lead(trade_date) OVER w AS next_date,
           (close_price - lag(close_price) OVER w) / nullif(lag(close_price) OVER w, 0) AS return_generic,
           (adj_close - lag(adj_close) OVER w) / nullif(lag(adj_close) OVER w, 0) AS return_adj_generic
    FROM {bars} JOIN tracked_symbols USING (symbol)
    WHERE {IS_COMPLETE}
    WINDOW w AS (PARTITION BY {series} ORDER BY trade_date))"""


ALL_RETURNS = f"""all_returns AS (
    SELECT {RAW_LIST} FROM measured WHERE previous_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY symbol) = 1)"""

DELTAS = f"""{ENTRIES}, {RUN_BARS}, {bar_returns_cte('run_bars', 'run_date, symbol')},
deltas AS (
    SELECT {RAW_LIST}, run_date FROM measured WHERE previous_date IS NOT NULL AND next_date IS NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, ticker ORDER BY symbol) = 1),
delta AS (SELECT {RAW_LIST} FROM deltas WHERE {IS_CURRENT_RUN})"""

INGESTED = f"""{RAW}, {DELTAS},
appended AS (SELECT * FROM delta WHERE {IS_AFTER_WATERMARK}),
ingested AS (SELECT * FROM raw UNION ALL SELECT * FROM appended)"""


def monthly_bars_cte(trades: str = "trades") -> str:
    """Build the ``rolled_up`` CTE, which aggregates ``trades`` into monthly OHLCV bars."""
    return f"""rolled_up AS (
    SELECT symbol, CAST(date_trunc('month', quoted_at) AS DATE) AS trade_date,
           first(price ORDER BY quoted_at, quote_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
           last(price ORDER BY quoted_at, quote_id) AS close_price,
           list(adj_price ORDER BY quoted_at, quote_id)[-1] AS adj_close,
           CAST(sum(volume) AS BIGINT) AS volume, count(*) AS quote_count,
           count(DISTINCT date_trunc('month', published_at)) AS load_count
    FROM {trades} WHERE symbol IS NOT NULL AND quoted_at IS NOT NULL AND price IS NOT NULL
    GROUP BY 1, 2)"""


def winsorize_ctes(history: str = "raw", bounds_source: str | None = None) -> str:
    """Build the ``bounds`` and ``clipped`` CTEs, which add the winsorized return to ``history`` as ``w``."""
    return f"""bounds AS (
    SELECT quantile_cont(return_adj_generic, 0.01::DOUBLE) AS lower_bound,
           quantile_cont(return_adj_generic, 0.99::DOUBLE) AS upper_bound
    FROM {bounds_source or history}),
clipped AS (
    SELECT *, CASE WHEN return_adj_generic < lower_bound THEN lower_bound
                   WHEN return_adj_generic > upper_bound THEN upper_bound ELSE return_adj_generic END AS w
    FROM (SELECT *, (SELECT lower_bound FROM bounds) AS lower_bound, (SELECT upper_bound FROM bounds) AS upper_bound
          FROM {history}))"""


def rolling_factor_exprs(order_by: str, frame_type: str) -> str:
    """Build window expressions for the four rolling factors. ``frame_type`` is ROWS or RANGE."""
    factor_specs = {
        "mom_6m": ("sum", 6, 2),
        "mom_12m": ("sum", 12, 2),
        "vol_3m": ("stddev", 3, 1),
        "vol_6m": ("stddev", 6, 1),
    }
    exprs = []
    for name, (agg_func, max_lag, min_lag) in factor_specs.items():
        window = f"OVER (PARTITION BY ticker ORDER BY {order_by} {frame_type} BETWEEN {max_lag} PRECEDING AND {min_lag} PRECEDING)"
        exprs.append(
            f"CASE WHEN count(w) {window} = {max_lag - min_lag + 1} THEN {agg_func}(w) {window} END AS {name}"
        )
    return ",\n".join(exprs)


LOG_SIZE = "ln(CASE WHEN generic * volume > 0 THEN generic * volume END)"

UNSCALED = f"""unscaled AS (
    SELECT trade_date, ticker, lead(return_adj_generic) OVER t AS target_raw, lead(w) OVER t AS target,
           {LOG_SIZE} AS log_size, volume AS turnover, lag(w) OVER t AS rev_1m, {rolling_factor_exprs('trade_date', 'ROWS')}
    FROM clipped WINDOW t AS (PARTITION BY ticker ORDER BY trade_date))"""


def zscore_expr(column: str) -> str:
    """Build an expression for the z-score of ``column`` within each trade date."""
    window = "OVER (PARTITION BY trade_date)"
    zscore = f"({column} - avg({column}) {window}) / stddev({column}) {window}"
    return (
        f"CASE WHEN min({column}) {window} < max({column}) {window} THEN {zscore} END"
    )


STANDARDIZED = f"""standardized AS (
    SELECT trade_date, ticker, target_raw, {', '.join(f'{zscore_expr(name)} AS {name}_z' for name in (*FACTORS, 'target'))}
    FROM unscaled)"""


def engineered(history: str = "raw", bounds_source: str | None = None) -> str:
    """Build the ``engineered`` CTE, the feature table for ``history``, along with its upstream CTEs."""
    return f"""{winsorize_ctes(history, bounds_source)}, {UNSCALED}, {STANDARDIZED},
engineered AS MATERIALIZED (SELECT * FROM standardized WHERE target_z IS NOT NULL AND mom_12m_z IS NOT NULL)"""


def splits(features: str = "stored") -> str:
    """Build the ``training`` and ``scoring`` CTEs: complete rows before and on the latest date in ``features``."""
    latest_date = f"(SELECT max(trade_date) FROM {features})"
    return f"""training AS (
    SELECT * FROM {features} WHERE {HAS_FEATURES} AND target_z IS NOT NULL AND trade_date < {latest_date}),
scoring AS (SELECT * FROM {features} WHERE {HAS_FEATURES} AND trade_date = {latest_date})"""


def ridge_ctes(
    training: str = "(SELECT *, 0 AS model, 1 AS penalty FROM training)",
) -> str:
    """Build CTEs that solve the ridge normal equations by Gauss-Jordan elimination.

    The final CTE, ``ridge``, holds the coefficients ``b`` for each ``model`` in ``training``.
    """
    ctes = [f"""system_0 AS MATERIALIZED (
    SELECT model, i, j, count(*) AS n, sum(z[i] * z[j]) + CASE WHEN i = j AND i > 1 THEN max(penalty) ELSE 0 END AS v
    FROM (SELECT *, unnest(range(1, 10)) AS j
          FROM (SELECT model, penalty, [1, {FEATURE_LIST}, target_z] AS z, unnest(range(1, 9)) AS i FROM {training}))
    GROUP BY model, i, j)"""]
    for k in range(1, 9):
        pivot = f"max(v) FILTER (WHERE i = {k} AND j = {k}) OVER (PARTITION BY model)"
        pivot_row_value = f"max(v) FILTER (WHERE i = {k}) OVER (PARTITION BY model, j)"
        pivot_column_value = (
            f"max(v) FILTER (WHERE j = {k}) OVER (PARTITION BY model, i)"
        )
        ctes.append(f"""system_{k} AS MATERIALIZED (
    SELECT model, i, j, n,
           CASE WHEN i = {k} THEN v / {pivot} ELSE v - {pivot_row_value} * {pivot_column_value} / {pivot} END AS v
    FROM system_{k - 1})""")
    ctes.append(
        """ridge AS (
    SELECT model, max(n) AS training_rows, list(v ORDER BY i) AS b FROM system_8 WHERE j = 9 GROUP BY model)"""
    )
    return ",\n".join(ctes)


RIDGE_SCORE = " + ".join(
    ["b[1]", *(f"b[{position}] * {name}" for position, name in enumerate(FEATURES, 2))]
)


def select_ranked_signals(
    source: str, score_column: str = "predicted_return_z", more: str = ""
) -> str:
    """Build a ``SELECT`` of the key, score, rank and signal label from ``source``, plus any columns in ``more``."""
    rank_expr = f"rank() OVER (PARTITION BY trade_date ORDER BY {score_column} DESC)"
    return f"""SELECT trade_date, ticker, {score_column}, {rank_expr} AS rank_order,
       CASE WHEN {rank_expr} <= 10 THEN 'BUY' ELSE 'HOLD' END AS signal_label {more}
FROM {source}"""


def ridge_prediction_subquery(source: str) -> str:
    """Build a subquery that adds predictions to ``source`` from the single model in the ``ridge`` CTE."""
    return f"""(SELECT *, {RIDGE_SCORE} AS predicted_return_z
    FROM (SELECT *, 0 AS model FROM {source}) JOIN ridge USING (model))"""


PREDICTIONS = f"""{SCORES},
predictions AS (
    SELECT *, (ridge_score + forest_score + boosted_score) / 3 AS predicted_return_z FROM scores
    WHERE ridge_score IS NOT NULL AND forest_score IS NOT NULL AND boosted_score IS NOT NULL),
signals AS ({select_ranked_signals('predictions')})"""
