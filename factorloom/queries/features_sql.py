"""DuckDB reference queries for ``factorloom.queries.features``."""

from factorloom.queries.shared_sql import (
    FACTORS,
    LOG_SIZE,
    RAW,
    UNSCALED,
    winsorize_ctes,
    engineered,
    query,
    rolling_factor_exprs,
    zscore_expr,
)

WINSORIZED_RETURNS = query(
    RAW,
    winsorize_ctes(),
    "SELECT trade_date, ticker, lower_bound, upper_bound, w AS clipped_return FROM clipped",
)

POINT_IN_TIME_WINSORIZE = query(
    RAW,
    """bounds AS (
    SELECT d.trade_date, quantile_cont(return_adj_generic, 0.01::DOUBLE) AS lower_bound,
           quantile_cont(return_adj_generic, 0.99::DOUBLE) AS upper_bound
    FROM (SELECT DISTINCT trade_date FROM raw) d JOIN raw ON raw.trade_date <= d.trade_date GROUP BY d.trade_date)""",
    """SELECT trade_date, ticker, lower_bound, upper_bound,
       CASE WHEN return_adj_generic IS NOT NULL
            THEN least(greatest(return_adj_generic, lower_bound), upper_bound) END AS clipped_return
FROM raw JOIN bounds USING (trade_date)""",
)

UNSCALED_FEATURES = query(RAW, winsorize_ctes(), UNSCALED, "SELECT * FROM unscaled")

CALENDAR_FEATURES = query(
    RAW,
    winsorize_ctes(),
    """monthly AS (
    SELECT *, year(trade_date) * 12 + month(trade_date) AS month_no FROM clipped
    QUALIFY row_number() OVER (PARTITION BY ticker, date_trunc('month', trade_date) ORDER BY trade_date DESC) = 1)""",
    f"""SELECT trade_date, ticker,
       CASE WHEN lead(month_no) OVER t = month_no + 1 THEN lead(w) OVER t END AS target,
       CASE WHEN lag(month_no) OVER t = month_no - 1 THEN lag(w) OVER t END AS rev_1m,
       {rolling_factor_exprs('month_no', 'RANGE')}
FROM monthly WINDOW t AS (PARTITION BY ticker ORDER BY month_no)""",
)

CROSS_SECTION_STATS = query(
    RAW,
    winsorize_ctes(),
    UNSCALED,
    " UNION ALL ".join(
        f"""SELECT trade_date, '{name}' AS measure_name, count({name}) AS value_count, avg({name}) AS mean_value,
       stddev({name}) AS stddev_value FROM unscaled GROUP BY trade_date"""
        for name in (*FACTORS, "target")
    ),
)

_SIZE_FEATURES = ("log_size_z", "turnover_z")
_CLIPPED_ZSCORE_EXPRS = ", ".join(
    f"{zscore_expr(f'CASE WHEN {z} < -3 THEN -3 WHEN {z} > 3 THEN 3 ELSE {z} END')} AS {z}"
    for z in _SIZE_FEATURES
)

ITERATED_ZSCORES = query(
    RAW,
    f"""pass_0 AS (
    SELECT trade_date, ticker, {zscore_expr(LOG_SIZE)} AS log_size_z, {zscore_expr('volume')} AS turnover_z FROM raw)""",
    *(
        f"pass_{k} AS MATERIALIZED (SELECT trade_date, ticker, {_CLIPPED_ZSCORE_EXPRS} FROM pass_{k - 1})"
        for k in range(1, 11)
    ),
    "SELECT * FROM pass_10",
)

_INITIAL_RAW_SUBQUERY = "(SELECT * FROM raw WHERE trade_date < DATE '2024-12-01')"

UPDATED_FEATURES = query(
    RAW,
    f"first_build AS ({query(engineered(_INITIAL_RAW_SUBQUERY), 'SELECT * FROM engineered')})",
    f"updated AS ({query(engineered('raw', _INITIAL_RAW_SUBQUERY), 'SELECT * FROM engineered')})",
    """SELECT u.*, f.ticker IS NULL AS is_new
FROM updated u LEFT JOIN first_build f ON f.trade_date = u.trade_date AND f.ticker = u.ticker""",
)
